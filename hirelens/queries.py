"""Runnable queries: each takes a session and the folder holding the raw inputs and returns a DataFrame.

The inputs are read from ``<data_dir>/<table>.parquet`` with their fixed schemas. Every query pins the
session to UTC first, because rental times are UTC wall-clock text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.prepare import prepare, prepared_view
from .plans import amounts, checks, completeness, customers, drilldown, explore, fleet, jobs, kpis, layouts, profile, quality, registry, serving, utilization
from .session import fresh_work_dir, pin_utc
from .sources.schemas import INPUT_SCHEMAS
from .sources.sinks import read_table, write_table
from .sources.tables import read_input, read_inputs, table_path


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return prepare(read_input(spark, data_dir, "rental_transactions"))


def _dim(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name)


def _view(df: DataFrame, name: str) -> str:
    view = f"{name}_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    return view


# Published KPI tables ---------------------------------------------------------------------------
# Each query publishes its table as Parquet into a fresh folder, replacing earlier contents, and
# returns the stored rows; ranked tables are sorted again on read, since file order is not a promise.

def _published(spark: SparkSession, name: str, df: DataFrame, *order) -> DataFrame:
    path = f"{fresh_work_dir(spark, 'kpi-tables')}/{name}"
    write_table(df, path)
    stored = read_table(spark, path)
    return stored.orderBy(*order) if order else stored


def rentals_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_view(_prepared(spark, data_dir))


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "location_performance",
                      kpis.location_performance(_prepared(spark, data_dir), _dim(spark, data_dir, "locations")))


def vehicle_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "vehicle_type_performance",
                      kpis.vehicle_type_performance(_prepared(spark, data_dir), _dim(spark, data_dir, "vehicles")))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "top_locations",
                      kpis.top_locations(_prepared(spark, data_dir), _dim(spark, data_dir, "locations")),
                      F.col("total_revenue").desc_nulls_last())


def top_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "top_vehicles",
                      kpis.top_vehicles(_prepared(spark, data_dir), _dim(spark, data_dir, "vehicles")),
                      F.col("total_rentals").desc_nulls_last())


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "daily_metrics", kpis.daily_metrics(_prepared(spark, data_dir)),
                      F.col("rental_date").asc_nulls_first())


def avg_transaction_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "avg_transaction_value", kpis.avg_transaction_value(_prepared(spark, data_dir)))


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "user_metrics",
                      kpis.user_metrics(_prepared(spark, data_dir), _dim(spark, data_dir, "users")))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, "top_users", kpis.top_users(_prepared(spark, data_dir), _dim(spark, data_dir, "users")),
                      F.col("total_revenue").desc_nulls_last())


# Serving queries over the KPI tables ------------------------------------------------------------

def top_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_location(spark, _view(location_performance(spark, data_dir), "location_performance"))


def top_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_vehicle_type(spark, _view(vehicle_type_performance(spark, data_dir),
                                                 "vehicle_type_performance"))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_customers(spark, _view(user_metrics(spark, data_dir), "user_metrics"))


# Exploratory cuts ---------------------------------------------------------------------------------



def rentals_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rentals_enriched(_prepared(spark, data_dir), _dim(spark, data_dir, "locations"),
                                    _dim(spark, data_dir, "vehicles"))


def rentals_with_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.rentals_with_vehicle(_prepared(spark, data_dir), _dim(spark, data_dir, "vehicles"))


def _by_location(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_prepared(spark, data_dir), _dim(spark, data_dir, "locations"))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def _by_vehicle(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_prepared(spark, data_dir), _dim(spark, data_dir, "vehicles"))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def _fact_only(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_prepared(spark, data_dir))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


location_revenue = _by_location(explore.location_revenue)
location_transactions = _by_location(explore.location_transactions)
location_amount_stats = _by_location(explore.location_amount_stats)
location_unique_vehicles = _by_location(explore.location_unique_vehicles)
location_duration_revenue = _by_location(explore.location_duration_revenue)
location_kpi = _by_location(explore.location_kpi)
location_kpi_merge = _by_location(explore.location_kpi_merge)
geographic_performance = _by_location(explore.geographic_performance)
vehicle_type_duration = _by_vehicle(explore.vehicle_type_duration)
daily_transactions = _fact_only(explore.daily_transactions)
daily_revenue = _fact_only(explore.daily_revenue)
daily_transactions_revenue = _fact_only(explore.daily_transactions_revenue)
daily_kpi = _fact_only(explore.daily_kpi)
user_spend_duration = _fact_only(explore.user_spend_duration)
user_spend_range = _fact_only(explore.user_spend_range)
transaction_extremes = _fact_only(explore.transaction_extremes)
location_summary = _fact_only(explore.location_summary)
user_summary = _fact_only(explore.user_summary)


def approx_location_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per pickup location (HyperLogLog++, about 1 % relative error).

    Each task keeps one fixed-size sketch per location and the sketches merge after the shuffle, so
    memory does not grow with the number of vehicles.
    """
    return (_prepared(spark, data_dir).groupBy("pickup_location")
            .agg(F.approx_count_distinct("vehicle_id", 0.01).cast("long").alias("approx_unique_vehicles")))


# Utilization and typed reports --------------------------------------------------------------------

vehicle_utilization = _by_vehicle(utilization.vehicle_utilization)
vehicle_type_utilization = _by_vehicle(utilization.vehicle_type_utilization)
location_utilization = _fact_only(utilization.location_utilization)
location_report = _fact_only(utilization.location_report)
user_report = _fact_only(utilization.user_report)


# Quality ------------------------------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_input(spark, data_dir, "rental_transactions")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    pin_utc(spark)
    return quality.quality_report(t["rental_transactions"], t["vehicles"], t["locations"], t["users"])


def _validation(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = fresh_work_dir(spark, "rental-validation")
    quality.write_validation(_raw(spark, data_dir), f"{root}/rentals_validated", f"{root}/invalid_rentals")
    return f"{root}/rentals_validated", f"{root}/invalid_rentals"


def rentals_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated table and the quarantine; return the validated rows as stored."""
    return read_table(spark, _validation(spark, data_dir)[0])


def invalid_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated table and the quarantine; return the quarantined rows as stored."""
    return read_table(spark, _validation(spark, data_dir)[1])


def orphan_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_inputs(spark, data_dir)
    return quality.orphan_rentals(t["rental_transactions"], t["vehicles"], t["locations"], t["users"])


def duplicate_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rentals(_raw(spark, data_dir))


overlapping_rentals = _fact_only(quality.overlapping_rentals)


def vehicles_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry export into a fresh current-registry table and read it back."""
    store = fresh_work_dir(spark, "vehicle-registry")
    registry.upsert_vehicles(spark, _dim(spark, data_dir, "vehicles"), "export", store)
    return registry.read_registry(spark, store)


def kpi_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both KPI jobs, then check the tables they published against each other."""
    root, inputs = fresh_work_dir(spark, "kpi-check"), read_inputs(spark, data_dir)
    for job in jobs.JOBS:
        jobs.run_job(spark, job, inputs, root)
    return checks.published_consistency(spark, root)


# Customers, fleet and late deliveries over time -----------------------------------------------------

customer_retention = _fact_only(customers.customer_retention)
location_fleet_balance = _fact_only(fleet.location_fleet_balance)
vehicle_transfers = _fact_only(fleet.vehicle_transfers)
suspect_amounts = _fact_only(amounts.suspect_amounts)


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.revenue_drilldown(_prepared(spark, data_dir), _dim(spark, data_dir, "vehicles"), _dim(spark, data_dir, "locations"))


def rentals_account_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rentals_account_as_of(_prepared(spark, data_dir), spark.read.parquet(table_path(data_dir, "user_versions")))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_summary(_raw(spark, data_dir))


def user_metrics_current_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.user_metrics_current_registry(_prepared(spark, data_dir),
                                                   spark.read.parquet(table_path(data_dir, "user_versions")))


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.vehicle_daily_utilization(_prepared(spark, data_dir),
                                           spark.read.parquet(table_path(data_dir, "vehicle_service_periods")))


def daily_revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return completeness.daily_revenue_as_known(spark.read.parquet(table_path(data_dir, "rental_deliveries")))


# Profiling ----------------------------------------------------------------------------------------

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(read_inputs(spark, data_dir))


def kpi_tables(prepared: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight published KPI tables by name, from one prepared fact."""
    return {
        "location_performance": kpis.location_performance(prepared, dims["locations"]),
        "vehicle_type_performance": kpis.vehicle_type_performance(prepared, dims["vehicles"]),
        "top_locations": kpis.top_locations(prepared, dims["locations"]),
        "top_vehicles": kpis.top_vehicles(prepared, dims["vehicles"]),
        "daily_metrics": kpis.daily_metrics(prepared),
        "avg_transaction_value": kpis.avg_transaction_value(prepared),
        "user_metrics": kpis.user_metrics(prepared, dims["users"]),
        "top_users": kpis.top_users(prepared, dims["users"]),
    }


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    pin_utc(spark)
    prepared = prepare(inputs["rental_transactions"])
    return profile.row_counts({**inputs, **kpi_tables(prepared, inputs)})


table_preview = _fact_only(profile.table_preview)


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_schema(spark, read_inputs(spark, data_dir, list(INPUT_SCHEMAS)))


# Jobs, publication and layouts --------------------------------------------------------------------



def vehicle_location_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the location and vehicle job into a fresh folder; rows stored per published table."""
    t = read_inputs(spark, data_dir, ["rental_transactions", "vehicles", "locations"])
    return jobs.vehicle_location_job(spark, t["rental_transactions"], t["vehicles"], t["locations"],
                                     fresh_work_dir(spark, "vehicle-location-kpis"))


def user_transaction_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user and transaction job into a fresh folder; rows stored per published table."""
    t = read_inputs(spark, data_dir, ["rental_transactions", "users"])
    return jobs.user_transaction_job(spark, t["rental_transactions"], t["users"],
                                     fresh_work_dir(spark, "user-transaction-kpis"))


def kpi_workflow_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh into a fresh folder and database: eight tables, three answers, their export."""
    root = fresh_work_dir(spark, "kpi-workflow")
    database = "rental_kpis_" + root.rsplit("-", 1)[-1]
    return jobs.kpi_workflow(spark, read_inputs(spark, data_dir), root, database)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight KPI tables, register them in one database and count rows by table name."""
    root = fresh_work_dir(spark, "kpi-catalog")
    database = "rental_kpis_" + root.rsplit("-", 1)[-1]
    return jobs.publish_and_register(spark, read_inputs(spark, data_dir), root, database)


def query_result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and register the KPI tables, then export the three top-k answers as headed CSV."""
    root = fresh_work_dir(spark, "kpi-export")
    database = "rental_kpis_" + root.rsplit("-", 1)[-1]
    jobs.publish_and_register(spark, read_inputs(spark, data_dir), f"{root}/tables", database)
    return jobs.query_result_export(spark, database, f"{root}/answers")


def rentals_by_day_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.rentals_by_day(spark, _prepared(spark, data_dir), fresh_work_dir(spark, "rentals-by-day"))


def locations_by_state_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.locations_by_state(spark, _dim(spark, data_dir, "locations"),
                                      fresh_work_dir(spark, "locations-by-state"))


def users_by_year_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.users_by_year(spark, _dim(spark, data_dir, "users"), fresh_work_dir(spark, "users-by-year"))


def rentals_day_range(spark: SparkSession, data_dir: str, first_day: str = "2024-06-01",
                      last_day: str = "2024-06-30") -> DataFrame:
    """Publish prepared rentals by day, then read one month back; only that month's folders are read."""
    prepared = _prepared(spark, data_dir)
    path = fresh_work_dir(spark, "rentals-by-day")
    layouts.write_rentals_by_day(prepared, path)
    schema = layouts.prepared_view(prepared).schema
    return layouts.read_rentals_by_day(spark, path, schema, first_day, last_day)


def kpi_job_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI job on its own into one folder, the first of them twice; what is then stored there."""
    root, inputs = fresh_work_dir(spark, "kpi-folder"), read_inputs(spark, data_dir)
    for job in [*jobs.JOBS, next(iter(jobs.JOBS))]:
        jobs.run_job(spark, job, inputs, root)
    return jobs.published_tables(spark, root)


def published_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the KPI tables, then answer the three top-k queries from the published folder alone."""
    root, inputs = fresh_work_dir(spark, "kpi-published"), read_inputs(spark, data_dir)
    for job in jobs.JOBS:
        jobs.run_job(spark, job, inputs, root)
    return jobs.published_answers(spark, root, f"published_kpis_{uuid.uuid4().hex[:10]}")
