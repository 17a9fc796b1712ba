"""The two scheduled KPI jobs and the full refresh that runs them, registers and serves the tables.

Each job reads its inputs by fixed positional schema, prepares the rental fact once and writes four
Parquet tables, each replacing its earlier contents, then reports the rows stored under each name,
read back after writing. Any failure propagates: no success is reported after a failed write.

Tables that are a cut of another are derived from it instead of recomputed: the ranked tables are
sorted copies of the written KPI tables, the per-type table merges the per-(type, brand) partials,
and the overall totals merge the per-day partials. What is summed per vehicle, day and customer comes
from one pass over the fact, which the full refresh makes once for both jobs; locations take another,
since they count distinct vehicles.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.measures import finals, merged, needed_partials, partials
from ..operators.prepare import prepare
from ..session import checkpointed, pin_utc
from ..sources.catalog import count_by_name, prepare_names, register, run_folder, switch_run
from ..sources.sinks import export_csv, read_csv_export, read_table, write_table
from . import kpis, serving
from .grain import partials_by_key

VEHICLE_LOCATION_TABLES = ["location_performance", "vehicle_type_performance", "top_locations", "top_vehicles"]
USER_TRANSACTION_TABLES = ["daily_metrics", "avg_transaction_value", "user_metrics", "top_users"]
KPI_TABLES = VEHICLE_LOCATION_TABLES + USER_TRANSACTION_TABLES

_TYPE_SPEC = {
    "avg_rental_duration": "mean_hours",
    "max_rental_duration": "max_hours",
    "min_rental_duration": "min_hours",
    "total_revenue": "revenue",
    "total_rentals": "id_count",
    "avg_revenue_per_rental": "mean_amount",
}
_BRAND_SPEC = {"total_rentals": "id_count", "total_revenue": "revenue"}
_OVERALL_SPEC = {
    "avg_transaction_value": "mean_amount",
    "min_transaction_value": "min_amount",
    "max_transaction_value": "max_amount",
    "total_transactions": "id_count",
    "total_revenue": "revenue",
}

_VEHICLE_PARTIALS = needed_partials({**_TYPE_SPEC, **_BRAND_SPEC})
_DAY_PARTIALS = needed_partials({**kpis.DAILY_METRICS_SPEC, **_OVERALL_SPEC})
_USER_PARTIALS = needed_partials(kpis.USER_METRICS_SPEC)


def _folders(output_root: str, run_id: str | None) -> Callable[[str], str]:
    """Where a job writes each of its tables: below ``output_root``, with a run's rows in a partition of their own."""
    root = output_root.rstrip("/")
    return lambda name: run_folder(root, name, run_id) if run_id else f"{root}/{name}"


def _stored_counts(spark: SparkSession, folder: Callable[[str], str], names: list[str]) -> DataFrame:
    parts = [read_table(spark, folder(n)).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate in the session's shared checkpoint folder, cutting lineage
    so later steps and retries do not recompute it from the fact."""
    return checkpointed(df)


def vehicle_location_job(spark: SparkSession, rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                         output_root: str, run_id: str | None = None, sums: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish location_performance, vehicle_type_performance, top_locations and top_vehicles.

    ``sums`` are the partials of the same rentals by vehicle_id, if they are there already.
    """
    pin_utc(spark)
    prepared = prepare(rentals)
    folder = _folders(output_root, run_id)

    write_table(kpis.location_performance(prepared, locations), folder("location_performance"))
    write_table(kpis.by_revenue(read_table(spark, folder("location_performance"))), folder("top_locations"))

    names = _VEHICLE_PARTIALS
    per_vehicle = sums["vehicle_id"] if sums else prepared.groupBy("vehicle_id").agg(*partials(*names))
    dim = vehicles.select(F.col("vehicle_id").alias("__vid"), "vehicle_type", "brand")
    per_brand = _checkpointed(
        per_vehicle.join(dim, per_vehicle["vehicle_id"] == dim["__vid"], "left")
        .groupBy("vehicle_type", "brand").agg(*merged(*names)))
    by_type = per_brand.groupBy("vehicle_type").agg(*merged(*names)).select("vehicle_type", *finals(_TYPE_SPEC))
    write_table(by_type, folder("vehicle_type_performance"))
    write_table(per_brand.select("vehicle_type", "brand", *finals(_BRAND_SPEC))
                .orderBy(F.col("total_rentals").desc_nulls_last()), folder("top_vehicles"))
    return _stored_counts(spark, folder, VEHICLE_LOCATION_TABLES)


def user_transaction_job(spark: SparkSession, rentals: DataFrame, users: DataFrame, output_root: str, run_id: str | None = None,
                         sums: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish daily_metrics, avg_transaction_value, user_metrics and top_users.

    ``sums`` are the partials of the same rentals by rental_date and user_id, if they are there already.
    """
    pin_utc(spark)
    folder = _folders(output_root, run_id)

    names = _DAY_PARTIALS
    sums = sums or partials_by_key(prepare(rentals), ["rental_date", "user_id"], list(dict.fromkeys(names + _USER_PARTIALS)))
    per_day = sums["rental_date"]
    write_table(per_day.select("rental_date", *finals(kpis.DAILY_METRICS_SPEC))
                .orderBy(F.col("rental_date").asc_nulls_first()), folder("daily_metrics"))
    write_table(per_day.agg(*merged(*names)).select(*finals(_OVERALL_SPEC)), folder("avg_transaction_value"))

    per_user = sums["user_id"].select("user_id", *finals(kpis.USER_METRICS_SPEC))
    write_table(kpis.label_users(per_user, users), folder("user_metrics"))
    write_table(kpis.by_revenue(read_table(spark, folder("user_metrics"))), folder("top_users"))
    return _stored_counts(spark, folder, USER_TRANSACTION_TABLES)


def _shared_sums(spark: SparkSession, rentals: DataFrame) -> dict[str, DataFrame]:
    """The partials that both jobs need, from one pass over the rentals."""
    pin_utc(spark)
    return partials_by_key(prepare(rentals), ["vehicle_id", "rental_date", "user_id"],
                           list(dict.fromkeys(_VEHICLE_PARTIALS + _DAY_PARTIALS + _USER_PARTIALS)))


JOB_INPUTS = {"vehicle_location_kpi_job": ["rental_transactions", "vehicles", "locations"],
              "user_transaction_kpi_job": ["rental_transactions", "users"]}
JOBS = {"vehicle_location_kpi_job": VEHICLE_LOCATION_TABLES, "user_transaction_kpi_job": USER_TRANSACTION_TABLES}


def run_job(spark: SparkSession, job: str, inputs: dict[str, DataFrame], output_root: str) -> DataFrame:
    """Run one of ``JOBS`` on its own. Below ``output_root`` only that job's tables are replaced."""
    if job == "vehicle_location_kpi_job":
        return vehicle_location_job(spark, inputs["rental_transactions"], inputs["vehicles"], inputs["locations"], output_root)
    if job == "user_transaction_kpi_job":
        return user_transaction_job(spark, inputs["rental_transactions"], inputs["users"], output_root)
    raise ValueError(f"unknown job {job!r}")


def published_tables(spark: SparkSession, output_root: str | None = None, database: str | None = None) -> DataFrame:
    """The eight tables stored below ``output_root``, or read by name from ``database``: their job, rows and
    summed total_revenue (NULL without one)."""
    out = None
    for job, names in JOBS.items():
        for name in names:
            table = spark.table(f"{database}.{name}") if database else read_table(spark, f"{output_root.rstrip('/')}/{name}")
            revenue = F.sum("total_revenue") if "total_revenue" in table.columns else F.max(F.lit(None).cast("double"))
            part = (table.agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("total_revenue"))
                    .select(F.lit(name).alias("table_name"), F.lit(job).alias("job"), "row_count", "total_revenue"))
            out = part if out is None else out.unionByName(part)
    return out


def published_answers(spark: SparkSession, output_root: str, database: str) -> DataFrame:
    """The three top-k answers from the tables stored below ``output_root``, without the raw inputs.

    The tables are registered in ``database`` first. Returns query_name, place (from 1), label and value.
    """
    register(spark, database, {n: f"{output_root.rstrip('/')}/{n}" for n in KPI_TABLES})
    out = None
    for query, (label, value) in serving.ANSWER_COLUMNS.items():
        answer = serving.answer(spark, query, source=f"{database}.{serving.SERVING_QUERIES[query][1]}")
        # At most ten rows.
        place = F.row_number().over(Window.orderBy(F.col(value).desc_nulls_last(), F.col(label).asc_nulls_last()))
        part = answer.select(F.lit(query).alias("query_name"), place.alias("place"), F.col(label).alias("label"),
                             F.col(value).cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


ANSWER_SCHEMAS = {
    "top_location": "location_name string, city string, state string, total_revenue double",
    "top_vehicle_type": "vehicle_type string, total_rentals long",
    "top_customers": "user_id string, first_name string, last_name string, email string, total_revenue double",
}

WORKFLOW_STEPS = ["vehicle_location_job", "user_transaction_job", "prepare_names", "register_tables", "answer_and_export", "report"]


def kpi_workflow(spark: SparkSession, inputs: dict[str, DataFrame], output_root: str,
                 database: str = "rental_kpis", run_id: str | None = None,
                 on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Full refresh: both KPI jobs, registration of the eight tables, the three answers and export.

    Each run writes its rows of every table into a partition of its own
    (``<root>/tables/<table>/run_id=<run id>``). After every table is complete, one operation of the
    catalog moves all eight names to the new run; so a run stopped at any moment leaves them on the last
    complete one, and a rerun writes every table from scratch instead of appending. Read the tables by
    name; earlier runs stay until you clear them. Answers are exported to ``<root>/answers/<query>``, each
    replacing the earlier answer. ``on_step`` is called with each step name once it has finished.

    Returns one row per published object: name, kind ('table' or 'answer') and row_count.
    """
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    root = output_root.rstrip("/")
    tables_root = f"{root}/tables"
    done = on_step or (lambda step: None)

    sums = _shared_sums(spark, inputs["rental_transactions"])
    vehicle_location_job(spark, inputs["rental_transactions"], inputs["vehicles"], inputs["locations"], tables_root, run_id, sums)
    done("vehicle_location_job")
    user_transaction_job(spark, inputs["rental_transactions"], inputs["users"], tables_root, run_id, sums)
    done("user_transaction_job")

    prepare_names(spark, database, tables_root, KPI_TABLES)
    done("prepare_names")
    switch_run(spark, database, tables_root, run_id)
    done("register_tables")

    for query in serving.SERVING_QUERIES:
        answer = serving.answer(spark, query, source=f"{database}.{serving.SERVING_QUERIES[query][1]}")
        export_csv(answer, f"{root}/answers/{query}")
    done("answer_and_export")

    tables = count_by_name(spark, database, KPI_TABLES).select(
        F.col("table_name").alias("name"), F.lit("table").alias("kind"), "row_count")
    answers = [read_csv_export(spark, f"{root}/answers/{q}", ANSWER_SCHEMAS[q])
               .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
               .select(F.lit(q).alias("name"), F.lit("answer").alias("kind"), "row_count")
               for q in serving.SERVING_QUERIES]
    report = tables
    for a in answers:
        report = report.unionByName(a)
    report = _checkpointed(report)
    done("report")
    return report


def query_result_export(spark: SparkSession, database: str, export_root: str) -> DataFrame:
    """Answer the three serving queries from the registered tables and export each as headed CSV.

    Returns one row per query with the data lines written, read back from the export.
    """
    root = export_root.rstrip("/")
    out = None
    for query, (_, source, _) in serving.SERVING_QUERIES.items():
        export_csv(serving.answer(spark, query, source=f"{database}.{source}"), f"{root}/{query}")
        part = (read_csv_export(spark, f"{root}/{query}", ANSWER_SCHEMAS[query])
                .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                .select(F.lit(query).alias("query_name"), "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def publish_and_register(spark: SparkSession, inputs: dict[str, DataFrame], output_root: str,
                         database: str) -> DataFrame:
    """Run both jobs into ``output_root`` and register the eight tables; rows counted by name."""
    root = output_root.rstrip("/")
    sums = _shared_sums(spark, inputs["rental_transactions"])
    vehicle_location_job(spark, inputs["rental_transactions"], inputs["vehicles"], inputs["locations"], root, sums=sums)
    user_transaction_job(spark, inputs["rental_transactions"], inputs["users"], root, sums=sums)
    register(spark, database, {n: f"{root}/{n}" for n in KPI_TABLES})
    return count_by_name(spark, database, KPI_TABLES)


# DuckDB statements of the reports each job and the full refresh return, over the raw inputs.

VEHICLE_LOCATION_KPI_JOB_SQL = kpis.table_counts_sql(VEHICLE_LOCATION_TABLES)
USER_TRANSACTION_KPI_JOB_SQL = kpis.table_counts_sql(USER_TRANSACTION_TABLES)
CATALOG_TABLES_SQL = kpis.table_counts_sql(KPI_TABLES)
QUERY_RESULT_EXPORT_SQL = "\nUNION ALL\n".join([
    f"SELECT 'top_location' AS query_name, CAST(count(*) AS BIGINT) AS row_count FROM ({serving.TOP_LOCATION_ANSWER_SQL})",
    f"SELECT 'top_vehicle_type', CAST(count(*) AS BIGINT) FROM ({serving.TOP_VEHICLE_TYPE_ANSWER_SQL})",
    f"SELECT 'top_customers', CAST(count(*) AS BIGINT) FROM ({serving.TOP_CUSTOMERS_ANSWER_SQL})",
])
KPI_WORKFLOW_RUN_SQL = (kpis.table_counts_sql(KPI_TABLES, "name", "table") + "\nUNION ALL\n"
                        + QUERY_RESULT_EXPORT_SQL.replace("AS query_name, ", "AS name, 'answer' AS kind, ")
                        .replace("SELECT 'top_vehicle_type', ", "SELECT 'top_vehicle_type', 'answer', ")
                        .replace("SELECT 'top_customers', ", "SELECT 'top_customers', 'answer', "))
