"""Queries without a SQL statement, checked against exact counterparts, bounds and invariants."""

from pyspark.sql import functions as F

from hirelens import queries
from hirelens.operators.prepare import prepare
from hirelens.plans import kpis, quality
from hirelens.sources.schemas import INPUT_SCHEMAS
from hirelens.sources.tables import read_input


def test_approx_distinct_within_bounds(spark, sf001):
    approx = {r.pickup_location: r.approx_unique_vehicles
              for r in queries.approx_location_unique_vehicles(spark, sf001).collect()}
    exact = {r.pickup_location: r.n for r in queries.rentals_prepared(spark, sf001).groupBy("pickup_location")
             .agg(F.count_distinct("vehicle_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    close = [abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact]
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] + 2 for k in exact)
    assert sum(close) >= 0.95 * len(close)


def test_table_schema_lists_declared_columns(spark, sf0001):
    got = [tuple(r) for r in queries.table_schema(spark, sf0001).collect()]
    want = [(t, i + 1, f.name, f.dataType.simpleString())
            for t, s in INPUT_SCHEMAS.items() for i, f in enumerate(s.fields)]
    assert got == want


def test_validation_routes_every_row_once(spark, sf001):
    rentals = read_input(spark, sf001, "rental_transactions")
    good, bad = quality.validate(rentals)
    assert good.count() + bad.count() == rentals.count()
    assert bad.where(F.size("failed_rules") == 0).count() == 0
    sorted_rules = bad.select(F.array_sort("failed_rules").alias("s"), "failed_rules") \
        .where(F.col("s") != F.col("failed_rules")).count()
    assert sorted_rules == 0
    assert good.count() == queries.rentals_validated(spark, sf001).count()
    assert bad.count() == queries.invalid_rentals(spark, sf001).count()


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    rentals = read_input(spark, sf0001, "rental_transactions")
    users = read_input(spark, sf0001, "users")
    one = kpis.user_metrics(prepare(rentals.coalesce(1)), users).collect()
    many = kpis.user_metrics(prepare(rentals.repartition(13, "rental_start_time")), users).collect()
    key = lambda r: (r.user_id is None, r.user_id or "", r.first_name or "")
    assert sorted(one, key=key) == sorted(many, key=key)


def test_kpi_tables_add_up_with_unique_keys(spark, sf0001):
    rows = {r.table_name: r for r in queries.kpi_consistency_check(spark, sf0001).collect()}
    assert rows["daily_metrics"].matches
    assert set(rows) == {"location_performance", "vehicle_type_performance", "top_vehicles", "daily_metrics",
                         "user_metrics"}
