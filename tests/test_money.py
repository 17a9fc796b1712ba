"""Sums and means over amounts that an exact decimal can't hold, and times outside UTC."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelens.functions import money_units
from hirelens.operators.measures import finals, needed_partials, partials
from hirelens.operators.prepare import prepare
from hirelens.plans import checks, registry, utilization
from hirelens.sources.schemas import INPUT_SCHEMAS

SPEC = {"revenue": "revenue", "mean": "mean_amount"}


@pytest.mark.parametrize("amounts,revenue,mean", [
    ([0.1, 0.2, None], 0.3, 0.15),
    ([float("nan"), 5.0], math.nan, math.nan),
    ([float("inf"), 5.0], math.inf, math.inf),
    ([1e33, 5.0], 1e33, 5e32),
    ([0.1234567, 1.0], 1.1234567, 0.56172835),
    ([6e31, 6e31], 1.2e32, 6e31),
    ([9.9e19] * 3 + [0.01], 2.97e20, 7.425e19),
    ([None, None], None, None),
])
def test_no_amount_is_left_out(spark, amounts, revenue, mean):
    rentals = spark.createDataFrame([(a,) for a in amounts], "total_amount double")
    row = rentals.agg(*partials(*needed_partials(SPEC))).select(*finals(SPEC)).first()
    for found, expected in zip(row, (revenue, mean)):
        assert found == expected if expected is None else found == pytest.approx(expected, rel=1e-15, nan_ok=True)


def test_usual_amounts_are_summed_exactly_as_whole_numbers(spark):
    texts = ["0.1", "-0.000001", "0.29", "-12.34", "999999999.999999", "-999999999.999999", "1000000000.5", "4503599627370.25", "0"] * 7
    rentals = spark.createDataFrame([(float(x),) for x in texts], "total_amount double")
    sums = rentals.agg(*partials("money", "money_other"))
    assert sums.schema["p_money"].dataType.simpleString() == "decimal(38,6)"
    assert sums.first() == (sum(map(Decimal, texts)), None)
    usual = rentals.where("abs(total_amount) < 1e9")
    assert usual.where(money_units(F.col("total_amount"))[0].isNull()).isEmpty()


CENTS = [
    ([0.0049996], "0.00", "0.00"),
    ([0.005, None], "0.01", "0.01"),
    ([0.0025, 0.0025], "0.01", "0.00"),
    ([-0.005], "-0.01", "-0.01"),
    ([0.01, 0.01, 0.03, 0.02], "0.07", "0.02"),
    ([10.0, 0.0, 0.0], "10.00", "3.33"),
    ([1e15, 0.1, 0.2], "1000000000000000.30", None),
    ([math.nan, 5.0], None, None),
    ([math.inf, 5.0], None, None),
    ([6e31, 6e31], None, None),
    ([1e17], None, None),
    ([None], None, None),
]


def test_reports_round_the_exact_sum_once(spark):
    rows = [(str(i), a, i) for i, (amounts, _, _) in enumerate(CENTS) for a in amounts]
    rentals = prepare(spark.createDataFrame(rows, "user_id string, total_amount double, pickup_location int").select(
        *[F.col(f.name).cast(f.dataType) if f.name in ("user_id", "total_amount", "pickup_location") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in INPUT_SCHEMAS["rental_transactions"]]))
    text = lambda value: None if value is None else str(value)
    expected = {str(i): (total, mean) for i, (_, total, mean) in enumerate(CENTS)}
    assert {r.location_id: (text(r.total_revenue), text(r.avg_transaction_amount))
            for r in utilization.location_report(rentals).collect()} == expected
    assert {r.user_id: text(r.total_spent) for r in utilization.user_report(rentals).collect()} == {k: v[0] for k, v in expected.items()}


@pytest.mark.parametrize("revenues,overall,total", [([math.nan, 5.0], math.nan, math.nan), ([6e31, 6e31], 1.2e32, 1.2e32),
                                                    ([math.inf, 1.0], math.inf, math.inf), ([None], None, None)])
def test_the_consistency_check_sums_like_the_tables(spark, revenues, overall, total):
    table = spark.createDataFrame([(r, 1) for r in revenues], "total_revenue double, total_transactions long")
    whole = spark.createDataFrame([(overall, len(revenues))], "total_revenue double, total_transactions long")
    row = checks.kpi_consistency({"daily_metrics": (table, "total_transactions")}, whole).first()
    assert row.matches and (row.total_revenue == total or math.isnan(total) and math.isnan(row.total_revenue))
    other = whole.withColumn("total_revenue", F.lit(7.0))
    assert not checks.kpi_consistency({"daily_metrics": (table, "total_transactions")}, other).first().matches


def test_the_latest_registry_version_wins_in_any_session_zone(spark, scratch):
    # New York's clocks skipped 02:30 that day.
    schema = INPUT_SCHEMAS["vehicles"]
    times = ["2024-03-10 02:30:00", "2024-03-10 03:10:00"]
    rows = [tuple("V1" if f.name == "vehicle_id" else t if f.name == "last_update_timestamp" else None for f in schema) for t in times]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        registry.upsert_vehicles(spark, spark.createDataFrame(rows, schema), "export", f"{scratch}/registry")
        assert [r[0] for r in registry.read_registry(spark, f"{scratch}/registry").select(F.col("last_update_timestamp")).collect()] == times[1:]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
