"""Expected values worked out by hand from the rows in ``fixtures``."""

import pytest

from hirelens.operators.prepare import prepare
from hirelens.plans import explore, kpis, serving, utilization

from .fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    data = tables(spark)
    data["prepared"] = prepare(data["rental_transactions"])
    return data


def by(rows, key):
    return {r[key]: r for r in rows}


def test_prepare_parses_strictly(t):
    rows = by(t["prepared"].collect(), "total_amount")
    assert rows[20.0].rental_start_time is None and rows[20.0].rental_date is None
    assert rows[20.0].pickup_location is None
    assert rows[150.0].rental_duration_hours == 2.5 and rows[150.0].rental_date == "2024-01-01"
    neg = [r for r in t["prepared"].collect() if r.rental_id is None][0]
    assert neg.rental_duration_hours == -1.0


def test_location_performance(t):
    rows = by(kpis.location_performance(t["prepared"], t["locations"]).collect(), "pickup_location")
    assert set(rows) == {"1", "2", "7", None}
    assert (rows["1"].location_name, rows["1"].total_revenue, rows["1"].total_transactions) == ("Airport", 150.0, 2)
    assert (rows["1"].avg_transaction_amount, rows["1"].max_transaction_amount, rows["1"].unique_vehicles) == (75.0, 100.0, 1)
    assert rows["2"].total_transactions == 1 and rows["2"].total_revenue == 150.0
    assert rows["7"].location_name is None and rows["7"].total_revenue == 30.0
    assert rows[None].unique_vehicles == 0 and rows[None].total_revenue == 20.0


def test_vehicle_type_performance(t):
    rows = by(kpis.vehicle_type_performance(t["prepared"], t["vehicles"]).collect(), "vehicle_type")
    assert set(rows) == {"sedan", "suv", None}
    assert (rows["sedan"].avg_rental_duration, rows["sedan"].total_rentals, rows["sedan"].avg_revenue_per_rental) == (4.0, 2, 75.0)
    assert (rows["suv"].avg_rental_duration, rows["suv"].max_rental_duration, rows["suv"].min_rental_duration) == (0.75, 2.5, -1.0)
    assert (rows["suv"].total_revenue, rows["suv"].total_rentals) == (150.0, 1)
    assert (rows[None].avg_rental_duration, rows[None].total_revenue, rows[None].total_rentals) == (1.0, 50.0, 2)
    duration = by(explore.vehicle_type_duration(t["prepared"], t["vehicles"]).collect(), "vehicle_type")
    assert {k: r.total_rentals_by_vehicle for k, r in duration.items()} == {"sedan": 2, "suv": 2, None: 2}


def test_daily_metrics(t):
    rows = kpis.daily_metrics(t["prepared"]).collect()
    assert [r.rental_date for r in rows] == [None, "2024-01-01", "2024-01-02"]
    assert (rows[0].total_transactions, rows[0].total_revenue, rows[0].total_rental_hours) == (1, 20.0, None)
    assert (rows[1].total_transactions, rows[1].total_revenue, rows[1].total_rental_hours) == (3, 300.0, 10.5)
    assert (rows[2].total_transactions, rows[2].total_revenue, rows[2].total_rental_hours) == (1, 30.0, 0.0)


def test_overall_and_empty(t, spark):
    row = kpis.avg_transaction_value(t["prepared"]).collect()
    assert len(row) == 1
    assert tuple(row[0]) == (70.0, 20.0, 150.0, 5, 350.0)
    empty = kpis.avg_transaction_value(t["prepared"].limit(0)).collect()
    assert len(empty) == 1 and tuple(empty[0]) == (None, None, None, 0, None)


def test_user_metrics(t):
    rows = by(kpis.user_metrics(t["prepared"], t["users"]).collect(), "user_id")
    assert (rows["u1"].first_name, rows["u1"].total_transactions, rows["u1"].total_revenue) == ("Ann", 2, 250.0)
    assert (rows["u1"].total_rental_hours, rows["u1"].avg_rental_hours) == (6.5, 3.25)
    assert (rows["u2"].total_transactions, rows["u2"].total_revenue, rows["u2"].total_rental_hours) == (2, 70.0, 3.0)
    assert rows["u9"].first_name is None and rows["u9"].total_revenue == 30.0
    seconds = by(explore.user_spend_duration(t["prepared"]).collect(), "user_id")
    assert (seconds["u1"].avg_rental_duration, seconds["u2"].avg_rental_duration) == (11700.0, 5400.0)


def test_serving_ties_break_by_key(t, spark):
    kpis.location_performance(t["prepared"], t["locations"]).createOrReplaceTempView("edge_locations")
    kpis.vehicle_type_performance(t["prepared"], t["vehicles"]).createOrReplaceTempView("edge_types")
    assert serving.top_location(spark, "edge_locations").collect()[0].location_name == "Airport"
    assert serving.top_vehicle_type(spark, "edge_types").collect()[0].vehicle_type == "sedan"


def test_daily_kpi_uses_global_extremes(t):
    rows = explore.daily_kpi(t["prepared"]).collect()
    assert len(rows) == 2
    assert all((r.max_transaction_amount, r.min_transaction_amount) == (150.0, 20.0) for r in rows)


def test_utilization_counts_overlaps_once(t):
    window = ("2024-01-01 00:00:00", "2024-01-03 00:00:00")
    rows = by(utilization.vehicle_utilization(t["prepared"], t["vehicles"], window).collect(), "vehicle_id")
    assert rows["v1"].rented_seconds == 6 * 3600
    assert rows["v2"].rented_seconds == int(2.5 * 3600)
    assert rows["v3"].rented_seconds == 0
    assert rows["v1"].utilization_rate == pytest.approx(6 / 48)
    assert all(0 <= r.utilization_rate <= 1 for r in rows.values())
