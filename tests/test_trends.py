"""Retention, fleet balance, daily utilization, late revenue and the quarantine's history on made-up rows."""

import datetime as dt

import pytest

from hirelens.operators.prepare import prepare
from hirelens.plans import completeness, customers, drilldown, fleet, quality
from hirelens.session import pin_utc
from hirelens.sources.schemas import RENTAL_TRANSACTIONS

RENTALS = [
    ("r1", "u1", "v1", "2023-11-30 22:00:00", "2023-12-01 02:00:00", 1, 2, 10.0),
    ("r1", "u1", "v1", "2023-11-30 22:00:00", "2023-12-01 02:00:00", 1, 2, 10.0),
    ("r2", "u1", "v1", "2024-01-05 00:00:00", "2024-01-05 06:00:00", 2, 1, None),
    ("r3", "u2", "v1", "2023-12-01 01:00:00", "2023-12-01 03:00:00", 2, None, 5.0),
    ("r4", "u2", "v2", "2023-11-02 10:00:00", "2023-11-02 09:00:00", None, 1, 7.5),
    ("r5", None, "v2", "2023-11-02 10:00:00", None, 1, 1, 1.0),
    (None, "u3", "v2", "bad", "2023-11-02 09:00:00", 1, 1, -1.0),
]


@pytest.fixture(scope="module")
def rentals(spark):
    pin_utc(spark)
    return spark.createDataFrame(RENTALS, RENTAL_TRANSACTIONS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_retention_counts_customers_by_first_month(rentals):
    assert rows(customers.customer_retention(prepare(rentals))) == [
        ("2023-11", 0, 2, 27.5), ("2023-11", 1, 1, 5.0), ("2023-11", 2, 1, None)]


def test_balance_runs_over_the_days_of_a_counter(rentals):
    assert rows(fleet.location_fleet_balance(prepare(rentals))) == [
        ("1", "2023-11-02", 1, 2, 1, 1), ("1", "2023-11-30", 2, 0, -2, -1), ("1", "2024-01-05", 0, 1, 1, 0),
        ("2", "2023-12-01", 1, 2, 1, 1), ("2", "2024-01-05", 1, 0, -1, 0)]


def test_daily_utilization_covers_days_in_service_only(spark, rentals):
    day = dt.date.fromisoformat
    periods = spark.createDataFrame(
        [("v1", day("2023-11-30"), day("2023-12-02")), ("v1", day("2023-12-01"), day("2023-12-03")),
         ("v2", day("2024-12-31"), None), ("v3", day("2023-05-02"), day("2023-05-01"))],
        "vehicle_id string, commissioned_on date, withdrawn_on date")
    assert rows(fleet.vehicle_daily_utilization(prepare(rentals), periods)) == [
        ("v1", "2023-11-30", 7200, 7200 / 86400), ("v1", "2023-12-01", 10800, 10800 / 86400),
        ("v1", "2023-12-02", 0, 0.0), ("v2", "2024-12-31", 0, 0.0)]


def test_a_correction_replaces_the_amount_known_before(spark):
    pin_utc(spark)
    time = dt.datetime.fromisoformat
    deliveries = spark.createDataFrame(
        [(1, time("2025-01-01 12:00:00"), "a", "2025-01-01 08:00:00", 10.0),
         (2, time("2025-01-05 12:00:00"), "a", "2025-01-01 08:00:00", 12.0),
         (3, time("2025-01-05 12:00:00"), "a", "2025-01-01 08:00:00", 13.0),
         (4, time("2025-01-08 00:00:00"), "b", "2025-01-01 09:00:00", None),
         (5, time("2025-01-01 12:00:00"), None, "2025-01-01 09:00:00", 99.0),
         (6, time("2025-03-01 12:00:00"), "c", "2025-01-02 09:00:00", 1.0)],
        "delivery_id long, received_at timestamp_ntz, rental_id string, rental_start_time string, total_amount double")
    assert rows(completeness.daily_revenue_as_known(deliveries, (1, 7, 30))) == [
        ("2025-01-01", 1, 1, 10.0, 2, 13.0), ("2025-01-01", 30, 2, 13.0, 2, 13.0), ("2025-01-01", 7, 1, 13.0, 2, 13.0),
        ("2025-01-02", 1, 0, None, 1, 1.0), ("2025-01-02", 30, 0, None, 1, 1.0), ("2025-01-02", 7, 0, None, 1, 1.0)]


def test_customer_kpis_take_the_latest_account_version(spark, rentals):
    time = dt.datetime.fromisoformat
    versions = spark.createDataFrame(
        [(1, "u1", time("2024-01-01"), "Old", "X", "o@example.com", 1),
         (3, "u1", time("2024-02-01"), None, "Z", "n@example.com", 0),
         (2, "u1", time("2024-02-01"), "Tie", "Y", "t@example.com", 1),
         (4, "u9", time("2024-01-01"), "No", "Rentals", None, 1)],
        "version_id long, user_id string, updated_at timestamp_ntz, first_name string, last_name string, email string, is_active int")
    found = {r.user_id: r for r in customers.user_metrics_current_registry(prepare(rentals), versions).collect()}
    assert set(found) == {"u1", "u2", "u3", None}
    assert tuple(found["u1"])[1:7] == (None, "Z", "n@example.com", 0, 3, 20.0)
    assert tuple(found["u2"])[1:7] == (None, None, None, None, 2, 12.5)


def test_quarantine_counts_each_failed_rule_per_day(rentals):
    found = {(r.failed_rule, r.day): r.quarantined_rentals for r in quality.quarantine_summary(rentals).collect()}
    assert found[("end_before_start", "2023-11-02")] == 1
    assert found[("bad_start_time", "2023-11-02")] == 1
    assert found[("null_amount", "2024-01-05")] == 1
    broken = sum(len(r.failed_rules) for r in quality.validate(rentals)[1].collect())
    assert sum(found.values()) == broken


def test_transfers_follow_each_car(spark):
    # Made-up trips: v1 goes 1 -> 2, is fetched to 3 after 2 hours, sent twice; then starts where it ended, a month later.
    trips = [("a", "v1", "2024-01-31 08:00:00", "2024-01-31 10:00:00", 1, 2), ("b", "v1", "2024-01-31 12:00:00", "2024-01-31 13:00:00", 3, 3),
             ("b", "v1", "2024-01-31 12:00:00", "2024-01-31 13:00:00", 3, 3), ("c", "v1", "2024-03-01 00:00:00", "2024-03-02 00:00:00", 3, 2),
             ("d", "v1", "2024-04-01 00:00:00", "2024-04-02 00:00:00", 3, 1),
             # v2 leaves 2 for 3 after 4 hours; its double booking makes no transfer.
             ("e", "v2", "2024-01-01 00:00:00", "2024-01-01 04:00:00", 9, 2), ("f", "v2", "2024-01-01 08:00:00", "2024-01-01 12:00:00", 3, 1),
             ("g", "v2", "2024-01-01 09:00:00", "2024-01-01 10:00:00", 2, None), ("h", "v2", "2024-01-01 11:00:00", "2024-01-01 13:00:00", 7, 7)]
    rentals = prepare(spark.createDataFrame([(i, "u", v, s, e, p, d, 1.0) for i, v, s, e, p, d in trips], RENTAL_TRANSACTIONS))
    april = (dt.datetime(2024, 4, 1) - dt.datetime(2024, 3, 2)).total_seconds() / 3600
    assert rows(fleet.vehicle_transfers(rentals)) == [("2", "3", 3, 2, pytest.approx((2 + april + 4) / 3))]


def test_every_level_of_the_drilldown(spark, rentals):
    vehicles = spark.createDataFrame([("v1", " SUV ", "2024-01-02 00:00:00"), ("v1", "van", "2024-01-01 00:00:00"), ("v2", None, None)],
                                     "vehicle_id string, vehicle_type string, last_update_timestamp string")
    locations = spark.createDataFrame([("1", "NY"), ("1", "CA"), ("2", None)], "location_id string, state string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in drilldown.revenue_drilldown(prepare(rentals), vehicles, locations).collect()}
    assert found["total", None, None, None] == (6, 32.5, 3)
    assert {k[3]: v for k, v in found.items() if k[0] == "vehicle_type"} == {"suv": (4, 25.0, 2), None: (2, 7.5, 2)}
    assert {k[2]: v for k, v in found.items() if k[0] == "state"} == {"CA": (3, 20.0, 2), None: (3, 12.5, 2)}
    assert found["month+state+vehicle_type", "2023-11", "CA", "suv"] == (2, 20.0, 1)
    assert len({k[0] for k in found}) == 8
    empty = drilldown.revenue_drilldown(prepare(rentals.limit(0)), vehicles, locations).collect()
    assert [tuple(r) for r in empty] == [("total", None, None, None, 0, None, 0)]


def test_rentals_keep_the_account_of_their_time(spark, rentals):
    day = lambda text: dt.datetime.fromisoformat(text)
    versions = spark.createDataFrame([
        (1, "u1", day("2023-11-30T22:00:00"), "old", "a", "e", 1), (3, "u1", day("2024-01-01T00:00:00"), "new", None, "e", 0),
        (2, "u1", day("2024-01-01T00:00:00"), "same time", "a", "e", 1), (4, "u2", day("2023-12-01T01:00:01"), "later", "a", "e", 1)],
        "version_id long, user_id string, updated_at timestamp_ntz, first_name string, last_name string, email string, is_active int")
    found = customers.rentals_account_as_of(prepare(rentals), versions)
    assert sorted(((r.rental_id, r.version_id, r.first_name, r.last_name) for r in found.collect()), key=str) == sorted([
        ("r1", 1, "old", "a"), ("r1", 1, "old", "a"), ("r2", 3, "new", None), ("r3", None, None, None), ("r4", None, None, None),
        ("r5", None, None, None), (None, None, None, None)], key=str)
