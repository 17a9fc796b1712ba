"""Quality queries on the hand-made rows of ``fixtures``; expected values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from hirelens.operators.prepare import prepare
from hirelens.plans import quality

from .fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables(spark)


def test_quality_report_counts(t):
    got = {(r.table_name, r.rule): r.violations for r in quality.quality_report(
        t["rental_transactions"], t["vehicles"], t["locations"], t["users"]).collect()}
    assert len(got) == 16
    rentals = {rule: n for (table, rule), n in got.items() if table == "rental_transactions"}
    assert rentals == {"null_key": 1, "duplicate_key": 0, "bad_start_time": 1, "bad_end_time": 0,
                       "end_before_start": 1, "null_amount": 1, "negative_amount": 0, "unknown_vehicle": 1,
                       "unknown_user": 1, "unknown_location": 1}
    assert all(n == 0 for (table, _), n in got.items() if table != "rental_transactions")


def test_quarantine_lists_sorted_rules(t):
    valid, invalid = quality.validate(t["rental_transactions"])
    bad = {r.rental_id: r.failed_rules for r in invalid.collect()}
    assert bad == {None: ["end_before_start", "null_amount", "null_rental_id"], "r6": ["bad_start_time"]}
    good = sorted(r.rental_id for r in valid.collect())
    assert good == ["r1", "r2", "r3", "r4"]


def test_orphans_and_overlaps(t):
    orphans = {r.rental_id: r.missing for r in quality.orphan_rentals(
        t["rental_transactions"], t["vehicles"], t["locations"], t["users"]).collect()}
    assert orphans == {"r4": ["location", "user", "vehicle"]}
    overlaps = [(r.rental_id, r.earlier_overlaps) for r in
                quality.overlapping_rentals(prepare(t["rental_transactions"])).collect()]
    assert overlaps == [("r2", 1)]
    assert quality.duplicate_rentals(t["rental_transactions"]).count() == 0


def test_duplicates_count_copies_and_versions(spark, t):
    # Made-up deliveries: r1 three times with two amounts, r2 twice unchanged, r3 once, and two rows without an id.
    row = t["rental_transactions"].where("rental_id = 'r1'")
    rows = row.limit(0)
    for rental, amount in [("r1", 1.0), ("r1", 1.0), ("r1", 2.0), ("r2", 5.0), ("r2", 5.0), ("r3", 1.0), (None, 1.0), (None, 1.0)]:
        rows = rows.union(row.withColumns({"rental_id": F.lit(rental), "total_amount": F.lit(amount)}))
    assert sorted(tuple(r) for r in quality.duplicate_rentals(rows).collect()) == [("r1", 3, 2), ("r2", 2, 1)]
