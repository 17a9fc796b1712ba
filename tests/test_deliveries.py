"""The current rental table ends the same in whatever order deliveries are read, across stops and replays."""

import datetime as dt

import pytest

from hirelens.sources.schemas import RENTAL_DELIVERIES
from hirelens.streaming import deliveries as stream

# Made-up deliveries: r1 is corrected twice (the last correction lacks its amount), r2 twice in the same second.
ROWS = [(1, 1, "r1", 10.0), (2, 2, "r1", 20.0), (3, 3, "r1", None), (4, 2, "r2", 5.0), (5, 2, "r2", 6.0), (6, 1, None, 7.0), (7, 1, None, 7.0),
        (8, 9, "r3", 1.0)]
EXPECTED = {"r1": (3, None), "r2": (5, 6.0), "r3": (8, 1.0)}


def frame(spark, rows):
    return spark.createDataFrame([(i, dt.datetime(2025, 1, second), rental, "u", "v", "2025-01-01 08:00:00", "2025-01-01 10:00:00", 7, 8, amount)
                                  for i, second, rental, amount in rows], RENTAL_DELIVERIES)


def current(spark, table):
    rows = stream.read_current_rentals(spark, table).collect()
    assert all((r.rental_duration_hours, r.rental_date, r.pickup_location) == (2.0, "2025-01-01", "7") for r in rows)
    return {r.rental_id: (r.delivery_id, r.total_amount) for r in rows}


@pytest.mark.parametrize("order", [ROWS, ROWS[::-1], ROWS[3:] + ROWS[:3]])
def test_any_order_with_a_restart(spark, scratch, order):
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    for part in (order[:3], order[3:]):
        for row in part:
            frame(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
        stream.start_current_rentals(spark, landing, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    assert current(spark, table) == EXPECTED
    assert sorted(r.delivery_id for r in stream.read_quarantined_deliveries(spark, table).collect()) == [6, 7]


def test_a_repeated_batch_and_a_compacted_table(spark, scratch):
    table, merged = f"{scratch}/table", f"{scratch}/merged"
    for number in ("1", "0", "1"):
        stream.store_deliveries(frame(spark, ROWS[4:] if number == "0" else ROWS[:4]), number, table)
    stream.compact_current_rentals(spark, table, merged)
    stream.store_deliveries(frame(spark, ROWS[4:]), "0", merged)  # repeated after the merge
    stream.store_deliveries(frame(spark, [(9, 1, "r3", 4.0)]), "2", merged)  # older than what is stored
    for path in (table, merged):
        assert current(spark, path) == EXPECTED
        assert stream.read_quarantined_deliveries(spark, path).count() == 2
