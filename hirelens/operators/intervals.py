"""Interval operators over rental periods, split by key and time bucket.

Rentals of one vehicle form intervals ``[start, end)`` in epoch seconds. Two questions are asked of
them: how long the union of a key's intervals is (utilization, overlaps counted once), and how many
other intervals of the same key contain a given interval's start (overlapping rentals).

Both are answered with a sort-based sweep inside ``Window`` partitions, never by pairing rows. The
partitions are (key, time bucket) rather than key alone: a vehicle that carries a third of all
rentals still spreads over as many tasks as it has buckets. Union length is additive over disjoint
buckets, so each interval is cut at bucket edges; containment counts carry what is open at the end of a bucket
into the next one as a single number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
# Default bucket: a week. Finer buckets spread a hot key over more tasks but pay a per-group cost
# for every (key, bucket) window partition; a week keeps that cost near an unbucketed sweep while a
# two-year history of one key still spreads over about a hundred partitions.
WEEK_SECONDS = 7 * DAY_SECONDS


def _bucket(seconds, bucket_seconds: int):
    return F.floor(seconds / F.lit(bucket_seconds)).cast("long")


def clip(intervals: DataFrame, start: str, end: str, window_start: int | None,
         window_end: int | None) -> DataFrame:
    """Clip ``[start, end)`` to a window and keep only non-empty intervals."""
    intervals = intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    s, e = F.col(start), F.col(end)
    # least/greatest skip NULLs, so open intervals are dropped before clipping, not after.
    if window_start is not None:
        s = F.greatest(s, F.lit(window_start))
    if window_end is not None:
        e = F.least(e, F.lit(window_end))
    return intervals.withColumn(start, s).withColumn(end, e).where(F.col(end) > F.col(start))


def clip_bounds(intervals: DataFrame, start: str, end: str, window_start: int, window_end: int) -> DataFrame:
    """Clip ``[start, end)`` to a window without dropping rows: an interval missing either end keeps
    NULL bounds, and one left empty by clipping keeps ``end <= start``. The sweeps below skip both,
    so the times are computed once per row instead of once for a filter and again for the clip."""
    s, e = F.col(start), F.col(end)
    timed = s.isNotNull() & e.isNotNull()
    return (intervals.withColumn(start, F.when(timed, F.greatest(s, F.lit(window_start))))
            .withColumn(end, F.when(timed, F.least(e, F.lit(window_end)))))


def uncovered(intervals: DataFrame, keys: Sequence[str], start: str, end: str, bucket_seconds: int = WEEK_SECONDS,
              keep_empty: bool = False) -> DataFrame:
    """Each key's intervals as disjoint pieces ``[__s, __e)`` per bucket ``__b``, whose union is that of the intervals.

    ``start`` and ``end`` are epoch seconds. Each interval is cut into its pieces per bucket; in
    every (key, bucket) partition, in start order, a piece keeps the part of it beyond the furthest
    end seen so far, which may be empty (``__e <= __s``). Rows whose interval is NULL or empty give no piece;
    with ``keep_empty`` they give an empty one.
    """
    keys = list(keys)
    s, e = F.col("__s"), F.col("__e")
    valid = s.isNotNull() & e.isNotNull() & (e > s)
    spans = F.sequence(_bucket(s, bucket_seconds), _bucket(e - 1, bucket_seconds))
    base = intervals.select(*keys, F.col(start).alias("__s"), F.col(end).alias("__e"))
    # Invalid rows explode to nothing (or, with keep_empty, to one empty piece) instead of being
    # filtered first, which would evaluate the time expressions again below the filter.
    empty = F.array(F.lit(None).cast("long")) if keep_empty else F.array().cast("array<bigint>")
    buckets = F.when(valid, spans).otherwise(empty)
    pieces = (base.withColumn("__b", F.explode(buckets))
              .withColumn("__s", F.when(F.col("__b").isNotNull(), F.greatest(s, F.col("__b") * bucket_seconds))
                          .otherwise(F.lit(0)))
              .withColumn("__e", F.when(F.col("__b").isNotNull(), F.least(e, (F.col("__b") + 1) * bucket_seconds))
                          .otherwise(F.lit(0))))
    w = (Window.partitionBy(*keys, "__b").orderBy("__s", "__e")
         .rowsBetween(Window.unboundedPreceding, -1))
    reach = F.max("__e").over(w)
    return pieces.withColumn("__s", F.greatest(s, F.coalesce(reach, s)))


def union_seconds(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                  bucket_seconds: int = WEEK_SECONDS, out: str = "rented_seconds",
                  keep_empty: bool = False) -> DataFrame:
    """Length of the union of each key's intervals, in seconds: one row per key.

    Rows whose interval is NULL or empty add nothing; with ``keep_empty`` their key still gets a row (0 if it
    has no interval at all), so one pass can both list keys and measure.
    """
    added = F.greatest(F.lit(0), F.col("__e") - F.col("__s"))
    return (uncovered(intervals, keys, start, end, bucket_seconds, keep_empty).withColumn("__add", added)
            .groupBy(*keys).agg(F.sum("__add").cast("long").alias(out)))


def containing_counts(intervals: DataFrame, key: str, start: str, end: str, payload: Sequence[str],
                      bucket_seconds: int = WEEK_SECONDS, out: str = "containing") -> DataFrame:
    """For each interval r, the number of other intervals s of its key with s.start <= r.start < s.end.

    One row per input interval with ``payload`` columns and the count; rows whose interval is NULL or
    empty are skipped. An interval is two events, +1 at its start and -1 at its end, however long it is. The
    running total of a key's events up to r.start counts the intervals covering that instant, r itself
    included. It is the total of all earlier buckets, summed per bucket first, plus a sweep within r's bucket.
    """
    payload = list(payload)
    s, e = F.col("__s"), F.col("__e")
    valid = s.isNotNull() & e.isNotNull() & (e > s)
    event = lambda t, change: F.struct(t.cast("long").alias("t"), F.lit(change).cast("long").alias("d"))
    events = F.when(valid, F.array(event(s, 1), event(e, -1))).otherwise(F.array().cast("array<struct<t:bigint,d:bigint>>"))
    rows = (intervals.select(F.col(key).alias("__k"), F.col(start).alias("__s"), F.col(end).alias("__e"), *payload)
            .select("__k", F.explode(events).alias("__ev"), *payload)
            .select("__k", _bucket(F.col("__ev.t"), bucket_seconds).alias("__b"), F.col("__ev.t").alias("__t"), F.col("__ev.d").alias("__d"),
                    (F.col("__ev.d") > 0).alias("__starts"), *[F.when(F.col("__ev.d") > 0, F.col(c)).alias(c) for c in payload]))
    # One row per key and bucket; what is open when a bucket begins counts as an event there.
    earlier = Window.partitionBy("__k").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("__k", "__b").agg(F.sum("__d").alias("__net"))
               .select("__k", "__b", (F.col("__b") * bucket_seconds).alias("__t"),
                       F.coalesce(F.sum("__net").over(earlier), F.lit(0)).alias("__d"), F.lit(False).alias("__starts"))
               .where(F.col("__d") != 0))
    w = (Window.partitionBy("__k", "__b").orderBy("__t")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.unionByName(carried, allowMissingColumns=True).withColumn("__open", F.sum("__d").over(w))
            .where(F.col("__starts"))
            .select(F.col("__k").alias(key), *payload, (F.col("__open") - 1).cast("long").alias(out)))
