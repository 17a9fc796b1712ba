"""Fleet utilization over a time window: rented time over available time, overlaps counted once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fine_sum, round_mean, round_money
from ..functions.timefmt import epoch_seconds
from ..operators.intervals import WEEK_SECONDS, clip_bounds, union_seconds
from .kpis import PREPARED_SQL

# Window the utilization reports use by default: the two booking years on record.
DEFAULT_WINDOW = ("2023-01-01 00:00:00", "2025-01-01 00:00:00")


def window_seconds(window: tuple[str, str]) -> tuple[int, int]:
    """A ``[start, end)`` window of UTC ``yyyy-MM-dd HH:mm:ss`` texts as epoch seconds."""
    lo, hi = (int(dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc).timestamp())
              for t in window)
    if hi <= lo:
        raise ValueError(f"empty window {window}")
    return lo, hi


def rental_intervals(prepared: DataFrame, window: tuple[str, str], keys=("vehicle_id",)) -> DataFrame:
    """Rental intervals of rows with a key, clipped to the window; rentals without both times or left
    empty by the window keep NULL or empty bounds and add nothing to the sweeps."""
    lo, hi = window_seconds(window)
    base = prepared.select(*keys, epoch_seconds(F.col("rental_start_time")).alias("start_s"),
                           epoch_seconds(F.col("rental_end_time")).alias("end_s"))
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    return clip_bounds(base, "start_s", "end_s", lo, hi)


def vehicle_rented_seconds(prepared: DataFrame, window: tuple[str, str],
                           bucket_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Union length of each rented vehicle's intervals inside the window."""
    return union_seconds(rental_intervals(prepared, window), ["vehicle_id"], "start_s", "end_s", bucket_seconds)


def vehicle_utilization(prepared: DataFrame, vehicles: DataFrame, window: tuple[str, str] = DEFAULT_WINDOW,
                        bucket_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Share of the window each fleet vehicle spent rented; never-rented vehicles get 0.

    The fleet is the distinct non-NULL vehicle ids of the registry; rentals of vehicles missing from
    it are ignored.
    """
    lo, hi = window_seconds(window)
    fleet = vehicles.where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    rented = vehicle_rented_seconds(prepared, window, bucket_seconds)
    secs = F.coalesce(F.col("rented_seconds"), F.lit(0)).cast("long")
    return (fleet.join(rented, "vehicle_id", "left")
            .select("vehicle_id", secs.alias("rented_seconds"),
                    (secs / F.lit(float(hi - lo))).alias("utilization_rate")))


def vehicle_type_utilization(prepared: DataFrame, vehicles: DataFrame, window: tuple[str, str] = DEFAULT_WINDOW,
                             bucket_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Rented time over available time of each vehicle type's vehicles.

    A vehicle belongs to every type one of its registry rows carries (NULL is a type) and counts
    once per type.
    """
    lo, hi = window_seconds(window)
    membership = (vehicles.where(F.col("vehicle_id").isNotNull())
                  .select("vehicle_id", "vehicle_type").distinct())
    rented = vehicle_rented_seconds(prepared, window, bucket_seconds)
    per_type = (membership.join(rented, "vehicle_id", "left")
                .groupBy("vehicle_type")
                .agg(F.count(F.lit(1)).alias("vehicles"),
                     F.coalesce(F.sum("rented_seconds"), F.lit(0)).cast("long").alias("rented_seconds")))
    return per_type.select("vehicle_type", "vehicles", "rented_seconds",
                           (F.col("rented_seconds") / (F.col("vehicles") * F.lit(float(hi - lo))))
                           .alias("utilization_rate"))


def location_utilization(prepared: DataFrame, window: tuple[str, str] = DEFAULT_WINDOW,
                         bucket_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Utilization per pickup location of the vehicles picked up there.

    A location's vehicles are the distinct vehicles of its rentals; its rented time is, per vehicle,
    the union of that vehicle's intervals from rentals picked up at this location. One pass over the
    fact gives both: every (location, vehicle) pair gets a row, 0 seconds when none of its rentals
    has a valid interval in the window.
    """
    lo, hi = window_seconds(window)
    pairs = rental_intervals(prepared, window, ("pickup_location", "vehicle_id"))
    per_pair = union_seconds(pairs, ["pickup_location", "vehicle_id"], "start_s", "end_s", bucket_seconds,
                             keep_empty=True)
    per_location = per_pair.groupBy("pickup_location").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("rented_seconds").cast("long").alias("rented_seconds"))
    return per_location.select("pickup_location", "vehicles", "rented_seconds",
                               (F.col("rented_seconds") / (F.col("vehicles") * F.lit(float(hi - lo))))
                               .alias("utilization_rate"))


def location_report(prepared: DataFrame, window: tuple[str, str] = DEFAULT_WINDOW,
                    bucket_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Typed per-location report: exact money in cents, row counts and utilization.

    Money is summed exactly and rounded half up to cents; the mean is that exact sum over the
    count of amounts, rounded once. Both are NULL where an amount isn't a number or doesn't fit.
    """
    base = prepared.groupBy("pickup_location").agg(
        fine_sum(F.col("total_amount")).alias("money"), F.count("total_amount").alias("amounts"), F.count(F.lit(1)).alias("rows"))
    util = location_utilization(prepared, window, bucket_seconds).select(
        F.col("pickup_location").alias("__loc"), "utilization_rate")
    return (base.join(util, base["pickup_location"] == util["__loc"], "left")
            .select(F.col("pickup_location").alias("location_id"),
                    round_money(F.col("money"), 18).alias("total_revenue"),
                    F.col("rows").cast("int").alias("transaction_count"),
                    round_mean(F.col("money"), F.col("amounts"), 10).alias("avg_transaction_amount"),
                    F.col("utilization_rate").cast("float").alias("utilization_rate")))


def user_report(prepared: DataFrame) -> DataFrame:
    """Typed per-customer report: exact spend in cents (NULL where an amount isn't a number or doesn't fit),
    row count and mean rental hours."""
    return prepared.groupBy("user_id").agg(
        round_money(fine_sum(F.col("total_amount")), 18).alias("total_spent"),
        F.count(F.lit(1)).cast("int").alias("rental_count"),
        (F.avg("duration_seconds") / F.lit(3600.0)).cast("float").alias("avg_rental_duration"),
    )


# DuckDB statements of what the utilization reports compute for the default window. A plain per-key
# sweep with no buckets, over the raw inputs by table name. -------------------------------------------


_W0, _W1 = window_seconds(DEFAULT_WINDOW)


def _union_sql(keys: str) -> str:
    return f""",
iv AS (SELECT {keys}, greatest(CAST(epoch(rental_start_time) AS BIGINT), {_W0}) AS s,
              least(CAST(epoch(rental_end_time) AS BIGINT), {_W1}) AS e
       FROM prepared WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL),
ok AS (SELECT * FROM iv WHERE e > s),
sw AS (SELECT {keys}, s, e, max(e) OVER (PARTITION BY {keys} ORDER BY s, e
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM ok),
u AS (SELECT {keys}, sum(greatest(0, e - greatest(s, coalesce(reach, s)))) AS secs FROM sw GROUP BY {keys})
"""


VEHICLE_UTILIZATION_SQL = "WITH " + PREPARED_SQL + _union_sql("vehicle_id") + f""",
fleet AS (SELECT DISTINCT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
SELECT f.vehicle_id, CAST(coalesce(u.secs, 0) AS BIGINT) AS rented_seconds,
       coalesce(u.secs, 0) / {float(_W1 - _W0)} AS utilization_rate
FROM fleet f LEFT JOIN u ON f.vehicle_id = u.vehicle_id
"""

VEHICLE_TYPE_UTILIZATION_SQL = "WITH " + PREPARED_SQL + _union_sql("vehicle_id") + f""",
m AS (SELECT DISTINCT vehicle_id, vehicle_type FROM vehicles WHERE vehicle_id IS NOT NULL)
SELECT m.vehicle_type, CAST(count(*) AS BIGINT) AS vehicles, CAST(coalesce(sum(u.secs), 0) AS BIGINT) AS rented_seconds,
       coalesce(sum(u.secs), 0) / (count(*) * {float(_W1 - _W0)}) AS utilization_rate
FROM m LEFT JOIN u ON m.vehicle_id = u.vehicle_id GROUP BY m.vehicle_type
"""

LOCATION_UTILIZATION_SQL = "WITH " + PREPARED_SQL + _union_sql("pickup_location, vehicle_id") + f""",
f AS (SELECT pickup_location, count(DISTINCT vehicle_id) AS vehicles FROM prepared
      WHERE pickup_location IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY pickup_location),
r AS (SELECT pickup_location, sum(secs) AS secs FROM u WHERE pickup_location IS NOT NULL GROUP BY pickup_location)
SELECT f.pickup_location, CAST(f.vehicles AS BIGINT) AS vehicles, CAST(coalesce(r.secs, 0) AS BIGINT) AS rented_seconds,
       coalesce(r.secs, 0) / (f.vehicles * {float(_W1 - _W0)}) AS utilization_rate
FROM f LEFT JOIN r ON f.pickup_location = r.pickup_location
"""

LOCATION_REPORT_SQL = "WITH " + PREPARED_SQL + _union_sql("pickup_location, vehicle_id") + f""",
f AS (SELECT pickup_location, count(DISTINCT vehicle_id) AS vehicles FROM prepared
      WHERE pickup_location IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY pickup_location),
r AS (SELECT pickup_location, sum(secs) AS secs FROM u WHERE pickup_location IS NOT NULL GROUP BY pickup_location),
lu AS (SELECT f.pickup_location, coalesce(r.secs, 0) / (f.vehicles * {float(_W1 - _W0)}) AS rate
       FROM f LEFT JOIN r ON f.pickup_location = r.pickup_location),
m AS (SELECT pickup_location, sum(CAST(total_amount AS DECIMAL(38,6))) AS money,
             CAST(sum(CAST(total_amount AS DECIMAL(38,6))) * 1000000 AS HUGEINT) AS micros,
             count(total_amount) AS amounts, count(*) AS n FROM prepared GROUP BY pickup_location)
SELECT m.pickup_location AS location_id, CAST(round(m.money, 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(m.n AS INTEGER) AS transaction_count,
       CAST(CAST(sign(m.micros) * ((abs(m.micros) + m.amounts * 5000) // nullif(m.amounts * 10000, 0)) AS DECIMAL(38,0))
            / 100 AS DECIMAL(10,2)) AS avg_transaction_amount,
       CAST(lu.rate AS FLOAT) AS utilization_rate
FROM m LEFT JOIN lu ON m.pickup_location = lu.pickup_location
"""

USER_REPORT_SQL = "WITH " + PREPARED_SQL + """
SELECT user_id, CAST(round(sum(CAST(total_amount AS DECIMAL(38,6))), 2) AS DECIMAL(18,2)) AS total_spent,
       CAST(count(*) AS INTEGER) AS rental_count, CAST(avg(duration_seconds) / 3600.0 AS FLOAT) AS avg_rental_duration
FROM prepared GROUP BY user_id
"""
