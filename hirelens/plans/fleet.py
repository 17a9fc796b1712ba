"""Where the cars are and how busy each one is, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import day_key
from ..operators.intervals import DAY_SECONDS, uncovered
from .kpis import PREPARED_SQL
from .utilization import DEFAULT_WINDOW, rental_intervals, window_seconds


def location_fleet_balance(prepared: DataFrame) -> DataFrame:
    """Pickups and returns per counter and day, with the running difference from the first day on.

    A rental's pickup and return count independently, each where it has a counter and a time. The running
    sum works on one row per counter and day, never on rentals.
    """
    def move(location: str, day, pickup: int):
        return F.struct(F.col(location).alias("location_id"), day.alias("day"), F.lit(pickup).alias("pickup"))

    moves = F.explode(F.array(move("pickup_location", F.col("rental_date"), 1),
                              move("dropoff_location", day_key(F.col("rental_end_time")), 0)))
    daily = (prepared.select(moves.alias("move")).select("move.*")
             .where(F.col("location_id").isNotNull() & F.col("day").isNotNull())
             .groupBy("location_id", "day")
             .agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("returns"))
             .withColumn("net_change", F.col("returns") - F.col("pickups")))
    so_far = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("net_change").over(so_far))


def _day(number):
    return F.date_add(F.lit("1970-01-01").cast("date"), number.cast("int"))


# Days of a vehicle that are handled together, as bits of a number; a much rented vehicle still spreads over many tasks.
BLOCK_DAYS = 32


def days_in_service(periods: DataFrame, window: tuple[str, str]) -> DataFrame:
    """One row per vehicle and block of ``BLOCK_DAYS`` days: bit i of ``days`` is set if a service period covers the block's day i."""
    lo, hi = (t // DAY_SECONDS for t in window_seconds(window))
    first = F.greatest(F.unix_date("commissioned_on"), F.lit(lo))
    # Without a date of withdrawal the vehicle is still in service; least() skips the NULL.
    last = F.least(F.unix_date("withdrawn_on"), F.lit(hi)) - 1
    block = lambda day: F.floor(day / BLOCK_DAYS).cast("long")
    covered = F.expr(f"shiftleft(2L, int(least(last - block * {BLOCK_DAYS}, {BLOCK_DAYS - 1}))) - shiftleft(1L, int(greatest(first - block * {BLOCK_DAYS}, 0)))")
    return (periods.select("vehicle_id", first.alias("first"), last.alias("last"))
            .where("first <= last")
            .withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("last")))))
            .groupBy("vehicle_id", "block").agg(F.bit_or(covered).alias("days")))


def vehicle_daily_utilization(prepared: DataFrame, periods: DataFrame,
                              window: tuple[str, str] = DEFAULT_WINDOW) -> DataFrame:
    """Share of each day in service that each vehicle spent rented, overlapping rentals counted once.

    ``window`` starts and ends at midnight. Rentals are clipped to it and cut at midnight; days in service
    without a rental get 0, and rentals on other days add nothing. Rented and served days meet in blocks and
    become rows after that, so single days are never shuffled.
    """
    begin, end = F.col("__s"), F.col("__e")
    days = F.when(end > begin, F.sequence(F.floor(begin / DAY_SECONDS), F.floor((end - 1) / DAY_SECONDS)))
    within = F.least(end, (F.col("number") + 1) * DAY_SECONDS) - F.greatest(begin, F.col("number") * DAY_SECONDS)
    rented = (uncovered(rental_intervals(prepared, window), ["vehicle_id"], "start_s", "end_s", BLOCK_DAYS * DAY_SECONDS)
              .withColumn("number", F.explode(days))
              .groupBy("vehicle_id", F.col("__b").alias("block"), "number").agg(F.sum(within).alias("seconds"))
              .groupBy("vehicle_id", "block").agg(F.map_from_entries(F.collect_list(F.struct("number", "seconds"))).alias("rented")))
    seconds = F.coalesce(F.try_element_at("rented", F.col("number")), F.lit(0)).cast("long")
    return (days_in_service(periods, window).join(rented, ["vehicle_id", "block"], "left")
            .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))))
            .where(F.getbit("days", F.col("place")) == 1)
            .withColumn("number", F.col("block") * BLOCK_DAYS + F.col("place"))
            .select("vehicle_id", _day(F.col("number")).cast("string").alias("day"), seconds.alias("rented_seconds"))
            .withColumn("utilization_rate", F.col("rented_seconds") / float(DAY_SECONDS)))


def vehicle_transfers(prepared: DataFrame) -> DataFrame:
    """Moves of empty cars: from where a rental ended to where the car's next one begins, if that is elsewhere.

    A rental sent again, or with another amount, is one trip, and a next trip that begins before the end is a
    double booking. A car's trips are put in order month by month; the last of a month is followed by the
    first of the car's next month, so that a much rented car isn't sorted by one task.
    """
    number = lambda column: F.col(column).cast("int")
    trip = F.struct(F.col("rental_start_time").alias("start"), F.col("rental_end_time").alias("end"),
                    number("pickup_location").alias("pickup"), number("dropoff_location").alias("dropoff"))
    trips = (prepared.where("vehicle_id IS NOT NULL AND rental_end_time > rental_start_time "
                            "AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL")
             .select("vehicle_id", F.substring("rental_date", 1, 7).alias("month"), trip.alias("trip")).distinct())
    months = (trips.groupBy("vehicle_id", "month").agg(F.min("trip").alias("first"))
              .select("vehicle_id", "month", F.lead("first").over(Window.partitionBy("vehicle_id").orderBy("month")).alias("later")))
    following = F.coalesce(F.lead("trip").over(Window.partitionBy("vehicle_id", "month").orderBy("trip")), F.col("later"))
    idle = F.unix_seconds("next.start") - F.unix_seconds("trip.end")
    return (trips.join(months, ["vehicle_id", "month"]).withColumn("next", following)
            .where((F.col("next.start") >= F.col("trip.end")) & (F.col("next.pickup") != F.col("trip.dropoff")))
            .groupBy(F.col("trip.dropoff").cast("string").alias("from_location"), F.col("next.pickup").cast("string").alias("to_location"), "vehicle_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(idle).alias("idle"))
            .groupBy("from_location", "to_location")
            .agg(F.sum("n").alias("transfers"), F.count(F.lit(1)).alias("vehicles"), (F.sum("idle") / F.sum("n") / 3600.0).alias("avg_idle_hours")))


# DuckDB statement of the transfers.
VEHICLE_TRANSFERS_SQL = "WITH " + PREPARED_SQL + """,
trips AS (SELECT DISTINCT vehicle_id, rental_start_time AS s, rental_end_time AS e, CAST(pickup_location AS INT) AS p, CAST(dropoff_location AS INT) AS d
          FROM prepared WHERE vehicle_id IS NOT NULL AND rental_end_time > rental_start_time AND pickup_location IS NOT NULL
                          AND dropoff_location IS NOT NULL),
pairs AS (SELECT *, lead(s) OVER w AS next_s, lead(p) OVER w AS next_p FROM trips WINDOW w AS (PARTITION BY vehicle_id ORDER BY s, e, p, d))
SELECT CAST(d AS VARCHAR) AS from_location, CAST(next_p AS VARCHAR) AS to_location, CAST(count(*) AS BIGINT) AS transfers,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles, avg(epoch(next_s) - epoch(e)) / 3600 AS avg_idle_hours
FROM pairs WHERE next_s >= e AND next_p <> d GROUP BY d, next_p
"""
