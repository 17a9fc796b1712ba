"""Amounts that are far from what the same car usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import left_lookup
from ..operators.prepare import DURATION_SECONDS
from .kpis import PREPARED_SQL

# Price ranges per doubling: a range spans about one percent.
RANGES = 64


def exact_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of the positive ``value`` per ``key``, as ``median``: the middle value or the mean of the two.

    Values are first counted in narrow ranges, which finds the range of the middle ones. Only rows of that
    range are then put in order, so no task sorts or holds all rows of a frequent key.
    """
    ranged = df.select(key, F.col(value).alias("value"), F.coalesce(F.floor(F.log2(value) * RANGES), F.lit(-1 << 40)).alias("range"))
    whole = Window.partitionBy(key)
    counts = (ranged.groupBy(key, "range").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("total", F.sum("n").over(whole))
              .withColumn("below", F.sum("n").over(whole.orderBy("range")) - F.col("n")))

    def holds_middle():
        return (F.col("below") <= F.floor(F.col("total") / 2)) & (F.floor((F.col("total") - 1) / 2) < F.col("below") + F.col("n"))

    middle = counts.where(holds_middle()).select(key, F.col("range").alias("middle"), "total", "below")
    values = (left_lookup(ranged, middle, key, key, when=F.col("range") == F.col("middle")).where(F.col("middle").isNotNull())
              .groupBy(key, "range", "total", "below", "value").agg(F.count(F.lit(1)).alias("n")))
    ordered = Window.partitionBy(key, "range").orderBy("value")
    placed = values.withColumn("below", F.col("below") + F.sum("n").over(ordered) - F.col("n"))
    return placed.where(holds_middle()).groupBy(key).agg(((F.min("value") + F.max("value")) / 2).alias("median"))


def suspect_amounts(prepared: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rentals whose price an hour is over ``factor`` times the car's median price, or under the median by that factor.

    Refunds, free rentals, amounts that aren't finite and rentals without a valid duration are neither listed
    nor part of the median. Repeated rows count as often as they occur.
    """
    amount = F.col("total_amount")
    priced = (prepared.where(F.col("vehicle_id").isNotNull() & (F.col(DURATION_SECONDS) > 0) & (amount > 0) & (amount < float("inf")))
              .select("rental_id", "vehicle_id", "total_amount", "rental_duration_hours",
                      (amount / F.col("rental_duration_hours")).alias("hourly_price")))
    medians = exact_medians(priced, "vehicle_id", "hourly_price").withColumnRenamed("median", "typical_hourly_price")
    price, typical = F.col("hourly_price"), F.col("typical_hourly_price")
    return left_lookup(priced, medians, "vehicle_id", "vehicle_id").where((price > typical * factor) | (price < typical / factor))


# DuckDB statement of the suspect amounts.
SUSPECT_AMOUNTS_SQL = "WITH " + PREPARED_SQL + """,
priced AS (SELECT rental_id, vehicle_id, total_amount, rental_duration_hours, total_amount / rental_duration_hours AS hourly_price
           FROM prepared WHERE vehicle_id IS NOT NULL AND rental_end_time > rental_start_time AND total_amount > 0 AND isfinite(total_amount)),
typical AS (SELECT vehicle_id, median(hourly_price) AS typical_hourly_price FROM priced GROUP BY vehicle_id)
SELECT p.*, t.typical_hourly_price FROM priced p JOIN typical t USING (vehicle_id)
WHERE hourly_price > 10 * typical_hourly_price OR hourly_price < typical_hourly_price / 10
"""
