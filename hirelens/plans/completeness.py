"""How complete a day's revenue is some days later, while late and corrected rentals still arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_rental_time
from ..functions.timefmt import day_of_valid_text
from ..operators.measures import finals, needed_partials, partials

LAGS = (1, 7, 30, 90)


def daily_revenue_as_known(deliveries: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Transactions and revenue per start day as known at midnight ``lags`` days on, beside the final ones.

    A delivery holds from its receipt until the next one of its rental replaces it, so a correction never
    adds to the amount before it. Deliveries without a rental id are left out.
    """
    start = F.col("rental_start_time")
    order = Window.partitionBy("rental_id").orderBy("received_at", "delivery_id")
    held = (deliveries.where(F.col("rental_id").isNotNull())
            .select("rental_id", "total_amount", F.col("received_at").cast("timestamp").alias("since"),
                    F.lead(F.col("received_at").cast("timestamp")).over(order).alias("until"),
                    day_of_valid_text(start, parse_rental_time(start)).alias("rental_date"))
            .where(F.col("rental_date").isNotNull()))
    # A NULL lag stands for the state after all deliveries.
    at = F.date_add(F.col("rental_date").cast("date"), F.col("lag_days")).cast("timestamp")
    holds = F.when(F.col("lag_days").isNull(), F.col("until").isNull()).otherwise(
        (F.col("since") < at) & (F.col("until").isNull() | (F.col("until") >= at)))
    states = (held.withColumn("lag_days", F.explode(F.array(*map(F.lit, lags), F.lit(None).cast("int"))))
              .withColumn("holds", holds)
              .select("rental_date", "lag_days", F.when(F.col("holds"), F.col("rental_id")).alias("rental_id"),
                      F.when(F.col("holds"), F.col("total_amount")).alias("total_amount")))
    spec = {"transactions": "id_count", "revenue": "revenue"}
    daily = states.groupBy("rental_date", "lag_days").agg(*partials(*needed_partials(spec)))
    by_day = (daily.select("rental_date", "lag_days", *finals(spec)).groupBy("rental_date")
              .agg(F.collect_list(F.when(F.col("lag_days").isNotNull(), F.struct(
                       "lag_days", F.col("transactions").alias("known_transactions"),
                       F.col("revenue").alias("known_revenue")))).alias("known"),
                   F.max(F.when(F.col("lag_days").isNull(), F.struct("transactions", "revenue"))).alias("final")))
    return by_day.select("rental_date", F.explode("known").alias("known"), "final").select(
        "rental_date", "known.*", F.col("final.transactions").alias("final_transactions"),
        F.col("final.revenue").alias("final_revenue"))
