"""The shared first step of every KPI job: type the rental fact once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import day_key, duration_seconds, location_key, parse_rental_time, seconds_to_hours
from ..functions.timefmt import day_of_valid_text

# Columns of a prepared rental, in output order.
PREPARED_COLUMNS = [
    "rental_id", "user_id", "vehicle_id", "rental_start_time", "rental_end_time",
    "pickup_location", "dropoff_location", "total_amount", "rental_duration_hours", "rental_date",
]

# Extra column kept for exact aggregation: the duration in whole seconds. Hour measures are sums of
# these seconds divided once, so they do not depend on how rows are partitioned.
DURATION_SECONDS = "duration_seconds"


def _is_time(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType))


def _as_time(df: DataFrame, name: str):
    if _is_time(df, name):
        return F.col(name).cast("timestamp")
    return parse_rental_time(F.col(name).cast("string"))


def prepare(rentals: DataFrame, keep_seconds: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Typed rental rows: parsed times, duration in hours, start day and text location keys.

    One output row per input row; nothing is filtered or de-duplicated. Times that are not exactly
    ``yyyy-MM-dd HH:mm:ss`` become NULL, and so do the duration and day derived from them. Counter
    numbers become decimal text so they join the text location keys. Columns named in ``also`` are kept as
    they are, behind the others.
    """
    start = _as_time(rentals, "rental_start_time")
    end = _as_time(rentals, "rental_end_time")
    typed = rentals.select(
        F.col("rental_id"), F.col("user_id"), F.col("vehicle_id"),
        start.alias("rental_start_time"), end.alias("rental_end_time"),
        location_key(F.col("pickup_location")).alias("pickup_location"),
        location_key(F.col("dropoff_location")).alias("dropoff_location"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("rental_start_time").alias("__start_text"), *also,
    )
    if _is_time(rentals, "rental_start_time"):
        day = day_key(F.col("rental_start_time"))
    else:
        day = day_of_valid_text(F.col("__start_text").cast("string"), F.col("rental_start_time"))
    secs = duration_seconds(F.col("rental_start_time"), F.col("rental_end_time"))
    out = typed.select(
        *[F.col(c) for c in PREPARED_COLUMNS[:8]],
        seconds_to_hours(secs).alias("rental_duration_hours"),
        day.alias("rental_date"),
        *([secs.alias(DURATION_SECONDS)] if keep_seconds else []), *also,
    )
    return out


def prepared_view(prepared: DataFrame) -> DataFrame:
    """Only the published columns of a prepared rental frame."""
    return prepared.select(*PREPARED_COLUMNS)
