"""Row rules for rentals, evaluated on the raw row with its times parsed as in ``prepare``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse_rental_time

RAW_COLUMNS = ["rental_id", "user_id", "vehicle_id", "rental_start_time", "rental_end_time",
               "pickup_location", "dropoff_location", "total_amount"]

# Rule names in ascending order, so arrays of failed rules come out sorted.
ROW_RULES = ["bad_end_time", "bad_start_time", "end_before_start", "negative_amount", "null_amount",
             "null_rental_id"]


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Raw rental rows plus their parsed start and end times (``__start``, ``__end``)."""
    def parsed(name: str) -> Column:
        return parse_rental_time(F.col(name).cast("string"))
    return raw.select(*RAW_COLUMNS, parsed("rental_start_time").alias("__start"),
                      parsed("rental_end_time").alias("__end"))


def rule_conditions() -> dict[str, Column]:
    """Each row rule as a condition that is true exactly when the row breaks it (never NULL)."""
    start, end, amount = F.col("__start"), F.col("__end"), F.col("total_amount")
    return {
        "bad_end_time": end.isNull(),
        "bad_start_time": start.isNull(),
        "end_before_start": F.coalesce(end < start, F.lit(False)),
        "negative_amount": F.coalesce(amount < 0, F.lit(False)),
        "null_amount": amount.isNull(),
        "null_rental_id": F.col("rental_id").isNull(),
    }


def failed_rules() -> Column:
    """Sorted names of the rules a row breaks (empty array when none)."""
    conds = rule_conditions()
    return F.filter(F.array(*[F.when(conds[r], F.lit(r)) for r in ROW_RULES]), lambda x: x.isNotNull())
