"""Partitioned layouts of the prepared fact and the dimensions, so range reads touch only their folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.prepare import PREPARED_COLUMNS, prepared_view
from ..sources.sinks import read_partitioned, write_partitioned
from .explore import RENTALS_PREPARED_SQL


def _counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def write_rentals_by_day(prepared: DataFrame, path: str) -> None:
    """Write prepared rentals partitioned by start day; the NULL day gets its own folder."""
    write_partitioned(prepared_view(prepared), path, ["rental_date"])


def rentals_by_day(spark: SparkSession, prepared: DataFrame, path: str) -> DataFrame:
    """Write prepared rentals partitioned by start day and report the rows read back per day.
    A filter on ``rental_date`` then reads only the matching folders."""
    rows = prepared_view(prepared)
    write_rentals_by_day(prepared, path)
    schema = T.StructType([rows.schema[c] for c in PREPARED_COLUMNS])
    return _counts(read_partitioned(spark, path, schema), "rental_date")


def read_rentals_by_day(spark: SparkSession, path: str, prepared_schema: T.StructType,
                        first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Prepared rentals of an inclusive day range, pruned to the matching partition folders."""
    df = read_partitioned(spark, path, prepared_schema)
    if first_day is not None:
        df = df.where(F.col("rental_date") >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col("rental_date") <= F.lit(last_day))
    return df


def locations_by_state(spark: SparkSession, locations: DataFrame, path: str) -> DataFrame:
    """Write locations partitioned by state exactly as given and report rows read back per state."""
    write_partitioned(locations, path, ["state"])
    return _counts(read_partitioned(spark, path, locations.schema), "state")


def users_by_year(spark: SparkSession, users: DataFrame, path: str) -> DataFrame:
    """Write users partitioned by registration year (year of creation_date; NULL in its own folder)
    and report rows read back per year."""
    with_year = users.withColumn("registration_year", F.year("creation_date").cast("int"))
    write_partitioned(with_year, path, ["registration_year"])
    return _counts(read_partitioned(spark, path, with_year.schema), "registration_year")


# DuckDB statement of the default month read back by ``rentals_day_range``, over the raw inputs.

RENTALS_DAY_RANGE_SQL = RENTALS_PREPARED_SQL + " WHERE p.rental_date BETWEEN '2024-06-01' AND '2024-06-30'"

RENTALS_BY_DAY_WRITE_SQL = ("WITH r AS (" + RENTALS_PREPARED_SQL + ") "
                            "SELECT rental_date, CAST(count(*) AS BIGINT) AS row_count FROM r GROUP BY rental_date")
LOCATIONS_BY_STATE_WRITE_SQL = "SELECT state, CAST(count(*) AS BIGINT) AS row_count FROM locations GROUP BY state"
USERS_BY_YEAR_WRITE_SQL = ("SELECT CAST(year(creation_date) AS INTEGER) AS registration_year, "
                           "CAST(count(*) AS BIGINT) AS row_count FROM users GROUP BY 1")
