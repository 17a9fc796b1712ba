"""Writers: Parquet tables, partitioned Parquet tables and headed CSV exports.

Every write replaces its target folder (Spark's overwrite mode), so rerunning a job on the same
inputs leaves the same stored rows, never a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Upper bound on rows per output file, so a hot partition value still splits into several files.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table to ``path``, replacing whatever the folder held."""
    (df.write.mode("overwrite")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .parquet(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; a missing folder is an error."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write Parquet partitioned by the ``by`` columns, replacing the whole table.

    Rows are rebalanced on the partition columns first (Spark's ``REBALANCE`` hint): each task then
    writes few partition folders instead of every folder, adaptive execution merges small tasks,
    and a hot partition value is split over several tasks, each writing its own file into that
    value's folder. This is one pass over the data, with no sampling job. NULL values get their own
    default partition folder.
    """
    (df.hint("rebalance", *by)
     .write.mode("overwrite")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*by)
     .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with a given schema, so partition values keep their declared type
    (a day key stays text instead of being inferred as a date)."""
    return spark.read.schema(schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Save rows as headed CSV in their own folder, replacing earlier contents.

    Leading and trailing spaces are kept (Spark's CSV writer trims them by default), since a
    trailing space makes a different key.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
