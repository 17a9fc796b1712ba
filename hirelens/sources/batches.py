"""Tables that grow by batches, each in a folder of its own below the table's.

A batch holds rows that merge with those of other batches (partial sums, or versions of which the latest
counts), and readers merge them. A batch that is applied again replaces its own folder, so it counts once.
From time to time an ordinary job merges all batches into a new table, which remembers their ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows stored at ``path``; none where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _merged_ids(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, f"{path}/merged_ids", T.StructType().add("batch", "string"))


def write_batch(rows: DataFrame, path: str, batch_id: str) -> None:
    """Store a batch, in place of an earlier attempt at it. One that was merged already is left out.

    ``batch_id`` names a folder, so it consists of letters, digits, dots, dashes and underscores.
    """
    if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
        raise ValueError(f"not a plain batch id: {batch_id!r}")
    path = path.rstrip("/")
    if _merged_ids(rows.sparkSession, path).where(F.col("batch") == batch_id).isEmpty():
        rows.write.mode("overwrite").parquet(f"{path}/batches/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, still to be merged."""
    path = path.rstrip("/")
    batches = _read(spark, f"{path}/batches", T.StructType([*schema.fields, T.StructField("batch", T.StringType())]))
    return _read(spark, f"{path}/merged", schema).unionByName(batches.drop("batch"))


def merge_batches(spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], target: str) -> None:
    """Write the table at ``path``, with all its batches merged into one, to the new folder ``target``.

    Later batches go to ``target``. No batch may be written to ``path`` meanwhile; it stays as it is.
    """
    path, target = path.rstrip("/"), target.rstrip("/")
    batches = _read(spark, f"{path}/batches", T.StructType([*schema.fields, T.StructField("batch", T.StringType())]))
    _merged_ids(spark, path).union(batches.select("batch").distinct()).write.parquet(f"{target}/merged_ids")
    merge(read_batches(spark, path, schema)).write.parquet(f"{target}/merged")
