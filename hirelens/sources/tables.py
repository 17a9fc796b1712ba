"""Readers for the raw inputs: Parquet exports, typed CSV, inferred CSV and raw-zone folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import INPUT_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a frame to a fixed schema by position, casting each column to its declared type.

    Position, not name, decides the binding, as with a headed CSV read by a fixed schema. A cell that
    does not fit its type becomes NULL and its row stays.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}")
    cols: list[Column] = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        if df.schema[src].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def find_input(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Path and format of a raw input: ``<root>/<name>.parquet`` or else ``<root>/<name>.csv``, each a file or a folder."""
    for fmt in ("parquet", "csv"):
        path = f"{root.rstrip('/')}/{name}.{fmt}"
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
            return path, fmt
    raise FileNotFoundError(f"neither {name}.parquet nor {name}.csv in {root}")


def present_inputs(spark: SparkSession, root: str) -> list[str]:
    """Paths of those raw inputs that are there."""
    paths = []
    for name in INPUT_SCHEMAS:
        try:
            paths.append(find_input(spark, root, name)[0])
        except FileNotFoundError:
            continue
    return paths


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input with its fixed schema, from Parquet or from its headed CSV export."""
    path, fmt = find_input(spark, root, name)
    if fmt == "csv":
        return read_csv_typed(spark, path, INPUT_SCHEMAS[name])
    return conform(spark.read.parquet(path), INPUT_SCHEMAS[name])


def read_inputs(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    names = list(INPUT_SCHEMAS) if names is None else list(names)
    return {n: read_input(spark, root, n) for n in names}


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a field of the CSV files at ``path`` may go on over a line's end: a line then has an odd number
    of quotes. Reads the files as plain lines, in parallel, up to the first such line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multiline: bool | None = None) -> DataFrame:
    """Read headed CSV with a fixed schema bound by position.

    Malformed cells become NULL and the row stays (PERMISSIVE mode); the header line is skipped, not
    used for names. ``multiline`` allows quoted fields with line breaks, at the price of reading each
    file in one task; unless the caller says, a look through the files decides.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", has_line_breaks(spark, path) if multiline is None else multiline)
            .option("escape", '"')
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read headed CSV taking names from the header and types inferred from the data.

    Inference makes an extra pass over the files; use it for exploration, not in scheduled jobs.
    """
    return (spark.read.option("header", True)
            .option("inferSchema", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .csv(path))


def ingest_csv_folder(spark: SparkSession, root: str, schema: T.StructType,
                      multiline: bool = False) -> DataFrame:
    """Read every ``*.csv`` file below a raw-zone folder, tagging each row with its source file.

    Files with the same name in different sub-folders are all read; files that are not CSV are
    skipped by the glob filter. Files are split and read in parallel like any other scan.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.csv")
            .csv(root)
            .withColumn("source_file", F.col("_metadata.file_path")))
