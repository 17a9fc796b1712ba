"""Profiling and inspection of the raw inputs: column profiles, row counts, previews and schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.prepare import PREPARED_COLUMNS
from ..sources.schemas import INPUT_SCHEMAS
from .kpis import KPI_TABLE_SQL, PREPARED_SQL, table_counts_sql

_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.FloatType, T.DoubleType, T.DecimalType)
_SKIPPED = (T.DateType, T.TimestampType, T.TimestampNTZType)

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("non_null_count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("min_number", T.DoubleType()),
    T.StructField("max_number", T.DoubleType()),
    T.StructField("min_text", T.StringType()),
    T.StructField("max_text", T.StringType()),
])


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per non-date column: non-NULL count, and mean, sample deviation and range for numbers
    or the code-point range for text. All columns are profiled in a single aggregation pass."""
    entries = []
    for field in df.schema.fields:
        if isinstance(field.dataType, _SKIPPED):
            continue
        c = F.col(f"`{field.name}`")
        none_d = F.lit(None).cast("double")
        none_s = F.lit(None).cast("string")
        if isinstance(field.dataType, _NUMERIC):
            mean = F.avg(c.cast("double"))
            stats = [F.count(c), mean, F.stddev_samp(c.cast("double")), F.min(c).cast("double"),
                     F.max(c).cast("double"), none_s, none_s]
        else:
            text = c.cast("string")
            stats = [F.count(c), none_d, none_d, none_d, none_d, F.min(text), F.max(text)]
        entries.append(F.struct(F.lit(table_name), F.lit(field.name), *stats))
    row = df.agg(F.array(*entries).alias("cols"))
    names = [f.name for f in PROFILE_SCHEMA.fields]
    return (row.select(F.explode("cols").alias("c"))
            .select(*[F.col(f"c.col{i + 1}").cast(PROFILE_SCHEMA.fields[i].dataType).alias(n)
                      for i, n in enumerate(names)]))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = profile_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, all rows included."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def table_preview(prepared: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` prepared rentals by rental_id, then every other column, NULLs last.

    Spark answers sort-plus-limit with a per-partition top-n and one small merge.
    """
    return prepared.select(*PREPARED_COLUMNS).orderBy(
        *[F.col(c).asc_nulls_last() for c in PREPARED_COLUMNS]).limit(n)


def table_schema(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Column names and Spark SQL type names of each table, in binding order (position from 1)."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


# DuckDB statements of the profile, preview and row counts, over the raw inputs by table name. ----------



def _profile_sql() -> str:
    parts = []
    for table, schema in INPUT_SCHEMAS.items():
        for f in schema.fields:
            if isinstance(f.dataType, _SKIPPED):
                continue
            c = f.name
            if isinstance(f.dataType, _NUMERIC):
                stats = (f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
                         f"CAST(min({c}) AS DOUBLE) AS min_number, CAST(max({c}) AS DOUBLE) AS max_number, "
                         f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text")
            else:
                stats = (f"NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_number, "
                         f"NULL::DOUBLE AS max_number, min({c}) AS min_text, max({c}) AS max_text")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS "
                         f"non_null_count, {stats} FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()

TABLE_PREVIEW_SQL = "WITH " + PREPARED_SQL + """
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location,
       total_amount, rental_duration_hours, rental_date
FROM prepared
ORDER BY rental_id NULLS LAST, user_id NULLS LAST, vehicle_id NULLS LAST, rental_start_time NULLS LAST,
         rental_end_time NULLS LAST, pickup_location NULLS LAST, dropoff_location NULLS LAST, total_amount NULLS LAST,
         rental_duration_hours NULLS LAST, rental_date NULLS LAST
LIMIT 10
"""


def _row_counts_sql() -> str:
    inputs = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
                                  for t in INPUT_SCHEMAS)
    return inputs + "\nUNION ALL\n" + table_counts_sql(list(KPI_TABLE_SQL))


ROW_COUNTS_SQL = _row_counts_sql()
