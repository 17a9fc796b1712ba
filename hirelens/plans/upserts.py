"""Incremental KPI tables: merge batches of new rentals into stored per-day and per-user tables.

The stores keep mergeable partial aggregates (sums, counts, maxima, minima), a folder per batch. Applying a
batch reduces it to partials of the days or users it holds and writes nothing else, so its cost doesn't grow
with the store. Readers merge the partials by key and compute the final measures: each row equals a one-pass
aggregate over all rows of all batches. A batch applied again replaces itself. ``compact_daily_store`` and
``compact_user_store`` keep the number of batches small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import label
from ..operators.measures import finals, merged, needed_partials, partial_name, partials
from ..operators.prepare import prepare
from ..session import pin_utc
from ..sources.batches import merge_batches, read_batches, write_batch
from . import kpis

_PARTIAL_TYPES = {
    "rows": T.LongType(), "ids": T.LongType(), "money": T.DecimalType(38, 6), "money_other": T.DoubleType(), "amounts": T.LongType(),
    "amount_max": T.DoubleType(), "amount_min": T.DoubleType(), "seconds": T.LongType(),
    "durations": T.LongType(), "seconds_max": T.LongType(), "seconds_min": T.LongType(),
}


def _store_schema(key: str, spec: dict[str, str]) -> T.StructType:
    return T.StructType([T.StructField(key, T.StringType()),
                         *[T.StructField(partial_name(n), _PARTIAL_TYPES[n]) for n in needed_partials(spec)]])


def _apply(batch: DataFrame, key: str, spec: dict[str, str], batch_id: str, store_path: str) -> None:
    pin_utc(batch.sparkSession)
    write_batch(prepare(batch).groupBy(key).agg(*partials(*needed_partials(spec))), store_path, batch_id)


def _merged(rows: DataFrame, key: str, spec: dict[str, str]) -> DataFrame:
    return rows.groupBy(key).agg(*merged(*needed_partials(spec)))


def _read(spark: SparkSession, key: str, spec: dict[str, str], store_path: str) -> DataFrame:
    return _merged(read_batches(spark, store_path, _store_schema(key, spec)), key, spec).select(key, *finals(spec))


def _compact(spark: SparkSession, key: str, spec: dict[str, str], store_path: str, target: str) -> None:
    merge_batches(spark, store_path, _store_schema(key, spec), lambda rows: _merged(rows, key, spec), target)


def apply_daily_batch(spark: SparkSession, batch: DataFrame, batch_id: str, store_path: str) -> None:
    """Merge one batch of raw rental rows into the stored daily table."""
    _apply(batch, "rental_date", kpis.DAILY_METRICS_SPEC, batch_id, store_path)


def read_daily_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored daily table as daily_metrics rows, NULL day first."""
    return _read(spark, "rental_date", kpis.DAILY_METRICS_SPEC, store_path).orderBy(F.col("rental_date").asc_nulls_first())


def compact_daily_store(spark: SparkSession, store_path: str, target: str) -> None:
    """Write the daily store with all batches merged to the new folder ``target``, which takes its place."""
    _compact(spark, "rental_date", kpis.DAILY_METRICS_SPEC, store_path, target)


def apply_user_batch(spark: SparkSession, batch: DataFrame, batch_id: str, store_path: str) -> None:
    """Merge one batch of raw rental rows into the stored per-user table."""
    _apply(batch, "user_id", kpis.USER_METRICS_SPEC, batch_id, store_path)


def read_user_store(spark: SparkSession, store_path: str, users: DataFrame) -> DataFrame:
    """The stored per-user table as user_metrics rows, labelled from ``users`` as it stands now."""
    return label(_read(spark, "user_id", kpis.USER_METRICS_SPEC, store_path), users, "user_id", "user_id",
                 ["first_name", "last_name", "email", "is_active"], kpis.USER_METRICS_COLUMNS)


def compact_user_store(spark: SparkSession, store_path: str, target: str) -> None:
    """Write the per-user store with all batches merged to the new folder ``target``, which takes its place."""
    _compact(spark, "user_id", kpis.USER_METRICS_SPEC, store_path, target)
