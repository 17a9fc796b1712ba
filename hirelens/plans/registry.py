"""The current vehicle registry: one row per vehicle, its most recently updated version.

The registry export repeats vehicles (older versions, exact repeats). The current table keeps, per
``vehicle_id``, the version with the latest ``last_update_timestamp``; unparseable times rank below
every time, and versions updated at the same time are ranked by their column values so the pick is
repeatable. Picking is a ``max_by`` aggregate, which merges partial results and never gathers a
vehicle's versions in one place.

The stored table keeps the latest versions of each batch in a folder of its own and picks again on
reading, so an older version never replaces a newer one, whatever order batches come in, and replaying a
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import epoch_seconds, parse_rental_time
from ..session import pin_utc
from ..sources.schemas import VEHICLES
from ..sources.batches import merge_batches, read_batches, write_batch

_OLDEST = -(2 ** 62)


def update_rank():
    """When a registry row was updated, in seconds; below every time if that can't be read."""
    return F.coalesce(epoch_seconds(parse_rental_time(F.col("last_update_timestamp"))), F.lit(_OLDEST))


def current_versions(vehicles: DataFrame) -> DataFrame:
    """One row per non-NULL vehicle_id: the latest version, all registry columns as given."""
    pin_utc(vehicles.sparkSession)
    cols = [f.name for f in VEHICLES.fields]
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(update_rank().alias("t"), row.alias("row"))
    latest = (vehicles.where(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id").agg(F.max_by(row, rank).alias("v")))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in cols])


def read_registry(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored current registry, in registry column order."""
    return current_versions(read_batches(spark, store_path, VEHICLES))


def upsert_vehicles(spark: SparkSession, batch: DataFrame, batch_id: str, store_path: str) -> None:
    """Merge a batch of registry rows into the stored current table by vehicle_id."""
    write_batch(current_versions(batch), store_path, batch_id)


def compact_registry(spark: SparkSession, store_path: str, target: str) -> None:
    """Write the stored registry with all batches merged to the new folder ``target``, which takes its place."""
    merge_batches(spark, store_path, VEHICLES, current_versions, target)
