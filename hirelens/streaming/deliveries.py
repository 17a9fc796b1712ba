"""A current rental table kept from the stream of deliveries: each rental once, in its latest version.

Deliveries of a rental come in any order, a correction perhaps before the row that it corrects. Each
micro-batch is reduced to the latest delivery per rental and stored as a batch of its own; readers pick the
latest of all batches. So nothing has to be kept as streaming state, no delivery is ever too late, and a
micro-batch that is repeated after a stop replaces itself. Rows without a rental id can't be matched with
others and go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.prepare import PREPARED_COLUMNS, prepare
from ..session import pin_utc
from ..sources.batches import merge_batches, read_batches, write_batch
from ..sources.schemas import RENTAL_DELIVERIES
from .rentals import triggered


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per rental id its row of the latest receipt; of several received at once, that of the largest delivery id."""
    row = F.struct(*[F.col(c) for c in deliveries.columns])
    return deliveries.groupBy("rental_id").agg(F.max_by(row, F.struct("received_at", "delivery_id")).alias("row")).select("row.*")


def store_deliveries(batch: DataFrame, batch_id: str, table_dir: str) -> None:
    """Add a batch of deliveries to the current table at ``table_dir`` and to its quarantine."""
    write_batch(latest_deliveries(batch.where(F.col("rental_id").isNotNull())), f"{table_dir}/rentals", batch_id)
    write_batch(batch.where(F.col("rental_id").isNull()), f"{table_dir}/quarantine", batch_id)


def start_current_rentals(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                          interval: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge deliveries arriving as Parquet files in ``source_dir`` into the current rental table."""
    pin_utc(spark)
    reader = spark.readStream.schema(RENTAL_DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, number: store_deliveries(batch, str(number), table_dir.rstrip("/"))))
    return triggered(writer, available_now, interval).start()


def read_current_rentals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each rental in its latest version, typed like every prepared rental, with the delivery it comes from."""
    pin_utc(spark)
    rows = latest_deliveries(read_batches(spark, f"{table_dir.rstrip('/')}/rentals", RENTAL_DELIVERIES))
    return prepare(rows, keep_seconds=False, also=["delivery_id"]).select("delivery_id", *PREPARED_COLUMNS)


def read_quarantined_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deliveries without a rental id, as they were received."""
    return read_batches(spark, f"{table_dir.rstrip('/')}/quarantine", RENTAL_DELIVERIES)


def compact_current_rentals(spark: SparkSession, table_dir: str, target: str) -> None:
    """Write the table with all batches merged to the new folder ``target``, while the stream is stopped.

    The stream goes on with ``target`` and its old checkpoint.
    """
    for name, merge in (("rentals", latest_deliveries), ("quarantine", lambda rows: rows)):
        merge_batches(spark, f"{table_dir.rstrip('/')}/{name}", RENTAL_DELIVERIES, merge, f"{target.rstrip('/')}/{name}")
