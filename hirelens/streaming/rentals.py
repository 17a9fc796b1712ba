"""Structured Streaming jobs over arriving rental exports.

Rental files land in a folder in any order, late rows included. Each job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off: the file source remembers which
files it has read, the Parquet sink commits each micro-batch exactly once, and aggregation state is
restored from the checkpoint. No watermark is set, so no row is ever dropped as late; the state is
one partial-aggregate row per key (day or pickup location).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.measures import finals, needed_partials, partials
from ..operators.prepare import PREPARED_COLUMNS, prepare, prepared_view
from ..plans import kpis
from ..session import pin_utc
from ..sources.schemas import RENTAL_TRANSACTIONS


def rental_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Raw rental rows arriving as files in ``source_dir``, bound to the fixed rental schema."""
    reader = spark.readStream.schema(RENTAL_TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "PERMISSIVE")
    return reader.format(fmt).load(source_dir)


def triggered(writer, available_now: bool, interval: str | None):
    """``writer`` set to take what has arrived and stop, or to run at an interval."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_rentals_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True, interval: str | None = None,
                         max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Prepare each arriving rental row and append it to a Parquet fact table, exactly once.

    ``fmt`` is the format of the landing files: ``parquet`` or headed ``csv``."""
    pin_utc(spark)
    rows = prepared_view(prepare(rental_stream(spark, source_dir, max_files_per_trigger, fmt)))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return triggered(writer, available_now, interval).start(table_dir)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start_aggregate(rows: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool,
                     interval: str | None) -> StreamingQuery:
    # The complete result is one row per key; rewriting it each micro-batch makes a replayed
    # batch harmless.
    writer = (rows.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_overwrite_each_batch(output_dir)))
    return triggered(writer, available_now, interval).start()


def start_daily_metrics(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                        available_now: bool = True, interval: str | None = None,
                        max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Keep the daily KPI table current from the rental stream; late rows update their own day."""
    pin_utc(spark)
    spec = kpis.DAILY_METRICS_SPEC
    names = needed_partials(spec)
    rows = (prepare(rental_stream(spark, source_dir, max_files_per_trigger, fmt))
            .groupBy("rental_date").agg(*partials(*names))
            .select("rental_date", *finals(spec)))
    return _start_aggregate(rows, output_dir, checkpoint_dir, available_now, interval)


LOCATION_REVENUE_SPEC = {"total_revenue": "revenue", "total_transactions": "id_count"}


def start_location_revenue(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                           available_now: bool = True, interval: str | None = None,
                           max_files_per_trigger: int | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Keep revenue and transaction counts per pickup location current from the rental stream."""
    pin_utc(spark)
    names = needed_partials(LOCATION_REVENUE_SPEC)
    rows = (prepare(rental_stream(spark, source_dir, max_files_per_trigger, fmt))
            .groupBy("pickup_location").agg(*partials(*names))
            .select("pickup_location", *finals(LOCATION_REVENUE_SPEC)))
    return _start_aggregate(rows, output_dir, checkpoint_dir, available_now, interval)


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir)


def read_prepared_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended fact table; only files committed by the sink's log are read."""
    return spark.read.parquet(table_dir).select(*PREPARED_COLUMNS)
