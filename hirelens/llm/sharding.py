"""Shards of near equal size that keep equal texts together: longest processing time first.

Groups of equal texts are scheduled by size, largest first, each to the shard with the least bytes so
far. Only a bounded number of units reaches the scheduler: a group above one part in ``units`` of all
bytes is a unit of its own (there can't be more than ``units`` of them), and the smaller groups are
gathered by their digest into ``units`` bundles.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, stored

SHARDS = 16
UNITS = 8192


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit; equal sizes go in the order given, equal loads to the lower shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, placed[unit] = loads[0]
        heapq.heapreplace(loads, (load + sizes[unit], placed[unit]))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, units: int = UNITS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard and its place there.

    ``size`` is the text's UTF-8 bytes plus 1. A null text counts as an empty one, so both share a
    shard. Repeated rows are rows of their own, null ids are kept, an empty table gives no rows, and
    further columns of ``docs`` are left out. A group above a shard's fair share fills its shard alone.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("digest"),
                              F.spark_partition_id().alias("part")), "shard-rows")
    bundle = F.pmod(F.xxhash64("digest"), F.lit(units)).cast("int")
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "shard-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") * units > total
    own = groups.where(large).orderBy("digest").collect()
    shared = (groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes"))
              .orderBy("bundle").collect())
    placed = longest_first([r.bytes for r in own] + [r.bytes for r in shared], shards)
    own_shard = spark.createDataFrame([(r.digest, s) for r, s in zip(own, placed)], "digest binary, own int")
    bundle_shard = spark.createDataFrame([(r.bundle, s) for r, s in zip(shared, placed[len(own):])],
                                         "bundle int, shared int")
    # Both tables have at most `units` rows.
    rows = (rows.withColumn("bundle", bundle)
            .join(F.broadcast(own_shard), "digest", "left").join(F.broadcast(bundle_shard), "bundle", "left")
            .withColumn("shard", F.coalesce("own", "shared")))
    before = (rows.groupBy("shard", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")))
    within = F.row_number().over(Window.partitionBy("part", "shard").orderBy("digest", "doc_id")) - F.lit(1)
    return (rows.withColumn("within", within)
            .join(F.broadcast(before.drop("count")), ["shard", "part"])  # a row per shard and input partition
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("within")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes, equal texts together."""
    return assign_shards(read(spark, folder, "documents"))
