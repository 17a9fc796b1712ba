"""From raw documents to packed training sequences.

Each stage works on all rows that the one before it kept. Filters return the columns of ``documents`` as
they are, whatever their names; rows without a doc_id pass those that decide by id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from hirelens.llm.tables import read, stored


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose doc_id is in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't call toxic."""
    model = toxicity.train(toxicity.training_rows(docs, read(spark, folder, "labels")))
    score = unused(docs, "toxicity")
    return toxicity.with_score(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of equal texts, the row of the largest doc_id; repeated rows of it count as one."""
    kept = exact_dedup.find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    digest = unused(docs, "text_sha256")
    rows = docs.withColumn(digest, F.sha2(F.coalesce(F.col("text"), F.lit("")), 256))
    return (rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows[digest] == kept["kept_text"]), "left_semi")
            .dropDuplicates(["doc_id", digest]).drop(digest))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near-duplicates, which share at least 80 % of their runs of words."""
    return without(docs, near_dedup.near_copies(docs, 80).where("NOT kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without(docs, decontamination.find_leaks(docs, read(spark, folder, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each stage's result as a table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
