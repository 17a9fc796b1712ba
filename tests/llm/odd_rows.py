"""Small document tables with odd rows: nulls, repeats, very long and empty texts, clashing columns."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = "river stone Cloud paper winter lamp garden music 7 green, été naïve straße 河 engine".split()


def sentence(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(length))


def texts() -> list[str | None]:
    long = sentence(0, 30_000)
    return [sentence(1, 40), sentence(1, 40), sentence(2, 8), None, None, "", " \n\t", "one", "One", "one two three",
            long, long + " end", *[sentence(seed, 25) for seed in range(10, 40)], sentence(10, 25), sentence(11, 25) + "\n"]


def documents(spark: SparkSession) -> DataFrame:
    rows = [(i, text) for i, text in enumerate(texts())]
    rows += [rows[0], rows[0], (None, sentence(12, 25)), (None, "alone without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    # Columns whose names the operators use themselves.
    return docs.withColumns({name: F.lit(0) for name in ("part", "size", "digest", "score", "node", "row", "shard")})


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "doc_id long, text string")
