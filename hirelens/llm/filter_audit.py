"""What each quality filter removes in every order of the filters, and its fair share of the removals.

The sets of filters already applied form a lattice; applying one more filter is an edge of it. What a
filter removes depends only on the set applied before it, so each edge is counted once. The number of
orders that reach a state, times the number that leave the next one for the end, says in how many orders an
edge lies: the removals weighted by it sum to the filter's Shapley value (times the number of orders), and
the steps of every single order are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

WORD = r"[^\x20\x09-\x0D]+"
# The filter that removes copies depends on other rows, so it isn't a condition on the text.
COPIES = "E"


def text_filters() -> dict[str, Column]:
    """When a text fails a filter, by the filter's letter; uses the columns ``text`` and ``words``."""
    words, capitals = F.size("words"), F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": words < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * words,
        "C": 100 * capitals > 10 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and by the set of filters they fail (a bit per filter, copies last).

    Labels are joined to the documents' flags, not to their texts. Of equal texts, that of the smallest
    doc_id is the original (null ids come last, and of rows that share an id one is); the rest are copies.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filters = text_filters()
    fails = sum((F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(filters.values())), F.lit(0))
    flags = (docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
             .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
             .select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest")))
    known = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    # One row per text, part and label: however many copies a text has, few of its rows meet below.
    texts = (flags.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
             .groupBy("digest", "fails", "part", "good", "toxic")
             .agg(F.count("*").alias("n"), F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first")))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part", "good", "toxic"))
    texts = texts.withColumn("originals", (place == 1).cast("long"))
    split = F.explode(F.array(F.struct(F.col("fails"), F.col("originals").alias("n")),
                              F.struct((F.col("fails") + F.lit(1 << len(filters))).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))))
    return (texts.select("part", "good", "toxic", split.alias("x")).groupBy("part", "x.fails")
            .agg(F.sum("x.n").alias("n"), F.sum(F.col("x.n") * F.col("good")).alias("good"),
                 F.sum(F.col("x.n") * F.col("toxic")).alias("toxic")))


def lattice(filters: int) -> list[tuple[int, int, int]]:
    """Each edge as the set applied before, the bit of the filter applied, and the number of orders through it."""
    states = range(1 << filters)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states:
        reaching[state] += sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in reversed(states):
        leaving[state] += sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return [(state, 1 << f, reaching[state] * leaving[state | 1 << f])
            for state in states for f in range(filters) if not state >> f & 1]


def audit(counts: DataFrame, letters: str) -> DataFrame:
    """Every step of every order of the filters, per part, from documents counted by the filters they fail.

    ``counts`` has part, fails (bit i: the filter of letter i), n, good and toxic. All orders are listed,
    so ``letters`` should be few (5: 120 orders). A part without documents has no rows.
    """
    edges = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(bit).alias("bit"), F.lit(paths).cast("long").alias("paths"))
                      for before, bit, paths in lattice(len(letters))])
    counts = counts.withColumn("edge", F.explode(edges)).select("*", "edge.*")
    here, earlier = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0))
    edges = counts.groupBy("part", "before", "bit", "paths").agg(
        total(~here & ~earlier).alias("kept"), total(here & ~earlier).alias("removed"), total(here & earlier).alias("redundant"),
        total(F.col("fails") == F.col("bit")).alias("unique_fails"),
        total(here & ~earlier, "good").alias("good_lost"), total(here & ~earlier, "toxic").alias("toxic_lost"))
    share = F.sum(F.col("removed") * F.col("paths")).over(Window.partitionBy("part", "bit"))
    steps = []
    for order in permutations(range(len(letters))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append(("".join(letters[i] for i in order), step, before, 1 << f))
            before |= 1 << f
    steps = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, bit int")
    return (edges.withColumn("shapley", share).join(F.broadcast(steps), ["before", "bit"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of all five filters over ``docs`` (doc_id, text, lang), a part per language.

    Null texts count as empty ones and a null language as an empty string. ``labels`` (doc_id, quality,
    toxic) may lack documents; of repeated label rows any one that says so counts. Further columns are left
    out, and an empty table gives no rows.
    """
    return audit(failures(docs, labels), "".join(text_filters()) + COPIES)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under all orders of the five filters."""
    return audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))
