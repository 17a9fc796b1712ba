"""Join helpers for the star schema: fact rows or KPI rows looked up in dimension tables.

Dimension tables here grow with the business (vehicles, users), so no helper forces a broadcast;
Spark broadcasts a side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution revisits that choice, and splits skewed partitions, from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

_NULL_SPREAD = "__null_spread"


def left_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                keep_right_key: bool = False, spread_nulls: bool = True, when: Column | None = None) -> DataFrame:
    """Left join of ``left`` to every ``right`` row whose key equals ``left_key`` as exact text, and which
    fulfils the condition ``when``.

    A NULL left key matches nothing and keeps one row with NULL right columns. When many rows carry a
    NULL key they would all hash to one shuffle partition; with ``spread_nulls`` their join key is
    replaced by a value derived from the row itself, so they spread over all partitions, while the
    extra ``isNotNull`` condition keeps them from ever matching.
    """
    r = right.withColumnRenamed(right_key, "__rk")
    lk = F.col(f"`{left_key}`")
    if spread_nulls:
        spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]).cast("string"))
        keyed = left.withColumn(_NULL_SPREAD, F.coalesce(lk, spread))
        cond = (keyed[_NULL_SPREAD] == r["__rk"]) & keyed[left_key].isNotNull()
        if when is not None:
            cond = cond & when
        joined = keyed.join(r, cond, "left").drop(_NULL_SPREAD)
    else:
        cond = left[left_key] == r["__rk"]
        joined = left.join(r, cond if when is None else cond & when, "left")
    if keep_right_key:
        return joined.withColumnRenamed("__rk", right_key)
    return joined.drop("__rk")


def label(kpis: DataFrame, dim: DataFrame, kpi_key: str, dim_key: str, labels: Sequence[str],
          columns: Sequence[str] | None = None) -> DataFrame:
    """Attach dimension labels to aggregated rows (one per key) by exact key equality.

    No match gives NULL labels; a key matching several dimension rows appears once per row.
    Aggregating before labelling means only one row per key crosses the join.
    """
    d = dim.select(F.col(dim_key).alias("__dim_key"), *[F.col(c) for c in labels])
    joined = kpis.join(d, kpis[kpi_key] == d["__dim_key"], "left").drop("__dim_key")
    if columns is not None:
        joined = joined.select(*columns)
    return joined


# Most keys, in rows, that ``mark_matches`` ships to every executor at once (a few tens of MB of short keys).
BROADCAST_ROW_LIMIT = 2_000_000
# Of a larger set, how many of the most frequent keys are shipped, so that their rows aren't shuffled.
FREQUENT_KEYS = 1000


def mark_matches(left: DataFrame, keys: DataFrame, column: str, flag: str, max_rows: int = BROADCAST_ROW_LIMIT,
                 frequent: int = FREQUENT_KEYS) -> DataFrame:
    """``left`` with a column ``flag``, true where ``column`` is among ``keys`` and NULL elsewhere.

    ``keys`` (k, n) has each key once with the number of its rows in ``left``. A set of up to ``max_rows`` is
    broadcast, after a count. Of a larger one only the most frequent keys are; the other rows are shuffled,
    and those of frequent and NULL keys are spread over all tasks, so that no key gathers its rows in one.
    """
    keys = checkpointed(keys)
    small = keys.count() <= max_rows
    first = keys if small else keys.orderBy(F.col("n").desc(), "k").limit(frequent)
    first = first.select(F.col("k").alias("__k"), F.lit(True).alias(flag))
    marked = left.join(F.broadcast(first), left[column] == first["__k"], "left").drop("__k")
    if small:
        return marked
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]).cast("string"))
    marked = marked.withColumn(_NULL_SPREAD, F.when(F.col(flag).isNull() & F.col(column).isNotNull(), F.col(column)).otherwise(spread))
    rest = keys.select(F.col("k").alias("__k"), F.lit(True).alias("__rest"))
    return (marked.join(rest, marked[_NULL_SPREAD] == rest["__k"], "left")
            .withColumn(flag, F.coalesce(flag, "__rest")).drop("__k", "__rest", _NULL_SPREAD))


# A key is heavy when it holds more than one part in this many of all rows, so there are fewer heavy keys than this.
HEAVY_PARTS = 1000


def lookup_spread(left: DataFrame, right: DataFrame, key: str, parts: int = HEAVY_PARTS) -> DataFrame:
    """``left`` with the columns of its ``right`` row, where one key may hold any share of ``left``.

    ``right`` has at most one row per ``key``; rows without a match, or with a NULL key, keep NULLs. Rows of
    heavy keys stay where they are and meet a broadcast of those keys' rows of ``right``, which are fewer
    than ``parts``; all others are shuffled. ``left`` is read three times, so it should be a stored table.
    """
    total = left.count()
    heavy = [r[0] for r in left.where(F.col(key).isNotNull()).groupBy(key).count()
             .where(F.col("count") * parts > total).collect()]
    heavy = [bytes(value) if isinstance(value, bytearray) else value for value in heavy]
    stays = F.col(key).isNull() | F.col(key).isin(heavy)
    return (left.where(stays).join(F.broadcast(right.where(F.col(key).isin(heavy))), key, "left")
            .unionByName(left.where(~stays).join(right, key, "left")))
