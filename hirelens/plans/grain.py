"""Grain builders: aggregate prepared rentals to a grain and compute final measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.measures import finals, merged, needed_partials, partial_name, partials
from ..session import fresh_work_dir
from ..sources.sinks import read_table, write_table


def rollup(prepared: DataFrame, keys: Sequence[str], spec: dict[str, str],
           extra: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """One row per distinct key tuple (NULL is a value), with the measures of ``spec``.

    Sums, counts, maxima and minima are combined map-side before the shuffle, so a hot key moves
    one partial row per task rather than its rows.
    """
    names = needed_partials(spec)
    grouped = prepared.groupBy(*keys).agg(*partials(*names), *[c.alias(n) for n, c in extra])
    return grouped.select(*keys, *finals(spec), *[F.col(n) for n, _ in extra])


def partials_by_key(prepared: DataFrame, keys: Sequence[str], names: Sequence[str]) -> dict[str, DataFrame]:
    """For each of ``keys`` a table with the partials ``names`` per value of it (NULL is a value).

    All come from one pass over the rentals, which is stored in the session's shared checkpoint folder.
    """
    spark, path = prepared.sparkSession, fresh_work_dir(prepared.sparkSession, "partials")
    # grouping() is 0 in the rows of that key.
    write_table(prepared.groupingSets([[key] for key in keys], *keys)
                .agg(*[F.grouping(key).alias(f"__not_{key}") for key in keys], *partials(*names)), path)
    return {key: read_table(spark, path).where(F.col(f"__not_{key}") == 0).select(key, *map(partial_name, names)) for key in keys}


def total(prepared: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Exactly one row of measures over all rows, also for empty input."""
    names = needed_partials(spec)
    return prepared.agg(*partials(*names)).select(*finals(spec))


def rollup_through(prepared: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
                   attributes: Sequence[str], spec: dict[str, str]) -> DataFrame:
    """Measures over rentals joined to every ``dim`` row with an equal key, grouped by dim attributes.

    Equal to joining each rental to its matching dimension rows and aggregating the joined rows, but
    the fact is first reduced to one partial row per key; the partials are joined, and a repeated
    dimension key repeats its partials just as it would repeat its rentals. NULL and unknown keys
    find no row and fall in the all-NULL attribute group. The join then moves one row per key
    instead of one row per rental, and a hot key is already reduced to one row before it.
    """
    names = needed_partials(spec)
    per_key = prepared.groupBy(fact_key).agg(*partials(*names))
    d = dim.select(F.col(dim_key).alias("__dk"), *[F.col(a) for a in attributes])
    joined = per_key.join(d, per_key[fact_key] == d["__dk"], "left")
    return (joined.groupBy(*attributes).agg(*merged(*names))
            .select(*attributes, *finals(spec)))


def rollup_by_vehicle_attributes(prepared: DataFrame, vehicles: DataFrame, attributes: Sequence[str],
                                 spec: dict[str, str]) -> DataFrame:
    """Measures over rentals joined to every vehicles row with their vehicle_id, grouped by attributes."""
    return rollup_through(prepared, "vehicle_id", vehicles, "vehicle_id", attributes, spec)
