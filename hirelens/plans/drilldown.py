"""One table of revenue at every level of detail, for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import left_lookup
from ..operators.measures import finals, merged, needed_partials, partial_name, partials
from .kpis import PREPARED_SQL
from .registry import update_rank

DIMENSIONS = ("month", "state", "vehicle_type")
SPEC = {"total_transactions": "id_count", "total_revenue": "revenue"}


def current_types(vehicles: DataFrame) -> DataFrame:
    """Each vehicle's type in its latest registry version, in lower case without surrounding spaces; of several
    versions from that time, the smallest type."""
    kind = F.lower(F.trim("vehicle_type"))
    return (vehicles.where(F.col("vehicle_id").isNotNull())
            .groupBy("vehicle_id", update_rank().alias("rank")).agg(F.min(kind).alias("vehicle_type"))
            .groupBy("vehicle_id").agg(F.max_by("vehicle_type", "rank").alias("vehicle_type")))


# Orders in which one pass over a customer's cells finds the first cell of each group, for the levels that begin the order.
ORDERS = {("month", "state", "vehicle_type"): (0, 1, 2, 3), ("state", "vehicle_type", "month"): (1, 2), ("vehicle_type", "month", "state"): (1, 2)}

# About 1 KB of memory each while they are sorted.
CELLS_PER_TASK = 500_000


def _customers(level: tuple[str, ...]) -> str:
    return "customers_" + "_".join(level)


def _first_cells(cells: DataFrame) -> DataFrame:
    """``cells`` with a column per level: 1 in one of the customer's cells for each group of that level, else 0."""
    for order, lengths in ORDERS.items():
        by_user = Window.partitionBy("user_id").orderBy(*order)
        flags = {}
        for columns in (order[:n] for n in lengths):
            group = F.struct(F.lit(0), *columns)
            same = F.lag(group).over(by_user).eqNullSafe(group)
            level = tuple(d for d in DIMENSIONS if d in columns)
            flags[_customers(level)] = (F.col("user_id").isNotNull() & ~same).cast("long")
        cells = cells.withColumns(flags)
    return cells


def revenue_drilldown(prepared: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Transactions, revenue and customers for every combination of month, state and vehicle type.

    ``level`` names the columns that a row is grouped by, ``total`` none. The rentals are labelled and reduced
    to a row per customer and combination once. There each customer is marked once for every group of every
    level, so that all levels are sums over the few combinations, and no row per customer is repeated.
    """
    states = locations.groupBy("location_id").agg(F.min("state").alias("state"))
    names = needed_partials(SPEC)
    rentals = prepared.select("rental_id", "user_id", "vehicle_id", "pickup_location", "total_amount", F.substring("rental_date", 1, 7).alias("month"))
    labelled = left_lookup(left_lookup(rentals, current_types(vehicles), "vehicle_id", "vehicle_id"), states, "pickup_location", "location_id")
    levels = [level for n in range(len(DIMENSIONS) + 1) for level in combinations(DIMENSIONS, n)]
    # As many tasks as the rentals need, since a task sorts its customers' cells once per order.
    tasks = prepared.count() // CELLS_PER_TASK + 1
    cells = (_first_cells(labelled.groupBy(*DIMENSIONS, "user_id").agg(*partials(*names)).repartition(tasks, "user_id"))
             .groupBy(*DIMENSIONS).agg(*merged(*names), *[F.sum(_customers(level)).alias(_customers(level)) for level in levels]))
    grouped = F.array(*[F.struct(F.lit("+".join(level) or "total").alias("level"),
                                 *[(F.col(d) if d in level else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS],
                                 F.col(_customers(level)).alias("customers")) for level in levels])
    rows = cells.select(F.explode(grouped).alias("g"), *[partial_name(n) for n in names]).select("g.*", *[partial_name(n) for n in names])
    # The total has a row even without rentals.
    rows = rows.unionByName(prepared.sparkSession.range(1).select(F.lit("total").alias("level"), F.lit(0).cast("long").alias("customers")),
                            allowMissingColumns=True)
    return (rows.groupBy("level", *DIMENSIONS).agg(*merged(*names), F.sum("customers").alias("customers"))
            .select("level", *DIMENSIONS, *finals(SPEC), "customers"))


# DuckDB statement of the drill-down.
REVENUE_DRILLDOWN_SQL = "WITH " + PREPARED_SQL + """,
versions AS (
  SELECT vehicle_id, lower(trim(vehicle_type, ' ')) AS vehicle_type,
         CASE WHEN regexp_full_match(last_update_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(last_update_timestamp, '%Y-%m-%d %H:%M:%S') END AS updated
  FROM vehicles WHERE vehicle_id IS NOT NULL),
latest AS (SELECT *, rank() OVER (PARTITION BY vehicle_id ORDER BY updated DESC NULLS LAST) AS place FROM versions),
types AS (SELECT vehicle_id, min(vehicle_type) AS vehicle_type FROM latest WHERE place = 1 GROUP BY vehicle_id),
states AS (SELECT location_id, min(state) AS state FROM locations GROUP BY location_id),
labelled AS (SELECT p.*, left(p.rental_date, 7) AS month, s.state, t.vehicle_type
             FROM prepared p LEFT JOIN states s ON p.pickup_location = s.location_id LEFT JOIN types t ON p.vehicle_id = t.vehicle_id)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(state) = 0 THEN 'state' END,
                                 CASE WHEN grouping(vehicle_type) = 0 THEN 'vehicle_type' END), ''), 'total') AS level,
       month, state, vehicle_type, CAST(count(rental_id) AS BIGINT) AS total_transactions, sum(total_amount) AS total_revenue,
       CAST(count(DISTINCT user_id) AS BIGINT) AS customers
FROM labelled GROUP BY CUBE (month, state, vehicle_type)
"""
