"""Cross-checks of a KPI run: grouped tables must add up to the overall totals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.measures import finals, needed_partials, partials
from ..sources.sinks import read_table
from .kpis import AVG_TRANSACTION_VALUE_SQL, KPI_TABLE_SQL

RELATIVE_TOLERANCE = 1e-9
# The checked tables, each with its column of transaction counts.
COUNT_COLUMNS = {"location_performance": "total_transactions", "vehicle_type_performance": "total_rentals", "top_vehicles": "total_rentals",
                 "daily_metrics": "total_transactions", "user_metrics": "total_transactions"}


def table_totals(df: DataFrame, table_name: str, count_column: str) -> DataFrame:
    """Sum of a KPI table's revenue, as the tables themselves sum amounts, and of its transaction counts."""
    revenue = {"total_revenue": "revenue"}
    return (df.withColumn("total_amount", F.col("total_revenue"))
            .agg(*partials(*needed_partials(revenue)), F.sum(count_column).cast("long").alias("total_transactions"))
            .select(F.lit(table_name).alias("table_name"), *finals(revenue), "total_transactions"))


def kpi_consistency(grouped: dict[str, tuple[DataFrame, str]], overall: DataFrame) -> DataFrame:
    """One row per grouped KPI table: its revenue and transaction totals, and whether they match the
    one-row overall table (``total_revenue`` within a relative tolerance, counts exactly; a NULL
    revenue matches only a NULL revenue). Repeated dimension keys repeat groups and break the match.
    """
    parts = None
    for name, (df, count_column) in grouped.items():
        part = table_totals(df, name, count_column)
        parts = part if parts is None else parts.unionByName(part)
    want_revenue = overall.select(F.first("total_revenue")).scalar()
    want_count = overall.select(F.first("total_transactions")).scalar()
    # Equal values include NULLs, NaNs and infinities, which have no difference to measure.
    difference = F.abs(F.col("total_revenue") - want_revenue)
    allowed = F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(F.col("total_revenue")), F.abs(want_revenue))
    revenue_ok = F.when(F.col("total_revenue").eqNullSafe(want_revenue), True).otherwise(
        F.coalesce((difference < math.inf) & (difference <= allowed), F.lit(False)))
    count_ok = F.coalesce(F.col("total_transactions"), F.lit(0)) == F.coalesce(want_count, F.lit(0))
    return parts.select("table_name", "total_revenue", "total_transactions", (revenue_ok & count_ok).alias("matches"))


def published_consistency(spark: SparkSession, output_root: str) -> DataFrame:
    """Check the KPI tables stored below ``output_root``, without the raw inputs."""
    table = lambda name: read_table(spark, f"{output_root.rstrip('/')}/{name}")
    return kpi_consistency({name: (table(name), column) for name, column in COUNT_COLUMNS.items()}, table("avg_transaction_value"))


# DuckDB statement of the consistency check over the raw inputs.
def _consistency_sql() -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, sum(total_revenue) AS total_revenue, CAST(sum({c}) AS BIGINT) AS total_transactions "
        f"FROM ({KPI_TABLE_SQL[t]})" for t, c in COUNT_COLUMNS.items())
    return f"""WITH parts AS ({parts}), overall AS ({AVG_TRANSACTION_VALUE_SQL})
SELECT p.table_name, p.total_revenue, p.total_transactions,
       (coalesce(p.total_transactions, 0) = coalesce((SELECT total_transactions FROM overall), 0))
       AND CASE WHEN p.total_revenue IS NULL AND (SELECT total_revenue FROM overall) IS NULL THEN true
                ELSE coalesce(abs(p.total_revenue - (SELECT total_revenue FROM overall))
                              <= {RELATIVE_TOLERANCE} * greatest(abs(p.total_revenue),
                                                                  abs((SELECT total_revenue FROM overall))), false) END
       AS matches
FROM parts p"""


KPI_CONSISTENCY_CHECK_SQL = _consistency_sql()
