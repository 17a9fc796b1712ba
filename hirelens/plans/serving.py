"""The three top-k serving queries, answered in Spark SQL over the published KPI tables.

Each query reads a table by name (a registered catalog table or a temporary view). Ties are broken on
the table's key columns, ascending with NULLs last, so a repeated run returns the same rows. Spark
plans ``ORDER BY ... LIMIT k`` as a per-partition top-k followed by one small merge, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .kpis import LOCATION_PERFORMANCE_SQL, USER_METRICS_SQL, VEHICLE_TYPE_PERFORMANCE_SQL

# Highest-revenue pickup location.
TOP_LOCATION_SQL = """
SELECT location_name, city, state, total_revenue
FROM {source}
ORDER BY total_revenue DESC NULLS LAST, pickup_location ASC NULLS LAST, location_name ASC NULLS LAST,
         city ASC NULLS LAST, state ASC NULLS LAST
LIMIT {k}
"""

# Most-rented vehicle type; the NULL type (unknown vehicles) can win.
TOP_VEHICLE_TYPE_SQL = """
SELECT vehicle_type, total_rentals
FROM {source}
ORDER BY total_rentals DESC NULLS LAST, vehicle_type ASC NULLS LAST
LIMIT {k}
"""

# Ten highest-revenue customers.
TOP_CUSTOMERS_SQL = """
SELECT user_id, first_name, last_name, email, total_revenue
FROM {source}
ORDER BY total_revenue DESC NULLS LAST, user_id ASC NULLS LAST, first_name ASC NULLS LAST,
         last_name ASC NULLS LAST, email ASC NULLS LAST
LIMIT {k}
"""

SERVING_QUERIES = {
    "top_location": (TOP_LOCATION_SQL, "location_performance", 1),
    "top_vehicle_type": (TOP_VEHICLE_TYPE_SQL, "vehicle_type_performance", 1),
    "top_customers": (TOP_CUSTOMERS_SQL, "user_metrics", 10),
}

# What each answer names, and what it ranks by.
ANSWER_COLUMNS = {
    "top_location": ("location_name", "total_revenue"),
    "top_vehicle_type": ("vehicle_type", "total_rentals"),
    "top_customers": ("user_id", "total_revenue"),
}


def answer(spark: SparkSession, query: str, source: str | None = None, k: int | None = None) -> DataFrame:
    """Run one serving query against ``source`` (a table or view name; defaults to its KPI table)."""
    sql, default_source, default_k = SERVING_QUERIES[query]
    return spark.sql(sql.format(source=source or default_source, k=int(k or default_k)))


def top_location(spark: SparkSession, source: str = "location_performance", k: int = 1) -> DataFrame:
    return answer(spark, "top_location", source, k)


def top_vehicle_type(spark: SparkSession, source: str = "vehicle_type_performance", k: int = 1) -> DataFrame:
    return answer(spark, "top_vehicle_type", source, k)


def top_customers(spark: SparkSession, source: str = "user_metrics", k: int = 10) -> DataFrame:
    return answer(spark, "top_customers", source, k)


# DuckDB statements of the three answers over the raw inputs, with the same tie-breaks.

TOP_LOCATION_ANSWER_SQL = ("WITH lp AS (" + LOCATION_PERFORMANCE_SQL + ")"
                           + TOP_LOCATION_SQL.format(source="lp", k=1))
TOP_VEHICLE_TYPE_ANSWER_SQL = ("WITH vt AS (" + VEHICLE_TYPE_PERFORMANCE_SQL + ")"
                               + TOP_VEHICLE_TYPE_SQL.format(source="vt", k=1))
TOP_CUSTOMERS_ANSWER_SQL = ("WITH um AS (" + USER_METRICS_SQL + ")"
                            + TOP_CUSTOMERS_SQL.format(source="um", k=10))
