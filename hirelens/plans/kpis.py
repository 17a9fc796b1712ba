"""The eight published KPI tables.

Location and vehicle job: ``location_performance``, ``vehicle_type_performance``, ``top_locations``,
``top_vehicles``. User and transaction job: ``daily_metrics``, ``avg_transaction_value``,
``user_metrics``, ``top_users``. Every table is driven by the rental fact: a location, vehicle or
user without rentals never appears, and nothing is filtered or de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import label
from .grain import rollup, rollup_by_vehicle_attributes, total

LOCATION_PERFORMANCE_COLUMNS = [
    "pickup_location", "location_name", "city", "state", "total_revenue", "total_transactions",
    "avg_transaction_amount", "max_transaction_amount", "min_transaction_amount", "unique_vehicles",
]
USER_METRICS_COLUMNS = [
    "user_id", "first_name", "last_name", "email", "is_active", "total_transactions", "total_revenue",
    "avg_spending", "max_spending", "min_spending", "total_rental_hours", "avg_rental_hours",
]


def location_performance(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, transaction and amount KPIs per pickup location, labelled with name, city and state.

    Aggregates first, then labels: only one row per pickup location meets the locations table. A
    pickup key matching no location keeps NULL labels; one matching two location rows appears twice.
    """
    kpis = rollup(prepared, ["pickup_location"], {
        "total_revenue": "revenue",
        "total_transactions": "id_count",
        "avg_transaction_amount": "mean_amount",
        "max_transaction_amount": "max_amount",
        "min_transaction_amount": "min_amount",
    }, extra=[("unique_vehicles", F.count_distinct("vehicle_id"))])
    return label(kpis, locations, "pickup_location", "location_id", ["location_name", "city", "state"],
                 LOCATION_PERFORMANCE_COLUMNS)


def vehicle_type_performance(prepared: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Duration (hours) and revenue KPIs per vehicle type, over rentals joined to vehicles rows."""
    return rollup_by_vehicle_attributes(prepared, vehicles, ["vehicle_type"], {
        "avg_rental_duration": "mean_hours",
        "max_rental_duration": "max_hours",
        "min_rental_duration": "min_hours",
        "total_revenue": "revenue",
        "total_rentals": "id_count",
        "avg_revenue_per_rental": "mean_amount",
    })


def by_revenue(df: DataFrame) -> DataFrame:
    """Highest revenue first, NULL revenue last."""
    return df.orderBy(F.col("total_revenue").desc_nulls_last())


def top_locations(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    """All of location_performance, ranked by revenue (the sort is for the written file order)."""
    return by_revenue(location_performance(prepared, locations))


def top_vehicles(prepared: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals and revenue per (vehicle type, brand), most rented first."""
    kpis = rollup_by_vehicle_attributes(prepared, vehicles, ["vehicle_type", "brand"], {
        "total_rentals": "id_count",
        "total_revenue": "revenue",
    })
    return kpis.orderBy(F.col("total_rentals").desc_nulls_last())


def daily_metrics(prepared: DataFrame) -> DataFrame:
    """Transactions, revenue, amount range and rental hours per start day, NULL day first."""
    kpis = rollup(prepared, ["rental_date"], DAILY_METRICS_SPEC)
    return kpis.orderBy(F.col("rental_date").asc_nulls_first())


DAILY_METRICS_SPEC = {
    "total_transactions": "id_count",
    "total_revenue": "revenue",
    "avg_transaction_amount": "mean_amount",
    "max_transaction_amount": "max_amount",
    "min_transaction_amount": "min_amount",
    "total_rental_hours": "total_hours",
}


def avg_transaction_value(prepared: DataFrame) -> DataFrame:
    """One row of overall transaction value KPIs, also for empty input."""
    return total(prepared, {
        "avg_transaction_value": "mean_amount",
        "min_transaction_value": "min_amount",
        "max_transaction_value": "max_amount",
        "total_transactions": "id_count",
        "total_revenue": "revenue",
    })


USER_METRICS_SPEC = {
    "total_transactions": "id_count",
    "total_revenue": "revenue",
    "avg_spending": "mean_amount",
    "max_spending": "max_amount",
    "min_spending": "min_amount",
    "total_rental_hours": "total_hours",
    "avg_rental_hours": "mean_hours",
}


def user_metrics(prepared: DataFrame, users: DataFrame) -> DataFrame:
    """Spending and rental-hour KPIs per customer, labelled with name, email and active flag."""
    return label_users(rollup(prepared, ["user_id"], USER_METRICS_SPEC), users)


def label_users(kpis: DataFrame, users: DataFrame) -> DataFrame:
    """Name, email and active flag beside the KPIs of each customer."""
    return label(kpis, users, "user_id", "user_id", ["first_name", "last_name", "email", "is_active"],
                 USER_METRICS_COLUMNS)


def top_users(prepared: DataFrame, users: DataFrame) -> DataFrame:
    """All of user_metrics, ranked by revenue."""
    return by_revenue(user_metrics(prepared, users))


# DuckDB statement of the prepared fact, used by the SQL statements of what each table computes.
_PREPARED_TEMPLATE = r"""
prepared_times AS (
  SELECT rental_id, user_id, vehicle_id,
    CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S') END AS rental_start_time,
    CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(rental_end_time, '%Y-%m-%d %H:%M:%S') END AS rental_end_time,
    CAST(pickup_location AS VARCHAR) AS pickup_location,
    CAST(dropoff_location AS VARCHAR) AS dropoff_location,
    total_amount
  FROM {source}),
prepared AS (
  SELECT *,
    CAST(epoch(rental_end_time) - epoch(rental_start_time) AS BIGINT) AS duration_seconds,
    (epoch(rental_end_time) - epoch(rental_start_time)) / 3600.0 AS rental_duration_hours,
    strftime(rental_start_time, '%Y-%m-%d') AS rental_date
  FROM prepared_times)
"""


def prepared_sql(source: str = "rental_transactions") -> str:
    """CTEs ending in ``prepared``: the rental rows of ``source`` typed as ``prepare`` types them."""
    return _PREPARED_TEMPLATE.replace("{source}", source)


PREPARED_SQL = prepared_sql()

LOCATION_PERFORMANCE_SQL = "WITH " + PREPARED_SQL + """,
k AS (SELECT pickup_location, sum(total_amount) AS total_revenue, CAST(count(rental_id) AS BIGINT) AS total_transactions,
        avg(total_amount) AS avg_transaction_amount, max(total_amount) AS max_transaction_amount,
        min(total_amount) AS min_transaction_amount, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS unique_vehicles
      FROM prepared GROUP BY pickup_location)
SELECT k.pickup_location, l.location_name, l.city, l.state, total_revenue, total_transactions,
       avg_transaction_amount, max_transaction_amount, min_transaction_amount, unique_vehicles
FROM k LEFT JOIN locations l ON k.pickup_location = l.location_id
"""

_VEHICLE_JOINED = """,
rv AS (SELECT p.*, v.vehicle_type, v.brand FROM prepared p LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id)
"""

VEHICLE_TYPE_PERFORMANCE_SQL = "WITH " + PREPARED_SQL + _VEHICLE_JOINED + """
SELECT vehicle_type, avg(rental_duration_hours) AS avg_rental_duration, max(rental_duration_hours) AS max_rental_duration,
       min(rental_duration_hours) AS min_rental_duration, sum(total_amount) AS total_revenue,
       CAST(count(rental_id) AS BIGINT) AS total_rentals, avg(total_amount) AS avg_revenue_per_rental
FROM rv GROUP BY vehicle_type
"""

TOP_LOCATIONS_SQL = LOCATION_PERFORMANCE_SQL + " ORDER BY total_revenue DESC NULLS LAST"

TOP_VEHICLES_SQL = "WITH " + PREPARED_SQL + _VEHICLE_JOINED + """
SELECT vehicle_type, brand, CAST(count(rental_id) AS BIGINT) AS total_rentals, sum(total_amount) AS total_revenue
FROM rv GROUP BY vehicle_type, brand ORDER BY total_rentals DESC
"""

DAILY_METRICS_SQL = "WITH " + PREPARED_SQL + """
SELECT rental_date, CAST(count(rental_id) AS BIGINT) AS total_transactions, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_transaction_amount, max(total_amount) AS max_transaction_amount,
       min(total_amount) AS min_transaction_amount, sum(rental_duration_hours) AS total_rental_hours
FROM prepared GROUP BY rental_date ORDER BY rental_date ASC NULLS FIRST
"""

AVG_TRANSACTION_VALUE_SQL = """
SELECT avg(total_amount) AS avg_transaction_value, min(total_amount) AS min_transaction_value,
       max(total_amount) AS max_transaction_value, CAST(count(rental_id) AS BIGINT) AS total_transactions,
       sum(total_amount) AS total_revenue
FROM rental_transactions
"""

USER_METRICS_SQL = "WITH " + PREPARED_SQL + """,
k AS (SELECT user_id, CAST(count(rental_id) AS BIGINT) AS total_transactions, sum(total_amount) AS total_revenue,
        avg(total_amount) AS avg_spending, max(total_amount) AS max_spending, min(total_amount) AS min_spending,
        sum(rental_duration_hours) AS total_rental_hours, avg(rental_duration_hours) AS avg_rental_hours
      FROM prepared GROUP BY user_id)
SELECT k.user_id, u.first_name, u.last_name, u.email, u.is_active, total_transactions, total_revenue, avg_spending,
       max_spending, min_spending, total_rental_hours, avg_rental_hours
FROM k LEFT JOIN users u ON k.user_id = u.user_id
"""

TOP_USERS_SQL = USER_METRICS_SQL + " ORDER BY total_revenue DESC NULLS LAST"

KPI_TABLE_SQL = {
    "location_performance": LOCATION_PERFORMANCE_SQL,
    "vehicle_type_performance": VEHICLE_TYPE_PERFORMANCE_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "top_vehicles": TOP_VEHICLES_SQL,
    "daily_metrics": DAILY_METRICS_SQL,
    "avg_transaction_value": AVG_TRANSACTION_VALUE_SQL,
    "user_metrics": USER_METRICS_SQL,
    "top_users": TOP_USERS_SQL,
}


def table_counts_sql(names, name_column: str = "table_name", kind: str | None = None) -> str:
    """DuckDB statement of the row count of each named KPI table."""
    kind_col = f"'{kind}' AS kind, " if kind else ""
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS {name_column}, {kind_col}CAST(count(*) AS BIGINT) AS row_count FROM ({KPI_TABLE_SQL[n]})"
        for n in names)
