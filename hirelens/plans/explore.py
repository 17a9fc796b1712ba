"""Exploratory cuts of the rental data: narrower location, vehicle, day and customer views.

They are variants of the published KPI tables under the column names analysts use, plus the joined
row-level views used for ad-hoc analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import day_key, duration_seconds, seconds_to_hours
from ..operators.joins import label, left_lookup
from ..operators.prepare import PREPARED_COLUMNS
from ..session import checkpointed
from .grain import rollup, rollup_by_vehicle_attributes, rollup_through, total
from .kpis import PREPARED_SQL

# Row-level views ------------------------------------------------------------------------------------


def rentals_with_vehicle(prepared: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each prepared rental joined to every vehicles row of its vehicle_id (NULL columns when none)."""
    rentals = prepared.select(*PREPARED_COLUMNS)
    return left_lookup(rentals, vehicles, "vehicle_id", "vehicle_id")


def rentals_enriched(prepared: DataFrame, locations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each prepared rental with all columns of its pickup location and of its vehicle.

    Location rows are matched on the pickup key as exact text, vehicle rows on vehicle_id, which is
    kept once; several matches give one row per combination. The vehicles, which are many, come first: rentals
    are then shuffled without the columns of their location. Hours and day follow from the times after that.
    """
    rentals = prepared.select(*[c for c in PREPARED_COLUMNS if c not in ("rental_duration_hours", "rental_date")])
    with_vehicle = left_lookup(rentals, vehicles, "vehicle_id", "vehicle_id")
    joined = left_lookup(with_vehicle, locations, "pickup_location", "location_id", keep_right_key=True)
    start, end = F.col("rental_start_time"), F.col("rental_end_time")
    joined = joined.withColumns({"rental_duration_hours": seconds_to_hours(duration_seconds(start, end)), "rental_date": day_key(start)})
    return joined.select(*PREPARED_COLUMNS, *locations.columns, *[c for c in vehicles.columns if c != "vehicle_id"])


# Per pickup location, labelled with its name ------------------------------------------------------

LOCATION_KPI_SPEC = {
    "total_revenue": "revenue",
    "total_transactions": "id_count",
    "avg_transaction": "mean_amount",
    "max_transaction": "max_amount",
    "min_transaction": "min_amount",
}


def _named(kpis: DataFrame, locations: DataFrame) -> DataFrame:
    cols = ["pickup_location", "location_name"] + [c for c in kpis.columns if c != "pickup_location"]
    return label(kpis, locations, "pickup_location", "location_id", ["location_name"], cols)


def location_revenue(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    return _named(rollup(prepared, ["pickup_location"], {"total_revenue": "revenue"}), locations)


def location_transactions(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    return _named(rollup(prepared, ["pickup_location"], {"total_transactions": "id_count"}), locations)


def location_amount_stats(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    return _named(rollup(prepared, ["pickup_location"], {
        "avg_transaction": "mean_amount", "max_transaction": "max_amount", "min_transaction": "min_amount",
    }), locations)


def location_unique_vehicles(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    kpis = rollup(prepared, ["pickup_location"], {}, extra=[("unique_vehicles", F.count_distinct("vehicle_id"))])
    return _named(kpis, locations)


def location_duration_revenue(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    return _named(rollup(prepared, ["pickup_location"], {
        "total_revenue_by_location": "revenue", "total_rental_duration_by_location": "total_hours",
    }), locations)


def location_kpi(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    """Every per-location measure side by side, from one aggregation and one label join.

    An unknown or NULL pickup location keeps all of its measures.
    """
    kpis = rollup(prepared, ["pickup_location"], {
        **LOCATION_KPI_SPEC,
        "total_revenue_by_location": "revenue",
        "total_rental_duration_by_location": "total_hours",
    }, extra=[("unique_vehicles", F.count_distinct("vehicle_id"))])
    kpis = kpis.select("pickup_location", *LOCATION_KPI_SPEC, "unique_vehicles",
                       "total_revenue_by_location", "total_rental_duration_by_location")
    return _named(kpis, locations)


LOCATION_MERGE_PARTS = [
    ["total_revenue"],
    ["total_transactions"],
    ["avg_transaction", "max_transaction", "min_transaction"],
    ["unique_vehicles"],
    ["total_revenue_by_location", "total_rental_duration_by_location"],
]


def location_kpi_merge(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    """The five per-location results merged by left joins on (pickup_location, location_name).

    Kept for comparison with the older five-way merged table: because a NULL name never equals a NULL
    name, an unknown or NULL location keeps only its revenue and loses every other measure. All five
    results are projections of one labelled aggregate, a row per location, which is stored first: the fact
    is scanned once.
    """
    combined = checkpointed(location_kpi(prepared, locations))
    keys = ["pickup_location", "location_name"]
    parts = [combined.select(*keys, *cols) for cols in LOCATION_MERGE_PARTS]
    merged = parts[0]
    for part in parts[1:]:
        renamed = part.select(*[F.col(k).alias(f"__{k}") for k in keys],
                              *[F.col(c) for c in part.columns if c not in keys])
        cond = (merged["pickup_location"] == renamed["__pickup_location"]) & \
               (merged["location_name"] == renamed["__location_name"])
        merged = merged.join(renamed, cond, "left").drop(*[f"__{k}" for k in keys])
    return merged


# Per vehicle type ---------------------------------------------------------------------------------


def vehicle_type_duration(prepared: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Joined-row count, mean and total rental hours per vehicle type."""
    return rollup_by_vehicle_attributes(prepared, vehicles, ["vehicle_type"], {
        "total_rentals_by_vehicle": "row_count",
        "avg_rental_duration_by_vehicle": "mean_hours",
        "total_rental_duration_by_vehicle": "total_hours",
    })


# Per day --------------------------------------------------------------------------------------------


def daily_transactions(prepared: DataFrame) -> DataFrame:
    return rollup(prepared, ["rental_date"], {"total_transactions": "id_count"})


def daily_revenue(prepared: DataFrame) -> DataFrame:
    return rollup(prepared, ["rental_date"], {"total_revenue": "revenue"})


def daily_transactions_revenue(prepared: DataFrame) -> DataFrame:
    return rollup(prepared, ["rental_date"], {"total_transactions": "id_count", "total_revenue": "revenue"})


def daily_kpi(prepared: DataFrame) -> DataFrame:
    """Per dated day: transactions and revenue, beside the all-time largest and smallest amount.

    The extremes come from a per-day aggregate that still holds the NULL day, reduced to one value
    each by scalar subqueries, so the fact is aggregated once and no row is paired with another.
    """
    per_day = rollup(prepared, ["rental_date"], {
        "total_transactions": "id_count", "total_revenue": "revenue",
        "day_max": "max_amount", "day_min": "min_amount",
    })
    overall_max = per_day.select(F.max("day_max")).scalar()
    overall_min = per_day.select(F.min("day_min")).scalar()
    return (per_day.where(F.col("rental_date").isNotNull())
            .select("rental_date", "total_transactions", "total_revenue",
                    overall_max.alias("max_transaction_amount"),
                    overall_min.alias("min_transaction_amount")))


# Per customer ---------------------------------------------------------------------------------------


def user_spend_duration(prepared: DataFrame) -> DataFrame:
    """Total spend and mean rental length in seconds per customer."""
    return rollup(prepared, ["user_id"], {"total_amount_spent": "revenue", "avg_rental_duration": "mean_seconds"})


def user_spend_range(prepared: DataFrame) -> DataFrame:
    return rollup(prepared, ["user_id"], {"max_spending": "max_amount", "min_spending": "min_amount"})


def transaction_extremes(prepared: DataFrame) -> DataFrame:
    """One row: the largest and smallest amount over all rentals."""
    return total(prepared, {"max_transaction_amount": "max_amount", "min_transaction_amount": "min_amount"})


# Documented summaries -------------------------------------------------------------------------------


def location_summary(prepared: DataFrame) -> DataFrame:
    """Revenue, row count and mean amount per pickup location, without labels."""
    return rollup(prepared, ["pickup_location"], {
        "total_revenue": "revenue", "total_transactions": "row_count", "avg_transaction_amount": "mean_amount",
    })


def user_summary(prepared: DataFrame) -> DataFrame:
    """Spend, row count and mean rental hours per customer, without labels."""
    return rollup(prepared, ["user_id"], {
        "total_spent": "revenue", "total_rentals": "row_count", "avg_rental_duration": "mean_hours",
    })


def geographic_performance(prepared: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, transactions and mean amount per (state, city) of the pickup location.

    A rental counts once for each location row its pickup key matches; unmatched and NULL pickups
    fall in the (NULL, NULL) group.
    """
    return rollup_through(prepared, "pickup_location", locations, "location_id", ["state", "city"], {
        "total_revenue": "revenue", "total_transactions": "id_count", "avg_transaction_amount": "mean_amount",
    })


# DuckDB statements of what each exploratory cut computes, over the raw inputs by table name. ----------


_PREPARED_COLS = ", ".join(f"p.{c}" for c in PREPARED_COLUMNS)
_VEHICLE_COLS = ("v.active, v.vehicle_license_number, v.registration_name, v.license_type, v.expiration_date, "
                 "v.permit_license_number, v.certification_date, v.vehicle_year, v.base_telephone_number, "
                 "v.base_address, v.last_update_timestamp, v.brand, v.vehicle_type")
_LOCATION_COLS = "l.location_id, l.location_name, l.address, l.city, l.state, l.zip_code, l.latitude, l.longitude"

RENTALS_PREPARED_SQL = "WITH " + PREPARED_SQL + f" SELECT {_PREPARED_COLS} FROM prepared p"

RENTALS_WITH_VEHICLE_SQL = "WITH " + PREPARED_SQL + f"""
SELECT {_PREPARED_COLS}, {_VEHICLE_COLS} FROM prepared p LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id
"""

RENTALS_ENRICHED_SQL = "WITH " + PREPARED_SQL + f"""
SELECT {_PREPARED_COLS}, {_LOCATION_COLS}, {_VEHICLE_COLS}
FROM prepared p LEFT JOIN locations l ON p.pickup_location = l.location_id
LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id
"""

_LOC_MEASURES = """
  sum(total_amount) AS total_revenue, CAST(count(rental_id) AS BIGINT) AS total_transactions,
  avg(total_amount) AS avg_transaction, max(total_amount) AS max_transaction, min(total_amount) AS min_transaction,
  CAST(count(DISTINCT vehicle_id) AS BIGINT) AS unique_vehicles,
  sum(total_amount) AS total_revenue_by_location, sum(rental_duration_hours) AS total_rental_duration_by_location
"""


def _location_sql(columns: str) -> str:
    return "WITH " + PREPARED_SQL + f""",
k AS (SELECT pickup_location, {_LOC_MEASURES} FROM prepared GROUP BY pickup_location)
SELECT k.pickup_location, l.location_name, {columns} FROM k LEFT JOIN locations l ON k.pickup_location = l.location_id
"""


LOCATION_REVENUE_SQL = _location_sql("total_revenue")
LOCATION_TRANSACTIONS_SQL = _location_sql("total_transactions")
LOCATION_AMOUNT_STATS_SQL = _location_sql("avg_transaction, max_transaction, min_transaction")
LOCATION_UNIQUE_VEHICLES_SQL = _location_sql("unique_vehicles")
LOCATION_DURATION_REVENUE_SQL = _location_sql("total_revenue_by_location, total_rental_duration_by_location")
LOCATION_KPI_SQL = _location_sql(
    "total_revenue, total_transactions, avg_transaction, max_transaction, min_transaction, unique_vehicles, "
    "total_revenue_by_location, total_rental_duration_by_location")

LOCATION_KPI_MERGE_SQL = "WITH " + PREPARED_SQL + f""",
k AS (SELECT pickup_location, {_LOC_MEASURES} FROM prepared GROUP BY pickup_location),
n AS (SELECT k.*, l.location_name FROM k LEFT JOIN locations l ON k.pickup_location = l.location_id)
SELECT a.pickup_location, a.location_name, a.total_revenue, b.total_transactions, c.avg_transaction,
       c.max_transaction, c.min_transaction, d.unique_vehicles, e.total_revenue_by_location,
       e.total_rental_duration_by_location
FROM n a
LEFT JOIN n b ON a.pickup_location = b.pickup_location AND a.location_name = b.location_name
LEFT JOIN n c ON a.pickup_location = c.pickup_location AND a.location_name = c.location_name
LEFT JOIN n d ON a.pickup_location = d.pickup_location AND a.location_name = d.location_name
LEFT JOIN n e ON a.pickup_location = e.pickup_location AND a.location_name = e.location_name
"""

VEHICLE_TYPE_DURATION_SQL = "WITH " + PREPARED_SQL + """
SELECT v.vehicle_type, CAST(count(*) AS BIGINT) AS total_rentals_by_vehicle,
       avg(rental_duration_hours) AS avg_rental_duration_by_vehicle,
       sum(rental_duration_hours) AS total_rental_duration_by_vehicle
FROM prepared p LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id GROUP BY v.vehicle_type
"""

DAILY_TRANSACTIONS_SQL = "WITH " + PREPARED_SQL + """
SELECT rental_date, CAST(count(rental_id) AS BIGINT) AS total_transactions FROM prepared GROUP BY rental_date
"""

DAILY_REVENUE_SQL = "WITH " + PREPARED_SQL + """
SELECT rental_date, sum(total_amount) AS total_revenue FROM prepared GROUP BY rental_date
"""

DAILY_TRANSACTIONS_REVENUE_SQL = "WITH " + PREPARED_SQL + """
SELECT rental_date, CAST(count(rental_id) AS BIGINT) AS total_transactions, sum(total_amount) AS total_revenue
FROM prepared GROUP BY rental_date
"""

DAILY_KPI_SQL = "WITH " + PREPARED_SQL + """
SELECT rental_date, CAST(count(rental_id) AS BIGINT) AS total_transactions, sum(total_amount) AS total_revenue,
       (SELECT max(total_amount) FROM rental_transactions) AS max_transaction_amount,
       (SELECT min(total_amount) FROM rental_transactions) AS min_transaction_amount
FROM prepared WHERE rental_date IS NOT NULL GROUP BY rental_date
"""

USER_SPEND_DURATION_SQL = "WITH " + PREPARED_SQL + """
SELECT user_id, sum(total_amount) AS total_amount_spent, avg(duration_seconds) AS avg_rental_duration
FROM prepared GROUP BY user_id
"""

USER_SPEND_RANGE_SQL = """
SELECT user_id, max(total_amount) AS max_spending, min(total_amount) AS min_spending
FROM rental_transactions GROUP BY user_id
"""

TRANSACTION_EXTREMES_SQL = """
SELECT max(total_amount) AS max_transaction_amount, min(total_amount) AS min_transaction_amount
FROM rental_transactions
"""

LOCATION_SUMMARY_SQL = "WITH " + PREPARED_SQL + """
SELECT pickup_location, sum(total_amount) AS total_revenue, CAST(count(*) AS BIGINT) AS total_transactions,
       avg(total_amount) AS avg_transaction_amount
FROM prepared GROUP BY pickup_location
"""

USER_SUMMARY_SQL = "WITH " + PREPARED_SQL + """
SELECT user_id, sum(total_amount) AS total_spent, CAST(count(*) AS BIGINT) AS total_rentals,
       avg(rental_duration_hours) AS avg_rental_duration
FROM prepared GROUP BY user_id
"""

GEOGRAPHIC_PERFORMANCE_SQL = "WITH " + PREPARED_SQL + """
SELECT l.state, l.city, sum(total_amount) AS total_revenue, CAST(count(rental_id) AS BIGINT) AS total_transactions,
       avg(total_amount) AS avg_transaction_amount
FROM prepared p LEFT JOIN locations l ON p.pickup_location = l.location_id GROUP BY l.state, l.city
"""
