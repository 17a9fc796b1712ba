"""Small hand-made input rows with the awkward cases: NULL keys, orphans, ties, overlaps, bad cells.

All of these rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hirelens.sources.schemas import LOCATIONS, RENTAL_TRANSACTIONS, USERS, VEHICLES

RENTALS = [
    ("r1", "u1", "v1", "2024-01-01 08:00:00", "2024-01-01 12:00:00", 1, 2, 100.00),
    ("r2", "u2", "v1", "2024-01-01 10:00:00", "2024-01-01 14:00:00", 1, 1, 50.00),
    ("r3", "u1", "v2", "2024-01-01 23:00:00", "2024-01-02 01:30:00", 2, 1, 150.00),
    ("r4", "u9", "v9", "2024-01-02 09:00:00", "2024-01-02 10:00:00", 7, 1, 30.00),
    (None, "u2", "v2", "2024-01-02 12:00:00", "2024-01-02 11:00:00", 2, 2, None),
    ("r6", "u2", None, "not-a-time", "2024-01-02 12:00:00", None, 1, 20.00),
]

LOCATION_ROWS = [
    ("1", "Airport", "1 Runway Rd", "Springfield", "IL", "62707", 39.5, -89.5),
    ("2", "Downtown", "2 Main St, Suite 3", "Springfield", "IL", "62701", 39.75, -89.625),
    ("007", "Harbor", "7 Dock Ln", "Portland", "ME", "04101", 43.5, -70.25),
]

VEHICLE_ROWS = [
    (1, 1001, "Fleet A", "hire", "2026-01-01", "P1", "2020-01-01", 2020, "555-0100", "1 Depot Rd", "v1",
     "2024-01-01 00:00:00", "Acme", "sedan"),
    (1, 1002, "Fleet A", "hire", "2026-01-01", "P2", "2021-01-01", 2021, "555-0100", "1 Depot Rd", "v2",
     "2024-01-01 00:00:00", "Bolt", "suv"),
    (0, 1003, "Fleet B", "hire", "2023-01-01", "P3", "2015-01-01", 2015, "555-0101", "2 Depot Rd", "v3",
     "2024-01-01 00:00:00", "Acme", "van"),
]


def user_rows():
    import datetime as dt
    d = dt.date.fromisoformat
    return [
        ("u1", "Ann", "Lee", "u1@example.com", "555-0101", "D1", d("2027-01-01"), d("2022-05-01"), 1),
        ("u2", "Bo", "Kim", "u2@example.com", "555-0102", "D2", d("2023-01-01"), d("2023-06-01"), 0),
        ("u3", "Cy", "Roy", "u3@example.com", "555-0103", "D3", d("2028-01-01"), d("2023-07-01"), 1),
    ]


def tables(spark: SparkSession):
    return {
        "rental_transactions": spark.createDataFrame(RENTALS, RENTAL_TRANSACTIONS),
        "locations": spark.createDataFrame(LOCATION_ROWS, LOCATIONS),
        "vehicles": spark.createDataFrame(VEHICLE_ROWS, VEHICLES),
        "users": spark.createDataFrame(user_rows(), USERS),
    }
