"""Fixed input schemas, in the column order the KPI jobs bind them.

CSV exports are read by position, so column order is part of the interface: a header with other names
still binds to these columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Rental fact: one row per rental, as the booking system delivers it after return.
RENTAL_TRANSACTIONS = T.StructType([
    T.StructField("rental_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("rental_start_time", T.StringType()),
    T.StructField("rental_end_time", T.StringType()),
    T.StructField("pickup_location", T.IntegerType()),
    T.StructField("dropoff_location", T.IntegerType()),
    T.StructField("total_amount", T.DoubleType()),
])

# Rentals as the booking system delivers them, again after every correction, with the time of receipt.
RENTAL_DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    *RENTAL_TRANSACTIONS.fields,
])

# Fleet registry export; several rows may share a vehicle_id (older versions, repeats).
VEHICLES = T.StructType([
    T.StructField("active", T.IntegerType()),
    T.StructField("vehicle_license_number", T.IntegerType()),
    T.StructField("registration_name", T.StringType()),
    T.StructField("license_type", T.StringType()),
    T.StructField("expiration_date", T.StringType()),
    T.StructField("permit_license_number", T.StringType()),
    T.StructField("certification_date", T.StringType()),
    T.StructField("vehicle_year", T.IntegerType()),
    T.StructField("base_telephone_number", T.StringType()),
    T.StructField("base_address", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("last_update_timestamp", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
])

# Rental counters; location_id is text and may be zero-padded.
LOCATIONS = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
])

# Customer accounts.
USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("driver_license_number", T.StringType()),
    T.StructField("driver_license_expiry", T.DateType()),
    T.StructField("creation_date", T.DateType()),
    T.StructField("is_active", T.IntegerType()),
])

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "rental_transactions": RENTAL_TRANSACTIONS,
    "vehicles": VEHICLES,
    "locations": LOCATIONS,
    "users": USERS,
}

# Key column of each input, used by the quality checks.
INPUT_KEYS: dict[str, str] = {
    "rental_transactions": "rental_id",
    "vehicles": "vehicle_id",
    "locations": "location_id",
    "users": "user_id",
}
