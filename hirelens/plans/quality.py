"""Data-quality reporting and validation of the raw inputs. Nothing here changes or drops input rows
except the validation split, which routes every rental row to exactly one of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import location_key, parse_rental_time
from ..operators.intervals import WEEK_SECONDS, containing_counts
from ..operators.joins import mark_matches
from ..operators.prepare import prepare, prepared_view
from ..operators.rules import RAW_COLUMNS, failed_rules, rule_conditions, with_parsed_times
from ..sources.schemas import INPUT_KEYS
from ..sources.sinks import write_table
from ..functions.timefmt import day_of_valid_text, epoch_seconds
from . import registry
from .kpis import PREPARED_SQL, prepared_sql

def _duplicate_key_rows(per_key: DataFrame, table: str) -> DataFrame:
    """Rows whose non-NULL key occurs on more than one row, each such row counted."""
    return per_key.where(F.col("k").isNotNull()).agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")
    ).select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations")


def _unknown_key_rows(per_key: DataFrame, dim: DataFrame, dim_key: str, rule: str) -> DataFrame:
    """Fact rows whose non-NULL key equals no dimension key, from per-key row counts: the anti join
    moves one row per distinct key, not one per rental."""
    known = dim.select(F.col(dim_key).alias("k"))
    missing = per_key.where(F.col("k").isNotNull()).join(known, "k", "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("rental_transactions").alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _key_counts(df: DataFrame, key) -> DataFrame:
    """Row count per key value; each count reads only the key column."""
    return df.groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))


def quality_report(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, users: DataFrame) -> DataFrame:
    """Sixteen (table, rule, violations) rows: missing and repeated keys of all four inputs, orphan
    keys of the rentals, and bad times and amounts of the rentals.

    The row rules and missing ids come from one aggregation over the rentals; repeated ids and
    orphan keys from per-key row counts, each reading one column.
    """
    conds = rule_conditions()
    row_rules = ["bad_start_time", "bad_end_time", "end_before_start", "null_amount", "negative_amount"]
    counted = with_parsed_times(rentals).agg(
        F.count_if(F.col("rental_id").isNull()).cast("long").alias("null_key"),
        *[F.count_if(conds[r]).cast("long").alias(r) for r in row_rules])
    parts = [counted.select(F.explode(F.array(*[
        F.struct(F.lit("rental_transactions").alias("table_name"), F.lit(r).alias("rule"),
                 F.col(r).alias("violations")) for r in ["null_key"] + row_rules])).alias("s")).select("s.*")]
    parts.append(_duplicate_key_rows(_key_counts(rentals, F.col("rental_id")), "rental_transactions"))
    for name, df in {"vehicles": vehicles, "locations": locations, "users": users}.items():
        key = INPUT_KEYS[name]
        parts.append(df.agg(F.count_if(F.col(key).isNull()).cast("long").alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"), "violations"))
        parts.append(_duplicate_key_rows(_key_counts(df, F.col(key)), name))
    parts.append(_unknown_key_rows(_key_counts(rentals, F.col("vehicle_id")), vehicles, "vehicle_id",
                                   "unknown_vehicle"))
    parts.append(_unknown_key_rows(_key_counts(rentals, F.col("user_id")), users, "user_id", "unknown_user"))
    parts.append(_unknown_key_rows(_key_counts(rentals, location_key(F.col("pickup_location"))), locations,
                                   "location_id", "unknown_location"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validate(rentals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rentals into (validated prepared rows, quarantined raw rows with their failed rules).

    Both come from one rule evaluation per row: every input row lands in exactly one of the two.
    """
    flagged = with_parsed_times(rentals).withColumn("failed_rules", failed_rules())
    good = prepared_view(prepare(flagged.where(F.size("failed_rules") == 0).select(*RAW_COLUMNS)))
    bad = flagged.where(F.size("failed_rules") > 0).select(*RAW_COLUMNS, "failed_rules")
    return good, bad


def quarantine_summary(rentals: DataFrame) -> DataFrame:
    """Quarantined rentals per failed rule and day, to see when bad exports started.

    The day is that of the start time, or of the end time where the start doesn't parse, or NULL.
    """
    days = [day_of_valid_text(F.col(c), parse_rental_time(F.col(c))) for c in ("rental_start_time", "rental_end_time")]
    return (validate(rentals)[1].select(F.explode("failed_rules").alias("failed_rule"), F.coalesce(*days).alias("day"))
            .groupBy("failed_rule", "day").agg(F.count(F.lit(1)).alias("quarantined_rentals")))


def write_validation(rentals: DataFrame, validated_path: str, quarantine_path: str) -> None:
    """Write the rentals passing every row rule as the validated rental table (prepared rows) and
    the others, as given with their failed rules, as the quarantine table; both replace earlier
    contents. Every input row lands in exactly one of them."""
    good, bad = validate(rentals)
    write_table(good, validated_path)
    write_table(bad, quarantine_path)


def orphan_rentals(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, users: DataFrame) -> DataFrame:
    """Rental rows with at least one non-NULL key that matches no dimension row, with the sorted
    names ('location', 'user', 'vehicle') of the unknown ones.

    The unknown keys are found on distinct keys first, with the number of their rentals; only that set
    meets the rental rows, and never repeats one. See ``mark_matches`` for keys that many rentals share.
    """
    base = rentals.select(*RAW_COLUMNS, location_key(F.col("pickup_location")).alias("__loc_text"))
    checks = [("location", "__loc_text", locations.select(F.col("location_id").alias("k"))),
              ("user", "user_id", users.select(F.col("user_id").alias("k"))),
              ("vehicle", "vehicle_id", vehicles.select(F.col("vehicle_id").alias("k")))]
    marked = base
    for flag, column, known in checks:
        unknown = _key_counts(base, F.col(column)).where(F.col("k").isNotNull()).join(known, "k", "left_anti")
        marked = mark_matches(marked, unknown, column, f"__{flag}")
    missing = F.filter(F.array(*[F.when(F.col(f"__{flag}"), F.lit(flag)) for flag, _, _ in checks]),
                       lambda x: x.isNotNull())
    return (marked.withColumn("missing", missing).where(F.size("missing") > 0)
            .select(*RAW_COLUMNS, "missing"))


def duplicate_rentals(rentals: DataFrame) -> DataFrame:
    """Rental ids on more than one row, with their row count and number of distinct row versions.

    Repeated ids are found first from the id column alone, a narrow aggregation; only rows carrying
    such an id (a small share) are then grouped by their full contents, so full rows of the fact
    are never shuffled just to be counted once. A re-sent id reaches the final grouping as one row
    per version, however many copies arrived.
    """
    keyed = rentals.where(F.col("rental_id").isNotNull())
    repeated = (keyed.groupBy("rental_id").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("rental_id"))
    versions = (keyed.join(repeated, "rental_id", "left_semi")
                .groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (versions.groupBy("rental_id")
            .agg(F.sum("copies").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("versions"))
            .where(F.col("row_count") > 1))


def overlapping_rentals(prepared: DataFrame, bucket_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Rentals that start while another rental of the same vehicle is still running.

    ``earlier_overlaps`` counts the other rows of the vehicle whose ``[start, end)`` holds this
    rental's start; identical repeated rows count each other.
    """
    # Rentals without both times or with end <= start produce no events inside containing_counts.
    timed = (prepared.where(F.col("vehicle_id").isNotNull())
             .select("rental_id", "vehicle_id", "rental_start_time", "rental_end_time",
                     epoch_seconds(F.col("rental_start_time")).alias("start_s"),
                     epoch_seconds(F.col("rental_end_time")).alias("end_s")))
    counted = containing_counts(timed, "vehicle_id", "start_s", "end_s",
                                ["rental_id", "rental_start_time", "rental_end_time"], bucket_seconds,
                                out="earlier_overlaps")
    return (counted.where(F.col("earlier_overlaps") > 0)
            .select("rental_id", "vehicle_id", "rental_start_time", "rental_end_time", "earlier_overlaps"))


def vehicles_current(vehicles: DataFrame) -> DataFrame:
    """One row per non-NULL vehicle_id: its most recently updated registry version."""
    return registry.current_versions(vehicles)


# DuckDB statements of what the quality queries compute, over the raw inputs by table name. ------------


_RAW = ("rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location, "
        "total_amount")
_PARSED = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(rental_start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S') END AS ts_start,
    CASE WHEN regexp_full_match(rental_end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(rental_end_time, '%Y-%m-%d %H:%M:%S') END AS ts_end
  FROM rental_transactions),
flagged AS (
  SELECT *, list_filter([
      CASE WHEN ts_end IS NULL THEN 'bad_end_time' END,
      CASE WHEN ts_start IS NULL THEN 'bad_start_time' END,
      CASE WHEN ts_end < ts_start THEN 'end_before_start' END,
      CASE WHEN total_amount < 0 THEN 'negative_amount' END,
      CASE WHEN total_amount IS NULL THEN 'null_amount' END,
      CASE WHEN rental_id IS NULL THEN 'null_rental_id' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM parsed)
"""

INVALID_RENTALS_SQL = "WITH " + _PARSED + f"SELECT {_RAW}, failed_rules FROM flagged WHERE len(failed_rules) > 0"

RENTALS_VALIDATED_SQL = ("WITH " + _PARSED + ", ok_rows AS (SELECT * FROM flagged WHERE len(failed_rules) = 0), "
                         + prepared_sql("ok_rows") + """
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time, pickup_location, dropoff_location,
       total_amount, rental_duration_hours, rental_date FROM prepared
""")

ORPHAN_RENTALS_SQL = f"""
WITH f AS (
  SELECT *, list_filter([
    CASE WHEN pickup_location IS NOT NULL AND CAST(pickup_location AS VARCHAR) NOT IN
              (SELECT location_id FROM locations WHERE location_id IS NOT NULL) THEN 'location' END,
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
         THEN 'user' END,
    CASE WHEN vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)
         THEN 'vehicle' END], lambda x: x IS NOT NULL) AS missing
  FROM rental_transactions)
SELECT {_RAW}, missing FROM f WHERE len(missing) > 0
"""

DUPLICATE_RENTALS_SQL = f"""
SELECT rental_id, CAST(sum(n) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT {_RAW}, count(*) AS n FROM rental_transactions WHERE rental_id IS NOT NULL GROUP BY ALL)
GROUP BY rental_id HAVING sum(n) > 1
"""

# Brute force: every pair of rows of one vehicle.
OVERLAPPING_RENTALS_SQL = "WITH " + PREPARED_SQL + """,
v AS (SELECT row_number() OVER () AS rn, rental_id, vehicle_id, rental_start_time, rental_end_time FROM prepared
      WHERE vehicle_id IS NOT NULL AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL
        AND rental_end_time > rental_start_time)
SELECT r.rental_id, r.vehicle_id, r.rental_start_time, r.rental_end_time, CAST(count(*) AS BIGINT) AS earlier_overlaps
FROM v r JOIN v s ON r.vehicle_id = s.vehicle_id AND s.rn <> r.rn
  AND s.rental_start_time <= r.rental_start_time AND r.rental_start_time < s.rental_end_time
GROUP BY r.rn, r.rental_id, r.vehicle_id, r.rental_start_time, r.rental_end_time
"""

VEHICLES_CURRENT_SQL = r"""
SELECT active, vehicle_license_number, registration_name, license_type, expiration_date, permit_license_number,
       certification_date, vehicle_year, base_telephone_number, base_address, vehicle_id, last_update_timestamp,
       brand, vehicle_type
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY
        CASE WHEN regexp_full_match(last_update_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(last_update_timestamp, '%Y-%m-%d %H:%M:%S') END DESC NULLS LAST,
        active DESC NULLS LAST, vehicle_license_number DESC NULLS LAST, registration_name DESC NULLS LAST,
        license_type DESC NULLS LAST, expiration_date DESC NULLS LAST, permit_license_number DESC NULLS LAST,
        certification_date DESC NULLS LAST, vehicle_year DESC NULLS LAST, base_telephone_number DESC NULLS LAST,
        base_address DESC NULLS LAST, vehicle_id DESC NULLS LAST, last_update_timestamp DESC NULLS LAST,
        brand DESC NULLS LAST, vehicle_type DESC NULLS LAST) AS rn
      FROM vehicles WHERE vehicle_id IS NOT NULL)
WHERE rn = 1
"""


def _quality_sql() -> str:
    parts = []
    for table, key in INPUT_KEYS.items():
        parts.append(f"SELECT '{table}' AS table_name, 'null_key' AS rule, CAST(count(*) AS BIGINT) AS violations "
                     f"FROM {table} WHERE {key} IS NULL")
        parts.append(f"SELECT '{table}', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
                     f"(SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)")
    rules = {
        "bad_start_time": "ts_start IS NULL",
        "bad_end_time": "ts_end IS NULL",
        "end_before_start": "ts_end < ts_start",
        "null_amount": "total_amount IS NULL",
        "negative_amount": "total_amount < 0",
        "unknown_vehicle": "vehicle_id IS NOT NULL AND vehicle_id NOT IN "
                           "(SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)",
        "unknown_user": "user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)",
        "unknown_location": "pickup_location IS NOT NULL AND CAST(pickup_location AS VARCHAR) NOT IN "
                            "(SELECT location_id FROM locations WHERE location_id IS NOT NULL)",
    }
    for rule, cond in rules.items():
        parts.append(f"SELECT 'rental_transactions', '{rule}', CAST(count(*) AS BIGINT) FROM flagged WHERE {cond}")
    return "WITH " + _PARSED + "\n" + "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _quality_sql()
