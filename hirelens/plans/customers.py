"""Customers over time: who comes back after the first month, KPIs under the current account details, and
rentals under the details of their own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import label, left_lookup
from ..operators.measures import finals, merged, needed_partials, partials
from ..operators.prepare import prepared_view
from . import kpis
from .grain import rollup

ACCOUNT_LABELS = ["first_name", "last_name", "email", "is_active"]


def customer_retention(prepared: DataFrame) -> DataFrame:
    """Customers and revenue per month of first rental and months since then.

    Rentals without a customer or a start day are left out. They are first reduced to a row per customer
    and month, so finding each customer's first month never gathers all rentals of a large account.
    """
    spec = {"total_revenue": "revenue"}
    names = needed_partials(spec)
    monthly = (prepared.where(F.col("user_id").isNotNull() & F.col("rental_date").isNotNull())
               .groupBy("user_id", F.substring("rental_date", 1, 7).alias("month")).agg(*partials(*names)))
    cohorts = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))

    def number(month: str):
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    return (cohorts.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers"), *merged(*names))
            .select("cohort_month", "months_since", "customers", *finals(spec)))


def current_accounts(versions: DataFrame) -> DataFrame:
    """The latest version of each account; of versions from the same time, that with the largest id."""
    latest = F.max_by(F.struct(*ACCOUNT_LABELS), F.struct("updated_at", "version_id")).alias("account")
    return versions.groupBy("user_id").agg(latest).select("user_id", "account.*")


def user_metrics_current_registry(prepared: DataFrame, versions: DataFrame) -> DataFrame:
    """The customer KPIs with one row per customer, however many versions the account has."""
    measures = rollup(prepared, ["user_id"], kpis.USER_METRICS_SPEC)
    return label(measures, current_accounts(versions), "user_id", "user_id", ACCOUNT_LABELS,
                 ["user_id", *ACCOUNT_LABELS, *kpis.USER_METRICS_SPEC])


def rentals_account_as_of(prepared: DataFrame, versions: DataFrame) -> DataFrame:
    """Each rental with the version of the customer's account that held at pickup, or NULLs if none did yet.

    A version holds until the next one of its account. Of versions from the same time that with the largest id
    holds, since the others end as they begin. A rental so meets one version at most.
    """
    order = Window.partitionBy("user_id").orderBy("updated_at", "version_id")
    since = F.col("updated_at").cast("timestamp")
    periods = versions.select("user_id", "version_id", *ACCOUNT_LABELS, since.alias("__since"), F.lead(since).over(order).alias("__until"))
    at = F.col("rental_start_time")
    holds = (F.col("__since") <= at) & (F.col("__until").isNull() | (at < F.col("__until")))
    return left_lookup(prepared_view(prepared), periods, "user_id", "user_id", when=holds).drop("__since", "__until")


# DuckDB statement of the rentals under their accounts.
RENTALS_ACCOUNT_AS_OF_SQL = "WITH " + kpis.PREPARED_SQL + """,
periods AS (SELECT *, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at, version_id) AS until FROM user_versions)
SELECT p.rental_id, p.user_id, p.vehicle_id, p.rental_start_time, p.rental_end_time, p.pickup_location, p.dropoff_location,
       p.total_amount, p.rental_duration_hours, p.rental_date, v.version_id, v.first_name, v.last_name, v.email, v.is_active
FROM prepared p LEFT JOIN periods v ON p.user_id = v.user_id AND p.rental_start_time >= v.updated_at
                                   AND (v.until IS NULL OR p.rental_start_time < v.until)
"""
