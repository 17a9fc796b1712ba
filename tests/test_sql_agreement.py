"""Every query that has a SQL statement of its result agrees with DuckDB over the same inputs."""

import pytest

from hirelens import queries
from hirelens.plans import amounts, checks, customers, drilldown, explore, fleet, jobs, layouts, profile, quality, serving, utilization

from .oracle import assert_same_rows, duck

CASES = [
    ("rentals_prepared", explore.RENTALS_PREPARED_SQL, 1e-9),
    ("rentals_with_vehicle", explore.RENTALS_WITH_VEHICLE_SQL, 1e-9),
    ("rentals_enriched", explore.RENTALS_ENRICHED_SQL, 1e-6),
    ("revenue_drilldown", drilldown.REVENUE_DRILLDOWN_SQL, 1e-9),
    ("vehicle_transfers", fleet.VEHICLE_TRANSFERS_SQL, 1e-9),
    ("suspect_amounts", amounts.SUSPECT_AMOUNTS_SQL, 1e-9),
    ("rentals_account_as_of", customers.RENTALS_ACCOUNT_AS_OF_SQL, 1e-9),
    ("location_revenue", explore.LOCATION_REVENUE_SQL, 1e-9),
    ("location_transactions", explore.LOCATION_TRANSACTIONS_SQL, 1e-9),
    ("location_amount_stats", explore.LOCATION_AMOUNT_STATS_SQL, 1e-9),
    ("location_unique_vehicles", explore.LOCATION_UNIQUE_VEHICLES_SQL, 1e-9),
    ("location_duration_revenue", explore.LOCATION_DURATION_REVENUE_SQL, 1e-9),
    ("location_kpi", explore.LOCATION_KPI_SQL, 1e-9),
    ("location_kpi_merge", explore.LOCATION_KPI_MERGE_SQL, 1e-9),
    ("vehicle_type_duration", explore.VEHICLE_TYPE_DURATION_SQL, 1e-9),
    ("daily_transactions", explore.DAILY_TRANSACTIONS_SQL, 1e-9),
    ("daily_revenue", explore.DAILY_REVENUE_SQL, 1e-9),
    ("daily_transactions_revenue", explore.DAILY_TRANSACTIONS_REVENUE_SQL, 1e-9),
    ("daily_kpi", explore.DAILY_KPI_SQL, 1e-9),
    ("user_spend_duration", explore.USER_SPEND_DURATION_SQL, 1e-9),
    ("user_spend_range", explore.USER_SPEND_RANGE_SQL, 1e-9),
    ("transaction_extremes", explore.TRANSACTION_EXTREMES_SQL, 1e-9),
    ("location_summary", explore.LOCATION_SUMMARY_SQL, 1e-9),
    ("user_summary", explore.USER_SUMMARY_SQL, 1e-9),
    ("geographic_performance", explore.GEOGRAPHIC_PERFORMANCE_SQL, 1e-9),
    ("vehicle_utilization", utilization.VEHICLE_UTILIZATION_SQL, 1e-9),
    ("vehicle_type_utilization", utilization.VEHICLE_TYPE_UTILIZATION_SQL, 1e-9),
    ("location_utilization", utilization.LOCATION_UTILIZATION_SQL, 1e-9),
    ("location_report", utilization.LOCATION_REPORT_SQL, 1e-6),
    ("user_report", utilization.USER_REPORT_SQL, 1e-6),
    ("quality_report", quality.QUALITY_REPORT_SQL, 0),
    ("invalid_rentals", quality.INVALID_RENTALS_SQL, 0),
    ("rentals_validated", quality.RENTALS_VALIDATED_SQL, 1e-9),
    ("orphan_rentals", quality.ORPHAN_RENTALS_SQL, 0),
    ("duplicate_rentals", quality.DUPLICATE_RENTALS_SQL, 0),
    ("overlapping_rentals", quality.OVERLAPPING_RENTALS_SQL, 0),
    ("vehicles_current", quality.VEHICLES_CURRENT_SQL, 0),
    ("table_profile", profile.TABLE_PROFILE_SQL, 1e-9),
    ("table_preview", profile.TABLE_PREVIEW_SQL, 1e-9),
]


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, sql, rel):
    assert_same_rows(getattr(queries, name)(spark, sf001), duck(sf001), sql, rel)


MORE = [
    ("top_location", serving.TOP_LOCATION_ANSWER_SQL),
    ("top_vehicle_type", serving.TOP_VEHICLE_TYPE_ANSWER_SQL),
    ("top_customers", serving.TOP_CUSTOMERS_ANSWER_SQL),
    ("row_counts", profile.ROW_COUNTS_SQL),
    ("kpi_consistency_check", checks.KPI_CONSISTENCY_CHECK_SQL),
    ("vehicle_location_kpi_job", jobs.VEHICLE_LOCATION_KPI_JOB_SQL),
    ("user_transaction_kpi_job", jobs.USER_TRANSACTION_KPI_JOB_SQL),
    ("kpi_workflow_run", jobs.KPI_WORKFLOW_RUN_SQL),
    ("locations_by_state_write", layouts.LOCATIONS_BY_STATE_WRITE_SQL),
    ("users_by_year_write", layouts.USERS_BY_YEAR_WRITE_SQL),
    ("rentals_day_range", layouts.RENTALS_DAY_RANGE_SQL),
]


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_more_queries_match_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(queries, name)(spark, sf001), duck(sf001), sql)
