import pytest

from hirelens import queries
from hirelens.plans import kpis

from .oracle import assert_same_rows, duck

CASES = [
    ("location_performance", kpis.LOCATION_PERFORMANCE_SQL),
    ("vehicle_type_performance", kpis.VEHICLE_TYPE_PERFORMANCE_SQL),
    ("top_locations", kpis.TOP_LOCATIONS_SQL),
    ("top_vehicles", kpis.TOP_VEHICLES_SQL),
    ("daily_metrics", kpis.DAILY_METRICS_SQL),
    ("avg_transaction_value", kpis.AVG_TRANSACTION_VALUE_SQL),
    ("user_metrics", kpis.USER_METRICS_SQL),
    ("top_users", kpis.TOP_USERS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_kpi_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(queries, name)(spark, sf001), duck(sf001), sql)


def test_ranked_tables_are_ordered(spark, sf001):
    rows = queries.top_locations(spark, sf001).collect()
    revenue = [r.total_revenue for r in rows if r.total_revenue is not None]
    assert revenue == sorted(revenue, reverse=True)
    days = [r.rental_date for r in queries.daily_metrics(spark, sf001).collect()]
    assert days[0] is None and days[1:] == sorted(days[1:])
