"""Plan shape: no Python evaluation, pruned scans, partial aggregation before shuffles, top-k by
TakeOrderedAndProject, and the fact reduced before it meets a growing dimension."""

import uuid

from hirelens import queries
from hirelens.operators.prepare import prepare
from hirelens.plans import fleet, kpis, serving
from hirelens.sources.tables import read_inputs


def inputs(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    t = read_inputs(spark, data_dir)
    t["prepared"] = prepare(t["rental_transactions"])
    return t


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_kpi_plans(spark, sf0001):
    t = inputs(spark, sf0001)
    frames = {
        "location_performance": kpis.location_performance(t["prepared"], t["locations"]),
        "vehicle_type_performance": kpis.vehicle_type_performance(t["prepared"], t["vehicles"]),
        "daily_metrics": kpis.daily_metrics(t["prepared"]),
        "user_metrics": kpis.user_metrics(t["prepared"], t["users"]),
    }
    for name in ["vehicle_utilization", "overlapping_rentals", "quality_report", "orphan_rentals"]:
        frames[name] = getattr(queries, name)(spark, sf0001)
    for name, df in frames.items():
        text = final_plan(df)
        assert "Python" not in text and "ArrowEval" not in text, name


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(kpis.daily_metrics(inputs(spark, sf0001)["prepared"]))
    read = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    joined = " ".join(read)
    assert "total_amount" in joined and "rental_start_time" in joined
    assert "vehicle_id" not in joined and "user_id" not in joined and "pickup_location" not in joined


def test_aggregation_is_partial_before_shuffle(spark, sf0001):
    text = plan(queries.location_summary(spark, sf0001))
    assert "partial_sum" in text and "Exchange hashpartitioning(pickup_location" in text


def test_vehicle_kpis_join_one_row_per_vehicle(spark, sf0001):
    t = inputs(spark, sf0001)
    text = plan(kpis.vehicle_type_performance(t["prepared"], t["vehicles"]))
    # The join input from the fact side is the per-vehicle aggregate, not the rental rows.
    join_at = text.find("Join")
    assert join_at > 0 and "HashAggregate(keys=[vehicle_id" in text[join_at:]


def test_top_k_uses_take_ordered(spark, sf0001):
    view = f"lp_{uuid.uuid4().hex[:8]}"
    queries.location_performance(spark, sf0001).createOrReplaceTempView(view)
    assert "TakeOrderedAndProject" in plan(serving.top_location(spark, view))


def test_a_key_set_is_broadcast_whole_only_below_a_counted_bound(spark):
    from hirelens.operators.joins import mark_matches
    rows = spark.range(0, 50_000).withColumnRenamed("id", "key")
    keys = spark.range(0, 1000).selectExpr("id AS k", "1L AS n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, large = (mark_matches(rows, keys, "key", "found", max_rows=n) for n in (1000, 999))
        assert "BroadcastHashJoin" in plan(small) and "SortMergeJoin" not in plan(small)
        assert "SortMergeJoin" in plan(large)
        assert small.where("found").count() == large.where("found").count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_drilldown_levels_repeat_no_customer(spark, sf0001):
    repeated = [line for line in plan(queries.revenue_drilldown(spark, sf0001)).splitlines() if "Generate explode" in line]
    assert repeated and not any("user_id" in line for line in repeated)


def test_enriched_rentals_meet_their_vehicle_without_location_columns(spark, sf0001):
    text = queries.rentals_enriched(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    last, first = [line for line in text.splitlines() if "Join LeftOuter" in line]
    assert "isnotnull(pickup_location" in last and "isnotnull(vehicle_id" in first


def test_daily_utilization_shuffles_no_single_days(spark):
    rentals = spark.createDataFrame([("v1", "2023-03-01 22:00:00", "2023-03-03 01:00:00")],
                                    "vehicle_id string, rental_start_time string, rental_end_time string")
    times = rentals.selectExpr("vehicle_id", "timestamp(rental_start_time) AS rental_start_time", "timestamp(rental_end_time) AS rental_end_time")
    periods = spark.sql("SELECT 'v1' AS vehicle_id, DATE'2023-01-01' AS commissioned_on, CAST(NULL AS DATE) AS withdrawn_on")
    daily = fleet.vehicle_daily_utilization(times, periods)
    shuffles = [line for line in plan(daily).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("day#" in line or "number#" in line for line in shuffles)
    assert daily.count() == 731
    assert {r.day: r.rented_seconds for r in daily.where("rented_seconds > 0").collect()} == {
        "2023-03-01": 7200, "2023-03-02": 86400, "2023-03-03": 3600}
