"""The scheduled jobs publish exactly the KPI tables, and a stopped refresh reruns to the same end."""

import pytest

from hirelens.operators.prepare import prepare
from hirelens.plans import jobs, kpis
from hirelens.sources.sinks import read_table
from hirelens.sources.tables import read_inputs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_jobs_publish_the_kpi_tables(spark, sf0001, scratch):
    t = read_inputs(spark, sf0001)
    counts = jobs.vehicle_location_job(spark, t["rental_transactions"], t["vehicles"], t["locations"], scratch)
    counts = counts.unionByName(jobs.user_transaction_job(spark, t["rental_transactions"], t["users"], scratch))
    prepared = prepare(t["rental_transactions"])
    direct = {
        "location_performance": kpis.location_performance(prepared, t["locations"]),
        "vehicle_type_performance": kpis.vehicle_type_performance(prepared, t["vehicles"]),
        "top_locations": kpis.top_locations(prepared, t["locations"]),
        "top_vehicles": kpis.top_vehicles(prepared, t["vehicles"]),
        "daily_metrics": kpis.daily_metrics(prepared),
        "avg_transaction_value": kpis.avg_transaction_value(prepared),
        "user_metrics": kpis.user_metrics(prepared, t["users"]),
        "top_users": kpis.top_users(prepared, t["users"]),
    }
    stored = {r.table_name: r.row_count for r in counts.collect()}
    assert set(stored) == set(direct)
    for name, df in direct.items():
        published = read_table(spark, f"{scratch}/{name}")
        assert published.columns == df.columns
        assert rows(published) == rows(df), name
        assert stored[name] == df.count()


def test_a_refresh_makes_two_passes_over_the_rentals(spark, sf0001, scratch):
    t = read_inputs(spark, sf0001)
    rentals, read = t["rental_transactions"], spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    jobs.kpi_workflow(spark, {**t, "rental_transactions": rentals.mapInArrow(counted, rentals.schema)}, scratch, "two_passes")
    assert read.value == 2 * rentals.count()


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_step", ["vehicle_location_job", "register_tables", "answer_and_export"])
def test_stopped_refresh_reruns_to_the_same_end(spark, sf0001, scratch, stop_step):
    t = read_inputs(spark, sf0001)

    def stop(step):
        if step == stop_step:
            raise Stop(step)

    database = f"rerun_{stop_step}"
    with pytest.raises(Stop):
        jobs.kpi_workflow(spark, t, scratch, database, on_step=stop)
    rerun = rows(jobs.kpi_workflow(spark, t, scratch, database))
    clean = rows(jobs.kpi_workflow(spark, t, scratch + "-clean", database + "_clean"))
    assert rerun == clean
    assert len(rerun) == 11
    answers = spark.read.option("header", True).csv(f"{scratch}/answers/top_customers").count()
    assert answers == 10
