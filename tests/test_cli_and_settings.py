from hirelens.__main__ import main, runnable_queries
from hirelens.session import MAX_SHUFFLE_PARTITIONS, input_bytes, scale_settings


def test_scale_settings_grow_with_input_and_stay_bounded():
    small = scale_settings(10 * 1024 ** 2)
    big = scale_settings(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    mid = scale_settings(1024 ** 4)
    assert 200 < int(mid["spark.sql.shuffle.partitions"]) < MAX_SHUFFLE_PARTITIONS
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.session.timeZone"] == "UTC"


def test_input_bytes_reads_metadata(spark, sf0001):
    assert input_bytes(spark, [f"{sf0001}/rental_transactions.parquet"]) > 0


def test_cli_lists_and_runs_queries(spark, sf0001, scratch, capsys):
    names = runnable_queries()
    assert {"location_performance", "top_customers", "kpi_workflow_run"} <= set(names)
    assert main(["query", "daily_metrics", "--inputs", sf0001, "--output", f"{scratch}/daily"]) == 0
    assert spark.read.parquet(f"{scratch}/daily").count() > 0


def test_cli_workflow_on_csv_exports(spark, sf0001, scratch, capsys):
    from hirelens.sources.schemas import INPUT_SCHEMAS
    from hirelens.sources.sinks import export_csv
    from hirelens.sources.tables import read_input
    for name in INPUT_SCHEMAS:
        export_csv(read_input(spark, sf0001, name), f"{scratch}/raw/{name}.csv")
    assert main(["workflow", "--inputs", f"{scratch}/raw", "--output", f"{scratch}/kpis",
                 "--database", "cli_csv_kpis"]) == 0
    printed = capsys.readouterr().out
    assert "top_customers" in printed and "location_performance" in printed
    from hirelens import queries
    stored = spark.sql("SELECT * FROM cli_csv_kpis.daily_metrics")
    direct = queries.daily_metrics(spark, sf0001)
    key = lambda r: (r.rental_date is None, r.rental_date or "")
    assert [r[:3] for r in sorted(stored.collect(), key=key)] == [r[:3] for r in sorted(direct.collect(), key=key)]


def test_a_job_needs_only_its_own_inputs(spark, sf0001, scratch, capsys):
    for name in ("rental_transactions", "users"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/raw/{name}.parquet")
    assert main(["job", "user_transaction_kpi_job", "--inputs", f"{scratch}/raw", "--output", f"{scratch}/kpis"]) == 0
    assert "user_metrics" in capsys.readouterr().out


def test_jobs_publish_to_a_folder_that_answers_queries(spark, sf0001, scratch, capsys):
    from hirelens import queries
    from hirelens.plans import jobs
    for name in jobs.JOBS:
        assert main(["job", name, "--inputs", sf0001, "--output", f"{scratch}/kpis"]) == 0
    stored = {r.table_name: r for r in jobs.published_tables(spark, f"{scratch}/kpis").collect()}
    assert set(stored) == set(jobs.KPI_TABLES)
    assert stored["top_users"].row_count == stored["user_metrics"].row_count > 0
    assert main(["answers", "--tables", f"{scratch}/kpis", "--database", "cli_answers"]) == 0
    assert "top_customers" in capsys.readouterr().out
    answers = jobs.published_answers(spark, f"{scratch}/kpis", "cli_answers").where("query_name = 'top_customers'")
    assert ([(r.place, r.label, r.value) for r in answers.orderBy("place").collect()]
            == [(i + 1, r.user_id, r.total_revenue) for i, r in enumerate(queries.top_customers(spark, sf0001).collect())])
