"""All names of a database move to a new run together."""

import pytest

from hirelens.sources import catalog


def write_run(spark, root, run, value):
    for name in ("a", "b", "c"):
        spark.range(value).selectExpr("id", f"'{run}' AS made_by").write.parquet(catalog.run_folder(root, name, run))


def seen(spark, database):
    return {(name, r.made_by) for name in ("a", "b", "c") for r in spark.table(f"{database}.{name}").select("made_by").distinct().collect()}


def test_a_stop_inside_registration_leaves_all_names_on_the_earlier_run(spark, scratch, monkeypatch):
    names, database = ["a", "b", "c"], "switched"
    write_run(spark, scratch, "run-1", 3)
    catalog.prepare_names(spark, database, scratch, names)
    catalog.switch_run(spark, database, scratch, "run-1")
    first = {(name, "run-1") for name in names}
    assert seen(spark, database) == first

    write_run(spark, scratch, "run-2", 5)
    assert seen(spark, database) == first
    sql, statements = spark.sql, []
    for stop_at in range(1, 10):
        def stopping(statement):
            statements.append(statement)
            if len(statements) == stop_at:
                raise KeyboardInterrupt
            return sql(statement)

        statements.clear()
        with monkeypatch.context() as patched:
            patched.setattr(type(spark), "sql", lambda self, statement: stopping(statement))
            try:
                catalog.prepare_names(spark, database, scratch, names)
                catalog.switch_run(spark, database, scratch, "run-2")
            except KeyboardInterrupt:
                pass
            else:
                break
        assert seen(spark, database) == first
    assert stop_at > len(names) and seen(spark, database) == {(name, "run-2") for name in names}


def test_only_the_current_run_is_read(spark, scratch):
    for run in ("run-1", "run-2"):
        write_run(spark, scratch, run, 4)
    catalog.prepare_names(spark, "pruned", scratch, ["a", "b", "c"])
    assert spark.table("pruned.a").count() == 0
    catalog.switch_run(spark, "pruned", scratch, "run-2")
    plan = spark.table("pruned.a")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_id" in plan and "run_id" in plan.split("PartitionFilters", 1)[1]
    assert {r.made_by for r in spark.table("pruned.a").collect()} == {"run-2"}


def test_a_database_shows_one_folder(spark, scratch):
    write_run(spark, scratch, "run-1", 1)
    catalog.prepare_names(spark, "owned", scratch, ["a"])
    with pytest.raises(ValueError):
        catalog.prepare_names(spark, "owned", scratch + "-other", ["a"])
