"""Merging batches, one of them replayed, ends equal to a full rebuild."""

import pytest
from pyspark.sql import functions as F

from hirelens.operators.prepare import prepare
from hirelens.plans import kpis, registry, upserts
from hirelens.sources.tables import read_input
from hirelens.sources.batches import read_batches


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def batches(spark, data_dir, n=3):
    rentals = read_input(spark, data_dir, "rental_transactions")
    part = F.pmod(F.xxhash64(*rentals.columns), F.lit(n))
    return rentals, [rentals.where(part == i) for i in range(n)]


def test_daily_upsert_with_replay_equals_rebuild(spark, sf0001, scratch):
    rentals, parts = batches(spark, sf0001)
    store = f"{scratch}/daily"
    upserts.apply_daily_batch(spark, parts[0], "b0", store)
    upserts.apply_daily_batch(spark, parts[1], "b1", store)
    upserts.apply_daily_batch(spark, parts[1], "b1", store)  # replay after a stop
    upserts.apply_daily_batch(spark, parts[2], "b2", store)
    assert rows(upserts.read_daily_store(spark, store)) == rows(kpis.daily_metrics(prepare(rentals)))


def test_user_upsert_with_replay_equals_rebuild(spark, sf0001, scratch):
    rentals, parts = batches(spark, sf0001)
    users = read_input(spark, sf0001, "users")
    store = f"{scratch}/users"
    for i, part in enumerate(parts):
        upserts.apply_user_batch(spark, part, f"b{i}", store)
        if i == 0:
            upserts.apply_user_batch(spark, part, "b0", store)
    assert rows(upserts.read_user_store(spark, store, users)) == rows(kpis.user_metrics(prepare(rentals), users))


def test_registry_upsert_never_lets_an_older_version_win(spark, sf0001, scratch):
    vehicles = read_input(spark, sf0001, "vehicles")
    latest = registry.current_versions(vehicles)
    older = vehicles.join(latest, list(vehicles.columns), "left_anti")
    store, merged = f"{scratch}/registry", f"{scratch}/merged"
    registry.upsert_vehicles(spark, latest, "1", store)
    registry.upsert_vehicles(spark, older, "2", store)   # older versions arrive later
    registry.upsert_vehicles(spark, latest, "1", store)  # replay
    assert rows(registry.read_registry(spark, store)) == rows(latest)
    registry.compact_registry(spark, store, merged)
    registry.upsert_vehicles(spark, older, "3", merged)
    assert rows(registry.read_registry(spark, merged)) == rows(latest)


def test_a_stop_while_a_batch_is_written_is_mended_by_its_replay(spark, sf0001, scratch):
    rentals, parts = batches(spark, sf0001)
    store = f"{scratch}/stopped"
    failing = F.udf(lambda amount: 1 / 0, "double")  # fails in the middle of the write
    for i, part in enumerate(parts):
        before = rows(upserts.read_daily_store(spark, store))
        with pytest.raises(Exception):
            upserts.apply_daily_batch(spark, part.withColumn("total_amount", failing("total_amount")), f"b{i}", store)
        assert rows(upserts.read_daily_store(spark, store)) == before
        upserts.apply_daily_batch(spark, part, f"b{i}", store)
    assert rows(upserts.read_daily_store(spark, store)) == rows(kpis.daily_metrics(prepare(rentals)))


def test_merged_batches_are_not_counted_again(spark, sf0001, scratch):
    rentals, parts = batches(spark, sf0001)
    users = read_input(spark, sf0001, "users")
    store, first, second = f"{scratch}/a", f"{scratch}/b", f"{scratch}/c"
    upserts.apply_user_batch(spark, parts[0], "2024-01-01", store)
    upserts.apply_user_batch(spark, parts[1], "b1", store)
    upserts.compact_user_store(spark, store, first)
    upserts.apply_user_batch(spark, parts[0], "2024-01-01", first)  # replay after the merge
    upserts.apply_user_batch(spark, parts[2], "b2", first)
    upserts.compact_user_store(spark, first, second)
    upserts.apply_user_batch(spark, parts[1], "b1", second)
    upserts.apply_user_batch(spark, parts[2], "b2", second)
    for path in (first, second):
        assert rows(upserts.read_user_store(spark, path, users)) == rows(kpis.user_metrics(prepare(rentals), users))


def test_a_batch_writes_only_the_days_it_holds(spark, sf0001, scratch):
    rentals = read_input(spark, sf0001, "rental_transactions")
    store = f"{scratch}/days"
    upserts.apply_daily_batch(spark, rentals, "all", store)
    before = set(read_batches(spark, store, upserts._store_schema("rental_date", kpis.DAILY_METRICS_SPEC)).inputFiles())
    upserts.apply_daily_batch(spark, rentals.where("rental_start_time LIKE '2024-03-%'"), "march", store)
    after = read_batches(spark, store, upserts._store_schema("rental_date", kpis.DAILY_METRICS_SPEC)).inputFiles()
    assert before < set(after)
    added = spark.read.parquet(*set(after) - before)
    assert {(r.rental_date or "2024-03")[:7] for r in added.collect()} == {"2024-03"}


def test_batch_ids_are_plain_names(spark, sf0001, scratch):
    with pytest.raises(ValueError):
        upserts.apply_daily_batch(spark, read_input(spark, sf0001, "rental_transactions"), "../other", scratch)
