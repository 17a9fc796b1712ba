"""The bucketed interval sweeps agree with brute force on random intervals, including intervals that
cross many bucket edges, end exactly on an edge, repeat exactly, or nest."""

import random

import pytest

from hirelens.operators.intervals import clip, containing_counts, union_seconds


def random_intervals(seed, n=300, keys=4, span=200, max_len=60):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        s = rng.randrange(span)
        e = s + rng.randrange(1, max_len)
        rows.append((f"k{rng.randrange(keys)}", s, e, i))
    rows += [rows[0], rows[1]]  # exact repeats
    rows.append(("k0", 10, 70, n + 1))  # ends on a bucket edge for bucket size 7 and 10
    return rows


def brute_union(rows):
    covered = {}
    for k, s, e, _ in rows:
        covered.setdefault(k, set()).update(range(s, e))
    return {k: len(v) for k, v in covered.items()}


def brute_containing(rows):
    out = []
    for idx, (k, s, e, i) in enumerate(rows):
        n = sum(1 for j, (k2, s2, e2, _) in enumerate(rows) if j != idx and k2 == k and s2 <= s < e2)
        out.append((k, s, e, i, n))
    return sorted(out)


@pytest.mark.parametrize("seed,bucket", [(1, 7), (2, 10), (3, 1000), (4, 1)])
def test_union_matches_brute_force(spark, seed, bucket):
    rows = random_intervals(seed)
    df = spark.createDataFrame(rows, "k string, s long, e long, i long")
    got = {r.k: r.rented_seconds for r in union_seconds(df, ["k"], "s", "e", bucket).collect()}
    assert got == brute_union(rows)


@pytest.mark.parametrize("seed,bucket", [(5, 7), (6, 10), (7, 1000), (8, 3)])
def test_containing_matches_brute_force(spark, seed, bucket):
    rows = random_intervals(seed, n=150)
    df = spark.createDataFrame(rows, "k string, s long, e long, i long")
    got = containing_counts(df, "k", "s", "e", ["s", "e", "i"], bucket, out="n").collect()
    assert sorted((r.k, r.s, r.e, r.i, r.n) for r in got) == brute_containing(rows)


def test_clip_drops_open_and_empty_intervals(spark):
    df = spark.createDataFrame([("a", 5, None), ("a", 1, 3), ("a", 8, 20), ("a", 4, 4), ("b", -5, 50)],
                               "k string, s long, e long")
    got = sorted(tuple(r) for r in clip(df, "s", "e", 0, 10).collect())
    assert got == [("a", 1, 3), ("a", 8, 10), ("b", 0, 10)]


def test_union_keeps_keys_without_intervals(spark):
    rows = [("a", 1, 5), ("a", 3, 9), ("b", None, 4), ("b", 6, 6), ("c", 2, None), ("c", 10, 12)]
    df = spark.createDataFrame(rows, "k string, s long, e long")
    got = {r.k: r.rented_seconds for r in union_seconds(df, ["k"], "s", "e", 4, keep_empty=True).collect()}
    assert got == {"a": 8, "b": 0, "c": 2}
    strict = {r.k: r.rented_seconds for r in union_seconds(df, ["k"], "s", "e", 4).collect()}
    assert strict == {"a": 8, "c": 2}


def test_prepare_rejects_impossible_times(spark):
    from hirelens.operators.prepare import prepare
    from hirelens.sources.schemas import RENTAL_TRANSACTIONS
    texts = ["2024-02-30 08:00:00", "2024-01-01 24:00:00", "2024-01-01 8:00:00", "2024-13-01 08:00:00",
             " 2024-01-01 08:00:00", "2024-01-01 08:00:00 ", "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(str(i), None, None, t, t, None, None, None) for i, t in enumerate(texts)],
                               RENTAL_TRANSACTIONS)
    got = {r.rental_id: r.rental_date for r in prepare(df).collect()}
    assert got == {"0": None, "1": None, "2": None, "3": None, "4": None, "5": None, "6": "2024-02-29"}


def test_containing_skips_open_and_empty_intervals(spark):
    rows = [("a", 0, 10, 1), ("a", 5, None, 2), ("a", 6, 6, 3), ("a", 7, 9, 4), ("a", None, 20, 5)]
    df = spark.createDataFrame(rows, "k string, s long, e long, i long")
    got = sorted((r.i, r.n) for r in containing_counts(df, "k", "s", "e", ["i"], 4, out="n").collect())
    assert got == [(1, 0), (4, 1)]


def test_an_interval_without_an_end_in_sight_costs_two_events(spark):
    # In buckets of a second, an event per bucket crossed would be a quarter of a trillion rows.
    far = 253_402_300_799
    rows = [("a", 0, far, 1), ("a", 5, 8, 2), ("a", 100, far, 3), ("a", far - 1, far, 4), ("b", 7, 9, 5)]
    found = containing_counts(spark.createDataFrame(rows, "k string, s long, e long, i long"), "k", "s", "e", ["i"], 1, out="n")
    assert sorted((r.i, r.n) for r in found.collect()) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 0)]
