import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.llm import decontamination
from hirelens.llm.decontamination import Benchmark, find_leaks, nearest

from . import odd_rows


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.lists(st.integers(0, 3), max_size=7), st.lists(st.integers(0, 3), max_size=9))
def test_nearest_stretch(item, text):
    found, end = nearest(np.array(item, int), np.array(text, int))
    assert found == min(distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))
    assert found == min(distance(item, text[a:end]) for a in range(end + 1))


def words(rng, n):
    return [f"w{int(3000 * rng.random() ** 3)}" for _ in range(n)]


def edited(passage, edits, rng):
    passage = list(passage)
    for _ in range(edits):
        at, kind = rng.randrange(len(passage)), rng.randrange(3)
        passage[at:at + (kind > 0)] = [f"x{rng.randrange(99)}"] * (kind < 2)
    return passage


def test_edited_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    items = [words(rng, rng.randrange(12, 70)) for _ in range(60)]
    rows, planted = [], {}
    for i in range(300):
        item, body = rng.randrange(len(items)), words(rng, 300)
        if i % 3:
            share = 0 if i % 3 == 1 else rng.choice([0.05, 0.1, 0.15])
            body[150:150] = edited(items[item], int(share * len(items[item])), rng)
            planted[i] = (item, share)
        rows.append((i, " ".join(body).upper() if i % 2 else "\n".join(body)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(99, None), (98, ""), (97, "w1 w1")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    unedited = {(i, item) for i, (item, share) in planted.items() if not share}
    assert unedited <= found.keys()
    assert all(found[x].edits == 0 and found[x].n_words == found[x].item_words for x in unedited)
    others = {(i, item) for i, (item, share) in planted.items() if share}
    assert len(others & found.keys()) >= 0.9 * len(others)
    assert {i for i, _ in found} <= planted.keys()


def test_large_benchmarks_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 40)
    docs = odd_rows.documents(spark)
    items = docs.where("doc_id BETWEEN 12 AND 20").selectExpr("doc_id AS item_id", "text")
    expected = docs.alias("d").join(items.alias("i"), F.expr("contains(d.text, i.text)")).count()
    assert find_leaks(docs, items).count() >= expected > 0


def test_empty_tables_give_no_rows(spark):
    none = odd_rows.empty(spark)
    docs = odd_rows.documents(spark)
    assert find_leaks(none, docs.selectExpr("1L AS item_id", "text")).count() == 0
    assert find_leaks(docs, none.selectExpr("doc_id AS item_id", "text")).count() == 0
    assert Benchmark([], []).candidates(np.arange(5, dtype=np.uint64), np.array([0, 5])).shape == (0, 2)
