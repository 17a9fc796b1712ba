import random
import re

import numpy as np
import pytest

import corpus_pipeline
from hirelens.llm import near_dedup
from hirelens.llm.components import connected_components

from . import odd_rows


def components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7), (None, 3)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    rng.shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links = [(a, b) for a, b in links if a is not None and a != b]
    expected = components(links, {x for link in links for x in link})
    assert {n: found.get(n, n) for n in expected} == expected


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(text, changes, rng):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [2_000_000, 900])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rng = random.Random(9)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(200)) for _ in range(6)]
    texts = [edited(text, rng.randrange(6), rng) for text in base for _ in range(12)]
    docs = odd_rows.documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(1000 + i, text) for i, text in enumerate(texts)], "doc_id long, text string"))
    rows = [r for r in docs.distinct().collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text) for r in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(links, sets)
    found = {r.doc_id: r for r in near_dedup.near_copies(docs).collect() if r.doc_id is not None}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(x) for i, x in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_the_corpus_keeps_no_pair_of_four_fifths_similarity(spark):
    rng = random.Random(4)
    texts, pairs = [], 150
    for _ in range(pairs):
        words = [f"w{rng.randrange(10**6)}" for _ in range(204)]
        # 200 runs each; 4 changed words, 5 runs each, leave 180 of 220 in common: 0.818.
        texts += [" ".join(words), " ".join("new" if i in (20, 60, 100, 140) else word for i, word in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 2 * pairs, 2))
    assert near_dedup.near_copies(docs).where("kept").count() == 2 * pairs


def test_sketches_merge_and_tell_similarity(spark):
    rng = np.random.default_rng(5)
    pool = rng.integers(1, 2**63, 4000, dtype=np.uint64)
    a, b, far = pool[:3000], pool[200:3200], pool[1500:]
    sketch = near_dedup.registers
    assert (np.maximum(sketch(a), sketch(b)) == sketch(np.union1d(a, b))).all()
    others = np.array([sketch(b), sketch(far)])
    assert near_dedup.may_link(sketch(a), len(a), others, np.array([len(b), len(far)])).tolist() == [True, False]


def test_an_empty_table_gives_no_rows(spark):
    assert near_dedup.near_copies(odd_rows.empty(spark)).count() == 0
