import random
import re

import numpy as np
import pytest

from hirelens.llm import similarity_join as join

from . import odd_rows
from .test_near_dedup import components, edited


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def linked(a, b, percent=90):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize("percent", [85, 90, 97])
def test_linked_sets_share_a_signature(percent):
    rng, pairs = np.random.default_rng(percent), 0
    for _ in range(3000):
        size = int(np.exp(rng.uniform(1.6, 7)))
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        gone, new = rng.integers(0, size * (100 - percent) // 100 + 2, 2)
        other = np.unique(np.concatenate([rng.permutation(one)[gone:], rng.integers(0, 2**64, new, dtype=np.uint64)]))
        if linked(set(one.tolist()), set(other.tolist()), percent) and len(np.setxor1d(one, other)):
            pairs += 1
            assert len(np.intersect1d(join.signatures(one, percent), join.signatures(other, percent)))
    assert pairs > 500


def test_tree_links_hold_together_what_all_pairs_link():
    rng = random.Random(5)
    sets = []
    for _ in range(40):
        base = [rng.getrandbits(64) for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 12)):
            base = [x if rng.random() > .02 else rng.getrandbits(64) for x in base]
            sets.append(np.unique(np.array(base, np.uint64)))
    rng.shuffle(sets)
    plain = [set(x.tolist()) for x in sets]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if linked(plain[a], plain[b])]
    found = join.tree_links(sets, np.zeros(len(sets), bool))
    assert set(found) <= {pair for a, b in pairs for pair in ((a, b), (b, a))}
    assert components(found, range(len(sets))) == components(pairs, range(len(sets)))


@pytest.mark.parametrize("block", [2_000_000, 700])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(join, "BLOCK_SHINGLES", block)
    rng = random.Random(9)
    texts = []
    for _ in range(6):
        text = " ".join(f"w{rng.randrange(5000)}" for _ in range(200))
        texts += [edited(text, rng.randrange(6), rng) for _ in range(8)]
        # A chain: neighbours are linked, its ends are not.
        for _ in range(8):
            text = edited(text, 3, rng)
            texts.append(text)
    docs = odd_rows.documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(1000 + i, text) for i, text in enumerate(texts)], "doc_id long, text string"))
    sets = {r.doc_id: shingles(r.text) for r in docs.distinct().collect() if r.doc_id is not None}
    links = [(a, b) for a in sets for b in sets if a < b and linked(sets[a], sets[b])]
    found = {r.doc_id: r for r in join.similar_documents(docs).collect() if r.doc_id is not None}
    assert {i: r.component_id for i, r in found.items()} == components(links, sets)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(x) for i, x in sets.items()}


def test_an_empty_table_gives_no_rows(spark):
    assert join.similar_documents(odd_rows.empty(spark)).count() == 0


def test_low_percentages_are_refused(spark):
    with pytest.raises(ValueError):
        join.similar_documents(odd_rows.empty(spark), 50)
