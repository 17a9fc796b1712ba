import math
import re
from collections import Counter

import numpy as np
import pytest

from hirelens.llm import language_model as lm

from . import odd_rows


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


@pytest.mark.parametrize("frequent", [lm.FREQUENT, 20])
def test_base_scores_equal_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    docs = odd_rows.documents(spark)
    training = docs.where("doc_id % 2 = 0")
    counts, vocabulary = lm.count_words(training)
    rows = lm.score(docs, counts, vocabulary, lm.train(training, vocabulary)).collect()
    c = Counter(w for r in training.collect() for w in words(r.text))
    whole = sum(c.values()) + 0.5 * (len(c) + 1)
    expected = [(len(words(r.text)), sum(w in c for w in words(r.text)),
                 round(sum(math.log10((c[w] + 0.5) / whole) for w in words(r.text)), 4)) for r in docs.collect()]
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == sorted(expected)
    assert {r.train_tokens for r in rows} == {sum(c.values())}


def test_classes_and_their_words_add_up_to_one(spark):
    docs = odd_rows.documents(spark)
    counts, vocabulary = lm.count_words(docs)
    weights = lm.train(docs, vocabulary)
    features = np.random.default_rng(1).integers(1, 1 << lm.FEATURE_BITS, (4, 50))
    assert np.allclose(np.exp(lm.log_classes(weights.classes, features)).sum(axis=1), 1, atol=1e-4)
    own = np.bincount(vocabulary.classes, vocabulary.counts + 0.5, lm.CLASSES)
    assert np.allclose(own[vocabulary.classes], vocabulary.sizes[vocabulary.classes])


@pytest.fixture(scope="module")
def model(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    counts, vocabulary = lm.count_words(docs)
    return docs, counts, vocabulary, lm.train(docs, vocabulary)


def branches(vocabulary, place):
    """The way to one word, found by halving its class anew: each branch with whether the word lies to its right."""
    order = sorted(range(len(vocabulary.words)), key=lambda i: (vocabulary.classes[i], -vocabulary.counts[i], i))
    mine = [i for i, word in enumerate(order) if vocabulary.classes[word] == vocabulary.classes[place]]
    lo, hi, leaf, way = mine[0], mine[-1] + 1, order.index(place), []
    mass = np.concatenate([[0], np.cumsum(vocabulary.counts[order] + 0.5)])
    while hi - lo > 1:
        middle = next(i for i in range(lo, hi + 1) if mass[i] >= (mass[lo] + mass[hi]) / 2)
        middle = min(max(middle, lo + 1), hi - 1)
        way.append((middle, leaf >= middle, math.log((mass[hi] - mass[middle]) / (mass[middle] - mass[lo]))))
        lo, hi = (middle, hi) if leaf >= middle else (lo, middle)
    return way


def test_scores_equal_a_plain_implementation(spark, model):
    docs, counts, vocabulary, weights = model
    few = docs.orderBy(lm.F.length("text"), "doc_id").where("length(text) > 40").limit(3)
    expected = {}
    for row in few.collect():
        data = (row.text or "").encode()
        found, starts = lm.tokens(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
        history, total = lm.histories(found, starts), 0.0
        for i, word in enumerate(found):
            place = int(np.flatnonzero(vocabulary.words == word)[0])
            logits = weights.classes[0] + sum(weights.classes[lm.history_features(history)[k, i]] for k in range(4))
            logits = logits.astype(float)
            total += logits[vocabulary.classes[place]] - math.log(sum(math.exp(x) for x in logits))
            for branch, right, odds in branches(vocabulary, place):
                at = lm.branch_features(history[lm.BRANCH_FEATURES][:, i:i + 1], np.array([branch]), len(weights.branches))
                logit = odds + float(weights.branches[at].sum())
                total -= math.log(1 + math.exp(-logit if right else logit))
        expected[row.doc_id] = total / math.log(10)
    scores = {r.doc_id: r.score for r in lm.score(few, counts, vocabulary, weights).collect()}
    assert scores == pytest.approx(expected, rel=1e-4)


def test_words_of_a_class_add_up_to_one_and_depend_on_the_history(model):
    _, _, vocabulary, weights = model
    chances = []
    for seed in (1, 2):
        history = np.random.default_rng(seed).integers(1, 1 << 63, (3, 1)).astype(np.uint64)
        everywhere = np.repeat(history, len(vocabulary.words), axis=1)
        chances.append(np.exp(lm.log_words(weights.branches, everywhere, vocabulary.trees, np.arange(len(vocabulary.words)), vocabulary.classes)))
    for chance in chances:
        sums = np.bincount(vocabulary.classes, chance, lm.CLASSES)
        assert np.allclose(sums[np.unique(vocabulary.classes)], 1)
    assert not np.allclose(*chances)


def test_without_weights_a_word_has_its_share_of_the_class(model):
    _, _, vocabulary, weights = model
    n = len(vocabulary.words)
    chance = np.exp(lm.log_words(np.zeros_like(weights.branches), np.ones((3, n), np.uint64), vocabulary.trees, np.arange(n), vocabulary.classes))
    assert np.allclose(chance, (vocabulary.counts + 0.5) / vocabulary.sizes[vocabulary.classes], rtol=1e-4)


def test_changes_to_the_weights_do_not_grow_with_the_partitions(spark, model):
    docs, _, vocabulary, weights = model
    context, most = spark.sparkContext, max(lm.LEAST_COPIES, 2 * spark.sparkContext.defaultParallelism)
    few = docs.limit(200).repartition(3 * most)
    changes = lm.copies_trained(few, context.broadcast(vocabulary), context.broadcast(weights))
    assert changes.count() == most * lm.BLOCKS


def test_changes_of_a_row_are_summed_over_its_tokens():
    rng = np.random.default_rng(3)
    features, change = rng.integers(1, 40, (4, 50)), rng.normal(size=(50, lm.CLASSES))
    features[0, 0] = 50
    expected = np.zeros((51, lm.CLASSES))
    np.add.at(expected, features, change)
    rows, times, sums = lm._row_sums(change, features)
    assert np.array_equal(np.bincount(features.ravel(), minlength=51)[rows], times) and times.sum() == features.size
    assert np.allclose(sums, expected[rows])


def test_the_word_three_back_is_a_feature():
    words = np.array([[5, 1, 2, 3], [6, 1, 2, 3]], np.uint64)
    one, other = (lm.history_features(lm.histories(x, np.array([0, 4])))[:, 3] for x in words)
    assert (one != other).sum() == 1


def test_held_out_texts_are_likelier_than_by_counts(spark, sf001):
    rows = lm.document_scores(spark, sf001).where("held_out").toPandas()
    assert rows.score.sum() > 0.97 * rows.base_score.sum() and (rows.score <= 0).all()


def test_empty_tables(spark):
    none = odd_rows.empty(spark)
    counts, vocabulary = lm.count_words(none)
    weights = lm.train(none, vocabulary)
    assert lm.score(none, counts, vocabulary, weights).count() == 0
    assert lm.score(odd_rows.documents(spark), counts, vocabulary, weights).where("n_known > 0").count() == 0
