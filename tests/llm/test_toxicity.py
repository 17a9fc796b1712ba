import os

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import toxicity

from . import odd_rows


def test_held_out_documents_are_told_apart(spark, sf001):
    data = sf001[:-len("sf0.01")] + "sf0.1"
    scores = toxicity.document_toxicity(spark, data)
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").toPandas()
    bad, good = rows.score[rows.toxic == 1].to_numpy(), rows.score[rows.toxic == 0].to_numpy()
    assert (bad[:, None] > good).mean() > 0.95
    assert rows.toxic[rows.predicted == 1].mean() > 0.9
    assert rows.predicted[rows.toxic == 1].mean() > 0.78


def test_weights_are_few_and_fall_on_the_telling_word():
    texts = pa.array([odd_rows.sentence(i, 30) + (" vile" if i % 3 == 0 else "") for i in range(300)])
    batch = pa.RecordBatch.from_arrays([texts, pa.array([int(i % 3 == 0) for i in range(300)])], ["text", "toxic"])
    rows = [r for b in toxicity._feature_rows([batch]) for r in zip(b["toxic"].to_pylist(), b["features"].to_pylist())]
    model = toxicity.fit([np.frombuffer(x, "<u4").astype(np.int64) for _, x in rows], [y for y, _ in rows])
    scores = toxicity.score_texts(model, pa.array(["stone VILE river", "stone river", "", None]))
    assert scores[0] > 0.5 > scores[1:].max() and scores[2] == scores[3]
    assert len(model.features) < 600


def test_odd_rows_are_scored_alike_and_keep_their_columns(spark):
    docs = odd_rows.documents(spark)
    model = toxicity.train(docs.where("doc_id < 9").selectExpr("text", "int(doc_id % 2) AS toxic"))
    scored = toxicity.with_score(docs, model)
    assert sorted(scored.columns) == sorted(docs.columns) and scored.count() == docs.count()
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    nothing = toxicity.train(odd_rows.empty(spark).selectExpr("text", "1 AS toxic"))
    assert toxicity.with_score(docs, nothing).where("score <> 0.5").count() == 0


def test_null_labels_and_held_out_ids_are_no_training_rows(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id % 10 = 0 THEN NULL ELSE 1 END AS toxic")
    assert toxicity.training_rows(docs, labels).count() == labels.where(~toxicity.held_out()).where("toxic = 1").count()
    assert toxicity.training_rows(docs, labels, 7).count() == 7


def test_training_equals_plain_follow_the_regularised_leader():
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, 40, 8)) for _ in range(60)]
    labels = [int(5 in row or 6 in row) for row in rows]
    training = toxicity.Training(l1=0.5, epochs=3, least_texts=1, repeats=1)
    model = toxicity.fit(rows, labels, training)
    # One coordinate at a time, from the published update rule; 40 is the bias, without a penalty.
    z, n = dict.fromkeys(range(41), 0.0), dict.fromkeys(range(41), 0.0)

    def weight(i):
        l1 = 0.0 if i == 40 else 0.5
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - np.sign(z[i]) * l1) / (1.0 + np.sqrt(n[i]))

    for _ in range(3):
        for at in np.random.default_rng(0).permutation(60):
            features = [*rows[at].tolist(), 40]
            w = {i: weight(i) for i in features}
            gradient = 1 / (1 + np.exp(-sum(w.values()))) - labels[at]
            for i in features:
                step = np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])
                z[i], n[i] = z[i] + gradient - step * w[i], n[i] + gradient**2
    expected = {i: weight(i) for i in range(40) if weight(i)}
    assert dict(zip(model.features.tolist(), model.weights.tolist())) == {i: pytest.approx(w) for i, w in expected.items()}
    assert model.bias == pytest.approx(weight(40)) and 0 < len(expected) < 40
