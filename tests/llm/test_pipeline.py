import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

from . import odd_rows

# Columns that the stages could take for their own.
EXTRA = {name: name + " of the documents" for name in ("text_sha256", "toxicity", "kept_id", "node", "digest", "score", "kept")}
PASSAGE = odd_rows.sentence(901, 30)
# A made-up word that only toxic texts of this test hold.
INSULT = " gnarfling"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 plain documents, 20 toxic ones (60 to 79), copies of the first (80, 81), a near copy of the second (82), one with a benchmark
    passage (83), and a null text."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(7)
    plain = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(120)) for _ in range(84)]
    texts = [text + INSULT * (60 <= i < 80) for i, text in enumerate(plain)]
    texts[80] = texts[81] = texts[0]
    texts[82] = texts[1] + " more"
    texts[83] = texts[83] + " " + PASSAGE
    docs = spark.createDataFrame([*enumerate(texts), (84, None)], "doc_id long, text string")
    docs.withColumns({name: F.lit(value) for name, value in EXTRA.items()}).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(60 <= i < 80)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("stage,dropped", [("toxicity", set(range(60, 80))), ("exact copies", {0, 80}), ("near copies", {80, 81, 82}),
                                           ("benchmark passages", {83})])
def test_each_filter_drops_its_documents_and_keeps_all_columns(spark, folder, stage, dropped):
    docs = pipeline.read(spark, folder, "documents")
    kept = dict(pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    rows = kept.collect()
    assert {r.doc_id for r in rows} == set(range(85)) - dropped and len(rows) == 85 - len(dropped)
    assert all(r[name] == value for r in rows for name, value in EXTRA.items())


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept = set(range(85)) - set(range(60, 80)) - {0, 80, 82, 83}
    texts = {r.doc_id: r.text or "" for r in pipeline.read(spark, folder, "documents").collect() if r.doc_id in kept}
    found = {}
    for piece in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert found == {i: tokenizer.encode(text, add_special_tokens=False).ids + [1] for i, text in texts.items()}
