import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from hirelens.llm import fill_in_middle as fim

from . import odd_rows


def expected(doc_id, text):
    """Units listed one by one and put in order by hand."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(8)
    passage = "".join(rng.choice("abcDEF  \n,.é河🙂<>SPM") for _ in range(3000))
    mixes = ["".join(rng.choice(["a", "Zz", " ", "é", "🙂", passage[:700], "\0", "<S", "M>"]) for _ in range(60)) for _ in range(40)]
    return [*odd_rows.texts(), "a" * 200_000, "é" * 100_000, "x<M>y", "<P", passage, passage + "end", "start" + passage, *mixes]


def test_output_equals_that_of_listed_units(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit(0), "cuts": F.lit(0), "form": F.lit(0)})
    found = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("output"), F.col("form"))).collect()
    assert {tuple(r)[:-1] for r in found} == {(i, *expected(i, text)) for i, text in rows}
    assert {r.doc_id: r.back for r in found} == {i: text or "" for i, text in rows}
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_equal_passages_are_summarised_once():
    rng = random.Random(2)
    passage = bytes(rng.randrange(97, 123) if rng.random() < .8 else 32 for _ in range(40_000))
    memory, known = fim.Memory(), 0
    for start in (b"", b"some words before the same passage "):
        text = start + passage
        parts = list(fim.split_text(text, fim.chunk_ends(np.frombuffer(text, np.uint8)).tolist(), 0))
        assert b"".join(parts) == text and len(parts) > 30
        assert fim.Units(parts, memory).units[-1] == len(re.findall(rb"[A-Za-z]+|[^A-Za-z]", text))
        added, known = len(memory.summaries) - known, len(memory.summaries)
    assert added <= 2


def test_a_full_memory_starts_anew():
    memory = fim.Memory(limit=100)
    for i in range(50):
        assert memory[b"word %d." % i].characters == len(b"word %d." % i)
    assert len(memory.summaries) < 20


def test_rows_without_an_id_stay_plain_and_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text")], "doc_id long, text string")
    assert [(r.form, r.output) for r in fim.fill_in_middle(docs).collect()] == [("plain", "some text")]
    assert fim.fill_in_middle(odd_rows.empty(spark)).count() == 0
