import re
from itertools import permutations
from math import factorial

from pyspark.sql import functions as F

from hirelens.llm import filter_audit

from . import odd_rows


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    conditions = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in earlier}
    return {letter for letter, fails in conditions.items() if fails}


def plain_audit(rows, labels):
    """Every order run one filter after another over (doc_id, text, part), sorted by doc_id."""
    seen, docs = set(), []
    for doc_id, text, part in rows:
        docs.append((part, failed(text, seen), labels.get(doc_id, (0, 0))))
        seen.add(text)
    out = {}
    for part in {part for part, _, _ in docs}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(fails, label) for p, fails, label in docs if p == part]
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                everyone = [fails for p, fails, _ in docs if p == part]
                removed_by[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in fails for fails in everyone) - len(gone), everyone.count({letter}),
                    sum(label[0] == 1 for _, label in gone), sum(label[1] == 1 for _, label in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def documents(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [*odd_rows.texts(), long, long, long + " 100 %", long.upper(), "a " * 150, "a " * 150, "été " * 3 + "ÀB", long + " end"]
    rows = [(i, text, ["en", "fr", None, ""][i % 4]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    labels = [(i, i % 3 and 1, None if i % 5 == 0 else i % 2) for i in range(0, len(rows), 2)]
    return docs, rows, labels


def test_each_step_equals_running_the_filters_one_after_another(spark):
    docs, rows, labels = documents(spark)
    found = filter_audit.audit_filters(docs.withColumns({"part": F.lit(1), "n": F.lit(2), "fails": F.lit(3)}),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    expected = plain_audit([(i, text or "", lang or "") for i, text, lang in rows], {i: (q, t) for i, q, t in labels})
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == expected


def test_orders_through_each_edge():
    edges = filter_audit.lattice(4)
    assert len(edges) == 4 * 2**3 and sum(paths for before, _, paths in edges if before == 0) == factorial(4)
    assert all(paths == factorial(before.bit_count()) * factorial(3 - before.bit_count()) for before, _, paths in edges)


def test_repeated_rows_and_an_empty_table(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, "x", "en"), (1, "x", "en"), (None, "x", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 2, 1, 1)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
