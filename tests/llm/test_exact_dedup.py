import hashlib
import random
from collections import defaultdict

from hirelens.llm.exact_dedup import CuckooFilter, LiveTexts, find_copies

from . import odd_rows


def test_filter_finds_all_it_holds_and_forgets_what_is_deleted():
    rng = random.Random(4)
    held, filter = [rng.getrandbits(64) for _ in range(900)], CuckooFilter(256)
    assert all(filter.insert(key) for key in held) and all(key in filter for key in held)
    for key in held[:450]:
        filter.delete(key)
    assert all(key in filter for key in held[450:])
    assert sum(key in filter for key in held[:450]) < 10


def test_a_full_filter_is_built_anew_from_the_stored_keys():
    texts, digests = LiveTexts(), [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    for i, digest in enumerate(digests):
        texts.add(digest, (i,))
        texts.add(digest, (i - 1,))
    assert texts.filter.mask + 1 > 256
    assert all(texts.contents[digest] == ((i,), 2) for i, digest in enumerate(digests))
    assert texts.withdraw(digests[7]) and not texts.withdraw(digests[7])
    texts.add(digests[7], (1,))
    assert texts.contents[digests[7]] == ((1,), 1)


def test_copies_match_a_plain_grouping(spark):
    docs = odd_rows.documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256((r.text or "").encode()).hexdigest()].append(r.doc_id)
    rows = find_copies(docs).collect()
    assert len(rows) == docs.count()
    kept = defaultdict(int)
    for r in rows:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}
    assert find_copies(odd_rows.empty(spark)).count() == 0


def test_withdrawn_texts_leave_the_index(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    rows = find_copies(docs, withdrawn=docs.where("doc_id = 1")).orderBy("doc_id").collect()
    assert [(r.keep_id, r.kept) for r in rows] == [(None, False), (None, False), (3, True)]
