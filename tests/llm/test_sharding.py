import zlib
from collections import defaultdict

import pytest

from hirelens.llm.sharding import assign_shards, longest_first

from . import odd_rows


def test_longest_units_go_first_to_the_least_loaded_shard():
    assert longest_first([2, 9, 4, 3, 3], 2) == [0, 0, 1, 1, 1]
    assert longest_first([], 3) == []


@pytest.mark.parametrize("units", [4, 8192])
def test_every_row_has_a_place_and_equal_texts_share_a_shard(spark, units):
    docs = odd_rows.documents(spark)
    rows = assign_shards(docs, 4, units).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len(t.encode()) + 1, zlib.crc32(t.encode())) for t in texts)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in shards.values())


def test_loads_are_nearly_equal(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', int(id % 977)) || id AS text")
    loads = [r.bytes for r in assign_shards(docs, 16).groupBy("shard").agg({"size": "sum"}).toDF("shard", "bytes").collect()]
    assert len(loads) == 16 and max(loads) - min(loads) < 0.01 * max(loads)


def test_an_empty_table_gives_no_rows(spark):
    assert assign_shards(odd_rows.empty(spark)).count() == 0
