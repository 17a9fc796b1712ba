import base64
import gzip
import hashlib
import json

import pytest

from hirelens.llm import archives
from hirelens.llm.archives import normalise, read_archives, records, write_archives

HTML = ["<p>a</p>", "<p>b</p>\r\n\r\nWARC/1.1\r\n", "", None, "é" * 300_000, "<p>a</p>", "<p>a</p>"]


def test_pages_come_back_from_the_rewritten_archives(spark, scratch):
    rows = [(i, f"http://example.org/{i}\r\nX: 1", html) for i, html in enumerate(HTML)] + [(None, None, "<p>a</p>"), (None, None, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    written = write_archives(pages, f"{scratch}/whole")
    rewritten = normalise(written, f"{scratch}/parts")
    found = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(rewritten).collect()), key=str)
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    expected = []
    for i, _, html in rows:
        payload, revisit = (html or "").encode(), first[html or ""] != i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((i, len(payload), digest, "revisit" if revisit else "response", first[html or ""] if revisit else None))
    assert found == sorted(expected, key=str)

    for path in [r.path for r in rewritten.collect()]:
        data, entries = open(path, "rb").read(), [json.loads(line) for line in open(f"{path}.idx")]
        assert sum(e["length"] for e in entries) == len(data)
        whole = list(records([gzip.decompress(data)]))
        assert whole == [next(records([gzip.decompress(data[e["offset"]:e["offset"] + e["length"]])])) for e in entries]


def test_a_cut_archive_is_an_error():
    with pytest.raises(EOFError):
        list(records([b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"]))


def test_no_pages_give_no_records(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(normalise(write_archives(pages, f"{scratch}/a"), f"{scratch}/b")).count() == 0


def test_a_payload_of_most_pages_and_columns_of_other_uses(spark, scratch):
    rows = [(i, "u", "<p>common</p>" if i % 4 else f"<p>{i}</p>", 1, 2, 3) for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int, first_id int, path int").repartition(4)
    found = read_archives(normalise(write_archives(pages, f"{scratch}/a"), f"{scratch}/b")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found) == [
        (i, "revisit", 1) if i % 4 and i > 1 else (i, "response", None) for i in range(400)]


@pytest.mark.parametrize("sizes", [[50_000_000], [0, 3, archives.READ_BYTES, 2 * archives.READ_BYTES + 5], [7] * 40])
def test_highly_compressed_files_are_inflated_piece_by_piece(scratch, sizes):
    with open(f"{scratch}/x.gz", "wb") as file:
        for size in sizes:
            file.write(gzip.compress(b"0" * size))
    pieces = [len(x) for x in archives._inflated(f"{scratch}/x.gz")]
    assert sum(pieces) == sum(sizes) and max(pieces) <= archives.READ_BYTES


def test_addresses_of_a_cluster_are_those_of_the_workers(monkeypatch):
    class Stub:
        FileSystem = type("FileSystem", (), {"from_uri": staticmethod(lambda path: path)})

    monkeypatch.setattr(archives, "fs", Stub)
    assert archives._located("s3a://bucket/pages") == "s3://bucket/pages" and archives._located("/data/pages") == "/data/pages"
