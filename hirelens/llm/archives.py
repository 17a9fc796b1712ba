"""Web archives (WARC): writing pages, and giving every record of a monolithic gzip file its own member.

A gzip file compressed as one stream can only be read from its beginning. The normaliser inflates such
a file once, writes each record as a gzip member of its own and leaves an index of offsets beside the
archive, so that any record can be read by itself.

Workers open the archives themselves, through Arrow: local paths and file:, hdfs:, s3: (or s3a:) and gs: addresses.
Files are named anew for each attempt of a task, and only the returned table says which ones count:
what a lost executor left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_spread
from ..session import fresh_work_dir
from .tables import read, stored

CAPTURED_AT = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    # Spark's name for the store that Arrow calls s3.
    return fs.FileSystem.from_uri(f"s3://{path[6:]}" if path.startswith("s3a://") else path)


def _opened(path: str, how: str):
    system, place = _located(path)
    return getattr(system, how)(place, **({"compression": None} if how != "open_input_file" else {}))


def _new_file(folder: str) -> str:
    system, place = _located(folder)
    system.create_dir(place, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}.warc.gz"


def _record(page_id: int | None, url: str | None, html: bytes, digest: bytes, refers_to: int | None, revisit: bool,
            captured_at: str) -> bytes:
    """One record. A revisit keeps the HTTP header, with the payload's length, but not the payload."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if revisit else http + html
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": captured_at,
            "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": name(refers_to)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:] if line)


def write_archives(pages: DataFrame, folder: str, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Write ``pages`` (page_id long, url, html) below ``folder``, a monolithic gzip file per partition.

    Of pages with equal html the one of the smallest page_id is written whole, as a response; the others
    are revisits that refer to it. Rows that repeat that page_id are responses too, and a null id is one
    only where no page of its group has an id. Null html counts as empty. Further columns are left out, and an
    empty table gives no archives. Returns the archives' paths.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    # Digests and ids find each page's first copy; whole pages meet it by their id, however many are equal.
    ids = stored(rows.select("digest", "page_id").distinct(), "page-digests")
    first = lookup_spread(ids, ids.groupBy("digest").agg(F.min("page_id").alias("first_id")), "digest").withColumnsRenamed(
        {"digest": "copy_digest", "page_id": "copy_id"})
    rows = rows.join(first, rows["page_id"].eqNullSafe(first["copy_id"]) & (rows["digest"] == first["copy_digest"]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if out is None:
                path, packer = _new_file(folder), zlib.compressobj(6, wbits=31)
                out = _opened(path, "open_output_stream")
            for page_id, url, html, digest, first in zip(*(batch[name].to_pylist() for name in
                                                           ("page_id", "url", "html", "digest", "first_id"))):
                out.write(packer.compress(_record(page_id, url, html.encode(), digest, first, page_id != first, captured_at)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(rows.mapInArrow(run, "path string"), "archives-written")


def _inflated(path: str) -> Iterator[bytes]:
    """The file's bytes in order, in pieces of a bounded size, whatever number of gzip members it has."""
    with _opened(path, "open_input_stream") as file:
        unpacker = zlib.decompressobj(wbits=31)
        while data := file.read(READ_BYTES):
            piece = None
            # A piece of full length may have more behind it that needs no further input.
            while data or piece and len(piece) == READ_BYTES:
                if unpacker.eof and data:
                    unpacker = zlib.decompressobj(wbits=31)
                piece = unpacker.decompress(data, READ_BYTES)
                yield piece
                data = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail
        if not unpacker.eof:
            raise EOFError(f"{path} ends within a gzip member")


def records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record of an inflated archive, one record in memory at a time."""
    held, pieces = bytearray(), iter(pieces)

    def filled(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while filled(lambda: b"\r\n\r\n" in held):
        start = held.index(b"\r\n\r\n") + 4
        headers = _headers(bytes(held[:start]))
        end = start + int(headers["Content-Length"]) + 4
        if not filled(lambda: len(held) >= end):
            raise EOFError("the archive ends within a record")
        yield headers, bytes(held[:end])
        del held[:end]
    if held.strip():
        raise ValueError("bytes outside any record")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive (``path``) below ``folder`` with a gzip member per record.

    Beside each new archive lies an index, ``<archive>.idx``: a JSON line with offset, length and id of
    each record. Returns the new archives' paths. Archives that are cut off or hold anything but records
    are an error.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                path, offset = _new_file(folder), 0
                with _opened(path, "open_output_stream") as out, _opened(f"{path}.idx", "open_output_stream") as index:
                    for headers, record in records(_inflated(source)):
                        packer = zlib.compressobj(6, wbits=31)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        entry = {"offset": offset, "length": len(member), "id": headers["WARC-Record-ID"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(_one_each(archives).mapInArrow(run, "path string"), "archives-normalised")


def _one_each(archives: DataFrame) -> DataFrame:
    """Archives dealt out over about as many tasks."""
    return archives.repartition(max(1, archives.count()))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, read by the offsets of their index.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for revisits; a response
    whose payload doesn't have the digest it states is an error.
    """
    number = lambda urn: int(urn[len("<urn:page:"):-1]) if len(urn) > len("<urn:page:>") else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows = []
            with _opened(path, "open_input_file") as archive, _opened(f"{path}.idx", "open_input_stream") as index:
                for entry in map(json.loads, index.read().splitlines()):
                    archive.seek(entry["offset"])
                    (headers, record), = records([zlib.decompress(archive.read(entry["length"]), wbits=31)])
                    start = record.index(b"\r\n\r\n") + 4
                    http, payload = record[start:-4].split(b"\r\n\r\n", 1)
                    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{headers['WARC-Record-ID']} in {path} doesn't have its digest")
                    rows.append({"page_id": number(headers["WARC-Record-ID"]), "payload_bytes": int(_headers(http)["Content-Length"]),
                                 "payload_digest": digest, "record_type": headers["WARC-Type"],
                                 "refers_to": number(headers["WARC-Refers-To"]) if revisit else None})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    return _one_each(archives).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to monolithic archives, normalised, and read back by offset."""
    written = write_archives(read(spark, folder, "pages"), fresh_work_dir(spark, "monolithic"))
    return read_archives(normalise(written, fresh_work_dir(spark, "warc")))
