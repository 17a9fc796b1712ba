"""Exact deduplication through an index of live texts guarded by cuckoo filters.

Texts are spread over index partitions by digest. Each partition keeps a cuckoo filter in front of the
bucketed digests: a text that the filter doesn't know is new at once; a hit is verified against the
bucket's contents. Unlike a Bloom filter it forgets texts that are withdrawn. When an insertion finds
no room, the filter is built anew at twice the size from the stored keys.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored

# Distinct texts of one index partition, which bounds a task's memory to some 200 MB.
TEXTS_PER_PARTITION = 500_000


class CuckooFilter:
    """Sixteen-bit fingerprints in buckets of four; each key has two buckets it may live in."""

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 256):
        self.mask = buckets - 1
        self.cells = array("H", bytes(2 * self.SLOTS * buckets))

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key >> 48) or 1
        first = key & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def _find(self, bucket: int, mark: int) -> int:
        """The cell of ``bucket`` that holds ``mark`` (0: a free one), or -1."""
        start = bucket * self.SLOTS
        for cell in range(start, start + self.SLOTS):
            if self.cells[cell] == mark:
                return cell
        return -1

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return self._find(first, mark) >= 0 or self._find(second, mark) >= 0

    def insert(self, key: int) -> bool:
        """False if no room was found; the filter is then no longer complete and has to be resized."""
        mark, first, second = self._places(key)
        for bucket in (first, second):
            if (cell := self._find(bucket, 0)) >= 0:
                self.cells[cell] = mark
                return True
        bucket = second
        for move in range(self.MAX_MOVES):
            cell = bucket * self.SLOTS + move % self.SLOTS
            self.cells[cell], mark = mark, self.cells[cell]
            bucket ^= mark * 0x5BD1E995 & self.mask
            if (free := self._find(bucket, 0)) >= 0:
                self.cells[free] = mark
                return True
        return False

    def delete(self, key: int) -> None:
        """Forget one insertion of ``key``, which must have been inserted."""
        mark, first, second = self._places(key)
        cell = max(self._find(first, mark), self._find(second, mark))
        self.cells[cell] = 0


class LiveTexts:
    """Live digests with the row that stays and the number of copies."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.contents: dict[bytes, tuple[tuple, int]] = {}

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[-8:], "little")

    def add(self, digest: bytes, rank: tuple, copies: int = 1) -> None:
        """Count copies of a text; of all its copies the one of the largest rank stays."""
        key = self._key(digest)
        if key in self.filter and digest in self.contents:
            best, held = self.contents[digest]
            self.contents[digest] = (max(best, rank), held + copies)
            return
        self.contents[digest] = (rank, copies)
        if not self.filter.insert(key):
            self._resize()

    def withdraw(self, digest: bytes) -> bool:
        """Take a text with all its copies out of the index; False if it isn't there."""
        if self._key(digest) not in self.filter or digest not in self.contents:
            return False
        del self.contents[digest]
        self.filter.delete(self._key(digest))
        return True

    def _resize(self) -> None:
        buckets = 2 * (self.filter.mask + 1)
        while True:
            self.filter = CuckooFilter(buckets)
            if all(self.filter.insert(self._key(digest)) for digest in self.contents):
                return
            buckets *= 2


def _combined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest and batch, so that a text with countless copies doesn't crowd one partition."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        order = pc.sort_indices(table, [("doc_id", "ascending"), ("row", "ascending")], null_placement="at_start")
        table = table.take(order).group_by("digest", use_threads=False).aggregate(
            [("doc_id", "last"), ("row", "last"), ("row", "count")])
        yield from table.select(["digest", "doc_id_last", "row_last", "row_count"]).rename_columns(
            ["digest", "doc_id", "row", "copies"]).to_batches()


def _indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = LiveTexts()
    withdrawn = []
    for batch in batches:
        for digest, doc_id, row, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if copies:
                texts.add(digest, (doc_id is not None, doc_id or 0, row), copies)
            else:
                withdrawn.append(digest)
    for digest in withdrawn:
        texts.withdraw(digest)
    entries = iter(texts.contents.items())
    while part := [entry for entry, _ in zip(entries, range(50_000))]:
        yield pa.RecordBatch.from_arrays([
            pa.array([digest for digest, _ in part], pa.binary()),
            pa.array([rank[1] if rank[0] else None for _, (rank, _) in part], pa.int64()),
            pa.array([rank[2] for _, (rank, _) in part], pa.int64()),
            pa.array([copies for _, (_, copies) in part], pa.int64())], ["digest", "keep_id", "keep_row", "group_size"])


def find_copies(docs: DataFrame, withdrawn: DataFrame | None = None,
                texts_per_partition: int = TEXTS_PER_PARTITION) -> DataFrame:
    """Each row of ``docs`` (doc_id long, text) with its group of equal texts and whether it stays.

    Texts are equal when their bytes are (compared by SHA-256); a null text counts as an empty one. The
    row of the largest doc_id stays; of rows that share it, exactly one does, and a null id gives way to
    any other. Texts of ``withdrawn`` (text) leave the index: their rows have null keep_id and group_size
    and don't stay. Further columns of ``docs`` are left out; an empty table gives no rows.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("digest")
    rows = stored(docs.select(F.col("doc_id").cast("long"), digest, F.monotonically_increasing_id().alias("row")),
                  "copy-rows")
    partial = rows.select("digest", "doc_id", "row").mapInArrow(
        _combined, "digest binary, doc_id long, row long, copies long")
    if withdrawn is not None:
        gone = withdrawn.select(digest, F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long"))
        partial = partial.union(gone.distinct())
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     -(-rows.count() // texts_per_partition))
    live = partial.repartition(partitions, "digest").mapInArrow(
        _indexed, "digest binary, keep_id long, keep_row long, group_size long")
    return (rows.join(live, "digest", "left")
            .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: who stays, and how large each group is."""
    return find_copies(read(spark, folder, "documents"))
