"""Near-duplicate documents: SetSketch registers, banded, compared by likelihood and verified exactly.

1. Each text becomes its set of word shingles and a SetSketch of it: per register the least of the
   shingles' hashes as an exponential variable, on a logarithmic scale and truncated. Texts with equal
   sets form a class, which goes on as one document.
2. Bands of registers are hashed. Classes that share a band are candidates, and what candidates connect
   is a cluster.
3. Within a cluster, a document is compared with those not yet linked. Pairs whose registers all but
   rule out the wanted similarity are passed over; the others are counted on their full sets. A cluster
   too large for one task is cut into blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_spread
from .components import connected_components
from .tables import read, stored
from .words import chunks, mixed, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
# Links need 100 * intersection >= PERCENT * union, unless the caller asks for another percentage.
PERCENT = 85
# Registers of a band, and the probability with which a pair of just the wanted similarity may share no band.
BAND, MISSED = 7, 1e-4
BASE, RATE, TOP = 1.02, 20.0, 4095
# Shingles of one block of a cluster (8 bytes each).
BLOCK_SHINGLES = 2_000_000
# A pair is passed over if its registers are this many times (as a logarithm) likelier at some other similarity.
CERTAIN = 12.0

_rng = np.random.default_rng(85)
_BAND_KEYS = _rng.integers(1, 2**62, BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _larger(part: np.ndarray) -> np.ndarray:
    """Probability that a register is larger in one set, which has ``part`` of the union to itself beyond the other's."""
    return -np.log1p(-np.clip(part, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)


@lru_cache
def bands_for(percent: int) -> int:
    """How many bands find pairs of this similarity but for a share of ``MISSED``: 24 at 85 %, 39 at 80 %."""
    equal = 1 - 2 * _larger((1 - percent / 100) / 2)
    return math.ceil(math.log(MISSED) / math.log1p(-min(equal**BAND, 1 - MISSED)))


@lru_cache
def _factors(count: int) -> np.ndarray:
    return np.random.default_rng(86).integers(1, 2**62, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The SetSketch of a set, long enough to find pairs of this similarity. That of a union is the larger register of each."""
    factors = _factors(BAND * bands_for(percent))
    least = np.full(len(factors), ~np.uint64(0))
    for lo in range(0, len(shingles), 4096):
        np.minimum(least, (factors[:, None] * shingles[None, lo:lo + 4096]).min(axis=1), out=least)
    exponential = -np.log1p(-np.minimum((least.astype(float) + 0.5) / 2.0**64, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    bands = (sketch.reshape(-1, BAND).astype(np.uint64) * _BAND_KEYS).sum(axis=1)
    return mixed(bands * np.uint64(len(bands)) + np.arange(len(bands), dtype=np.uint64)).view(np.int64)


def may_link(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Which of ``others`` (sketches) can't be ruled out as partners of the sketch ``one``.

    For sets of known sizes, how often a register is larger in one of them depends on the similarity
    alone; the joint likelihood is taken at similarities from 0 to 1 and compared across ``percent``.
    """
    larger, smaller = (others < one).sum(axis=1), (others > one).sum(axis=1)
    similarity = np.concatenate([np.arange(0, percent, 5), np.linspace(percent, 100, 6)]) / 100
    share = (size / (size + sizes))[:, None]
    p, q = _larger(share - (1 - share) * similarity), _larger((1 - share) - share * similarity)
    likelihood = (larger[:, None] * np.log(p) + smaller[:, None] * np.log(q)
                  + (len(one) - larger - smaller)[:, None] * np.log(np.maximum(1 - p - q, 1e-9)))
    wanted = similarity >= percent / 100
    return likelihood[:, wanted].max(axis=1) >= likelihood.max(axis=1) - CERTAIN


def linked(ids: list[int], sets: list[np.ndarray], sketches: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """The links that hold the documents' components together: each member with the component's first."""
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(x) for x in sets])
    sizes = np.diff(np.concatenate([[0], ends]))
    inside = np.zeros(len(values), bool)
    left, links = np.arange(len(ids)), []
    while len(left):
        first, left = left[0], left[1:]
        queue = [first]
        while queue and len(left):
            one = queue.pop()
            own = places[ends[one] - sizes[one]:ends[one]]
            inside[own] = True
            near = np.flatnonzero(may_link(sketches[one], sizes[one], sketches[left], sizes[left], percent))
            found = []
            for i in near.tolist():
                other = left[i]
                common = int(np.count_nonzero(inside[places[ends[other] - sizes[other]:ends[other]]]))
                if 100 * common >= percent * (int(sizes[one]) + int(sizes[other]) - common):
                    found.append(i)
            inside[own] = False
            queue.extend(left[found].tolist())
            links.extend((ids[other], ids[first]) for other in left[found].tolist())
            left = np.delete(left, found)
    return links


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for lo, hi, data, offsets in chunks(texts):
        runs, starts = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        for a, b in zip(starts[:-1], starts[1:]):
            yield np.unique(runs[a:b])


def _sketched(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                rows = batch.slice(lo, 1000)
                sets = list(_sets(rows["text"]))
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    pa.array([band_keys(registers(x, percent)) if len(x) else [] for x in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"])

    return run


def _with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 1000):
            rows = batch.slice(lo, 1000)
            sets = list(_sets(rows["text"]))
            yield pa.RecordBatch.from_arrays([rows["node"], rows["root"], pa.array([x.tobytes() for x in sets], pa.binary())],
                                             ["node", "root", "shingles"])


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        links = linked(table["node"].to_pylist(), sets, np.array([registers(x, percent) for x in sets]), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return run


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each row of ``docs`` (doc_id long, text) with its component of near-duplicates, linked from this similarity on.

    Texts are compared by their distinct runs of five words; a shorter text is one run, and one without
    words (or null) is linked with nothing. ``component_id`` is the smallest doc_id that links lead to,
    and the row that has it is ``kept``. Rows that share a doc_id count as one document. A row without id
    stays only where no row of an equal set has one. Further columns are left out; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(docs.mapInArrow(_sketched(percent), "doc_id long, n_shingles long, digest binary, bands array<bigint>"), "sketches")
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    bands = (rows.join(classes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi")
             .select(F.col("doc_id").alias("node"), F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    candidates = bands.join(shared, "band").select(F.col("node").alias("a"), "b")
    clusters = connected_components(candidates)
    clusters = stored(clusters.union(clusters.select("root", "root").distinct()), "clusters")

    sets = docs.join(clusters, docs["doc_id"] == clusters["node"]).select("node", "root", "text").mapInArrow(
        _with_sets, "node long, root long, shingles binary")
    sets = stored(sets, "shingles")
    blocks = (sets.groupBy("root").agg(F.sum(F.length("shingles") / 8).alias("total"))
              .select("root", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    links = (sets.join(blocks, "root")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("block", block)
             .select("node", "shingles", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .groupBy("root", "low", "high").applyInArrow(_links(percent), "a long, b long"))
    components = connected_components(links)

    return (lookup_spread(rows.drop("bands"), classes.join(components, "node", "left"), "digest")
            .withColumn("component_id", F.coalesce("root", "node", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, at a similarity of 0.85."""
    return near_copies(read(spark, folder, "documents"))
