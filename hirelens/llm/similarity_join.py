"""Links between documents that share nearly all their runs of words: an exact similarity join.

1. Each document becomes the set of its word runs, as hashes. Equal sets form a class, which goes on as one.
2. Hashes are dealt into more parts than two linked sets can differ in, so at least one part is the same in
   both. Documents that share a part's content are candidates, and what candidates connect is a cluster. No
   link leads out of a cluster, by the pigeonhole principle and not by chance.
3. Every document of a cluster is compared with the cluster's first one. Most are linked there and then.
4. The others meet those that they can still be linked with in a signature tree: each node has the bitmaps of
   its documents' hashes combined by OR, and the range of their sizes. Two nodes are compared from the top
   down, and passed over when their largest possible overlap is too small or all their documents are
   connected already. What is left is counted on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_spread
from .components import connected_components
from .tables import read, stored
from .words import chunks, mixed, shingle_hashes, word_hashes

SHINGLE_WORDS = 3
# Links need 100 * intersection >= PERCENT * union. Below LEAST_PERCENT, parts would be too small to tell texts apart.
PERCENT, LEAST_PERCENT = 90, 85
# A part with fewer hashes than this says too little about a text to make it a candidate.
STRONG = 2
# Hashes of one block of a cluster (8 bytes each); a task compares two blocks.
BLOCK_SHINGLES = 2_000_000
BITS, FANOUT, NODE_PAIRS = 4096, 8, 4096


class Parts(NamedTuple):
    """How sets of one range of sizes are dealt: where the parts begin, and how many may be weak."""

    key: int
    begins: np.ndarray
    spare: int


@lru_cache
def _parts(largest: int, percent: int) -> Parts | None:
    """The parts for linked pairs whose smaller set has up to ``largest`` hashes; None if only equal sets link."""
    differ = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    if not differ:
        return None
    spare = 2 + differ // 16
    count = differ + spare + 1
    return Parts(largest, np.array([-(-(i << 64) // count) for i in range(count)], np.uint64), spare)


def _ranges(size: int, percent: int) -> Iterator[Parts]:
    """The parts of a set's own range of sizes and, if a smaller partner may lie there, of the range below."""
    below, largest = 0, 0
    while largest < size:
        below, largest = largest, (largest + 1) * 100 // percent
    for bound in {largest, below if size <= below * 100 // percent else largest}:
        if parts := _parts(bound, percent):
            yield parts


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of which two linked, unequal sets share at least one; ``shingles`` is sorted and has no repeats.

    Linked sets agree in more parts than ``spare``. If all of these are weak, both sets have more than
    ``spare`` weak parts, and both are dealt again by other hashes.
    """
    keys = [np.empty(0, np.uint64)]
    for parts in _ranges(len(shingles), percent):
        hashes, deal = shingles, 0
        while True:
            places = np.append(np.searchsorted(hashes, parts.begins), len(hashes))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes))])
            strong = np.diff(places) >= STRONG
            content = (sums[places[1:]] - sums[places[:-1]])[strong]
            keys.append(mixed(content ^ np.uint64(parts.key << 16 | deal)))
            if np.count_nonzero(~strong) <= parts.spare:
                break
            deal += 1
            hashes = np.sort(mixed(shingles + np.uint64(deal)))
    return np.concatenate(keys).view(np.int64)


def overlap(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))


class Nodes(NamedTuple):
    """One level of a signature tree. ``excess`` is by how much a set can outnumber its bits."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    excess: np.ndarray


def signature_tree(sets: list[np.ndarray]) -> list[Nodes]:
    """Levels from the single sets up to one root; a node stands for ``FANOUT`` neighbours of the level below."""
    bits = np.empty((len(sets), BITS // 64), np.uint64)
    for i, shingles in enumerate(sets):
        flags = np.zeros(BITS, bool)
        flags[shingles % np.uint64(BITS)] = True
        bits[i] = np.packbits(flags).view(np.uint64)
    sizes = np.array([len(x) for x in sets])
    levels = [Nodes(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].bits) > 1:
        below, starts = levels[-1], np.arange(0, len(levels[-1].bits), FANOUT)
        levels.append(Nodes(np.bitwise_or.reduceat(below.bits, starts), np.minimum.reduceat(below.least, starts),
                            np.maximum.reduceat(below.most, starts), np.maximum.reduceat(below.excess, starts)))
    return levels


def may_link(nodes: Nodes, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes may hold a link, by the largest overlap that two of their sets can have."""
    common = np.bitwise_count(nodes.bits[a] & nodes.bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(nodes.excess[a], nodes.excess[b])
    largest = np.minimum(common, np.minimum(nodes.most[a], nodes.most[b]))
    return largest * (100 + percent) >= percent * (nodes.least[a] + nodes.least[b])


def tree_links(sets: list[np.ndarray], connected: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that, with those among ``connected`` sets, hold together every component; as pairs of positions."""
    # Near copies mostly share their least hash, which makes them neighbours in the tree.
    order = np.array(sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i]))))
    sets = [sets[i] for i in order]
    component = np.arange(len(sets))
    known = np.flatnonzero(connected[order])
    component[known] = known[:1]
    levels, links = signature_tree(sets), []
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            for i, j in zip(a.tolist(), b.tolist()):
                if component[i] != component[j] and (
                        (100 + percent) * overlap(sets[i], sets[j]) >= percent * (len(sets[i]) + len(sets[j]))):
                    links.append((int(order[i]), int(order[j])))
                    component[component == component[j]] = component[i]
            continue
        level -= 1
        nodes, step = levels[level], np.arange(FANOUT)
        a, b = np.broadcast_arrays(a[:, None, None] * FANOUT + step[:, None], b[:, None, None] * FANOUT + step)
        a, b = a.ravel(), b.ravel()
        valid = (b < len(nodes.bits)) & ((a < b) if level == 0 else (a <= b))
        a, b = a[valid], b[valid]
        starts = np.arange(0, len(sets), FANOUT**level)
        low, high = np.minimum.reduceat(component, starts), np.maximum.reduceat(component, starts)
        opened = (low[a] != high[b]) | (high[a] != low[b])
        a, b = a[opened], b[opened]
        # Neighbours last, so that they are looked at first: what they connect needs no further comparison.
        for group in (a != b, a == b):
            for lo in range(0, np.count_nonzero(group), NODE_PAIRS):
                one, two = a[group][lo:lo + NODE_PAIRS], b[group][lo:lo + NODE_PAIRS]
                left = may_link(nodes, one, two, percent)
                stack.append((level, one[left], two[left]))
    return links


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in chunks(texts):
        runs, starts = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
        for a, b in zip(starts[:-1], starts[1:]):
            yield np.unique(runs[a:b])


def _signed(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                rows = batch.slice(lo, 1000)
                sets = list(_sets(rows["text"]))
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                    pa.array([signatures(x, percent) for x in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "signatures"])

    return run


def _with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 1000):
            rows = batch.slice(lo, 1000)
            sets = [x.tobytes() for x in _sets(rows["text"])]
            yield pa.RecordBatch.from_arrays([rows["node"], rows["root"], pa.array(sets, pa.binary())], ["node", "root", "shingles"])


def _rated(percent: int):
    """``reach``: 2 for a document linked with its cluster's first, 1 for one that may be linked with such a one.

    One minus the similarity is a distance, so a link of a link is at most twice as far away as a link.
    """
    def reach(one: np.ndarray, first: np.ndarray) -> int:
        common = overlap(one, first)
        union = len(one) + len(first) - common
        return 2 if 100 * common >= percent * union else int(100 * common >= (2 * percent - 100) * union)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rated = [reach(np.frombuffer(one, np.uint64), np.frombuffer(first, np.uint64))
                     for one, first in zip(batch["shingles"].to_pylist(), batch["first"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in ("node", "root", "shingles")), pa.array(rated, pa.int32())],
                                             ["node", "root", "shingles", "reach"])

    return run


def _tree_links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table["node"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        links = tree_links(sets, table["reach"].to_numpy() == 2, percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})

    return run


def _cluster_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that hold the components of each cluster (node, root, shingles) together."""
    first = sets.where("node = root").select("root", F.col("shingles").alias("first")).dropDuplicates(["root"])
    rated = stored(lookup_spread(sets, first, "root").mapInArrow(_rated(percent), "node long, root long, shingles binary, reach int"),
                   "rated")
    size = F.length("shingles") / 8
    blocks = lambda reach: F.ceil(F.sum(F.when(reach, size).otherwise(0)) / BLOCK_SHINGLES).cast("int")
    left = (rated.groupBy("root").agg(blocks(F.col("reach") < 2).alias("open"), blocks(F.col("reach") == 1).alias("near"),
                                      blocks(F.col("reach") == 2).alias("done")).where("open > 0"))
    rows = lookup_spread(rated, left, "root").where("open > 0")
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    pair = lambda kind, one, other: F.struct(F.lit(kind).alias("kind"), one.alias("one"), other.alias("other"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    # Open documents meet each other; those that may be near also meet the ones linked with the cluster's first.
    among = F.transform(every("open"), lambda i: pair("open", F.least(own("open"), i), F.greatest(own("open"), i)))
    beside = F.transform(every("done"), lambda i: pair("near", own("near"), i))
    across = F.when(F.col("near") > 0, F.transform(every("near"), lambda i: pair("near", i, own("done"))))
    meets = F.when(F.col("reach") == 2, across).when(F.col("reach") == 1, F.concat(among, beside)).otherwise(among)
    return (rows.select("node", "root", "shingles", "reach", F.explode(meets).alias("pair"))
            .groupBy("root", "pair").applyInArrow(_tree_links(percent), "a long, b long")
            .union(rated.where("reach = 2 AND node != root").select("node", "root")))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Each row of ``docs`` (doc_id long, text) with the component that links of this similarity put it in.

    Texts are compared by their distinct runs of three words; a shorter text is one run, and one without
    words (or null) is linked with nothing. ``component_id`` is the smallest doc_id that links lead to. Rows
    that share a doc_id count as one document; rows without one are compared by equal sets only. Further
    columns are left out, and an empty table gives no rows. No link is missed, but for equal hashes.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(docs.mapInArrow(_signed(percent), "doc_id long, n_shingles long, digest binary, signatures array<bigint>"), "signatures")
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    signed = (rows.join(classes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi")
              .select(F.col("doc_id").alias("node"), F.explode("signatures").alias("signature")))
    shared = signed.groupBy("signature").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").drop("last")
    candidates = signed.join(shared, "signature").select(F.col("node").alias("a"), "b")
    clusters = connected_components(candidates)
    clusters = stored(clusters.union(clusters.select("root", "root").distinct()), "clusters")
    sets = stored(docs.join(clusters, docs["doc_id"] == clusters["node"]).select("node", "root", "text")
                  .mapInArrow(_with_sets, "node long, root long, shingles binary").where(F.length("shingles") > 0), "shingles")

    components = connected_components(_cluster_links(sets, percent))
    labelled = classes.join(components, "node", "left")
    return (lookup_spread(rows.drop("signatures"), labelled, "digest")
            .select("doc_id", "n_shingles", F.coalesce("root", "node", "doc_id").alias("component_id")))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that are linked at a similarity of 0.9."""
    return similar_documents(read(spark, folder, "documents"))
