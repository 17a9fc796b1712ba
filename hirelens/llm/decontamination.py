"""Passages of a benchmark in documents, also edited ones: CGK walks, sampled, then exact edit distance.

A CGK walk reads a sequence of words with a pointer that each step, by a random bit for step and word,
stays or moves on, and writes down the word it sees. The walks of two sequences a few edits apart fall
back into step, so their edit distance becomes a Hamming distance, which sampled positions of the walk
can hash. Every item and every item-sized window of a text is hashed by several walks; where one agrees,
the edit distance is computed.

Items of similar length share their walks. Walks start at a few words of each item that are rare in the
benchmark, and in texts wherever one of these words occurs and no more words than there may be edits
are foreign to the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import chunks, mixed, word_hashes

# Edits allowed per word of an item, rounded down; shorter items are too common to tell anything.
EDIT_SHARE = 0.2
LEAST_WORDS = 5
WALKS, SAMPLED = 16, 3
# Windows of an item: from each of so many of its words, those that are rarest in the benchmark.
WINDOWS = 6
# Words of one block of items, which is what a task holds; a larger benchmark takes several passes.
BLOCK_WORDS = 2_000_000
_TABLE_BITS = 22


@dataclass(frozen=True)
class LengthClass:
    """Items of ``least`` to 1.5 times as many words. Per walk, the sorted keys of their windows, and of each
    key the item and the window's place in it."""

    least: int
    most: int
    keys: list[np.ndarray]
    items: list[np.ndarray]
    places: list[np.ndarray]


def _bits(words: np.ndarray, walk: int, part: int) -> np.ndarray:
    """Thirty-two random bits for each word: whether the pointer moves on in these steps of the walk."""
    factor = np.random.default_rng([walk, part]).integers(1, 2**62, dtype=np.uint64)
    return (words * (factor * np.uint64(2) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def _keys(words: np.ndarray, starts: np.ndarray, length: int, walk: int, bits: dict) -> np.ndarray:
    """The walk's key from each start, sampled at ``length`` steps or before."""
    sampled = np.sort(np.random.default_rng([length, walk]).choice(length, min(SAMPLED, length), replace=False))
    keys, at = np.zeros(len(starts), np.uint64), starts.copy()
    for step in range(sampled[-1] + 1):
        if step in sampled:
            keys = mixed(keys + words[at])
        if (walk, step // 32) not in bits:
            bits[walk, step // 32] = _bits(words, walk, step // 32)
        at += bits[walk, step // 32][at] >> np.uint32(step % 32) & np.uint32(1)
    return keys


def _rank(words: np.ndarray) -> np.ndarray:
    return words >> np.uint64(64 - _TABLE_BITS)


def _table(words: np.ndarray) -> np.ndarray:
    """A set of words that may hold a few more, for quick lookup."""
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_rank(words)] = True
    return table


class Benchmark:
    """Word hashes of the items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words, bounds = word_hashes(*_whole(pa.array(texts, pa.string())))
        parts = [(i, words[a:b]) for i, a, b in zip(ids, bounds[:-1], bounds[1:]) if b - a >= LEAST_WORDS]
        self.ids, self.items = [i for i, _ in parts], [x for _, x in parts]
        self.lengths = np.array([len(x) for x in self.items], int)
        self.edits = (self.lengths * EDIT_SHARE).astype(int)
        flat = np.concatenate([*self.items, np.empty(0, np.uint64)])
        self.known = _table(flat)
        self.pairs = _table(mixed(flat + np.repeat(np.arange(len(parts)), self.lengths).astype(np.uint64)))
        distinct, count = np.unique(flat, return_counts=True)
        rarity = count[np.searchsorted(distinct, flat)]
        begins = np.cumsum(self.lengths) - self.lengths
        anchors, self.classes, least = [np.empty(0, np.int64)], [], LEAST_WORDS
        while (self.lengths >= least).any():
            most = max(least, int(least * 1.5))
            items, starts = [], []
            for i in np.flatnonzero((self.lengths >= least) & (self.lengths <= most)):
                # A walk must end before the item does.
                open_to = rarity[begins[i]:begins[i] + self.lengths[i] - _steps(least) + 1]
                chosen = begins[i] + np.argsort(open_to, kind="stable")[:WINDOWS]
                starts.append(chosen)
                items.append(np.full(len(chosen), i))
            if items:
                starts, items, bits = np.concatenate(starts), np.concatenate(items), {}
                anchors.append(starts)
                keys = [_keys(flat, starts, _steps(least), walk, bits) for walk in range(WALKS)]
                order = [np.argsort(k, kind="stable") for k in keys]
                self.classes.append(LengthClass(least, most, [k[o] for k, o in zip(keys, order)], [items[o] for o in order],
                                                [(starts - begins[items])[o] for o in order]))
            least = most + 1
        self.anchors = _table(flat[np.concatenate(anchors)])

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where an item may begin in ``words``, and the item: pairs that agree in a walk, without repeats.
        ``bounds`` says where the texts begin; an item doesn't begin before the text of its window."""
        foreign = np.concatenate([[0], np.cumsum(~self.known[_rank(words)])])
        anchored = np.flatnonzero(self.anchors[_rank(words)])
        found, bits = [np.empty((0, 2), np.int64)], {}
        padded = np.concatenate([words, np.zeros(max([_steps(group.least) for group in self.classes], default=0), np.uint64)])
        for group in self.classes:
            edits = int(group.most * EDIT_SHARE)
            ends = np.minimum(anchored + max(1, _steps(group.least) - edits), len(words))
            starts = anchored[foreign[ends] - foreign[anchored] <= edits]
            for walk in range(WALKS if len(starts) else 0):
                keys = _keys(padded, starts, _steps(group.least), walk, bits)
                low, high = (np.searchsorted(group.keys[walk], keys, side) for side in ("left", "right"))
                hits = np.flatnonzero(high > low)
                count = (high - low)[hits]
                places = np.arange(count.sum()) + np.repeat(low[hits] - np.cumsum(count) + count, count)
                begin = np.repeat(starts[hits], count) - group.places[walk][places]
                text = bounds[np.searchsorted(bounds, starts[hits], "right") - 1]
                found.append(np.stack([np.maximum(begin, np.repeat(text, count)), group.items[walk][places]], axis=1))
        return self._plausible(words, np.unique(np.concatenate(found), axis=0))

    def _plausible(self, words: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Those around which enough words of the item occur for the allowed edits."""
        keep = np.zeros(len(found), bool)
        for lo in range(0, len(found), 10_000):
            begin, item = found[lo:lo + 10_000].T
            edits = self.edits[item]
            first = np.maximum(begin - edits, 0)
            length = np.minimum(begin + self.lengths[item] + 2 * edits, len(words)) - first
            owner = np.repeat(np.arange(len(item)), length)
            at = np.arange(len(owner)) + np.repeat(first - np.cumsum(length) + length, length)
            own = self.pairs[_rank(mixed(words[at] + item[owner].astype(np.uint64)))]
            keep[lo:lo + 10_000] = np.bincount(owner[own], minlength=len(item)) >= self.lengths[item] - edits
        return found[keep]


def _steps(least: int) -> int:
    """Steps of a walk over items of at least so many words; it never passes more words than steps."""
    return (least + 1) // 2


def _whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = list(chunks(texts, 1 << 62))
    return parts[0][2:] if parts else (np.empty(0, np.uint8), np.zeros(1, np.int64))


def nearest(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance between ``item`` and any stretch of ``text``, and where the first such ends."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in item:
        below = row + 1
        below[1:] = np.minimum(below[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(below - place) + place
    return int(row.min()), int(row.argmin())


def _found(benchmark: Benchmark):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lo, _, data, offsets in chunks(batch["text"]):
                words, bounds = word_hashes(data, offsets)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                checked: dict[tuple[int, int], int] = {}
                for start, item in benchmark.candidates(words, bounds).tolist():
                    doc = int(np.searchsorted(bounds, start, "right")) - 1
                    # A search covers all that begins within the allowed edits of its start.
                    if start < checked.get((doc, item), -1):
                        continue
                    pattern = benchmark.items[item]
                    edits = int(len(pattern) * EDIT_SHARE)
                    first = max(int(bounds[doc]), start - edits)
                    text = words[first:min(int(bounds[doc + 1]), start + len(pattern) + 2 * edits)]
                    distance, end = nearest(pattern, text)
                    checked[doc, item] = start + edits + 1
                    if distance <= edits:
                        length = nearest(pattern[::-1], text[:end][::-1])[1]
                        span = (distance, first + end - length - int(bounds[doc]), length)
                        best[doc, item] = min(best.get((doc, item), span), span)
                rows += [(lo + doc, benchmark.ids[item], *span, len(benchmark.items[item])) for (doc, item), span in sorted(best.items())]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0], pa.int64())), *[pa.array(x, pa.int64()) for x in columns[1:]]], names)

    names = ["doc_id", "item_id", "edits", "first_word", "n_words", "item_words"]
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) that hold a text of ``benchmark`` (item_id, text), at most
    ``EDIT_SHARE`` edited words apart, once per item with the closest passage.

    ``first_word`` and ``n_words`` say where in the document it is. Words are compared without regard to
    the case of A to Z. Unedited passages are always found; edited ones with the probability that the
    number of walks gives. Items under ``LEAST_WORDS`` words, null and empty texts are found nowhere.
    Repeated rows and items are reported each; further columns are left out.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, item_id long, edits long, first_word long, n_words long, item_words long"
    found = spark.createDataFrame([], columns)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(Benchmark([r.item_id for r in rows], [r.text for r in rows]))
        found = found.union(docs.select("doc_id", "text").mapInArrow(_shared(shared), columns))
    return found


def _shared(benchmark):
    return lambda batches: _found(benchmark.value)(batches)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
