"""Log-probabilities of texts under a hashed maximum-entropy model with class-factored softmax.

P(word | history) = P(class | history) * P(word | class). The class comes from a softmax over hashed
features of the history: the last word, the last two, and the words two and three back. Frequent words
belong to the group of documents they are most typical of, the most frequent ones have classes of their
own, and all other words share one.

The words of a class form a binary tree, split where half of the tokens lie on each side. The word comes
from one softmax per branch on its way, over the same features hashed together with the branch. Without
weights this is the word's smoothed share of the class, which rare words without a tree always have.

The weights are trained by rounds of distributed updates: every task goes through its own documents in
small steps from the shared weights, and each weight then moves by the mean of the tasks' changes,
weighted by how often each task met its feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read, stored
from .words import chunks, mixed, word_hashes

GROUPS, SINGLES = 16, 14
CLASSES = GROUPS + SINGLES + 2
OTHER, END_CLASS = CLASSES - 2, CLASSES - 1
FEATURE_BITS = 16
# Features that the branches use: the last word, the one two back, and the last two together.
BRANCH_FEATURES = [0, 1, 3]
# The branches' weights grow with the number of distinct training words, up to the second bound.
BRANCH_BITS = 16, 24
BLOCKS = 64
# A word is frequent with at least one of so many training tokens; there can't be more frequent words than that.
FREQUENT = 1 << 21
ROUNDS, STEP_TOKENS, RATE = 1, 4096, 0.3
BRANCH_STEP_TOKENS, BRANCH_RATE = 16384, 0.1
# At least so many copies of the weights are trained side by side, and two per core in larger clusters.
LEAST_COPIES = 16
_BUCKETS = 64
_END = np.uint64(0x51ED270B9F3C1A77)
_KEYS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text, then one end; and where each text's tokens begin."""
    words, bounds = word_hashes(data, offsets)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def histories(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the features of every token's history, a row per kind of feature."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    back = [np.where(place >= n, np.roll(words, n), np.uint64(n)) for n in (1, 2, 3)]
    return np.array([mixed(x) for x in (back[0] * _KEYS[0], back[1] * _KEYS[1], back[2] * _KEYS[2], mixed(back[0] * _KEYS[1] + back[1]))])


def history_features(history: np.ndarray) -> np.ndarray:
    """Rows of the class table for every token's history. Row 0 is always on and not among them."""
    return np.maximum((history >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), 1)


def log_classes(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability."""
    scores = weights.take(features[0], axis=0) + weights[0]
    for rows in features[1:]:
        scores += weights.take(rows, axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Trees:
    """A binary tree over the words of each class. Words are in order of class, then frequency, and a branch
    is named by the first word on its right, so that 0 names none. ``lengths`` counts the branches before each word."""

    leaves: np.ndarray
    lengths: np.ndarray
    links: np.ndarray
    odds: np.ndarray

    @classmethod
    def over(cls, classes: np.ndarray, counts: np.ndarray) -> Trees:
        n = len(classes)
        order = np.lexsort((-counts, classes))
        leaves = np.empty(n, np.int32)
        leaves[order] = np.arange(n)
        sums = np.concatenate([[0], np.cumsum(counts[order] + 0.5)])
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        # Each branch links to the next on its left and right; the classes' first branches follow at the end.
        links, odds, deeper = np.zeros(2 * n + CLASSES, np.int32), np.zeros(n, np.float32), np.zeros(n + 1, np.int16)
        lo, hi, link = bounds[:-1], bounds[1:], 2 * n + np.arange(CLASSES)
        while len(lo):
            several = hi - lo > 1
            lo, hi, link = lo[several], hi[several], link[several]
            middle = np.clip(np.searchsorted(sums, (sums[lo] + sums[hi]) / 2), lo + 1, hi - 1)
            links[link] = middle
            deeper[lo] += 1
            deeper[hi] -= 1
            odds[middle] = np.log((sums[hi] - sums[middle]) / (sums[middle] - sums[lo]))
            lo, hi, link = np.append(lo, middle), np.append(middle, hi), np.append(2 * middle, 2 * middle + 1)
        return cls(leaves, np.cumsum(deeper, dtype=np.int16)[leaves], links, odds)

    def longest_first(self, places: np.ndarray) -> np.ndarray:
        """The order in which ``ways`` takes words."""
        return np.argsort(-self.lengths[places], kind="stable")

    def ways(self, places: np.ndarray, classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Level by level, the branch before each word that still has one, and whether it turns right there.
        With the longest ways first, those are the first words of all."""
        leaf, branch = self.leaves[places], self.links[2 * len(self.leaves) + classes]
        while n := np.count_nonzero(branch):
            leaf, branch = leaf[:n], branch[:n]
            right = leaf >= branch
            yield branch, right
            branch = self.links.take(2 * branch + right)


class Weights(NamedTuple):
    """A row per history feature and a column per class; and one weight per history feature and branch."""

    classes: np.ndarray
    branches: np.ndarray


def branch_features(history: np.ndarray, branch: np.ndarray, size: int) -> np.ndarray:
    """Places among ``size`` branch weights, a row per kind of feature."""
    return (((history ^ (branch.astype(np.uint64) * _KEYS[0])) * _KEYS[1]) >> np.uint64(65 - size.bit_length())).astype(np.int64)


def log_words(weights: np.ndarray, history: np.ndarray, trees: Trees, places: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural logarithm of each word's probability within its class."""
    order = trees.longest_first(places)
    history, sums, chance = history.take(order, axis=1), np.zeros(len(places)), np.empty(len(places))
    for branch, right in trees.ways(places[order], classes[order]):
        n = len(branch)
        score = trees.odds.take(branch) + weights.take(branch_features(history[:, :n], branch, len(weights))).sum(axis=0)
        against = np.where(right, -score, score)
        sums[:n] -= np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))
    chance[order] = sums
    return chance


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of their hash, with count and class; and the smoothed size of each class."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray
    tokens: int
    types: int
    trees: Trees

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in ``words``, and whether it is there at all."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words


def _group_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words, bounds = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    cells = np.bincount(text * _BUCKETS + (words >> np.uint64(58)).astype(np.int64), minlength=(len(bounds) - 1) * _BUCKETS)
    return np.sqrt(cells.reshape(-1, _BUCKETS) / np.maximum(np.diff(bounds), 1)[:, None])


def _centers(docs: DataFrame) -> np.ndarray:
    """Centres of groups of documents that use the same words, which keeps languages and subjects apart."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(list(_group_vectors(data, offsets)), pa.list_(pa.float64()))], ["use"])

    vectors = stored(docs.select("text").mapInArrow(run, "use array<double>"), "word-use").select(array_to_vector("use").alias("features"))
    if vectors.isEmpty():
        return np.zeros((1, _BUCKETS))
    return np.array(KMeans(k=GROUPS, seed=1, maxIter=8, initSteps=1).fit(vectors).clusterCenters())


def count_words(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of all tokens of ``docs`` as a table (token, n), and what every task has to know of them."""
    centers = _centers(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"]):
                words, starts = tokens(data, offsets)
                vectors = _group_vectors(data, offsets)
                nearest = ((centers ** 2).sum(axis=1) - 2 * vectors @ centers.T).argmin(axis=1)
                group = np.repeat(nearest, np.diff(starts))
                for g in np.unique(nearest):
                    found, n = np.unique(words[group == g], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), g, np.int32)),
                                                      pa.array(n)], ["token", "group", "n"])

    by_group = docs.select("text").mapInArrow(run, "token long, group int, n long")
    columns = [F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"g{g}") for g in range(GROUPS)]
    counts = stored(by_group.groupBy("token").agg(F.sum("n").alias("n"), *columns), "word-counts")
    total, types, *groups = counts.agg(F.sum("n"), F.count("*"), *[F.sum(f"g{g}") for g in range(GROUPS)]).first()
    total = total or 0
    frequent = counts.where(F.col("n") * FREQUENT >= total).toPandas().sort_values("token", key=lambda x: x.to_numpy().view(np.uint64))
    words, n = frequent["token"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    shares = frequent[[f"g{g}" for g in range(GROUPS)]].to_numpy(float) / np.maximum(np.array(groups, float), 1)
    classes = shares.argmax(axis=1) if len(words) else np.empty(0, np.int64)
    singles = [i for i in np.argsort(-n, kind="stable")[:SINGLES + 1] if words[i] != _END][:SINGLES]
    classes[singles] = GROUPS + np.arange(len(singles))
    classes[words == _END] = END_CLASS
    sizes = np.bincount(classes, n + 0.5, CLASSES)
    # All words without a class of their own, and half a token for each word that training never met.
    sizes[OTHER] = (total - n.sum()) + 0.5 * (types - len(n)) + 0.5
    if not len(words):
        words, n, classes = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, OTHER)
    return counts.select("token", "n"), Vocabulary(words, n, classes, sizes, total, types, Trees.over(classes, n))


def _learn_branches(own: np.ndarray, sums: np.ndarray, history: np.ndarray, trees: Trees,
                    places: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """One step of the branch weights. ``own`` holds each weight as a real part and the squares of its gradients as
    the imaginary one, so that one access to memory gets both. ``sums`` is all zeros before and after."""
    order = trees.longest_first(places)
    history = history.take(order, axis=1)
    for branch, right in trees.ways(places[order], classes[order]):
        at = branch_features(history[:, :len(branch)], branch, len(own)).ravel()
        before = own.take(at)
        score = trees.odds.take(branch) + before.real.reshape(-1, len(branch)).sum(axis=0)
        error = right - 1 / (1 + np.exp(-score))
        np.add.at(sums, at, np.tile(error, len(history)))
        # Places that occur repeatedly get the same value each time.
        step = sums.take(at)
        sums[at] = 0
        before.imag += step * step
        before.real += rate * step / np.sqrt(before.imag)
        own[at] = before


def _row_sums(change: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row among ``features``, how often it occurs, and the sum of its tokens' changes."""
    flat = features.ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")
    firsts = np.flatnonzero(np.diff(flat[order], prepend=-1))
    times, token = np.diff(firsts, append=len(flat)), order % len(change)
    sums = change.take(token[firsts], axis=0)
    # Most rows occur once and need no summing.
    several = times > 1
    if several.any():
        ends = np.cumsum(times[several])
        sums[several] = np.add.reduceat(change.take(token[np.repeat(several, times)], axis=0), ends - times[several], axis=0)
    return flat[order[firsts]], times, sums


def _trained(vocabulary, weights):
    """A task's changes to the weights, block by block, each row with the number of times it was met."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = weights.value.classes.copy(), vocabulary.value
        branches = weights.value.branches + np.complex64(1e-2j)
        sums = np.zeros(len(branches), np.float32)
        squares, met = np.full(len(own), 1e-2, np.float32), np.zeros(len(own), np.float32)
        for batch in batches:
            for _, _, data, offsets in chunks(batch["text"], 1 << 20):
                words, starts = tokens(data, offsets)
                at, there = known.places(words)
                target = np.where(there, known.classes[at], OTHER)
                history = histories(words, starts)
                features, inner, history = history_features(history), np.flatnonzero(there), history[BRANCH_FEATURES]
                for lo in range(0, len(inner), BRANCH_STEP_TOKENS):
                    part = inner[lo:lo + BRANCH_STEP_TOKENS]
                    _learn_branches(branches, sums, history[:, part], known.trees, at[part], target[part], BRANCH_RATE)
                for lo in range(0, len(words), STEP_TOKENS):
                    part, goal = features[:, lo:lo + STEP_TOKENS], target[lo:lo + STEP_TOKENS]
                    change = -np.exp(log_classes(own, part))
                    change[np.arange(len(goal)), goal] += 1
                    rows, times, step = _row_sums(change, part)
                    rows, times, step = np.append(rows, 0), np.append(times, len(goal)), np.vstack([step, change.sum(axis=0)])
                    squares[rows] += np.einsum("ij,ij->i", step, step) / CLASSES
                    own[rows] = own.take(rows, axis=0) + step * (RATE / np.sqrt(squares[rows]))[:, None]
                    met[rows] += times
        own -= weights.value.classes
        branches, branch_squares = branches.real - weights.value.branches, branches.imag
        for block in range(BLOCKS):
            rows, places = (slice(block * len(x) // BLOCKS, (block + 1) * len(x) // BLOCKS) for x in (own, branches))
            parts = own[rows] * met[rows, None], met[rows], branches[places] * branch_squares[places], branch_squares[places]
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "change": [b"".join(x.astype("<f4").tobytes() for x in parts)]})

    return run


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, change in zip(batch["block"].to_pylist(), batch["change"]):
            sums[block] = sums.get(block, 0) + np.frombuffer(change.as_buffer(), "<f4").astype(float)
    for block, total in sums.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "change": [total.astype("<f4").tobytes()]})


def copies_trained(docs: DataFrame, vocabulary, weights) -> DataFrame:
    """The changes to the broadcast ``weights`` by every task, as a table (block, change).

    Each task sends changes to all weights, however few texts it has. So the number of tasks follows the cluster
    and not the input, and each goes through several of the input's partitions.
    """
    copies = max(LEAST_COPIES, 2 * docs.sparkSession.sparkContext.defaultParallelism)
    return docs.select("text").coalesce(copies).mapInArrow(_trained(vocabulary, weights), "block int, change binary")


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Weights:
    """The weights learnt from all texts of ``docs``."""
    context = docs.sparkSession.sparkContext
    classes = np.zeros((1 << FEATURE_BITS, CLASSES), np.float32)
    classes[0] = np.log(vocabulary.sizes + 1e-3) - np.log(vocabulary.sizes.sum() + 1e-3)
    branches = np.zeros(1 << int(np.clip(vocabulary.types.bit_length(), *BRANCH_BITS)), np.float32)
    rows, places = len(classes) // BLOCKS, len(branches) // BLOCKS
    shared = context.broadcast(vocabulary)
    for _ in range(rounds):
        current = context.broadcast(Weights(classes, branches))
        changes = copies_trained(docs, shared, current).repartition(BLOCKS, "block").mapInArrow(_summed, "block int, change binary")
        classes, branches = classes.copy(), branches.copy()
        for row in changes.toLocalIterator():
            change, met, branch_change, branch_met = np.split(np.frombuffer(row.change, "<f4"),
                                                              np.cumsum([rows * CLASSES, rows, places]))
            classes[row.block * rows:(row.block + 1) * rows] += change.reshape(-1, CLASSES) / np.maximum(met, 1)[:, None]
            branches[row.block * places:(row.block + 1) * places] += branch_change / branch_met
    return Weights(classes, branches)


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_tokens``, ``n_known`` of them met in training, and the base-10
    log-probabilities ``base_score`` (single tokens by their smoothed counts) and ``score`` (the model).

    Null texts count as empty ones, whose only token is the end. Repeated rows and null ids keep rows of
    their own, and further columns are left out.
    """
    context = docs.sparkSession.sparkContext
    shared, table = context.broadcast(vocabulary), context.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counted, rare = np.log10(known.counts + 0.5), np.log10(max(known.sizes[OTHER], 0.5))
        for batch in batches:
            for lo, hi, data, offsets in chunks(batch["text"], 1 << 20):
                words, starts = tokens(data, offsets)
                at, there = known.places(words)
                target = np.where(there, known.classes[at], OTHER)
                history = histories(words, starts)
                features, chance = history_features(history), np.empty(len(words))
                inner, history = np.flatnonzero(there), history[BRANCH_FEATURES]
                for a in range(0, len(words), STEP_TOKENS):
                    part = log_classes(table.value.classes, features[:, a:a + STEP_TOKENS])
                    chance[a:a + STEP_TOKENS] = part[np.arange(len(part)), target[a:a + STEP_TOKENS]]
                for a in range(0, len(inner), BRANCH_STEP_TOKENS):
                    part = inner[a:a + BRANCH_STEP_TOKENS]
                    chance[part] += log_words(table.value.branches, history[:, part], known.trees, at[part], target[part])
                own = np.where(there, counted[at], 0.0)
                other = pa.array(words[~there].view(np.int64))
                ends = np.concatenate([[0], np.cumsum(~there)])[starts].astype(np.int32)
                total = lambda x: pa.array(np.add.reduceat(x, starts[:-1]))
                yield pa.RecordBatch.from_arrays([
                    *[batch[name].slice(lo, hi - lo) for name in ("doc_id", "row")], pa.array(np.diff(starts)),
                    total(there.astype(np.int64)), total(own), total(chance / np.log(10) - np.where(there, 0, rare)),
                    pa.ListArray.from_arrays(pa.array(ends), other)], ["doc_id", "row", "n_tokens", "found", "counted", "chance", "others"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(
        run, f"doc_id {kind}, row long, n_tokens long, found long, counted double, chance double, others array<bigint>"), "text-scores")
    # Words that aren't frequent are looked up in the whole table of counts; none of them is a hot key.
    others = (rows.select("row", F.explode("others").alias("token")).join(counts, "token", "left")
              .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest")))
    base = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.types + 1)))
    return (rows.drop("others").join(others, "row", "left").na.fill(0, ["more", "rest"])
            .select("doc_id", "n_tokens", (F.col("found") + F.col("more")).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("counted") + F.col("rest") - F.col("n_tokens") * base).alias("base_score"), (F.col("chance") + F.col("rest")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of those outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    training = docs.where(~held_out)
    counts, vocabulary = count_words(training)
    scores = score(docs, counts, vocabulary, train(training, vocabulary))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
