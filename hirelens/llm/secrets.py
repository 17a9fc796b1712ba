"""Secrets in texts, found through an inverted index of trigrams.

From each rule's pattern follow strings of which every match must hold one. They give a Boolean query over
trigrams: a string needs all of its trigrams, a rule needs one of its strings. For each block of texts the
trigrams that some rule asks for are posted with the texts that hold them; intersecting postings leaves few
candidates to run the pattern on. Rules whose matches need no such string scan every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import chunks

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters; shorter matches are dropped after they were found,
    so they still use up their text."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A longest run of at least 16 is what is left of all runs after dropping the short ones.
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Each looks at a character a bounded number of times, however long a text's words are.
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    # Taken from the start of its word, which may hold more before the token.
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]*?eyJ[A-Za-z0-9_-]{8})[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]++:[^\s/:@]++@"),
)

# Strings that stand for one pattern at most; longer lists are cut where they branch.
MOST_STRINGS = 32


def _product(parts: Iterable[set[str] | None]) -> set[str] | None:
    strings = {""}
    for part in parts:
        if part is None or len(strings) * len(part) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in part}
    return strings


def _inside(node: tuple, flags: int) -> tuple[list, int]:
    """The alternatives within a group or a repetition that occurs at least once, and their flags."""
    kind, value = str(node[0]), node[1]
    if kind == "SUBPATTERN":
        return [value[3]], (flags | value[1]) & ~value[2]
    if kind == "ATOMIC_GROUP":
        return [value], flags
    if kind.endswith("REPEAT") and value[0]:
        return [value[2]], flags
    return (value[1] if kind == "BRANCH" else []), flags


def _all_strings(node: tuple, flags: int) -> set[str] | None:
    """Everything that a part of a pattern can match, if that is a short list."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        # Without the ASCII flag, k and s also stand for letters outside ASCII in any case.
        varies = flags & re.IGNORECASE and not flags & re.ASCII and (value > 127 or chr(value) in "kKsS")
        return None if varies else {chr(value)}
    if kind == "IN":
        single = [_all_strings(item, flags) for item in value if str(item[0]) == "LITERAL"]
        return set().union(*single) if len(single) == len(value) <= MOST_STRINGS and None not in single else None
    if kind in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if kind.endswith("REPEAT"):
        low, high, part = value
        once = _product(_all_strings(item, flags) for item in part) if high <= 3 else None
        times = [_product([once] * n) for n in range(low, high + 1)] if once else [None]
        return None if None in times else set().union(*times)
    parts, flags = _inside(node, flags)
    found = [_product(_all_strings(item, flags) for item in part) for part in parts]
    return set().union(*found) if found and None not in found else None


def _string_sets(part: Iterable[tuple], flags: int) -> Iterator[set[str]]:
    """Sets of strings of which every match of a sequence holds one."""
    run = {""}
    for node in part:
        strings = _all_strings(node, flags)
        if strings is None:
            parts, inner = _inside(node, flags)
            best = [_best(_string_sets(alternative, inner)) for alternative in parts]
            if best and all(best):
                yield set().union(*best)
        run = _product([run, strings]) or strings or {""}
        yield run


def _best(sets: Iterable[set[str]]) -> set[str]:
    """That of the longest strings; none if all sets have a string without a trigram."""
    return max((x for x in sets if min(len(string.encode()) for string in x) > 2), default=set(),
               key=lambda x: (min(map(len, x)), -len(x)))


def mandatory_strings(pattern: str) -> list[str]:
    """Strings of which each match of ``pattern`` holds one, in any case of A to Z; none if there are no such."""
    parsed = re._parser.parse(pattern)
    strings = _best(_string_sets(parsed, parsed.state.flags))
    return sorted(x for x in strings if not any(y in x for y in strings - {x}))


def trigrams(string: str) -> frozenset[int]:
    folded = _FOLD[np.frombuffer(string.encode(), np.uint8)].astype(int)
    return frozenset((folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]).tolist())


class TrigramIndex:
    """Postings of a block of texts for the trigrams that ``rules`` ask for."""

    def __init__(self, rules: Iterable[Rule]):
        self.queries = {rule.kind: [trigrams(string) for string in mandatory_strings(rule.pattern)] for rule in rules}
        wanted = sorted(set().union(*(grams for query in self.queries.values() for grams in query)))
        self.rank = np.zeros(1 << 24, np.uint16)  # 0: no rule asks for it
        self.rank[wanted] = np.arange(1, len(wanted) + 1)
        self.postings: dict[int, np.ndarray] = {}
        self.size = 0

    def post(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.size, self.postings = len(offsets) - 1, {}
        if len(data) < 3:
            return
        folded = _FOLD[data].astype(np.int32)
        ranks = self.rank[folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]]
        found = np.flatnonzero(ranks)
        texts = np.searchsorted(offsets, found, "right") - 1
        inside = found + 3 <= offsets[texts + 1]
        pairs = np.unique(ranks[found[inside]].astype(np.int64) << 32 | texts[inside])
        ranks, texts = pairs >> 32, pairs & 0xFFFFFFFF
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        self.postings = {int(rank[0]): text for rank, text in zip(np.split(ranks, cuts), np.split(texts, cuts)) if len(rank)}

    def candidates(self, kind: str) -> np.ndarray:
        """Texts of the block that may match the rule, in order."""
        if not self.queries[kind]:
            return np.arange(self.size)
        found = [np.empty(0, np.int64)]
        for grams in self.queries[kind]:
            lists = sorted((self.postings.get(int(self.rank[gram]), found[0]) for gram in grams), key=len)
            rest = lists[0]
            for more in lists[1:]:
                rest = np.intersect1d(rest, more, assume_unique=True)
            found.append(rest)
        return np.unique(np.concatenate(found))


def _spans(rules: tuple[Rule, ...]):
    patterns = [(rule, re.compile(rule.pattern)) for rule in rules]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        for batch in batches:
            for lo, hi, data, offsets in chunks(batch["text"]):
                index.post(data, offsets)
                rows = batch.slice(lo, hi - lo)
                texts = [text or "" for text in rows["text"].to_pylist()]
                spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for order, (rule, pattern) in enumerate(patterns):
                    for i in index.candidates(rule.kind).tolist():
                        for match in pattern.finditer(texts[i]):
                            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                                spans[i].append((match.start(), order, match.end()))
                found = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(x)]
                         for x in spans]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(found, SPANS)], ["doc_id", "spans"])

    return run


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in characters, end exclusive) of every row of ``docs``.

    Matches of one rule don't overlap, those of several may; they are sorted by start, then in the order
    of the rules. Null and empty texts have no spans, repeated rows and null ids keep rows of their own,
    further columns are left out, and an empty table gives no rows.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _spans(rules), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                       "spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts of the base kinds, a digest of their spans, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin([rule.kind for rule in BASE_RULES]))
    return find_secrets(read(spark, folder, "documents")).select(
        "doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
