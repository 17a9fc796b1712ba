"""Documents rearranged for fill-in-the-middle training: prefix and suffix first, the middle last.

Texts are cut between units: a run of letters, or any other single character. To find the n-th unit, each
text is split into chunks where a rolling hash of its last bytes says so, which puts equal passages of
different texts into equal chunks. A chunk's summary (its units, its characters, and whether letters touch
its edges) is computed once and kept by the chunk's content, so shared passages cost a look-up. Adding up
the summaries finds the chunk that holds a cut; only that chunk is searched.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read
from .words import chunks, mixed

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 documents, how many stay as they are, and how many of the others start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

WINDOW = 16
CHUNK_MASK = np.uint64(0x1FF)  # a cut after one position in 512
LEAST_CHUNK, LARGEST_CHUNK = 128, 1 << 16
# Content of remembered chunks; a task that has seen more starts anew.
MEMORY_BYTES = 32 << 20

_UNIT = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xBF]")
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
_RUNS = bytes(97 if byte in _LETTERS else 32 for byte in range(256))
_INSIDE = bytes(range(0x80, 0xC0))  # bytes after the first of a character
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_KEYS = mixed(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.concatenate([[1], np.full(WINDOW - 1, _FACTOR, np.uint64)]).astype(np.uint64))


class Summary(NamedTuple):
    units: int
    characters: int
    letter_first: bool
    letter_last: bool


def summary(chunk: bytes) -> Summary:
    others = len(chunk.translate(None, _LETTERS + _INSIDE))
    return Summary(len(chunk.translate(_RUNS).split()) + others, len(chunk.translate(None, _INSIDE)),
                   chunk[0] in _LETTERS, chunk[-1] in _LETTERS)


class Memory:
    """Summaries by content: a chunk is known only if all its bytes are equal to one seen before."""

    def __init__(self, limit: int = MEMORY_BYTES):
        self.limit, self.held = limit, 0
        self.summaries: dict[bytes, Summary] = {}

    def __getitem__(self, chunk: bytes) -> Summary:
        known = self.summaries.get(chunk)
        if known is None:
            if self.held > self.limit:
                self.summaries, self.held = {}, 0
            known = self.summaries[chunk] = summary(chunk)
            self.held += len(chunk)
        return known


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which the last bytes' rolling hash asks for a cut, always between characters."""
    if len(data) <= WINDOW:
        return np.empty(0, np.int64)
    keys = _BYTE_KEYS[data]
    rolling = np.zeros(len(data) - WINDOW, np.uint64)
    for place in range(WINDOW):
        rolling += keys[place:place - WINDOW] * _POWERS[place]
    return np.flatnonzero(((mixed(rolling) & CHUNK_MASK) == 0) & ((data[WINDOW:] & 0xC0) != 0x80)) + WINDOW


def split_text(text: bytes, ends: list[int], start: int) -> Iterator[bytes]:
    """The chunks of a text that begins at ``start`` of the bytes that ``ends`` refer to."""
    begin = 0
    while begin < len(text):
        at = bisect_right(ends, start + begin + LEAST_CHUNK)
        end = min(ends[at] - start if at < len(ends) else len(text), begin + LARGEST_CHUNK, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        yield text[begin:end]
        begin = end


class Units:
    """Counts of a text's units and characters up to each of its chunks."""

    def __init__(self, parts: list[bytes], memory: Memory):
        self.parts, self.joined = parts, []
        self.units, self.characters = [0], [0]
        letter_before = False
        for part in parts:
            known = memory[part]
            self.joined.append(letter_before and known.letter_first)
            self.units.append(self.units[-1] + known.units - self.joined[-1])
            self.characters.append(self.characters[-1] + known.characters)
            letter_before = known.letter_last

    def characters_before(self, unit: int) -> int:
        """How many characters come before a unit, counted from 0; the unit after the last is the end."""
        if unit >= self.units[-1]:
            return self.characters[-1]
        at = bisect_right(self.units, unit) - 1
        part = self.parts[at]
        # A run that began in an earlier chunk isn't a unit of this one.
        begin = next(islice(_UNIT.finditer(part), unit - self.units[at] + self.joined[at], None)).start()
        return self.characters[at] + len(part[:begin].translate(None, _INSIDE))


def find_cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Units of each text, and the characters before two cuts that its two numbers choose among all places."""
    memory = Memory()
    for texts, *numbers in columns:
        rows = []
        one, two = (column.to_pylist() for column in numbers)
        for lo, hi, data, offsets in chunks(texts):
            ends, content = chunk_ends(data).tolist(), data.tobytes()
            for row, start, end in zip(range(lo, hi), offsets[:-1].tolist(), offsets[1:].tolist()):
                units = Units(list(split_text(content[start:end], ends, start)), memory)
                n = units.units[-1]
                places = sorted((x or 0) % (n + 1) for x in (one[row], two[row]))
                rows.append((n, *map(units.characters_before, places)))
        yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))],
                                         ["n", "first", "second"])


def _number(place: int, seed: int) -> Column:
    """Eight hexadecimal digits of a hash of the document's id, as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as training text ``output`` in one of three forms.

    ``plain`` is the text itself; ``psm`` marks prefix, suffix and middle in this order; ``spm`` puts the
    suffix first. ``n`` counts the text's units; ``prefix_chars`` and ``middle_chars`` are null for plain
    ones. Cuts and form depend on ``seed`` and doc_id only. Plain are empty and null texts, texts that hold a
    marker, rows without an id, and ``plain_percent`` of the rest. Repeated rows give repeated results;
    further columns are left out, and an empty table gives no rows.
    """
    cuts = F.arrow_udf(find_cuts, "struct<n: bigint, first: bigint, second: bigint>")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select("doc_id", text.alias("text"))
            .withColumn("cuts", cuts("text", _number(0, seed), _number(1, seed))))
    plain = ((F.col("text") == "") | F.col("text").rlike("<[PSM]>") | F.col("doc_id").isNull()
             | (_number(2, seed) % 100 >= 100 - plain_percent))
    form = F.when(plain, "plain").when(_number(3, seed) % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    return rows.withColumn("form", form).select(
        "doc_id", F.col("cuts.n").alias("n"), "form",
        F.when(F.col("form") != "plain", F.col("cuts.first")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that a document of this form was made from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with digests of the result and of the text rebuilt from it."""
    rows = fill_in_middle(read(spark, folder, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
