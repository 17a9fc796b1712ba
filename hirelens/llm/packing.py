"""Training sequences by concatenation and cutting, placed by two passes of prefix sums.

The first pass tokenises every document once and keeps its ids with the number of tokens before it in
its partition. The token totals of the partitions, summed up in order, then give each partition's place
in one stream over all documents, and the second pass cuts that stream into fixed windows: a document
that crosses a boundary leaves one record on each side. Only the last sequence is short.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read, stored

SEQUENCE_TOKENS = 2048
END_ID = 1
WORDS_KEPT = 200_000
MARKS = frozenset(".,;:!?")
LAST_LATIN = "\u024f"

PIECES = ("doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def _ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, words_kept: int = WORDS_KEPT) -> Callable[[str], bytes]:
    """Text to token ids (little-endian unsigned 32-bit), remembering the ids of the first words it sees.

    A Python worker keeps its encoder from task to task; the frequent words are soon among the kept ones.
    For lower-casing tokenizers that drop white space and keep letters apart from punctuation, so that a
    text's ids are those of its words on end. Words of Latin letters, with or without a mark behind them,
    go straight to the tokenizer's model; all others take its whole path.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenize, known = tokenizer.model.tokenize, {}

    class Letters(dict):
        """Letters as the model spells them."""

        def __missing__(self, code: int) -> str:
            self[code] = tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
            return self[code]

    letters = Letters()

    def encode(text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        ids, others = {}, []
        for word in set(words).difference(known):
            run = word.lower()
            mark = run[-1:] if run[-1:] in MARKS else ""
            run = run.removesuffix(mark)
            if not run.isalpha() or max(run) > LAST_LATIN:
                others.append(word)
                continue
            for part in (run, mark):
                if part and part not in known and part not in ids:
                    ids[part] = _ids([token.id for token in tokenize(part.translate(letters))])
            if word != run:
                ids[word] = b"".join([known[part] if part in known else ids[part] for part in (run, mark) if part])
        if others:
            ids.update(zip(others, (_ids(x.ids) for x in tokenizer.encode_batch_fast(others, add_special_tokens=False))))
        if len(known) + len(ids) <= words_kept:
            known.update(ids)
        return b"".join([known[word] if word in known else ids[word] for word in words])

    return encode


def _tokenised(tokenizer_file: str, end_id: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, before = word_encoder(tokenizer_file), 0
        for batch in batches:
            for lo in range(0, len(batch), 500):
                rows = batch.slice(lo, 500)
                ids = [encode(text or "") + end for text in rows["text"].to_pylist()]
                tokens = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(tokens) - tokens
                before += int(tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["part"], pa.array(starts), pa.array(tokens), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "before", "doc_tokens", "ids"])

    return run


def _cut(length: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PIECES.split(", ")]
        for batch in batches:
            pieces = []
            for doc_id, at, tokens, ids in zip(*(batch[name].to_pylist() for name in ("doc_id", "at", "doc_tokens", "ids"))):
                start = 0
                while start < tokens:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, tokens - start)
                    piece = ids[4 * start:4 * (start + size)]
                    pieces.append((doc_id, start, size, piece, zlib.crc32(piece), tokens, sequence, offset))
                    start += size
            if pieces:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.binary() if name == "ids" else pa.int64())
                     for name, column in zip(names, zip(*pieces))], names)

    return run


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs`` (doc_id long, text) in sequences of ``length`` tokens.

    Each document's ids are followed by ``end_id``; a null text counts as an empty one and so leaves
    that id alone. Rows are packed one by one, repeated rows and null ids included. An empty table
    gives no pieces, and further columns of ``docs`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.spark_partition_id().alias("part"), "text")
    tokens = stored(docs.mapInArrow(_tokenised(tokenizer_file, end_id),
                                    "doc_id long, part int, before long, doc_tokens long, ids binary"), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    begins = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("begin"))
    # A row per input partition: small enough for one window and a broadcast.
    return (tokens.join(F.broadcast(begins), "part")
            .select("doc_id", (F.col("begin") + F.col("before")).alias("at"), "doc_tokens", "ids")
            .mapInArrow(_cut(length), PIECES))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens of the word-level vocabulary, each piece with its place."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, folder, "documents"), tokenizer_file).drop("ids")
