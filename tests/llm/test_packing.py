import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelens.llm.packing import pack, word_encoder

from . import odd_rows


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_by_word_equal_those_of_the_whole_text(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    # The control strings and odd spaces are made up to try the splitting into words.
    texts = ["It's  been\n\nso\tlong here\x1cand\x85there", "a<|endoftext|>b <|startoftext|> c", " ", "é ́x İΣ 12 34%"]
    encode = word_encoder(vocabulary, words_kept=20)
    for text in texts + [x for x in odd_rows.texts() if x]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_fill_the_sequences_and_give_back_every_id(spark, vocabulary):
    docs, tokenizer = odd_rows.documents(spark), Tokenizer.from_file(vocabulary)
    rows = pack(docs, vocabulary, length=64).collect()
    filled = defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        filled[r.sequence_id].append((r.offset, r.length))
    for sequence, pieces in filled.items():
        assert [offset for offset, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist()
        assert sequence == len(filled) - 1 or sum(n for _, n in pieces) == 64
    stream = b"".join(r.ids for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)))
    found = np.split(x := np.frombuffer(stream, "<u4"), np.flatnonzero(x == 1) + 1)[:-1]
    expected = [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()]
    assert sorted(y.tolist() for y in found) == sorted(expected)
    assert pack(odd_rows.empty(spark), vocabulary).count() == 0
