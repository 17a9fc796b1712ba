"""Words of whole text columns as 64-bit hashes, computed with numpy on Arrow's own buffers.

A word is a longest run of characters other than the space and the control characters tab to
carriage return; A to Z count as a to z. No Python string is made, so a batch costs a few passes over
its bytes. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_KEYS = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE_KEYS = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts on end, and where each text begins (with the end of the last)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of up to ``max_bytes`` together (a longer text is a run of its own): first
    row, row after the last, bytes, offsets. Bounds the working arrays, whatever the batch size."""
    data, offsets = text_bytes(texts)
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts in order, and where each text's words begin (with the end)."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * _powers_of(_BASE_INVERSE, len(data))[begins])
    return hashes, np.searchsorted(begins, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``width`` words inside one text, and where each text's runs begin.

    A text of fewer words has its whole sequence as its only run; one without words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    firsts = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    total = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    short = np.flatnonzero(length < width)
    for place in range(width):
        part = padded[firsts + place] * _PLACE_KEYS[place]
        part[short[length[short] <= place]] = 0
        total += part
    return mixed(total), starts
