"""Words and word shingles of whole texts as 64-bit hashes, an Arrow batch at a time.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z.  Hashing works on the batch's UTF-8
bytes with array operations, so its cost is a few nanoseconds a byte and its
memory is bounded by ``CHUNK`` plus one word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20

#: Bytes that part words: white space, or everything in ASCII but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
SYMBOLS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BYTE = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MUL = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _MUL
    h = (h ^ (h >> np.uint64(32))) * _MUL
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    p = np.full(n, _BASE, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start, with the end last; a null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the column in order, and each row's first word, with the end last."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside, value = ~between[data], np.where(between, np.uint64(0), _BYTE)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        to = max(k + 1, int(np.searchsorted(starts, starts[k] + CHUNK)))
        first, last = starts[k], starts[to] if to < len(starts) else len(data)
        own = starts[k:to] - first
        lens = np.diff(own, append=last - first)
        place = np.arange(last - first) - np.repeat(own, lens)
        out[k:to] = np.add.reduceat(value[data[first:last]] * _powers(int(lens.max()))[place], own)
        k = to
    return mix(out), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all runs of ``size`` words; of the whole sequence when it has fewer, of nothing when empty."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * _BASE + words[i:i + n]
    return mix(h + np.uint64(size))


class HashIndex:
    """Finds which of many hashes are in a small sorted array; a bit table settles most of them at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        bits = max(16, int(len(hashes)).bit_length() + 5)
        self.low = np.uint64((1 << bits) - 1)
        self.table = np.zeros(1 << bits, bool)
        self.table[self.hashes & self.low] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(at, place): the positions in ``hashes`` that are in the index, and the first place of each there."""
        at = np.flatnonzero(self.table[hashes & self.low])
        place = np.searchsorted(self.hashes, hashes[at])
        hit = place < len(self.hashes)
        hit[hit] = self.hashes[place[hit]] == hashes[at][hit]
        return at[hit], place[hit]
