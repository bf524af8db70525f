"""Hashes of words and word shingles, computed for whole Arrow batches of texts.

Words are runs of anything but the space and the characters 0x09 to 0x0D, with A to Z
lower-cased; all other characters are left as they are. Hashes have 64 bits and depend on
the words alone, so every task and every run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_CHUNK_BYTES = 1 << 20  # bytes of text hashed at a time, so that memory stays flat
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finalising step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _STEP))


_POWERS = _powers(1 << 12)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and where each text starts; NULL is empty."""
    texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(bounds, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and the index of each text's first word."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    space = _SPACE[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, space[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(before & ~space)
    hashes = np.empty(len(starts), np.uint64)
    powers, a = _POWERS, 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + _CHUNK_BYTES)))
        low, high = starts[a], starts[b] if b < len(starts) else len(data)
        own = starts[a:b] - low
        place = np.arange(high - low) - np.repeat(own, np.diff(own, append=high - low))
        letter = ~space[low:high]
        longest = int(place[letter].max()) + 1
        if longest > len(powers):
            powers = _powers(longest)
        place[~letter] = 0
        values = _BYTE[data[low:high]] * powers[place]
        values[~letter] = 0
        hashes[a:b] = np.add.reduceat(values, own)
        a = b
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle in reading order, and the index of each text's first one.

    A text with fewer than ``size`` words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    left = np.repeat(np.minimum(n_words, size), counts)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _STEP + np.where(left > k, padded[at + k], np.uint64(k))
    return mix(total), begin


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts have about ``most_bytes``, one row at least."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + most_bytes, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b
