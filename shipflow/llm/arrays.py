"""Arrow text columns as NumPy arrays: bytes, hashed words and hashed word n-grams.

The functions work on whole column slices at once, so a task spends a few
nanoseconds per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_CHUNK_WORDS = 200_000
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
POSITION_VALUES = mix(np.arange(1_001, 1_257, dtype=np.uint64)) | np.uint64(1)
#: Bytes that belong to words: ASCII letters and digits, and every non-ASCII byte.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        _powers = np.cumprod(np.full(size, _BASE, np.uint64))
        _inverses = np.cumprod(np.full(size, pow(_BASE, -1, _MASK + 1), np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column, and where each row starts, with the end last.

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, bytes, row starts. A longer row comes alone."""
    data, at = text_bytes(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end), whose starts and ends do not decrease."""
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _CHUNK_WORDS):
        s, e = starts[a : a + _CHUNK_WORDS], ends[a : a + _CHUNK_WORDS]
        first, size = s[0], int(e[-1] - s[0])
        _grow_powers(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[first : e[-1]]] * _powers[:size], out=sums[1:])
        out[a : a + _CHUNK_WORDS] = (sums[e - first] - sums[s - first]) * _inverses[s - first]
    return mix(out)


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as a binary column."""
    sizes = ends - starts
    at = np.concatenate([[0], np.cumsum(sizes)])
    flat = data[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(flat)])


class Words(NamedTuple):
    """Words of several rows in order; ``rows[i]`` is the first word of row i, with the end last."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Runs of word bytes in each row, by default of letters and digits."""
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    heads, tails = at[:-1][at[:-1] < len(data)], at[1:][at[1:] > 0] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, at))


def ngrams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's word n-grams in order, and where each row's begin, with the end last.

    A row of fewer than n words has one n-gram of all its words; a row without words has none.
    """
    counts = np.diff(rows)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    grams = np.zeros(len(hashes), np.uint64)
    for j in range(n):
        grams += padded[j : j + len(hashes)] * POSITION_VALUES[j]
    keep = np.arange(len(hashes)) + n <= np.repeat(rows[1:], counts)
    short = (counts > 0) & (counts < n)
    first, last = rows[:-1][short], rows[1:][short]
    if len(first):
        grams[first] = sum(np.where(first + j < last, padded[first + j], np.uint64(0)) * POSITION_VALUES[j] for j in range(n))
        keep[first] = True
    ends = np.concatenate([[0], np.cumsum(np.where(short, 1, np.maximum(counts - n + 1, 0)))])
    return mix(grams[keep]), ends
