"""Whole-column word hashing: numpy over the bytes of an Arrow text column, no per-word Python.

A word's hash is a polynomial in its bytes modulo 2**64 with a random value per byte, so equal
words get equal hashes wherever they stand. Prefix sums give all words of a column at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20131101).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = _BYTE_VALUES.copy()
FOLDED[65:91] = _BYTE_VALUES[97:123]
EXACT = _BYTE_VALUES

# Bytes that belong to words, for the two notions of a word used here: anything between ASCII
# white space, or runs of digits, letters and non-ASCII characters.
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE)
    down = np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the base and of its inverse; those of one slice are kept."""
    return _powers(SLICE_BYTES) if n <= SLICE_BYTES else _powers.__wrapped__(int(n))


def prefix_sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``out[j] - out[i]``, times the i-th inverse power, is the hash of ``data[i:j]``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0][:len(data)], out=out[1:])
    return out


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into runs of rows of about ``size`` bytes.

    Yields the first row, the bytes, and the rows' bounds in them. A longer row comes alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:][:len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        own = bounds[row:end + 1]
        yield row, content[own[0]:own[-1]], own - own[0]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after its last; words end where rows end."""
    inside = kind[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    first[bounds[:-1][filled]] |= inside[bounds[:-1][filled]]
    last[bounds[1:][filled] - 1] |= inside[bounds[1:][filled] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray = SPACED, values: np.ndarray = FOLDED,
               most_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the rows' bounds among them, and the words' first and end bytes.

    With ``most_bytes``, only so much of each word counts."""
    first, end = word_spans(data, bounds, kind)
    if most_bytes:
        end = np.minimum(end, first + most_bytes)
    sums = prefix_sums(data, values)
    hashes = mix((sums[end] - sums[first]) * powers(len(data))[1][first]) if len(first) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(first, bounds), first, end


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive values."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.full(len(hashes) - n + 1, np.uint64(n))
    for k in range(n):
        out = out * np.uint64(0x5851F42D4C957F2D) + hashes[k:len(hashes) - n + 1 + k]
    return mix(out)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for every pair of a start and a length, joined."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
