"""Whole columns of text as one byte buffer, for array code inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Letters and digits make words (letters in lower case, bytes of non-ASCII letters as they are); 0 separates them.
_WORD_BYTE = np.zeros(256, np.uint8)
_WORD_BYTE[128:] = np.arange(128, 256)
for _c in range(128):
    if chr(_c).isalnum():
        _WORD_BYTE[_c] = ord(chr(_c).lower())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer row has a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_table(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    return _power_table(base, max(21, count.bit_length()))[:count]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of each row, and the offsets of the rows in them.

    Words are runs of letters and digits in lower case. The hash of a word is a difference of prefix
    sums of ``byte * m**position`` divided by ``m**start``, so all words are hashed at once.
    """
    rows = len(offsets) - 1
    kind = np.zeros(len(data) + rows + 1, np.uint8)  # a separator after each row, and one in front
    kind[1 + np.arange(len(data)) + np.repeat(np.arange(rows), np.diff(offsets))] = _WORD_BYTE[data]
    edge = np.diff((kind != 0).view(np.int8))
    starts, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    sums = np.zeros(len(kind) + 1, np.uint64)
    np.cumsum(kind * _powers(_MULTIPLIER, len(kind)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(kind))[starts])
    return hashes, np.searchsorted(starts, offsets + np.arange(rows + 1) + 1)
