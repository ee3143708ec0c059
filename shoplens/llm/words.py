"""Words of Arrow text columns as numpy arrays.

Texts are read straight from the UTF-8 buffer of an Arrow column: no Python
string is made per text or word. Every word is known by a 64-bit hash, which
is the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in runs of about this many bytes, so memory stays small
# whatever the batch holds. A longer text forms a run of its own.
RUN_BYTES = 1 << 20

U64 = np.uint64
_STEP = U64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _byte_codes() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += U64(32)  # A-Z count as a-z
    return mixed((codes + U64(1)) * _STEP) | U64(1)


BYTE_CODES = _byte_codes()


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 byte values belong to words, given inclusive ranges that do not."""
    inside = np.ones(256, dtype=bool)
    for low, high in ranges:
        inside[low : high + 1] = False
    return inside


# Words between white space, and words of letters and digits only.
SPACED = byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@dataclass
class Words:
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    rows: slice
    data: np.ndarray
    text_at: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; NULL reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return values, at - at[0]


def runs(at: np.ndarray, most: int = RUN_BYTES) -> Iterator[slice]:
    """Cut texts into consecutive runs of up to ``most`` bytes, one text at least."""
    low, n = 0, len(at) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, side="right")) - 1)
        yield slice(low, min(high, n))
        low = min(high, n)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; the ranges are not empty and do not overlap."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = end - start
    begin = np.cumsum(size) - size
    shift = np.repeat(start - begin, size)
    spot = np.arange(len(shift))
    power = np.ones(int(size.max()), np.uint64)
    power[1:] = _STEP
    power = np.cumprod(power)
    codes = BYTE_CODES[data[spot + shift]]
    codes *= power[spot - np.repeat(begin, size)]
    return mixed(np.add.reduceat(codes, begin) + size.astype(np.uint64))


def words(column: pa.Array | pa.ChunkedArray, inside: np.ndarray) -> Iterator[Words]:
    """Words of each text, in runs; ``inside`` says which bytes form words."""
    values, offsets = utf8(column)
    for rows in runs(offsets):
        at = offsets[rows.start : rows.stop + 1]
        data, at = values[at[0] : at[-1]], at - at[0]
        part = inside[data]
        before = np.zeros(len(data), bool)
        after = np.zeros(len(data), bool)
        if len(data):
            before[1:], after[:-1] = part[:-1], part[1:]
            edges = at[(at > 0) & (at < len(data))]
            before[edges] = False
            after[edges - 1] = False
        start = np.flatnonzero(part & ~before)
        end = np.flatnonzero(part & ~after) + 1
        yield Words(rows, data, at, np.searchsorted(start, at), start, end, hashes(data, start, end))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's begin.

    A text of fewer words, but not none, has its whole sequence as one.
    """
    n = found.counts()
    made = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.zeros(len(n) + 1, np.int64)
    np.cumsum(made, out=first[1:])
    begin = np.repeat(found.first[:-1] - first[:-1], made) + np.arange(first[-1])
    length = np.repeat(np.minimum(n, size), made)
    total = np.zeros(first[-1], np.uint64)
    for i in range(size):
        here = i < length
        total[here] = mixed(total[here] * _STEP + found.hash[begin[here] + i])
    return total, first
