"""Whole columns of text as numpy arrays: words, word hashes and shingles without a loop over rows.

A ``Slice`` holds the UTF-8 bytes of some consecutive rows. Work goes slice by
slice, so memory depends on the slice size and on the longest single text, not
on the number of rows in an Arrow batch. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16

# Bytes that separate words: tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix64((LOWER.astype(np.uint64) + np.uint64(1)) * _BASE)
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for at least n positions."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("_powers", _BASE), ("_inverse_powers", inverse)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverse_powers


@dataclass
class Slice:
    """Rows ``first`` to ``first + rows`` of a batch: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """The bytes of a string column in runs of whole rows, ``SLICE_ROWS`` at most, of about ``slice_bytes``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + slice_bytes, side="right")) - 1
        last = min(max(last, row + 1), row + SLICE_ROWS, len(column))
        yield Slice(row, everything[ends[row] : ends[last]], ends[row : last + 1] - ends[row])
        row = last


def row_of(part: Slice, positions: np.ndarray) -> np.ndarray:
    """The row, within the slice, that each byte position belongs to."""
    return np.searchsorted(part.offsets, positions, side="right") - 1


def word_bounds(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after its last; no word crosses rows."""
    inside = ~IS_SPACE[part.data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[part.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(part: Slice, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, with A-Z read as a-z.

    A running sum of byte values times position powers gives every span's
    polynomial by one subtraction, whatever its length.
    """
    powers, inverses = _power_tables(len(part.data) + 1)
    total = np.zeros(len(part.data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[part.data] * powers[: len(part.data)], out=total[1:])
    return mix64((total[ends] - total[begins]) * inverses[begins] + (ends - begins).astype(np.uint64))


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and lower-case hash of every word, in text order."""
    begins, ends = word_bounds(part)
    return row_of(part, begins), span_hashes(part, begins, ends)


def shingle_hashes(rows: np.ndarray, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a shorter row gives its whole word sequence as one."""
    if not len(words):
        return rows, words
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    count = np.diff(np.r_[first, len(rows)])
    full = len(words) - size + 1
    out_rows, out = np.zeros(0, rows.dtype), np.zeros(0, np.uint64)
    if full > 0:
        value = words[:full].copy()
        for k in range(1, size):
            value = mix64(value) + words[k : full + k]
        whole = rows[:full] == rows[size - 1 :]
        out_rows, out = rows[:full][whole], mix64(value[whole])
    short = count < size
    if short.any():
        value = np.zeros(int(short.sum()), dtype=np.uint64)
        at, left = first[short], count[short]
        for k in range(size - 1):
            more = left > k
            value[more] = mix64(value[more]) + words[at[more] + k]
        out_rows = np.r_[out_rows, rows[at]]
        out = np.r_[out, mix64(value + left.astype(np.uint64) * _BASE)]
    return out_rows, out


def distinct_per_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs, ordered by row and then value."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    keep = np.ones(len(rows), dtype=bool)
    keep[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[keep], values[keep]


def held_out(ids: str, folds: int):
    """Spark condition: the row's id falls into fold 1 of ``folds`` by the CRC of its decimal text; false for NULL."""
    from pyspark.sql import functions as F

    return F.coalesce(F.crc32(F.col(ids).cast("string").cast("binary")) % folds == 1, F.lit(False))
