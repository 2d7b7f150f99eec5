"""Send many small numbers through a shuffle as a few packed rows.

A task that meets millions of hashes would spend most of its time on one row
for each. It packs them by range of hash value instead: every packet holds the
numbers of one range as plain arrays, and one task gets all packets of a range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKET_ENTRIES = 1 << 21


def range_count(spark: SparkSession) -> int:
    """As many ranges as the session has shuffle partitions; more of them need less memory each."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range, from 0, that each 64-bit hash belongs to."""
    return (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.uint16)


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches of a task joined to tables of at least ``rows`` rows, but for the last; so packets get few and large."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def pack(ranges: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(range, packet) for every range that has entries; all arrays have one value for each entry."""
    order = np.argsort(ranges, kind="stable")
    ranges = ranges[order]
    arrays = tuple(a[order] for a in arrays)
    cuts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1], True]) if len(ranges) else []
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(ranges[begin]), b"".join(a[begin:end].tobytes() for a in arrays)


def unpack(packet: bytes, *dtypes) -> list[np.ndarray]:
    """The arrays of a packet, given their types in order."""
    kinds = [np.dtype(d) for d in dtypes]
    n = len(packet) // sum(k.itemsize for k in kinds)
    out, at = [], 0
    for kind in kinds:
        out.append(np.frombuffer(packet, dtype=kind, count=n, offset=at))
        at += n * kind.itemsize
    return out


def to_ranges(rows: DataFrame, ranges: int) -> DataFrame:
    """Give each task all rows of one range, named by the column ``part``."""
    return rows.repartitionById(ranges, "part")
