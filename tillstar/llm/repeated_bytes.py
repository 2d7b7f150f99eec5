"""Remove byte strings that occur earlier in a corpus, by merging Burrows-Wheeler transforms.

Only strings of ``LENGTH`` bytes that may repeat are sorted. Every window of that
length is known by the smallest hash among its short substrings, its anchor; equal
windows have equal anchors, so a window repeats only if its anchor does. The text
around each repeated anchor becomes a segment. Segments are first compared by hash:
of equal ones, all but the earliest go. Only where different segments share an anchor
are their bytes fetched, and those with one anchor meet in one task. Whole texts that
repeat are settled before all this and take no part.

The task sorts its segments in shards and merges the shards' transforms. It starts
with the shards one after the other and refines their interleaving: one pass moves
every suffix behind its ``STEP`` preceding bytes, which orders the suffixes by as many
more bytes. A boundary appears where neighbours first differ, so once the passes have
covered ``LENGTH`` bytes the suffixes between two boundaries have that many in common,
and none was compared with those of another shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.packets import pack, range_count, range_of, to_ranges, unpack
from tillstar.llm.text_arrays import Slice, distinct_per_row, mix64, row_of, text_slices
from tillstar.session import stored

LENGTH = 100
ANCHOR = 32
# Bytes by which one pass of a merge refines the order; LENGTH is a multiple of it.
STEP = 4
# Shards that stay in the processor's cache are merged in a fraction of the time.
SHARD_BYTES = 1 << 16
MERGED_SHARDS = 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _anchors(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor position of every window within a row, and the hash at each position."""
    data = part.data
    count = len(data) - ANCHOR + 1
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none, none, none.view(np.uint64)
    # Doubling: the hash of 2k bytes from those of k bytes.
    hashes, width = mix64(data.astype(np.uint64) + np.uint64(1)), 1
    while width < ANCHOR:
        hashes = mix64(hashes[:-width] * _FACTOR + hashes[width:])
        width *= 2
    span = LENGTH - ANCHOR + 1
    ranked = (hashes >> np.uint64(28) << np.uint64(28)) | np.arange(count, dtype=np.uint64)
    blocks = -(-count // span) * span
    padded = np.full(blocks, np.iinfo(np.uint64).max)
    padded[:count] = ranked
    ahead = np.minimum.accumulate(padded.reshape(-1, span), axis=1).ravel()
    back = np.minimum.accumulate(padded.reshape(-1, span)[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(len(data) - LENGTH + 1)
    smallest = np.minimum(back[starts], ahead[starts + span - 1])
    row = row_of(part, starts)
    starts = starts[starts + LENGTH <= part.offsets[row + 1]]
    return starts, (smallest[starts] & np.uint64((1 << 28) - 1)).astype(np.int64), hashes


def _shared_anchors(rows: DataFrame) -> DataFrame:
    """(copy, anchors): hashes of the anchors that each different text has in common with another."""
    ranges = range_count(rows.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                _, at, hashes = _anchors(part)
                at = np.unique(at)
                hashes = hashes[at]
                packets = list(pack(range_of(hashes, ranges), hashes, copies[part.first + row_of(part, at)]))
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in packets], pa.int32()), pa.array([p for _, p in packets], pa.binary())], names=["part", "packet"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [unpack(p.as_buffer(), np.uint64, np.int64) for batch in batches for p in batch.column(1)]
        if found:
            hashes, copies = (np.concatenate(x) for x in zip(*found, strict=True))
            hashes, copies = distinct_per_row(hashes, copies)
            same = hashes[1:] == hashes[:-1]
            shared = np.flatnonzero(np.r_[False, same] | np.r_[same, False][: len(hashes)])
            shared = shared[np.argsort(copies[shared], kind="stable")]
            hashes, copies = hashes[shared], copies[shared]
            first = np.flatnonzero(np.r_[True, copies[1:] != copies[:-1]][: len(copies)])
            packed = [x.tobytes() for x in np.split(hashes, first[1:])] if len(first) else []
            yield pa.RecordBatch.from_arrays([pa.array(copies[first]), pa.array(packed, pa.binary())], names=["copy", "anchors"])

    sent = rows.select("copy", "text").mapInArrow(read, "part int, packet binary")
    return to_ranges(sent, ranges).mapInArrow(count, "copy long, anchors binary").groupBy("copy").agg(F.collect_list("anchors").alias("anchors"))


def _segments(rows: DataFrame) -> DataFrame:
    """(anchor, same, id, owner, start, end): the windows of each repeated anchor as one stretch of text, known by its hash."""
    kind = rows.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(2)):
                starts, anchors, hashes = _anchors(part)
                if not len(starts):
                    continue
                begin = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)])
                end = starts[np.r_[begin[1:], len(starts)] - 1] + LENGTH
                begin, value = starts[begin], hashes[anchors[begin]]
                row = row_of(part, begin)
                repeated = np.zeros(len(begin), dtype=bool)
                edges = np.searchsorted(row, np.arange(part.rows + 1))
                for r, known in enumerate(batch.column(3)[part.first : part.first + part.rows].to_pylist()):
                    mine = value[edges[r] : edges[r + 1]]
                    _, which, times = np.unique(mine, return_inverse=True, return_counts=True)
                    repeated[edges[r] : edges[r + 1]] = (times[which] > 1) | np.isin(mine, np.frombuffer(b"".join(known or ()), dtype=np.uint64))
                begin, end, row, value = begin[repeated], end[repeated], row[repeated], value[repeated]
                raw = memoryview(part.data.tobytes())
                same = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(begin, end, strict=True)], dtype=np.uint64)
                where, base = pa.array(part.first + row), part.offsets[row]
                numbers = [pa.array(value.view(np.int64)), pa.array(same.view(np.int64))]
                places = [batch.column(1).take(where), batch.column(0).take(where), pa.array(begin - base), pa.array(end - base)]
                yield pa.RecordBatch.from_arrays([*numbers, *places], names=["anchor", "same", "id", "owner", "start", "end"])

    return rows.select("owner", "id", "text", "anchors").mapInArrow(read, f"anchor long, same long, id {kind}, owner long, start long, end long")


def _with_bytes(places: DataFrame, rows: DataFrame) -> DataFrame:
    """(anchor, segment, id, owner, start) for the stretches (anchor, owner, start, end) of the texts."""
    kind = rows.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, wanted in enumerate(batch.column(3).to_pylist()):
                raw = batch.column(2)[k].as_buffer().to_pybytes()
                where = pa.array([k] * len(wanted), pa.int32())
                segments = pa.array([raw[w["start"] : w["end"]] for w in wanted], pa.binary())
                arrays = [pa.array([w["anchor"] for w in wanted], pa.int64()), segments, batch.column(1).take(where), batch.column(0).take(where)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([w["start"] for w in wanted], pa.int64())], names=["anchor", "segment", "id", "owner", "start"])

    wanted = places.groupBy("owner").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("wanted"))
    found = rows.join(wanted, "owner").select("owner", "id", "text", "wanted")
    return found.mapInArrow(read, f"anchor long, segment binary, id {kind}, owner long, start long")


def transform(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of one shard, and the ``STEP`` bytes before each suffix as a number.

    Every string ends with a 0, and ties keep their order.
    """
    longest = int(np.diff(np.r_[-1, ends]).max())
    left = np.repeat(ends, np.diff(np.r_[-1, ends])) - np.arange(len(data))
    # The first 7 bytes fit in one number; from there the compared width doubles.
    key, width = data.astype(np.int64), 7
    for k in range(1, width):
        key <<= 8
        key[:-k] |= np.where(left[:-k] >= k, data[k:], 0)
    while True:
        order = np.argsort(key, kind="stable")
        if width >= longest:
            before = np.zeros(len(data), dtype=np.uint32)
            for k in range(STEP, 0, -1):
                before = before << np.uint32(8) | np.take(data, order - k, mode="wrap")
            return order, before
        rank = np.empty(len(data), dtype=np.int64)
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        next_ = np.where(left >= width, rank[np.minimum(np.arange(len(data)) + width, len(data) - 1)] + 1, 0)
        key = rank * (int(next_.max()) + 1) + next_
        width *= 2


def merge(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards by their preceding bytes: the shard of each suffix, and its group by the first ``length`` bytes."""
    # Numbers of one or two bytes are sorted in linear time, so the preceding bytes are replaced by their rank.
    every = np.unique(np.concatenate(shards), return_inverse=True)[1]
    every = every.astype(np.min_scalar_type(int(every.max())))
    source = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), [len(s) for s in shards])
    group, before, new = np.zeros(len(source), dtype=np.int32), np.empty_like(every), np.zeros(len(source), dtype=bool)
    for _ in range(length // STEP):
        # Within a shard the order is final, so the next bytes of a shard are the next of its transform.
        before[np.argsort(source, kind="stable")] = every
        order = np.argsort(before, kind="stable")
        source, group, ranked = source[order], group[order], before[order]
        new[1:] = (ranked[1:] != ranked[:-1]) | (group[1:] != group[:-1])
        np.cumsum(new, out=group)
    return source, group


def later_windows(segments: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(segment, offset) of every window of ``LENGTH`` bytes that also starts at an earlier place.

    ``places`` orders the first bytes of the segments; later bytes follow one by one.
    """
    sizes = np.array([len(s) + 1 for s in segments])
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(SHARD_BYTES, sizes.sum() + SHARD_BYTES, SHARD_BYTES), side="left") + 1
    cuts = np.unique(np.r_[0, np.minimum(cuts, len(segments))])
    first = np.cumsum(sizes) - sizes
    orders, transforms = [], []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        # Text has no byte 255, so adding one leaves 0 to end each string.
        data = np.frombuffer(b"\xff".join([*segments[a:b], b""]), dtype=np.uint8) + np.uint8(1)
        order, before = transform(data, np.cumsum(sizes[a:b]) - 1)
        orders.append(order + first[a])
        transforms.append(before)
    source, group = merge(transforms, LENGTH)
    suffix = np.empty(len(source), dtype=np.int64)
    suffix[np.argsort(source, kind="stable")] = np.concatenate(orders)
    owner = np.searchsorted(first, suffix, side="right") - 1
    offset = suffix - first[owner]
    whole = offset + LENGTH < sizes[owner]
    owner, offset, group = owner[whole], offset[whole], group[whole]
    if not len(owner):
        return owner, offset
    place = places[owner] + offset
    begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    earliest = np.repeat(np.minimum.reduceat(place, begins), np.diff(np.r_[begins, len(group)]))
    later = place > earliest
    return owner[later], offset[later]


def _later_in_first(segments: DataFrame) -> DataFrame:
    """(owner, start, end): bytes of different segments (anchor, segment, id, owner, start) that others have earlier."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        texts = sorted({(r[2] is not None, r[2], r[3]) for r in rows}, key=lambda x: (x[0], x[1] if x[0] else 0, x[2]))
        rank = {(x[1], x[2]): k for k, x in enumerate(texts)}
        places = np.array([(rank[r[2], r[3]] << 36) + r[4] for r in rows])
        segment, offset = later_windows([r[1] for r in rows], places)
        order = np.lexsort((offset, segment))
        segment, offset = segment[order], offset[order]
        begin = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (np.diff(offset) != 1)]) if len(segment) else np.zeros(0, np.int64)
        last = np.r_[begin[1:], len(segment)][: len(begin)] - 1
        start = np.array([r[4] for r in rows])[segment[begin]]
        owner = np.array([r[3] for r in rows])[segment[begin]]
        return pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(start + offset[begin], pa.int64()), pa.array(start + offset[last] + LENGTH, pa.int64())], names=["owner", "start", "end"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, same, size = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if same and same[0][0] != row[0]:
                    if len(same) > 1:  # a lone segment has nothing to be merged with
                        ready += same
                        size += sum(len(r[1]) for r in same)
                    same = []
                    if size >= SHARD_BYTES * MERGED_SHARDS:
                        yield solve(ready)
                        ready, size = [], 0
                same.append(row)
        if len(same) > 1:
            ready += same
        if ready:
            yield solve(ready)

    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(read, "owner long, start long, end long")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, removed, kept): the byte ranges removed from every text, and what remains.

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in
    a row with a smaller key, NULL first, or further ahead in the same text.
    Strings are judged on the texts as given. What is kept may begin or end within
    a character. NULL counts as empty. Rows that agree in key and text count as one.
    """
    copy = F.xxhash64(text).alias("copy")
    rows = docs.select(F.xxhash64(key, text).alias("owner"), F.col(key).alias("id"), F.col(text).alias("text"), copy)
    sizes = rows.select("copy", "id", "owner", F.octet_length("text").cast("long").alias("end")).where(F.col("end") >= LENGTH)
    firsts = stored(sizes.groupBy("copy").agg(F.min(F.struct("id", "owner")).alias("first"), F.count("*").alias("times")))
    again = sizes.join(firsts.where("times > 1"), "copy").where("owner <> first.owner").select("owner", F.lit(0).cast("long").alias("start"), "end")

    anchors = firsts.join(_shared_anchors(rows), "copy", "left").select("first.owner", "anchors")
    segments = stored(_segments(rows.join(anchors, "owner")))
    place = F.struct("id", "owner", "start", "end")
    distinct = stored(segments.groupBy("anchor", "same").agg(F.min(place).alias("first"), F.count("*").alias("times")))
    repeated = distinct.where("times > 1").select("anchor", "same", "first")
    copies = segments.join(repeated, ["anchor", "same"]).withColumn("place", place).where("place <> first").select("owner", "start", "end")
    several = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    different = distinct.join(several, "anchor").select("anchor", "first.owner", "first.start", "first.end")
    later = _later_in_first(_with_bytes(different, rows))
    spans = again.union(copies).union(later).groupBy("owner").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = rows.join(spans, "owner", "left").select("id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), "spans")
    kind = joined.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                merged: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                removed.append([{"start": a, "end": b} for a, b in merged])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            sizes = pa.compute.binary_length(batch.column(1)).cast(pa.int64())
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, kinds), pa.array(kept, pa.binary())], names=[key, "n_bytes", "removed", "kept"])

    return joined.mapInArrow(cut, f"`{key}` {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
