"""Near-duplicate texts: an exact Jaccard join of word-shingle sets through prefix trees.

Two sets can only be similar if most shingles of each occur elsewhere too. Tasks
therefore first count, by range of hash, in how many different sets a shingle
occurs, and only sets with enough shared shingles go on, with those alone. Their
shingles are put in one global order, the rarest first, so that two similar sets
must meet in one of their first few.

Sets that meet are compared in groups around one of them. The others form a
prefix tree: sorted by their shingles, each shares the path of its neighbour up
to the first difference, and so does the count of what it has in common with the
centre. A branch is left as soon as what remains is too short to reach the
threshold. Where sets of one group turn out to be linked already, their other
pairs need no comparison, so large groups of near copies never form all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.meetings import similar_groups
from tillstar.llm.packets import pack, range_count, range_of, to_ranges, unpack
from tillstar.llm.text_arrays import Slice, distinct_per_row, mix64, shingle_hashes, text_slices, word_hashes

SIZE = 5
PERCENT = 75
GROUP = 2000
WIDEST = 8192


def needed(n, percent: int):
    """The least overlap that a set of n shingles has with any similar set."""
    return -(-n * percent // 100)


def _sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of all distinct shingles; fingerprint and size of each row's set."""
    rows, hashes = distinct_per_row(*shingle_hashes(*word_hashes(part), size))
    n = np.bincount(rows, minlength=part.rows)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix64(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    ends = np.cumsum(n)
    return rows, hashes, mix64(total[ends] - total[ends - n] + n.astype(np.uint64)), n


def set_fingerprints(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(key, set, n_shingles) of every row."""
    rows = docs.select(F.col(key), F.col(text))
    kind = rows.schema[0].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                _, _, prints, n = _sets(part, size)
                ids = batch.column(0)[part.first : part.first + part.rows]
                yield pa.RecordBatch.from_arrays([ids, pa.array(prints.view(np.int64)), pa.array(n)], names=["key", "set", "n_shingles"])

    return rows.mapInArrow(read, f"key {kind.simpleString()}, set long, n_shingles long")


def shared_sets(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """(set, n, shared): sets that may have a similar one, and their shingles that others have, the rarest first."""
    ranges = range_count(docs.sparkSession)
    schema = "part int, packet binary"

    def send(ranges_of: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
        packets = list(pack(ranges_of, *arrays))
        return pa.RecordBatch.from_arrays([pa.array([p for p, _ in packets], pa.int32()), pa.array([p for _, p in packets], pa.binary())], names=["part", "packet"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                rows, hashes, prints, n = _sets(part, size)
                first = np.zeros(part.rows, dtype=bool)
                first[np.unique(prints, return_index=True)[1]] = True
                chosen = first[rows]
                rows, hashes = rows[chosen], hashes[chosen]
                yield send(range_of(hashes, ranges), hashes, prints[rows], n[rows].astype(np.uint32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [unpack(p.as_buffer(), np.uint64, np.uint64, np.uint32) for batch in batches for p in batch.column(1)]
        if not found:
            return
        hashes, sets, n = (np.concatenate(x) for x in zip(*found, strict=True))
        del found
        order = np.argsort(hashes)
        value = hashes[order]
        same = value[1:] == value[:-1]
        order = order[np.r_[False, same] | np.r_[same, False]]
        hashes, sets, n = hashes[order], sets[order], n[order]
        order = np.lexsort((sets, hashes))
        hashes, sets, n = hashes[order], sets[order], n[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])
        hashes, sets, n = hashes[new], sets[new], n[new]
        _, word, occurs = np.unique(hashes, return_inverse=True, return_counts=True)
        occurs = occurs[word]
        shared = occurs > 1
        order = np.flatnonzero(shared)[np.argsort(sets[shared])]
        if len(order):
            yield send(range_of(sets[order], ranges), sets[order], n[order], hashes[order], occurs[order].astype(np.uint32))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [unpack(p.as_buffer(), np.uint64, np.uint32, np.uint64, np.uint32) for batch in batches for p in batch.column(1)]
        if not found:
            return
        sets, n, hashes, occurs = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((hashes, occurs, sets))
        sets, n, hashes = sets[order], n[order], hashes[order]
        first = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1]])
        count = np.diff(np.r_[first, len(sets)])
        keep = np.flatnonzero(count >= needed(n[first].astype(np.int64), percent))
        for at in range(0, len(keep), 1000):
            some = keep[at : at + 1000]
            shingles = [hashes[first[k] : first[k] + count[k]].tobytes() for k in some]
            yield pa.RecordBatch.from_arrays([pa.array(sets[first[some]].view(np.int64)), pa.array(n[first[some]].astype(np.int64)), pa.array(shingles, pa.binary())], names=["set", "n", "shared"])

    sent = docs.select(F.col(text)).mapInArrow(read, schema)
    counted = to_ranges(sent, ranges).mapInArrow(count, schema)
    return to_ranges(counted, ranges).mapInArrow(gather, "set long, n long, shared binary")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(item, n, bucket, odd): for each set the shingles in one of which it must meet every similar set.

    ``odd`` counts the shingles that no other set has; an original has fewer of them than its edited copies.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shared = np.frombuffer(row["shared"], dtype=np.int64)
                # Shingles that no other set has come first in the order and take up their part of the prefix.
                first = shared[: len(shared) - needed(row["n"], percent) + 1]
                yield pa.RecordBatch.from_pydict({"item": np.full(len(first), row["set"]), "n": np.full(len(first), row["n"]), "bucket": first, "odd": np.full(len(first), row["n"] - len(shared))})

    return sets.mapInArrow(read, "item long, n long, bucket long, odd long")


def _sketches(sets: DataFrame) -> DataFrame:
    """(item, sketch): which bits an odd number of shared shingles fall on, in two to four bits for each shingle.

    A shingle that only one of two sets has changes one bit, so sketches never differ in more bits than the sets in shingles.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for n, shared in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                width = min(max(64, 1 << (2 * n - 1).bit_length()), WIDEST)
                places = (np.frombuffer(shared, dtype=np.uint64) & np.uint64(width - 1)).astype(np.int64)
                bits.append(np.packbits((np.bincount(places, minlength=width) & 1).astype(np.uint8), bitorder="little").view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.list_(pa.int64()))], names=["item", "sketch"])

    return sets.mapInArrow(read, "item long, sketch array<long>")


def tree_overlaps(centre: np.ndarray, n: int, others: list[tuple[np.ndarray, int]], percent: int) -> np.ndarray:
    """Which of the ``others``, (ordered shingles, set size) each, are similar to the centre's set of size n."""
    similar = np.zeros(len(others), dtype=bool)
    members = np.sort(centre)
    path, common = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    for k in sorted(range(len(others)), key=lambda k: others[k][0].tobytes()):
        shingles, size = others[k]
        least = -(-percent * (n + size) // (100 + percent))
        both = min(len(path), len(shingles))
        differs = np.flatnonzero(path[:both] != shingles[:both])
        depth = int(differs[0]) if len(differs) else both
        # What this branch shares with the one before is already counted; stop if the rest is too short.
        if common[depth] + min(len(shingles) - depth, len(centre) - common[depth]) < least:
            path, common = shingles[:depth], common[: depth + 1]
            continue
        rest = shingles[depth:]
        at = np.minimum(np.searchsorted(members, rest), len(members) - 1)
        counted = common[depth] + np.cumsum(members[at] == rest)
        path, common = shingles, np.r_[common[: depth + 1], counted]
        similar[k] = common[-1] >= least
    return similar


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    # Each centre's partners are dealt over as many groups as keep one small.
    sizes = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    partners = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), F.col("groups")).alias("g"), F.col("b").alias("set"))
    centres = sizes.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("g"), F.col("a").alias("set"))
    rows = partners.union(centres).join(sets, "set")

    def compare(key, table):
        centre, others, ids = None, [], []
        for one, n, shared in zip(*(table[c].to_pylist() for c in ("set", "n", "shared")), strict=True):
            shingles = np.frombuffer(shared, dtype=np.uint64)
            if one == key[0].as_py():
                centre = shingles, n
            else:
                others.append((shingles, n))
                ids.append(one)
        found = np.array(ids, dtype=np.int64)[tree_overlaps(*centre, others, percent)] if ids else np.zeros(0, np.int64)
        return pa.table({"a": np.full(len(found), key[0].as_py(), dtype=np.int64), "b": found})

    return rows.groupBy("a", "g").applyInArrow(compare, "a long, b long")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every row: the smallest key reachable by links of similar texts.

    Texts are similar if their sets of ``size``-word shingles (A-Z in lower case)
    have a Jaccard similarity of ``percent`` or more. A shorter text's words form
    one shingle. NULL texts and those without words are linked with nothing.
    Repeated rows stay, and NULL keys are never a component's id unless it has
    no other.
    """
    rows = set_fingerprints(docs, key, text, size).checkpoint()
    sets = shared_sets(docs, text, size, percent).checkpoint()
    meet = _prefixes(sets, percent).checkpoint()

    sketches = _sketches(sets).checkpoint()

    def allowed(n, odd, m, odder):
        # Shingles that no other set has are left out of the sketches, and count as different in any case.
        return (n + m) * (100 - percent) // (100 + percent) - odd - odder

    linked = similar_groups(meet, lambda pairs: _similar(pairs, sets, percent), percent / 100, lambda rows: rows.join(sketches, "item"), allowed)
    linked = linked.withColumnRenamed("item", "set")
    rows = rows.join(linked, "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = rows.groupBy("component").agg(F.min("key").alias("component_id"))
    return rows.join(smallest, "component").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id")
    )
