"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

Every dimension keeps its own list of candidates in order of their component.
An anchor reads all lists in step, from the end that its own sign prefers, and
scores each candidate it meets for the first time. No candidate still unread can
score more than the components last read would give together. Once this bound
falls strictly below the last place that is still open, the search ends.

Scores are inner products of whole numbers, so results are exact and don't
depend on how candidates are split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.blocks import matrix, meet, usable

FIRST_DEPTH = 32
MARGINS = (30, 90)


class SortedLists:
    """The candidates of one block in the order of each of their components."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray):
        self.vectors, self.keys = vectors, keys
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.values = np.sort(vectors, axis=0).T

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """(rows met for the first time, their scores, the most that any other row can score; None: no other is left)."""
        n = len(self.keys)
        used = np.flatnonzero(anchor)
        unread = np.ones(n, dtype=bool)
        depth, step = 0, FIRST_DEPTH
        while depth < n and len(used):
            end = min(depth + step, n)
            met = np.zeros(n, dtype=bool)
            for d in used:
                met[self.order[d, n - end : n - depth] if anchor[d] > 0 else self.order[d, depth:end]] = True
            rows = np.flatnonzero(met & unread)
            unread[rows] = False
            last = np.where(anchor[used] > 0, self.values[used, n - end], self.values[used, end - 1])
            yield rows, self.vectors[rows] @ anchor, int(last @ anchor[used]) if unread.any() else None
            if not unread.any():
                return
            depth, step = end, 2 * step
        rows = np.flatnonzero(unread)
        yield rows, self.vectors[rows] @ anchor, None

    def best(self, anchor: np.ndarray, allowed: np.ndarray, k: int, ranges: list[tuple[int, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the first k allowed rows within it and their scores, highest first, ties by key."""
        places = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in ranges]
        waiting = set(range(len(ranges)))
        for rows, scores, bound in self.read(anchor):
            rows, scores = rows[allowed[rows]], scores[allowed[rows]]
            for at in list(waiting):
                low, high = ranges[at]
                inside = (scores >= low) & (scores <= high)
                held = np.r_[places[at][0], rows[inside]], np.r_[places[at][1], scores[inside]]
                first = np.lexsort((self.keys[held[0]], -held[1]))[:k]
                places[at] = held[0][first], held[1][first]
                if bound is None or bound < (places[at][1][-1] if len(first) == k else low):
                    waiting.discard(at)
            if not waiting:
                break
        return places


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k best rows of a block for each anchor of the same label."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            keys = rows["key"].to_numpy()
            lists = SortedLists(matrix(rows, "vector", np.int64), keys)
            everything = [(-(2**63), 2**63 - 1)]
            for key, anchor in zip(anchors["key"].to_numpy(), matrix(anchors, "vector", np.int64), strict=True):
                ((found, scores),) = lists.best(anchor, keys != key, k, everything)
                out.append(np.c_[np.full(len(found), key), keys[found], scores])
        return _table(out, ["anchor", "positive", "positive_score"])

    return compare


def _negatives(k: int, margins: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor and positive, the k best rows of a block that have another label and score within the margins."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            keys, labels = rows["key"].to_numpy(), rows["label"].to_numpy()
            lists = SortedLists(matrix(rows, "vector", np.int64), keys)
            about = zip(anchors["key"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(), matrix(anchors, "vector", np.int64), strict=True)
            for key, label, positives, anchor in about:
                ranges = [(-(-margins[0] * p["positive_score"] // 100), margins[1] * p["positive_score"] // 100) for p in positives]
                for p, (found, scores) in zip(positives, lists.best(anchor, labels != label, k, ranges), strict=True):
                    same = np.full(len(found), key), np.full(len(found), p["positive"]), np.full(len(found), p["positive_score"])
                    out.append(np.c_[*same, keys[found], scores])
        return _table(out, ["anchor", "positive", "positive_score", "negative", "negative_score"])

    return compare


def _table(parts: list[np.ndarray], names: list[str]) -> pa.Table:
    rows = np.concatenate([np.empty((0, len(names)), dtype=np.int64), *parts])
    return pa.table({name: rows[:, at] for at, name in enumerate(names)})


def _ranked(rows: DataFrame, by: list[str], score: str, key: str, k: int) -> DataFrame:
    """The first k rows of each group in order of their score; blocks each gave their own first k."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc(score), key))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    margins: tuple[int, int] = MARGINS,
    scale: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that meet the condition ``anchors``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. An anchor's positives are the best other rows of
    its label. For each of them come the best rows of other labels whose score is
    between ``margins`` per cent of the positive's, so none if that is negative.
    Ties go to the smaller key.

    Rows without a key or label, or whose vector is NULL, empty or has a NULL or
    non-finite component, take no part, nor do vectors so long that a score would
    not fit 64 bits. Vectors of different lengths don't meet. A repeated row is a
    candidate each time; an anchor key that occurs more than once is looked up once.
    """
    whole, none = _whole(F.col("vector"), scale), F.lit(0.0)
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector)))
    rows = rows.select(
        F.col(key).cast("long").alias("key"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")
    )
    length = F.aggregate("vector", none, lambda total, x: total + (F.abs(x.cast("double")) * scale + 1) * (F.abs(x.cast("double")) * scale + 1))
    rows = rows.where(length < 2.0**63).select("key", "label", F.size("vector").alias("dims"), whole.alias("vector"), "asks")
    asked = rows.where("asks").groupBy("key").agg(F.min(F.struct("label", "dims", "vector")).alias("row")).select("key", "row.*")
    rows = rows.drop("asks")

    near = meet(asked, rows, ["dims", "label"], _positives(positives), "anchor long, positive long, positive_score long")
    near = _ranked(near, ["anchor"], "positive_score", "positive", positives)
    listed = near.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    found = meet(
        asked.join(listed, "key"),
        rows,
        ["dims"],
        _negatives(negatives, margins),
        "anchor long, positive long, positive_score long, negative long, negative_score long",
    )
    found = _ranked(found, ["anchor", "positive"], "negative_score", "negative", negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("negative").alias("negative_id"), "positive_score", "negative_score"
    )
