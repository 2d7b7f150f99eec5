"""Approximate nearest neighbours by counting collisions on single projections.

All vectors are projected onto random directions, and each direction keeps its
own sorted array. A query opens a window around its own projection in every
array and widens all of them together. A vector that lies in enough windows is
verified by its exact inner product. The search ends once the windows are as
wide as the distance of the k-th best vector so far: anything nearer would by
then have collided often enough, but for a chance of ``MISSED``.

The largest inner product is the smallest distance after one more component has
given all vectors of a block the same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.blocks import matrix, meet, usable

PROJECTIONS = 96
MISSED = 0.02


def _least_collisions(projections: int, missed: float) -> int:
    """How many windows of half-width r hold a vector at distance r, except in a share ``missed`` of all cases."""
    inside = math.erf(1 / math.sqrt(2))
    below, n = 0.0, 0
    while True:
        below += math.comb(projections, n) * inside**n * (1 - inside) ** (projections - n)
        if below > missed:
            return n
        n += 1


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors * vectors).sum(axis=1)
        self.radius = math.sqrt(squares.max()) or 1.0
        level = np.c_[vectors, np.sqrt(np.maximum(self.radius**2 - squares, 0))] / self.radius
        self.directions = np.random.default_rng(vectors.shape[1]).standard_normal((level.shape[1], PROJECTIONS))
        projected = (level @ self.directions).T
        order = np.argsort(projected, axis=1)
        # One array after the other, far enough apart for a single binary search over all of them.
        self.apart = np.arange(PROJECTIONS) * (4 * np.abs(projected).max() + 1)
        self.values = (np.take_along_axis(projected, order, axis=1) + self.apart[:, None]).ravel()
        self.rows = order.ravel()
        self.begins = np.arange(PROJECTIONS) * len(vectors)
        self.least = _least_collisions(PROJECTIONS, MISSED)

    def search(self, query: np.ndarray, k: int, allowed: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rows, inner products) of the k best allowed rows, the best first and ties by key."""
        n = len(self.vectors)
        norm = math.sqrt((query * query).sum())
        centre = query / norm @ self.directions[:-1] + self.apart
        low = high = np.clip(np.searchsorted(self.values, centre), self.begins, self.begins + n)
        counts = np.zeros(n, dtype=np.int64)
        waiting = allowed.copy()
        found, scores = np.empty(0, dtype=np.int64), np.empty(0)
        reach = 1 / 16
        while True:
            wider_low = np.clip(np.searchsorted(self.values, centre - reach), self.begins, low)
            wider_high = np.clip(np.searchsorted(self.values, centre + reach, side="right"), high, self.begins + n)
            added = [self.rows[a:b] for a, b in zip(np.r_[wider_low, high], np.r_[low, wider_high], strict=True)]
            counts += np.bincount(np.concatenate(added), minlength=n)
            low, high = wider_low, wider_high
            fresh = np.flatnonzero(waiting & (counts >= self.least))
            if len(fresh):
                waiting[fresh] = False
                exact = np.einsum("ij,j->i", self.vectors[fresh], query)
                if len(found) == k:
                    fresh, exact = fresh[exact >= scores[-1]], exact[exact >= scores[-1]]
                found, scores = np.r_[found, fresh], np.r_[scores, exact]
                best = np.lexsort((keys[found], -scores))[:k]
                found, scores = found[best], scores[best]
            if (high - low == n).all():
                return found, scores
            kth = math.sqrt(max(2 - 2 * scores[-1] / norm / self.radius, 0)) if len(found) == k else math.inf
            if reach >= kth:
                return found, scores
            reach = min(2 * reach, kth)


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"query": [], "key": [], "score": []}
        if len(queries) and len(rows):
            keys = rows["key"].to_numpy()
            index = CollisionIndex(matrix(rows, "vector"))
            for query, vector in zip(queries["key"].to_numpy(), matrix(queries, "vector"), strict=True):
                found, scores = index.search(vector, k, keys != query, keys)
                out["query"].append(np.full(len(found), query))
                out["key"].append(keys[found])
                out["score"].append(scores)
        return pa.table({name: np.concatenate(parts or [np.empty(0)]).astype(float if name == "score" else np.int64) for name, parts in out.items()})

    return search


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, ``key``, score): for each row that meets the condition ``queries``, the k others of largest inner product.

    Fewer than k come back only if there are no more. Equal scores are ranked by
    the smaller key. Rows without a key and vectors that are NULL, empty, zero or
    have a NULL or non-finite component take no part; vectors of different
    lengths don't meet. A repeated row is a candidate each time. A query key that
    occurs with several vectors is searched once, by the smallest of them.
    """
    v = F.col(vector)
    rows = vectors.where(F.col(key).isNotNull() & usable(v) & F.exists(v, lambda x: x != 0))
    rows = rows.select(F.col(key).cast("long").alias("key"), v.alias("vector"), F.size(v).alias("dims"), F.coalesce(queries, F.lit(False)).alias("asks"))
    asked = rows.where("asks").groupBy("key").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    found = meet(asked, rows.drop("asks"), ["dims"], _search(k), "query long, key long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("key").alias(key), "score")
