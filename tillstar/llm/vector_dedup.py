"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors of cosine c lie at squared distance 2 - 2c. After a rotation,
which keeps distances and spreads them evenly, the coordinates are split into
small blocks, and in at least one of them a pair is no further apart than the
block's proportional share. Each block is joined by that range on a grid of cells,
and pairs found there are verified on the whole vectors.

Equal vectors count as one with a weight. A task compares the vectors of one
cell, or of two parts of a crowded one, and returns sums and a spanning forest
of its links instead of the links themselves, so output grows with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text_arrays import mix64
from tillstar.operators.graph import link_components

LEAST_COSINE = 0.98
BLOCK = 8
GRID = 3
CROWDED = 4096


class _Blocks:
    """The rotation, the blocks and their budgets for vectors of one length."""

    def __init__(self, dims: int, least_cosine: float):
        q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
        self.rotation = q * np.sign(np.diag(r))
        self.begins = np.arange(0, dims, BLOCK)
        sizes = np.diff(np.r_[self.begins, dims])
        self.budgets = (2 - 2 * least_cosine) * sizes / dims + 1e-9

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.round(unit @ self.rotation, 9)

    def cells(self, rotated: np.ndarray, salt: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
        """(block, rows, cell ids, own): each row's own cell and the later neighbours that its range reaches."""
        for block, (begin, budget) in enumerate(zip(self.begins, self.budgets, strict=True)):
            width = 2 * np.sqrt(budget)
            x = rotated[:, begin : begin + BLOCK][:, :GRID] / width
            cell = np.floor(x).astype(np.int64)
            inside = x - cell
            for step in product((-1, 0, 1), repeat=x.shape[1]):
                if step < (0,) * len(step):
                    continue
                move = np.array(step)
                gap = np.where(move > 0, 1 - inside, np.where(move < 0, inside, 0)) * width
                rows = np.flatnonzero((gap * gap).sum(axis=1) <= budget)
                key = salt[rows] + np.uint64(block)
                for k in range(x.shape[1]):
                    key = mix64(key) + (cell[rows, k] + move[k]).view(np.uint64)
                yield block, rows, mix64(key).view(np.int64), not any(step)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.float64).reshape(len(column), -1)


def _place(distinct: DataFrame, least_cosine: float, whole: bool) -> DataFrame:
    """(cell, own, block, item, copies, vector) for every cell that a vector belongs to or reaches; not ``whole``: cells only."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, _Blocks] = {}
        for batch in batches:
            vectors = batch.column(3)
            sizes = pa.compute.list_value_length(vectors).to_numpy()
            for dims in np.unique(sizes):
                chosen = np.flatnonzero(sizes == dims)
                some = batch.take(pa.array(chosen))
                matrix = some.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(chosen), dims)
                packed = pa.array([v.tobytes() for v in matrix], pa.binary()) if whole else None
                salt = mix64(some.column(2).to_numpy().view(np.uint64) + np.uint64(dims))
                plan = blocks.setdefault(dims, _Blocks(int(dims), least_cosine))
                for block, rows, cells, own in plan.cells(plan.rotate(matrix), salt):
                    if not whole:
                        yield pa.RecordBatch.from_pydict({"cell": cells})
                        continue
                    rows = pa.array(rows)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "cell": cells,
                            "own": np.full(len(rows), own),
                            "block": np.full(len(rows), block, dtype=np.int32),
                            "item": some.column(0).take(rows),
                            "copies": some.column(1).take(rows),
                            "vector": packed.take(rows),
                        }
                    )

    rows = distinct.select("item", "copies", F.xxhash64("label").alias("label"), "vector")
    return rows.mapInArrow(read, "cell long, own boolean, block int, item long, copies long, vector binary" if whole else "cell long")


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a label is a member's index."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _compare(least_cosine: float):
    def compare(key, table):
        """(item, links, other): how many vectors of this group an item is linked to, and one member of its group."""
        table = table.combine_chunks()
        block = table["block"][0].as_py()
        item, copies, own = (table[c].to_numpy() for c in ("item", "copies", "home"))
        vectors = _matrix(table["vector"].combine_chunks() if isinstance(table["vector"], pa.ChunkedArray) else table["vector"])
        plan = _Blocks(vectors.shape[1], least_cosine)
        rotated = plan.rotate(vectors)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        homes, probes = np.flatnonzero(own), np.flatnonzero(~own)
        links, labels = np.zeros(len(item), dtype=np.int64), np.arange(len(item))
        unit = vectors / norms[:, None]
        visits = table["visits"].to_numpy()
        for at in range(0, len(probes), 512):
            some = probes[at : at + 512]
            close = unit[some] @ unit[homes].T >= least_cosine - 1e-9
            close &= visits[some][:, None] | (item[some][:, None] < item[homes][None, :])
            a, b = np.nonzero(close)
            for cut in range(0, len(a), 100_000):
                p, h = some[a[cut : cut + 100_000]], homes[b[cut : cut + 100_000]]
                good = (vectors[p] * vectors[h]).sum(axis=1) / (norms[p] * norms[h]) >= least_cosine
                gaps = np.add.reduceat((rotated[p] - rotated[h]) ** 2, plan.begins, axis=1) <= plan.budgets
                # A pair may be in range in several blocks; the first of them counts it.
                good &= gaps.any(axis=1) & (gaps.argmax(axis=1) == block)
                p, h = p[good], h[good]
                np.add.at(links, p, copies[h])
                np.add.at(links, h, copies[p])
                labels = _merge(labels, p, h)
        found = np.flatnonzero(links)
        return pa.table({"item": item[found], "links": links[found], "other": item[labels[found]]})

    return compare


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Vectors with equal labels are linked from ``least_cosine`` on; ``component_id``
    is the smallest key reachable by links, and ``kept`` marks its row. Linked
    with nothing: NULL labels, vectors that are NULL, empty, zero or have a NULL
    or non-finite component, and vectors of different lengths. Repeated rows are
    linked like any equal vectors.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col(label).isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)
    item = F.when(F.coalesce(valid, F.lit(False)), F.xxhash64(label, vector))
    rows = vectors.select(F.col(key).alias("key"), item.alias("item"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    distinct = (
        rows.where("item is not null")
        .groupBy("item")
        .agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .checkpoint()
    )
    crowded = _place(distinct, least_cosine, False).groupBy("cell").agg(F.ceil(F.count("*") / CROWDED).alias("parts")).where("parts > 1")
    placed = _place(distinct, least_cosine, True).join(crowded, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part, every = F.pmod(F.xxhash64("item"), F.col("parts")), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    # A cell's own vectors are met by all that visit it and by each other, part by part.
    homes = placed.where("own").select("*", F.lit(True).alias("home"), part.alias("i"), F.explode(every).alias("j"))
    probes = placed.select("*", F.lit(False).alias("home"), F.explode(every).alias("i"), part.alias("j"))
    groups = homes.union(probes).select("cell", "i", "j", "block", "item", "copies", "home", (~F.col("own")).alias("visits"), "vector")
    found = groups.groupBy("cell", "i", "j").applyInArrow(_compare(least_cosine), "item long, links long, other long").checkpoint()

    linked = link_components(found.where("item <> other"), "item", "other").withColumnRenamed("node", "item")
    sums = found.groupBy("item").agg(F.sum("links").alias("links"))
    about = distinct.select("item", "copies").join(sums, "item", "left").join(linked, "item", "left")
    about = about.select("item", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("component"))
    rows = rows.select("key", "item").join(about, "item", "left")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("key").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").cast("long").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("component_id", "key"), F.lit(True)).alias("kept"),
    )
