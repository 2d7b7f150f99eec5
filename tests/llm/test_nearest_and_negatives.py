"""Neighbours and hard negatives against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm import blocks
from tillstar.llm.hard_negatives import mine_hard_negatives
from tillstar.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, key string, vector int, dims int, parts int"


def made_up(rng, n, dims=12):
    """Loose groups of vectors of different lengths, a third of them copies of one."""
    centres = rng.standard_normal((n // 10, dims))
    vectors = centres[rng.integers(len(centres), size=n)] + rng.standard_normal((n, dims)) * 0.4
    vectors[: n // 3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


def frame(spark, vectors, labels):
    rows = [(k, [float(x) for x in v], int(label), "x", 1, 2, 3) for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [1.0] * 11]
    rows += [(10_001 + 100 * k, v, 1, None, None, None, None) for k, v in enumerate(odd)]
    return spark.createDataFrame([*rows, (None, rows[0][1], 1, None, None, None, None)], SCHEMA)


def test_nearest_vectors_are_nearly_all_found(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS", 500)
    monkeypatch.setattr(blocks, "QUERIES", 20)
    vectors = made_up(np.random.default_rng(1), 1500)
    rows = nearest_vectors(frame(spark, vectors, [0] * 1500), F.col("vec_id") % 20 == 0, 8).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-12
    assert set(got) == set(range(0, 1500, 20)) and len(rows) == 8 * len(got)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(set(found) & set(np.lexsort((np.arange(1500), -np.round(scores[q], 9)))[:8])) for q, found in got.items())
    assert hits / len(rows) > 0.95


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 2.0]), (2, [0.5, 1.0]), (3, [1.0]), (4, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = nearest_vectors(few, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 4, -1.0)]
    assert nearest_vectors(few.where("false"), F.lit(True)).count() == 0
    assert mine_hard_negatives(few.where("false").withColumn("label", F.lit(1)), F.lit(True)).count() == 0


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS", 150)
    monkeypatch.setattr(blocks, "QUERIES", 7)
    rng = np.random.default_rng(2)
    vectors, labels = made_up(rng, 900), np.where(rng.random(900) < 0.5, 0, rng.integers(5, size=900))
    got = sorted(map(tuple, mine_hard_negatives(frame(spark, vectors, labels), F.col("vec_id") % 20 == 0).collect()))
    whole = np.floor(vectors * 256).astype(np.int64)
    scores = whole @ whole.T
    want = []
    for anchor in range(0, 900, 20):
        order = [k for k in np.lexsort((np.arange(900), -scores[anchor])) if k != anchor]
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            p = scores[anchor, positive]
            inside = [k for k in order if labels[k] != labels[anchor] and 30 * p <= 100 * scores[anchor, k] <= 90 * p][:10]
            want += [(anchor, positive, rank, k, p, scores[anchor, k]) for rank, k in enumerate(inside, 1)]
    assert got == sorted(want)


def test_margins_of_zero_and_negative_positives(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [0.0, 1.0], "a"), (2, [-1.0, 0.0], "a"), (3, [0.0, 5.0], "b"), (4, [-0.5, 0.0], "b"), (5, [1e200, 0.0], "b"), (6, [1.0, 0.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 3, 0, 0)]
