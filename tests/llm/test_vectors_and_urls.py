"""Vector links against all pairs, and dated block lists."""

import datetime as dt

import numpy as np

from tillstar.llm import url_filter, vector_dedup


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = []
    for _ in range(40):
        centre = rng.standard_normal(20)
        vectors += [centre + rng.standard_normal(20) * s for s in (0, 0.05, 0.12, 0.2)]
    vectors += [vectors[0]] * 30
    rows = [(k, [float(x) for x in v], k // 4 % 3 if k < 160 else 0) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 20, 1), (902, [float("nan")] * 20, 1), (903, [None, 1.0], 1), (904, [1.0, 2.0], 1), (905, rows[0][1], None)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.where(linked, component[None, :], len(rows)).min(axis=1)
    want = {k: (int(linked[k].sum()) - 1, int(component[k]), bool(component[k] == k)) for k in range(len(rows))}
    assert got == want | {r[0]: (0, r[0], True) for r in odd}
    assert len(set(component)) < 160


def test_captures_are_judged_by_their_day(spark):
    day = lambda n: dt.date(2025, 1, n)
    changes = spark.createDataFrame([("spam", "Bad.example", day(5), True), ("spam", "bad.example", day(9), False), (None, None, None, True)], "list string, domain string, changed_on date, listed boolean")
    captures = [("http://www.bad.example/x", 4), ("http://www.bad.example/x", 5), ("https://BAD.example:80/", 8), ("http://bad.example", 9), ("http://notbad.example", 6), (None, 6), ("junk", 6), ("http://bad.example", None)]
    rows = spark.createDataFrame([(k, u, n and dt.datetime(2025, 1, n, 12)) for k, (u, n) in enumerate(captures)], "k int, url string, fetched_at timestamp")
    got = {r.k: (r.blocked, r.blocked_by) for r in url_filter.filter_captures(rows, changes).collect()}
    assert got == {k: (k in (1, 2), ["spam"] if k in (1, 2) else []) for k in range(len(captures))}
