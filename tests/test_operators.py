"""Custom operators against brute-force versions on small made-up inputs."""

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.operators import forecast, graph, ordering


def test_global_running_total_matches_sorted_cumsum(spark):
    rnd = random.Random(7)
    data = [(f"i{n:03d}", Decimal(rnd.randint(-500, 5000)) / 100) for n in range(300)]
    data += [("tie-a", Decimal("1.00")), ("tie-b", Decimal("1.00")), ("null", None)]
    df = spark.createDataFrame(data, "item string, v decimal(38,2)").repartition(7)
    out = ordering.global_running_total(df, [F.col("v").desc_nulls_last(), F.col("item").asc()], "v")
    got = sorted((r.rank, r.item, r.running_total, r.grand_total) for r in out.collect())
    expected = sorted(data, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    total = sum(v for _, v in data if v is not None)
    running, want = Decimal(0), []
    for i, (item, v) in enumerate(expected, start=1):
        running += v or 0
        want.append((i, item, running, total))
    assert got == want


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("m", f"i{n}", n % 7) for n in range(40)] + [("n", "x", 1)], "g string, item string, v int")
    out = ordering.top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("item").asc()], 3)
    got = [(r.g, r.rank, r.item) for r in out.orderBy("g", "rank").collect()]
    assert got == [("m", 1, "i13"), ("m", 2, "i20"), ("m", 3, "i27"), ("n", 1, "x")]


def components_brute_force(edges):
    by_attr = defaultdict(set)
    for node, attr in edges:
        by_attr[attr].add(node)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for nodes in by_attr.values():
        nodes = sorted(nodes)
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for node, _ in edges:
        groups[find(node)].add(node)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"b{rnd.randint(0, 45):02d}") for _ in range(80)]
    # A long chain needs several rounds to converge.
    edges += [(f"c{i:02d}", f"k{i:02d}") for i in range(12)] + [(f"c{i + 1:02d}", f"k{i:02d}") for i in range(11)]
    df = spark.createDataFrame(edges + [(None, "b00"), ("n00", None)], "node string, attr string")
    got = {r.node: r.component for r in graph.connected_components(df, "node", "attr").collect()}
    assert got == components_brute_force(edges)


def holt_by_hand(values, horizon, alpha=0.3, beta=0.1, phi=0.9):
    level = values[0]
    trend = values[1] - values[0] if len(values) > 1 else 0.0
    for y in values[1:]:
        prev = level
        level = alpha * y + (1 - alpha) * (level + phi * trend)
        trend = beta * (level - prev) + (1 - beta) * phi * trend
    out, damp = [], 0.0
    for h in range(1, horizon + 1):
        damp += phi**h
        out.append(max(level + damp * trend, 0.0))
    return out


def test_forecast_matches_recursion_by_hand(spark):
    import datetime as dt

    series = {"a": [3.0, 5.0, 4.0, 6.0, 8.0], "b": [10.0], "c": [0.0, 0.0, 9.0]}
    rows = []
    for item, values in series.items():
        start = dt.date(2026, 1, 5) + dt.timedelta(weeks=5 - len(values))
        for i, v in enumerate(values):
            rows.append((item, start + dt.timedelta(weeks=i), v))
    weekly = spark.createDataFrame(rows, "item_id string, week_start date, units double")
    out = forecast.forecast_items(weekly, horizon=3)
    got = defaultdict(list)
    for r in out.orderBy("item_id", "horizon").collect():
        got[r.item_id].append(r.forecast_units)
    for item, values in series.items():
        assert got[item] == __import__("pytest").approx(holt_by_hand(values, 3))


def test_weekly_units_fills_gaps_with_zero(spark):
    import datetime as dt

    sales = spark.createDataFrame(
        [("a", dt.date(2026, 1, 5), 2), ("a", dt.date(2026, 1, 25), 3), ("b", dt.date(2026, 1, 20), 1)],
        "item_id string, date_key date, qty int",
    )
    got = sorted((r.item_id, r.week_start.isoformat(), r.units) for r in forecast.weekly_units(sales).collect())
    assert got == [
        ("a", "2026-01-05", 2.0), ("a", "2026-01-12", 0.0), ("a", "2026-01-19", 3.0), ("b", "2026-01-19", 1.0),
    ]


def test_forecast_beats_naive_mean_on_trending_series(spark):
    import datetime as dt

    rows = [("t", dt.date(2026, 1, 5) + dt.timedelta(weeks=i), float(10 + 2 * i)) for i in range(20)]
    train = spark.createDataFrame(rows[:16], "item_id string, week_start date, units double")
    held_out = [u for *_, u in rows[16:]]
    preds = [r.forecast_units for r in forecast.forecast_items(train, horizon=4).orderBy("horizon").collect()]
    naive = sum(u for *_, u in rows[:16]) / 16
    err = sum(abs(p - a) for p, a in zip(preds, held_out))
    assert err < sum(abs(naive - a) for a in held_out)
