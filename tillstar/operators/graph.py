"""Connected components with DataFrame iterations.

Each round links every node to the smallest node seen next to it, first from the
larger neighbours and then among the smaller ones. Every component so turns into
a star around its smallest node, and long chains shrink by a constant factor a
round, so the number of rounds grows with the logarithm of their length. All
steps are grouped minima and joins, which pre-aggregate or split a node with
very many neighbours. Edges are checkpointed each round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stored


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an undirected link; component = smallest node reachable.

    Links with a NULL end are ignored; a node linked only to itself forms its
    own component.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")
    )
    edges = stored(ends.distinct())
    state = None
    while True:
        both = edges.union(edges.select("low", "node")).toDF("node", "next")
        smallest = both.groupBy("node").agg(F.min(F.least("node", "next")).alias("low"))
        edges = both.where("next >= node").join(smallest, "node").select(F.col("next").alias("node"), "low")
        smallest = edges.groupBy("node").agg(F.min("low").alias("least"))
        joined = edges.join(smallest, "node")
        edges = stored(
            joined.select("node", F.col("least").alias("low"))
            .union(joined.where("low <> node").select(F.col("low").alias("node"), F.col("least").alias("low")))
            .distinct()
        )
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == state:
            return edges.groupBy("node").agg(F.min("low").alias("component"))
        state = mark


def connected_components(edges: DataFrame, node: str, attr: str) -> DataFrame:
    """(node, component) for nodes that are linked by sharing an attribute; component = smallest node id.

    ``edges`` holds (node, attr) pairs; NULLs in either column are ignored.
    """
    pairs = edges.where(F.col(node).isNotNull() & F.col(attr).isNotNull()).select(F.col(node).alias("a"), F.col(attr).alias("attr"))
    first = pairs.groupBy("attr").agg(F.min("a").alias("b"))
    return link_components(pairs.join(first, "attr")).withColumnRenamed("node", node)
