"""Late changes and the summary kept with the fact. All rows are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixtures import feeds
from tillstar.operators.differences import differing_partitions
from tillstar.operators.joins import as_of_join, crowded_keys


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def files(path):
    return {os.path.join(folder, n) for folder, _, names in os.walk(path) for n in names if n.startswith("part-")}


def test_differences_see_swapped_nulls_and_repeats(spark):
    schema = "p int, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, "x", "y"), (3, "x", "y"), (None, "n", "n"), (4, "a", "a")], schema)
    new = spark.createDataFrame([(1, None, "x"), (2, "x", "y"), (3, "x", "y"), (3, "y", "x"), (None, "n", "n"), (None, "n", "n"), (5, "a", "a")], schema)
    found = differing_partitions(old, new, "p", ("n", F.lit(1)))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1, 1, 1), (3, 2, 2, 2, 2), (None, 1, 2, 1, 2), (4, 1, 0, 1, None), (5, 0, 1, None, 1)}


def test_lines_of_a_hot_item_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    lines = spark.range(4000).select(
        F.col("id").alias("line"), F.when(F.col("id") % 5 > 0, "hot").when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("item"), (F.col("id") % 30).alias("day")
    )
    versions = spark.createDataFrame([("hot", 0, 10, "a"), ("hot", 10, None, "b"), ("20", 0, None, "c")], "item string, valid_from int, valid_to int, v string")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        crowded = crowded_keys(lines, "item", 200)
        assert {r.item: r.parts for r in crowded.collect()} == {"hot": 16, None: 2}
        split = as_of_join(lines, versions, "item", "day", crowded=crowded, spread_by="line")
        tasks = split.where("item = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in tasks) < 0.5 * 3200 and len(tasks) > 4
        assert rows(split) == rows(as_of_join(lines, versions, "item", "day"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
