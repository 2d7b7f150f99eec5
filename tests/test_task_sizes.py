"""How many rows one task gets when rows are short in a shuffle but not in memory."""

import pytest
from pyspark.sql import functions as F

from tillstar import session
from tillstar.operators.joins import as_of_join


@pytest.fixture()
def planned(spark):
    """A session that splits work by size only, not by the number of cores."""
    with (
        session.setting(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"),
        session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session.setting(spark, "spark.sql.shuffle.partitions", "8"),
    ):
        session.apply_runtime_conf(spark)
        yield spark


def test_grouping_many_short_keys_takes_several_tasks(planned):
    keys = planned.range(1_500_000).select(F.format_string("SEL-%011d", "id").alias("line"))
    grouped = keys.groupBy("line").agg(F.count("*").alias("n"))
    largest = grouped.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 800_000


def test_a_hot_item_is_split_before_it_fills_a_task(planned):
    # 40 hex digits hardly compress, so the hot item takes about 25 MB.
    lines = planned.range(600_000).select(F.sha1(F.col("id").cast("string")).alias("line"), F.when(F.col("id") % 20 > 0, "hot").otherwise(F.col("id").cast("string")).alias("item"), F.lit(1).alias("day"))
    versions = planned.createDataFrame([("hot", 0, None, "a")], "item string, valid_from int, valid_to int, v string")
    joined = as_of_join(lines, versions, "item", "day")
    tasks = joined.where("item = 'hot'").groupBy(F.spark_partition_id()).agg(F.count("line").alias("n"), F.max("line")).collect()
    assert sum(t.n for t in tasks) == 570_000 and max(t.n for t in tasks) < 300_000
