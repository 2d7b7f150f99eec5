"""Global ordering operators that do not funnel the data through one task.

A window without ``partitionBy`` moves every row into a single partition. These
operators instead range-partition the rows in the requested order, work inside
each partition, and add per-partition offsets taken from a table with one row
per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank_col: str = "rank",
    running_col: str = "running_total",
    grand_total_col: str = "grand_total",
) -> DataFrame:
    """Add a 1-based global rank, the running sum of ``value`` in that order, and the grand total.

    ``order`` must be a total order (break ties explicitly). The range-partitioned
    frame is checkpointed so that both passes over it see the same partitions.
    """
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_local_rank", F.row_number().over(local_w)).withColumn(
        "_local_sum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_part = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    # One row per partition: the partition count bounds this window's size.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_s").over(before).alias("_s_before"),
        F.sum("_s").over(everything).alias(grand_total_col),
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    running = F.when(F.col("_s_before").isNull(), F.col("_local_sum")).otherwise(
        F.col("_s_before") + F.coalesce(F.col("_local_sum"), F.lit(0))
    )
    return joined.select(
        *[c for c in df.columns],
        (F.col("_local_rank") + F.col("_n_before")).cast("bigint").alias(rank_col),
        running.alias(running_col),
        F.col(grand_total_col),
    )


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"):
    """Rows ranked 1..k within each group (``row_number``, ties broken by ``order``).

    Spark plans a partial group limit before the shuffle, so each map task
    forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
