"""Joins of the sales fact: order voids, the as-of item version, dimension keys.

None of them forces a join strategy. The as-of join is an equi-join on the item
plus a range predicate, so Spark plans a hash or sort-merge join with a residual
condition rather than a nested loop. Where the history is too large to
broadcast, a hot item (such as one product on a tenth of all lines) would meet
in one task; ``crowded_keys`` finds such items, and the join then spreads their
lines and copies their versions. Dimension lookups run against the history,
which is catalog-sized, not against the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_order_voids(lines: DataFrame, orders: DataFrame, on: str = "order_id") -> DataFrame:
    """Left join lines to orders; a line is void if it or its order is, three-valued.

    A line without an order gets ``false OR NULL``, which is NULL. Repeated order
    rows repeat the line.
    """
    o = orders.select(F.col(on).alias("_order_key"), F.col("is_voided").alias("_order_voided"))
    joined = lines.join(o, F.col(on) == F.col("_order_key"), "left")
    return joined.withColumn("is_voided", F.col("is_voided") | F.col("_order_voided")).drop(
        "_order_key", "_order_voided"
    )


def crowded_keys(facts: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys (NULL included) with more rows than one task should join, and over how many ``parts`` to spread them.

    At most one in ``rows_per_task`` rows gives a key, so the result is small.
    """
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_task)
    return counts.select(key, F.ceil(F.col("n") / rows_per_task).alias("parts"))


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    prefix: str = "v_",
    crowded: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Left interval join: same key and ``valid_from <= at < valid_to`` (NULL end is open).

    History columns arrive with ``prefix``; a fact row without a version keeps
    NULLs there. Rows of ``crowded`` keys (see ``crowded_keys``) are spread by a
    hash of the column ``spread_by``, and each part gets a copy of the key's
    versions; results are the same as without.
    """
    h = history.select(*[F.col(c).alias(prefix + c) for c in history.columns])
    cond = (
        (F.col(key) == F.col(prefix + key))
        & (F.col(prefix + valid_from) <= F.col(at))
        & (F.col(prefix + valid_to).isNull() | (F.col(at) < F.col(prefix + valid_to)))
    )
    if crowded is None:
        return facts.join(h, cond, "left")
    split = F.broadcast(crowded.select(F.col(key).alias("_crowded"), "parts"))
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread_by), F.col("parts")))
    facts = facts.join(split, F.col(key).eqNullSafe(F.col("_crowded")), "left").withColumn("_part", part).drop("_crowded", "parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    h = h.join(split, F.col(prefix + key) == F.col("_crowded"), "left").withColumn("_copy", every).drop("_crowded", "parts")
    return facts.join(h, cond & (F.col("_part") == F.col("_copy")), "left").drop("_part", "_copy")


def lookup_dimension_keys(
    facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], key: str, alias: str | None = None
) -> DataFrame:
    """Left equi-join from natural columns to a surrogate key (plain equality, NULL matches nothing).

    ``on`` pairs a fact column with a dimension column.
    """
    renamed = dim.select(F.col(key).alias(alias or key), *[F.col(d).alias(f"_dim_{d}") for _, d in on])
    cond = None
    for f_col, d_col in on:
        c = F.col(f_col) == F.col(f"_dim_{d_col}")
        cond = c if cond is None else cond & c
    return facts.join(renamed, cond, "left").drop(*[f"_dim_{d}" for _, d in on])


def attach_dimension(facts: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Left equi-join from a surrogate key to dimension labels.

    A key held by several dimension rows repeats the fact row, as SQL does.
    """
    d = dim.select(F.col(key).alias("_dim_key"), *attrs)
    return facts.join(d, F.col(key) == F.col("_dim_key"), "left").drop("_dim_key")
