"""Find the partitions in which two versions of a table differ, without matching their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of a whole row. It covers which columns are NULL, as hashing alone skips them."""
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(c).isNull(), F.lit(1 << at)).otherwise(F.lit(0)).cast("long") for at, c in enumerate(columns)])
    return F.xxhash64(F.lit(seed), nulls, *columns)


def differing_partitions(stored: DataFrame, target: DataFrame, partition: str, *measures: tuple[str, Column]) -> DataFrame:
    """One row for each value of ``partition`` (NULL is one) whose rows differ between the two, as multisets of whole rows.

    Returned are the value, old_rows and new_rows, and for every (name, expression)
    in ``measures`` its sums old_<name> and new_<name>. Rows are not matched: sums
    of two independent hashes must agree, so either side is read once and
    aggregated before the shuffle.
    """
    columns = stored.columns
    sides = [df.select(*columns, F.lit(side).alias("_side")) for side, df in ((-1, stored), (1, target))]
    # Halves of a hash are summed apart, so that no sum can overflow.
    parts = {f"_h{seed}{at}": F.shiftright(row_hash(columns, seed), 32 * at).bitwiseAND(0xFFFFFFFF) for seed in (1, 2) for at in (0, 1)}
    changes = [F.sum(F.col("_side") * part).alias(name) for name, part in parts.items()]
    old, new = F.col("_side") == -1, F.col("_side") == 1
    shown = [F.count_if(old).alias("old_rows"), F.count_if(new).alias("new_rows")]
    for name, value in measures:
        shown += [F.sum(F.when(side, value)).alias(f"{when}_{name}") for side, when in ((old, "old"), (new, "new"))]
    grouped = sides[0].unionByName(sides[1]).groupBy(partition).agg(*shown, *changes)
    differs = reduce(lambda a, b: a | b, [F.col(name) != 0 for name in parts], F.col("old_rows") != F.col("new_rows"))
    return grouped.where(differs).drop(*parts)
