"""Show a set of query vectors to all rows of a table, block by block.

Rows and queries are dealt to blocks by a hash of their key, and each task gets
one block of either side. A block has a bounded size whatever the table's, so
does a task's memory, and a group that holds most rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 16_384
QUERIES = 1_024


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(table: pa.Table, column: str, dtype=np.float64) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    values = table[column].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(table), -1)


def meet(queries: DataFrame, rows: DataFrame, on: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """The union of ``compare(some queries, some rows)`` over all pairs of blocks that agree in ``on``.

    Both inputs have a column ``key``, by which they are dealt.
    """
    parts = rows.groupBy(on).agg(F.ceil(F.count("*") / ROWS).alias("parts"))
    sets = queries.groupBy(on).agg(F.ceil(F.count("*") / QUERIES).alias("sets"))
    sizes = parts.join(sets, on)

    def deal(side: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        dealt = side.join(sizes, on).withColumn(own, F.pmod(F.xxhash64("key"), F.col(own_count)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1))
        # New names for the columns, as both sides may come from one table.
        return dealt.withColumn(other, every).select(*(F.col(c).alias(c) for c in [*side.columns, own, other]))

    asked = deal(queries, "query_block", "sets", "row_block", "parts").groupBy(*on, "row_block", "query_block")
    given = deal(rows, "row_block", "parts", "query_block", "sets").groupBy(*on, "row_block", "query_block")
    return asked.cogroup(given).applyInArrow(compare, schema)
