"""Type-2 history from periodic full snapshots.

A snapshot series repeats the whole catalog on each export date. Runs of
unchanged tracked attributes become versions with half-open validity
``[valid_from, valid_to)``; the open end is NULL. Versions are dated by the
snapshot that first showed them, never by run time, and an item that vanishes
from later snapshots stays open.

All four steps share one window specification partitioned by the item key, so
the whole derivation needs a single shuffle of the snapshots by item. The
number of rows per item is bounded by the number of exports, not by data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.keys import surrogate_key

TRACKED = ("item_name", "category_group", "category", "supplier", "price", "cost")
CARRIED = ("gross_margin", "barcode")


def _order(at: str, tiebreak: Sequence[str]) -> list[Column]:
    # Rows without a timestamp sort after all dated rows of their item.
    return [F.col(at).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def flag_changes(
    snapshots: DataFrame,
    key: str,
    at: str,
    tracked: Sequence[str],
    reopen_after_null: str | None = None,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_new_version``: 1 on an item's first row or when a tracked value differs.

    Comparison is NULL-safe. ``reopen_after_null`` names a column whose NULL on the
    previous row also opens a version.
    """
    w = Window.partitionBy(key).orderBy(*_order(at, tiebreak))
    first = F.row_number().over(w) == 1
    changed = [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked]
    if reopen_after_null:
        changed.append(F.lag(reopen_after_null).over(w).isNull())
    opener = reduce(lambda a, b: a | b, changed, first)
    return snapshots.withColumn("is_new_version", F.when(opener, 1).otherwise(0))


def number_versions(flagged: DataFrame, key: str, at: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``version_number``: the running sum of ``is_new_version`` per item."""
    w = (
        Window.partitionBy(key)
        .orderBy(*_order(at, tiebreak))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return flagged.withColumn("version_number", F.sum("is_new_version").over(w))


def collapse_versions(versioned: DataFrame, key: str, date_col: str, attrs: Sequence[str]) -> DataFrame:
    """One row per (item, version): earliest date as ``valid_from``, largest non-NULL attributes."""
    return versioned.groupBy(key, "version_number").agg(
        F.min(date_col).alias("valid_from"), *[F.max(a).alias(a) for a in attrs]
    )


def close_intervals(versions: DataFrame, key: str) -> DataFrame:
    """``valid_to`` is the next version's ``valid_from``; ``is_current`` when there is none."""
    w = Window.partitionBy(key).orderBy("version_number")
    return versions.withColumn("valid_to", F.lead("valid_from").over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def scd2_from_snapshots(
    snapshots: DataFrame,
    key: str = "item_id",
    at: str = "export_ts",
    date_col: str = "export_date",
    tracked: Sequence[str] = TRACKED,
    carried: Sequence[str] = CARRIED,
    reopen_after_null: str | None = "item_name",
    key_name: str = "item_history_key",
) -> DataFrame:
    """Versions of each item with validity dates and a key over (item, valid_from).

    Rows with NULL item ids form one item. Rows that tie on ``at`` are ordered by
    their attributes so the result is deterministic.
    """
    attrs = list(tracked) + list(carried)
    tiebreak = [c for c in attrs if c in snapshots.columns]
    flagged = flag_changes(snapshots, key, at, tracked, reopen_after_null, tiebreak)
    versioned = number_versions(flagged, key, at, tiebreak)
    collapsed = collapse_versions(versioned, key, date_col, attrs)
    closed = close_intervals(collapsed, key)
    return closed.select(
        surrogate_key(key, F.date_format("valid_from", "yyyy-MM-dd")).alias(key_name),
        F.col(key),
        *[F.col(a) for a in attrs],
        "valid_from",
        "valid_to",
        "is_current",
    )


def extend_versions(
    open_versions: DataFrame,
    snapshot: DataFrame,
    key: str = "item_id",
    at: str = "export_ts",
    date_col: str = "export_date",
    attrs: Sequence[str] = TRACKED + CARRIED,
) -> DataFrame:
    """The versions that follow from one more snapshot and the versions open before it.

    An open version stands for all rows that it was made of: it enters the
    derivation as one earlier row, dated by its ``valid_from``. Returned are the
    open versions as they are now, and those that this snapshot closed; versions
    closed before are not needed and can't change.
    """
    earlier = open_versions.select(
        key, *attrs, F.col("valid_from").alias(date_col), F.col("valid_from").cast(snapshot.schema[at].dataType).alias(at)
    )
    return scd2_from_snapshots(earlier.unionByName(snapshot.select(key, *attrs, date_col, at)), key, at, date_col)
