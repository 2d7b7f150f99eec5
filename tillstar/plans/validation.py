"""Validation jobs: check raw feed rows, store clean rows and a quarantine table.

Each job tags the rows once, stores the tagged rows, writes the clean table
and the quarantine table from that copy, and returns the quarantine table: one
row per raw row and failed rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import validation
from tillstar.plans import context
from tillstar.sources import sinks


def _validate(tagged: DataFrame, keep: Sequence[str], label: str, spark: SparkSession) -> DataFrame:
    folder = context.run_folder(spark, label)
    prefix = label.replace("-", "_")
    stored = sinks.store_table(tagged, sinks.table_path(folder, f"{prefix}_tagged"))
    sinks.store_table(validation.clean_rows(stored), sinks.table_path(folder, f"{prefix}_clean"))
    return sinks.store_table(validation.quarantine_rows(stored, keep), sinks.table_path(folder, f"{prefix}_quarantine"))


def validate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine raw order lines that cannot be typed or identified."""
    lines = context.feeds(spark, root).lines
    tagged = validation.failed_rules(lines, validation.line_rules())
    return _validate(tagged, ["item_selection_id", "source_file"], "validated-lines", spark)


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine raw orders without an id, with unparseable dates or a bad void flag."""
    orders = context.feeds(spark, root).orders
    tagged = validation.failed_rules(orders, validation.order_rules())
    return _validate(tagged, ["order_id", "source_file"], "validated-orders", spark)


def validate_catalog_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine snapshot rows without an item, with a bad export time, or in conflict."""
    catalog = context.feeds(spark, root).catalog
    with_variants, rules = validation.snapshot_rules(catalog)
    tagged = validation.failed_rules(with_variants, rules).drop("_variants")
    return _validate(tagged, ["item_id", "export_date", "source_file"], "validated-snapshots", spark)
