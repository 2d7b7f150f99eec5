"""Row validation before staging: tag each raw row with the rules it fails.

``failed_rules`` adds an array of rule names per row in one pass; ``split``
turns the tagged rows into clean rows and one quarantine row per failed rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.parsing import is_valid_date, is_valid_timestamp


def failed_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``rules``: names of the (name, failing-condition) pairs a row fails, in rule order."""
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.withColumn("rules", F.filter(tags, lambda r: r.isNotNull()))


def clean_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size("rules") == 0).drop("rules")


def quarantine_rows(tagged: DataFrame, keep: Sequence[str]) -> DataFrame:
    return tagged.where(F.size("rules") > 0).select(*keep, F.explode("rules").alias("rule"))


def flag_in(col: str, allowed: Sequence[int]) -> Column:
    """True when the flag is NULL or not one of ``allowed``."""
    return F.col(col).isNull() | ~F.col(col).isin(list(allowed))


def line_rules() -> list[tuple[str, Column]]:
    return [
        ("null_item_selection_id", F.col("item_selection_id").isNull()),
        ("null_order_id", F.col("order_id").isNull()),
        ("bad_export_date", ~is_valid_date("export_date")),
        ("bad_sent_date", F.col("sent_date").isNotNull() & ~is_valid_timestamp("sent_date")),
        ("bad_void_flag", flag_in("void_flag", (0, 1))),
    ]


def order_rules() -> list[tuple[str, Column]]:
    return [
        ("null_order_id", F.col("order_id").isNull()),
        ("bad_export_date", ~is_valid_date("export_date")),
        ("bad_opened", ~is_valid_timestamp("opened")),
        ("bad_voided", flag_in("voided", (0, 1))),
    ]


def snapshot_rules(df: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Catalog rules; the conflict rule needs a per-(item, export text) variant count."""
    others = [c for c in df.columns if c not in ("item_id", "export_date")]
    w = Window.partitionBy("item_id", "export_date")
    with_variants = df.withColumn("_variants", F.size(F.collect_set(F.struct(*others)).over(w)))
    rules = [
        ("null_item_id", F.col("item_id").isNull()),
        ("bad_export_date", ~is_valid_timestamp("export_date", fraction=False)),
        ("conflicting_snapshot", F.col("item_id").isNotNull() & (F.col("_variants") > 1)),
    ]
    return with_variants, rules
