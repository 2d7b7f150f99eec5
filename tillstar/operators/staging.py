"""Staging: type and rename raw feed rows, one row out per row in.

Text is copied unchanged. Dates and times parse strictly (NULL when they do
not), money becomes DECIMAL(10,2) rounded half away from zero and 0/1 flags
become three-valued booleans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import surrogate_key
from tillstar.functions.money import MARGIN_RATIO, MONEY
from tillstar.functions.parsing import flag_to_bool, parse_date, parse_timestamp


def stage_item_snapshots(raw: DataFrame) -> DataFrame:
    """Catalog snapshot rows with ``export_ts``/``export_date`` split and a snapshot key.

    The key hashes the raw export text including its time, so two exports on one
    day get different keys.
    """
    export_ts = parse_timestamp("export_date", fraction=False)
    return raw.select(
        F.col("item_id"),
        export_ts.alias("export_ts"),
        export_ts.cast("date").alias("export_date"),
        F.col("export_filename"),
        F.col("name").alias("item_name"),
        F.col("category_group"),
        F.col("category"),
        F.col("supplier"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("cost").cast(MONEY).alias("cost"),
        F.col("gross_margin").cast(MARGIN_RATIO).alias("gross_margin"),
        F.col("barcode"),
        surrogate_key("item_id", "export_date").alias("item_snapshot_key"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Order rows: typed dates, money and the void flag; file columns dropped."""
    return raw.select(
        F.col("order_id"),
        parse_date("export_date").alias("export_date"),
        parse_timestamp("opened").alias("opened_at"),
        F.col("guest_count").cast("int").alias("guest_count"),
        F.col("discount_amount").cast(MONEY).alias("discount_amount"),
        F.col("total").cast(MONEY).alias("order_total"),
        flag_to_bool("voided").alias("is_voided"),
    )


def stage_order_lines(raw: DataFrame) -> DataFrame:
    """Order line rows: typed dates, money and the void flag; file columns dropped."""
    return raw.select(
        F.col("item_selection_id"),
        F.col("order_id"),
        parse_date("export_date").alias("export_date"),
        parse_timestamp("sent_date").alias("sent_at"),
        F.col("item_id"),
        F.col("menu_item").alias("item_name_at_sale"),
        F.col("sales_category"),
        F.col("gross_price").cast(MONEY).alias("gross_price"),
        F.col("discount").cast(MONEY).alias("discount"),
        F.col("net_price").cast(MONEY).alias("net_price"),
        F.col("qty").cast("int").alias("qty"),
        flag_to_bool("void_flag").alias("is_voided"),
    )
