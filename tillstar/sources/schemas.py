"""Fixed schemas of the three export feeds and the file ledger.

Exports are read by position with these schemas and no inference: item ids
such as ``5181629936`` look numeric and must stay text.
"""

from __future__ import annotations

from pyspark.sql import types as T

CATALOG_FEED = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("export_filename", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category_group", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("gross_margin", T.DoubleType()),
        T.StructField("barcode", T.StringType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("export_filename", T.StringType()),
        T.StructField("opened", T.StringType()),
        T.StructField("guest_count", T.IntegerType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("voided", T.IntegerType()),
    ]
)

LINE_FEED = T.StructType(
    [
        T.StructField("item_selection_id", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("export_filename", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sent_date", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("menu_item", T.StringType()),
        T.StructField("sales_category", T.StringType()),
        T.StructField("gross_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("net_price", T.DoubleType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("void_flag", T.IntegerType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("ledger_key", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("row_count", T.IntegerType()),
        T.StructField("file_mtime", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)


def with_source_file(schema: T.StructType) -> T.StructType:
    """A feed schema plus the ``source_file`` (folder/filename) column."""
    return T.StructType(list(schema.fields) + [T.StructField("source_file", T.StringType())])
