"""Readers for the three export feeds.

Two shapes of input carry the same rows:

* landing CSV files (``folder/filename`` below a root), read with the feed's
  fixed schema, by position, with a header and no type inference;
* stored raw tables, such as the ones the loader writes, which already hold a
  ``source_file`` column.

Either way a feed is a DataFrame of the feed columns plus ``source_file``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources import schemas

CATALOG_FILE = "retail_items_export.csv"
ORDER_FILE = "OrderDetails.csv"
LINE_FILE = "ItemSelectionDetails.csv"

# Feed name -> (landing sub-folder, file name, schema, raw table name).
FEEDS = {
    "item_snapshots": ("item_catalog_snapshots", CATALOG_FILE, schemas.CATALOG_FEED, "raw_item_snapshots"),
    "pos_orders": ("pos_exports", ORDER_FILE, schemas.ORDER_FEED, "raw_orders"),
    "pos_order_lines": ("pos_exports", LINE_FILE, schemas.LINE_FEED, "raw_order_lines"),
}


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds, each with a ``source_file`` column."""

    catalog: DataFrame
    orders: DataFrame
    lines: DataFrame

    def by_type(self, source_type: str) -> DataFrame:
        return {"item_snapshots": self.catalog, "pos_orders": self.orders, "pos_order_lines": self.lines}[source_type]


def source_file_of(path_col: str = "_metadata.file_path"):
    """``folder/filename`` of a file path: its last two segments."""
    return F.substring_index(F.col(path_col), "/", -2)


def read_export_csv(spark: SparkSession, paths: list[str], source_type: str) -> DataFrame:
    """Read export files of one feed: header row, fixed schema, no inference.

    Malformed records fail the read rather than being silently nulled.
    """
    schema = FEEDS[source_type][2]
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("multiLine", True)
    )
    df = reader.csv(paths)
    return df.withColumn("source_file", source_file_of())


def read_catalog_exports(spark: SparkSession, root: str) -> DataFrame:
    """All ``YYYY-MM-DD/retail_items_export.csv`` files below a catalog root."""
    return read_export_csv(spark, [f"{root.rstrip('/')}/*/{CATALOG_FILE}"], "item_snapshots")


def read_order_exports(spark: SparkSession, root: str) -> DataFrame:
    """All ``YYYYMMDD/OrderDetails.csv`` files below a POS export root."""
    return read_export_csv(spark, [f"{root.rstrip('/')}/*/{ORDER_FILE}"], "pos_orders")


def read_line_exports(spark: SparkSession, root: str) -> DataFrame:
    """All ``YYYYMMDD/ItemSelectionDetails.csv`` files below a POS export root."""
    return read_export_csv(spark, [f"{root.rstrip('/')}/*/{LINE_FILE}"], "pos_order_lines")


def read_feed_tables(
    spark: SparkSession,
    root: str,
    catalog: str = "catalog_exports",
    orders: str = "pos_orders",
    lines: str = "pos_order_lines",
) -> "StoredFeeds":
    """Feeds stored as Parquet tables ``<root>/<name>.parquet`` (or a partitioned folder)."""
    return StoredFeeds(spark, root.rstrip("/"), catalog, orders, lines)


class StoredFeeds:
    """Feeds stored as Parquet tables, each read on first use."""

    def __init__(self, spark: SparkSession, base: str, catalog: str, orders: str, lines: str):
        self._spark, self._base = spark, base
        self._names = {"catalog": (catalog, schemas.CATALOG_FEED), "orders": (orders, schemas.ORDER_FEED),
                       "lines": (lines, schemas.LINE_FEED)}
        self._frames: dict[str, DataFrame] = {}

    def _load(self, role: str) -> DataFrame:
        if role not in self._frames:
            name, schema = self._names[role]
            df = self._spark.read.parquet(f"{self._base}/{name}.parquet")
            typed = df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.with_source_file(schema).fields])
            self._frames[role] = typed
        return self._frames[role]

    catalog = property(lambda self: self._load("catalog"))
    orders = property(lambda self: self._load("orders"))
    lines = property(lambda self: self._load("lines"))

    def by_type(self, source_type: str) -> DataFrame:
        return {"item_snapshots": self.catalog, "pos_orders": self.orders, "pos_order_lines": self.lines}[source_type]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
