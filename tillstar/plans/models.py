"""The warehouse's tables, built from the three raw feeds.

Every function here returns a lazy DataFrame; storing is the caller's choice
(see ``tillstar.sources.sinks``). Dependency order:

    staging -> item history -> dimensions -> sales fact -> daily summary
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import calendar
from tillstar.functions.keys import category_key, surrogate_key
from tillstar.functions.money import LINE_AMOUNT, TOTAL, rounded_ratio
from tillstar.operators import joins, scd2, staging
from tillstar.sources.feeds import Feeds

CALENDAR_START = dt.date(2025, 12, 1)
CALENDAR_END = dt.date(2026, 12, 31)

# A task of the as-of join should not get many more lines of one item than this.
LINES_PER_TASK = 1_000_000

FACT_COLUMNS = [
    "sales_key",
    "item_selection_id",
    "order_id",
    "date_key",
    "sent_at",
    "item_id",
    "item_history_key",
    "vendor_key",
    "category_key",
    "qty",
    "gross_price",
    "discount",
    "net_price",
    "extended_cost",
    "margin_amount",
    "margin_pct",
    "is_voided",
]


def dim_item_history(stg_snapshots: DataFrame) -> DataFrame:
    """Type-2 item history: one row per version of each item."""
    return scd2.scd2_from_snapshots(stg_snapshots)


def dim_item(history: DataFrame) -> DataFrame:
    """Each item's open version; the history key becomes ``item_key``."""
    return history.where(F.col("is_current")).select(
        F.col("item_history_key").alias("item_key"),
        "item_id",
        "item_name",
        "category_group",
        "category",
        "supplier",
        "price",
        "cost",
        "gross_margin",
        "barcode",
        "valid_from",
    )


def dim_vendor(stg_snapshots: DataFrame) -> DataFrame:
    """Every non-NULL supplier text ever seen, exactly as written, with its key."""
    names = stg_snapshots.where(F.col("supplier").isNotNull()).select(F.col("supplier").alias("vendor_name")).distinct()
    return names.select(surrogate_key("vendor_name").alias("vendor_key"), "vendor_name")


def dim_category(stg_snapshots: DataFrame) -> DataFrame:
    """Every (group, category) pair with a non-NULL category; a NULL group is its own value."""
    pairs = stg_snapshots.where(F.col("category").isNotNull()).select("category_group", "category").distinct()
    return pairs.select(category_key("category_group", "category").alias("category_key"), "category_group", "category")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day, both ends included, with calendar attributes."""
    days = (end - start).days + 1
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, max(days, 0))
        .select(day.alias("date_day"))
        .select(
            "date_day",
            F.year("date_day").cast("bigint").alias("year"),
            F.month("date_day").cast("bigint").alias("month"),
            F.dayofmonth("date_day").cast("bigint").alias("day_of_month"),
            F.quarter("date_day").cast("bigint").alias("quarter"),
            calendar.day_name("date_day").alias("day_name"),
            calendar.month_name("date_day").alias("month_name"),
            calendar.is_weekend("date_day").alias("is_weekend"),
        )
    )


def keyed_history(history: DataFrame, vendors: DataFrame, categories: DataFrame) -> DataFrame:
    """History versions with their vendor and category surrogate keys.

    The lookups run on the catalog-sized history rather than on every sale.
    """
    h = joins.lookup_dimension_keys(history, vendors, [("supplier", "vendor_name")], "vendor_key")
    return joins.lookup_dimension_keys(
        h, categories, [("category_group", "category_group"), ("category", "category")], "category_key"
    )


def enriched_lines(
    stg_lines: DataFrame,
    stg_orders: DataFrame,
    history: DataFrame,
    vendors: DataFrame,
    categories: DataFrame,
    lines_per_task: int | None = None,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Staged lines with order voids and the as-of item version (columns ``v_*``).

    With ``lines_per_task``, items are counted first, and those with more lines are spread over tasks.
    Streamed lines can't be counted first: ``crowded`` names such items for them (see ``joins.crowded_keys``).
    """
    versions = keyed_history(history, vendors, categories).select(
        "item_id", "item_history_key", "price", "cost", "valid_from", "valid_to", "vendor_key", "category_key"
    )
    with_voids = joins.attach_order_voids(stg_lines, stg_orders)
    if lines_per_task:
        crowded = joins.crowded_keys(stg_lines, "item_id", lines_per_task)
    return joins.as_of_join(with_voids, versions, key="item_id", at="export_date", crowded=crowded, spread_by="item_selection_id")


def line_margins(cost: str = "v_cost", qty: str = "qty", net: str = "net_price"):
    """(extended_cost, margin_amount, margin_pct) of a line as column expressions.

    Extended cost is unit cost times quantity, margin is net minus extended cost,
    and the ratio is margin over net to four places, NULL when net is 0.
    """
    extended_cost = (F.col(cost) * F.col(qty)).cast(LINE_AMOUNT)
    margin = (F.col(net) - extended_cost).cast(LINE_AMOUNT)
    return extended_cost, margin, rounded_ratio(margin, net)


def derived_columns() -> dict[str, Column]:
    """Fact columns that follow from others of their row, so that storing the fact need not shuffle them."""
    margin = (F.col("net_price") - F.col("extended_cost")).cast(LINE_AMOUNT)
    return {"sales_key": surrogate_key("item_selection_id"), "margin_amount": margin, "margin_pct": rounded_ratio(margin, "net_price")}


def fact_from_enriched(enriched: DataFrame) -> DataFrame:
    """The 17 fact columns from enriched lines: keys, money, cost and margin."""
    extended_cost, margin, margin_pct = line_margins()
    return enriched.select(
        surrogate_key("item_selection_id").alias("sales_key"),
        "item_selection_id",
        "order_id",
        F.col("export_date").alias("date_key"),
        "sent_at",
        "item_id",
        F.col("v_item_history_key").alias("item_history_key"),
        F.col("v_vendor_key").alias("vendor_key"),
        F.col("v_category_key").alias("category_key"),
        "qty",
        "gross_price",
        "discount",
        "net_price",
        extended_cost.alias("extended_cost"),
        margin.alias("margin_amount"),
        margin_pct.alias("margin_pct"),
        "is_voided",
    )


def fact_sales(
    stg_lines: DataFrame,
    stg_orders: DataFrame,
    history: DataFrame,
    vendors: DataFrame,
    categories: DataFrame,
    lines_per_task: int | None = None,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Full build of the sales fact: one row per line and matching order row."""
    return fact_from_enriched(enriched_lines(stg_lines, stg_orders, history, vendors, categories, lines_per_task, crowded))


def non_void(fact: DataFrame) -> DataFrame:
    """Rows whose void flag is false; NULL (unknown) is left out too."""
    return fact.where(F.col("is_voided") == F.lit(False))


def blended_margin(fact: DataFrame, by: list[str]) -> DataFrame:
    """Net revenue, margin and blended margin ratio of non-void lines per group.

    The ratio is total margin over total net revenue, not an average of line
    ratios; lines without a margin still count in the revenue.
    """
    out = non_void(fact).groupBy(*by).agg(
        F.sum("net_price").cast(TOTAL).alias("net_revenue"), F.sum("margin_amount").cast(TOTAL).alias("total_margin")
    )
    return out.withColumn("blended_margin_pct", rounded_ratio("total_margin", "net_revenue"))


def daily_sales_summary(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Non-void lines by date, category group and category.

    Lines are first aggregated by (date, category key), so the label join sees
    one row per day and category instead of one per line.
    """
    partial = (
        non_void(fact)
        .groupBy("date_key", "category_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("qty").alias("units"),
            F.sum("gross_price").alias("gross"),
            F.sum("discount").alias("disc"),
            F.sum("net_price").alias("net"),
            F.sum("margin_amount").alias("margin"),
        )
    )
    labelled = joins.attach_dimension(partial, categories, "category_key", ["category_group", "category"])
    summary = labelled.groupBy("date_key", "category_group", "category").agg(
        F.sum("n").cast("bigint").alias("line_item_count"),
        F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("gross").cast(TOTAL).alias("gross_revenue"),
        F.sum("disc").cast(TOTAL).alias("total_discount"),
        F.sum("net").cast(TOTAL).alias("net_revenue"),
        F.sum("margin").cast(TOTAL).alias("total_margin"),
    )
    return summary.withColumn("blended_margin_pct", rounded_ratio("total_margin", "net_revenue"))


class Warehouse:
    """Every table of the warehouse, as DataFrames built on first use.

    Tables can be given explicitly (for instance the stored copies); any table
    not given is derived from the feeds when it is first read, so a job pays
    only for the tables it touches.
    """

    def __init__(
        self,
        spark: SparkSession | None = None,
        feeds: Feeds | None = None,
        start: dt.date = CALENDAR_START,
        end: dt.date = CALENDAR_END,
        **tables: DataFrame,
    ):
        unknown = set(tables) - set(TABLE_ORDER)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._spark, self._feeds, self._start, self._end = spark, feeds, start, end
        self._tables: dict[str, DataFrame] = dict(tables)

    @property
    def feeds(self) -> Feeds | None:
        """The raw feeds that tables are derived from."""
        return self._feeds

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def _build(self, name: str) -> DataFrame:
        if self._feeds is None and name != "dim_date":
            raise ValueError(f"{name} was not given and there are no feeds to build it from")
        if name == "stg_item_snapshots":
            return staging.stage_item_snapshots(self._feeds.catalog)
        if name == "stg_orders":
            return staging.stage_orders(self._feeds.orders)
        if name == "stg_order_lines":
            return staging.stage_order_lines(self._feeds.lines)
        if name == "dim_item_history":
            return dim_item_history(self.stg_item_snapshots)
        if name == "dim_item":
            return dim_item(self.dim_item_history)
        if name == "dim_vendor":
            return dim_vendor(self.stg_item_snapshots)
        if name == "dim_category":
            return dim_category(self.stg_item_snapshots)
        if name == "dim_date":
            return dim_date(self._spark, self._start, self._end)
        if name == "fact_sales":
            return fact_sales(
                self.stg_order_lines, self.stg_orders, self.dim_item_history, self.dim_vendor, self.dim_category
            )
        if name == "fact_daily_sales_summary":
            return daily_sales_summary(self.fact_sales, self.dim_category)
        raise KeyError(name)

    stg_item_snapshots = property(lambda self: self._get("stg_item_snapshots"))
    stg_orders = property(lambda self: self._get("stg_orders"))
    stg_order_lines = property(lambda self: self._get("stg_order_lines"))
    dim_item_history = property(lambda self: self._get("dim_item_history"))
    dim_item = property(lambda self: self._get("dim_item"))
    dim_vendor = property(lambda self: self._get("dim_vendor"))
    dim_category = property(lambda self: self._get("dim_category"))
    dim_date = property(lambda self: self._get("dim_date"))
    fact_sales = property(lambda self: self._get("fact_sales"))
    fact_daily_sales_summary = property(lambda self: self._get("fact_daily_sales_summary"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in TABLE_ORDER}


TABLE_ORDER = [
    "stg_item_snapshots",
    "stg_orders",
    "stg_order_lines",
    "dim_item_history",
    "dim_item",
    "dim_vendor",
    "dim_category",
    "dim_date",
    "fact_sales",
    "fact_daily_sales_summary",
]


def build_warehouse(
    spark: SparkSession, feeds: Feeds, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> Warehouse:
    """All tables, lazily, in dependency order."""
    return Warehouse(spark, feeds, start, end)
