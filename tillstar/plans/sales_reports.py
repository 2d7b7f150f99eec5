"""Reports over the sales fact.

Each report has a DataFrame-level function (fact and dimensions in, report
out) and a job of the same purpose that takes the session and the folder of
feed tables. Reports aggregate the fact before joining labels, so dimension
joins see one row per group rather than one per sale line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import day_name, month_start
from tillstar.functions.money import TOTAL, ratio, rounded_ratio
from tillstar.operators import forecast, ordering
from tillstar.operators.joins import attach_dimension
from tillstar.plans import context, models
from tillstar.plans.models import non_void


def _labelled_by_category(partial: DataFrame, categories: DataFrame) -> DataFrame:
    return attach_dimension(partial, categories, "category_key", ["category_group", "category"])


# ---------------------------------------------------------------- margins and revenue


def margin_by_group_month(fact: DataFrame, categories: DataFrame) -> DataFrame:
    partial = (
        non_void(fact)
        .groupBy(month_start("date_key").alias("month"), "category_key")
        .agg(F.sum("net_price").alias("net"), F.sum("margin_amount").alias("margin"))
    )
    out = _labelled_by_category(partial, categories).groupBy("month", "category_group").agg(
        F.sum("net").cast(TOTAL).alias("net_revenue"), F.sum("margin").cast(TOTAL).alias("total_margin")
    )
    return out.withColumn("blended_margin_pct", rounded_ratio("total_margin", "net_revenue"))


def monthly_margin_by_category_group(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net revenue and blended margin per category group."""
    wh = context.warehouse(spark, root)
    return margin_by_group_month(wh.fact_sales, wh.dim_category)


def revenue_by_vendor_and_month(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    partial = (
        non_void(fact)
        .groupBy(month_start("date_key").alias("month"), "vendor_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("qty").alias("q"),
            F.sum("net_price").alias("net"),
            F.sum("margin_amount").alias("margin"),
        )
    )
    labelled = attach_dimension(partial, vendors, "vendor_key", ["vendor_name"])
    return labelled.groupBy("month", "vendor_name").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("q").cast("bigint").alias("units"),
        F.sum("net").cast(TOTAL).alias("net_revenue"),
        F.sum("margin").cast(TOTAL).alias("total_margin"),
    )


def revenue_by_vendor_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales lines, units, net revenue and margin per vendor."""
    wh = context.warehouse(spark, root)
    return revenue_by_vendor_and_month(wh.fact_sales, wh.dim_vendor)


def scorecard(fact: DataFrame, vendors: DataFrame, items: DataFrame) -> DataFrame:
    nv = F.col("is_voided") == F.lit(False)
    sales = fact.groupBy("vendor_key").agg(
        F.countDistinct(F.when(nv, F.col("item_id"))).alias("items_sold"),
        F.sum(F.when(nv, F.col("qty"))).alias("units"),
        F.sum(F.when(nv, F.col("net_price"))).alias("net"),
        F.sum(F.when(nv, F.col("margin_amount"))).alias("margin"),
        F.count_if(F.col("is_voided")).alias("void_lines"),
    )
    current = items.groupBy(F.col("supplier").alias("vendor_name")).agg(F.count(F.lit(1)).alias("current_items"))
    out = vendors.join(current, "vendor_name", "left").join(sales, "vendor_key", "left")
    net = F.coalesce(F.col("net"), F.lit(0)).cast(TOTAL)
    return out.select(
        "vendor_name",
        "vendor_key",
        F.coalesce("current_items", F.lit(0)).cast("bigint").alias("current_items"),
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        net.alias("net_revenue"),
        F.col("margin").cast(TOTAL).alias("total_margin"),
        rounded_ratio(F.col("margin").cast(TOTAL), net).alias("blended_margin_pct"),
        F.coalesce("void_lines", F.lit(0)).cast("bigint").alias("void_lines"),
    )


def vendor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per vendor: current items, items sold, units, revenue, margin, voided lines."""
    wh = context.warehouse(spark, root)
    return scorecard(wh.fact_sales, wh.dim_vendor, wh.dim_item)


def top_items_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    per_item = (
        non_void(fact)
        .where(F.col("item_id").isNotNull())
        .groupBy(month_start("date_key").alias("month"), "item_id")
        .agg(F.sum("net_price").cast(TOTAL).alias("net_revenue"), F.sum("qty").cast("bigint").alias("units"))
    )
    ranked = ordering.top_k_per_group(per_item, ["month"], [F.col("net_revenue").desc(), F.col("item_id").asc()], k)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "item_id", "net_revenue", "units")


def top_items_by_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten items with the highest net revenue in each month."""
    return top_items_by_month(context.warehouse(spark, root).fact_sales)


def margin_at_current_cost(fact: DataFrame, items: DataFrame) -> DataFrame:
    partial = (
        non_void(fact)
        .where(F.col("margin_amount").isNotNull())
        .groupBy(month_start("date_key").alias("month"), "item_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("margin_amount").alias("margin"),
            F.sum("net_price").alias("net"),
            F.sum("qty").alias("q"),
        )
    )
    costs = items.where(F.col("cost").isNotNull()).select("item_id", "cost")
    joined = partial.join(costs, "item_id")
    out = joined.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("margin").cast(TOTAL).alias("historical_margin"),
        F.sum(F.col("net") - F.col("cost") * F.col("q")).cast(TOTAL).alias("current_cost_margin"),
    )
    return out.withColumn("difference", (F.col("current_cost_margin") - F.col("historical_margin")).cast(TOTAL))


def margin_at_current_vs_historical_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly margin at the cost valid on each sale date versus at today's catalog cost."""
    wh = context.warehouse(spark, root)
    return margin_at_current_cost(wh.fact_sales, wh.dim_item)


# ---------------------------------------------------------------- voids, returns, discounts


def void_rates(fact: DataFrame) -> DataFrame:
    out = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_voided")).alias("voided_lines"),
        F.count_if(F.col("is_voided").isNull()).alias("unknown_lines"),
    )
    return out.select(
        "date_key",
        F.col("lines").cast("bigint"),
        F.col("voided_lines").cast("bigint"),
        F.col("unknown_lines").cast("bigint"),
        ratio("voided_lines", "lines").alias("void_rate"),
    )


def void_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of voided lines per day; lines of unknown void status counted apart."""
    return void_rates(context.warehouse(spark, root).fact_sales)


def returns_by_month(fact: DataFrame, categories: DataFrame) -> DataFrame:
    partial = (
        non_void(fact)
        .where(F.col("qty") < 0)
        .groupBy(month_start("date_key").alias("month"), "category_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q"), F.sum("net_price").alias("net"))
    )
    return _labelled_by_category(partial, categories).groupBy("month", "category_group", "category").agg(
        F.sum("n").cast("bigint").alias("return_lines"),
        (-F.sum("q")).cast("bigint").alias("units_returned"),
        (-F.sum("net")).cast(TOTAL).alias("refund_amount"),
    )


def returns_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returned units and refunded amounts per category."""
    wh = context.warehouse(spark, root)
    return returns_by_month(wh.fact_sales, wh.dim_category)


def discount_depth(fact: DataFrame, categories: DataFrame) -> DataFrame:
    partial = non_void(fact).groupBy("category_key").agg(
        F.sum("gross_price").alias("gross"),
        F.sum("discount").alias("disc"),
        F.count_if(F.col("discount") > 0).alias("discounted"),
        F.count_if((F.col("net_price") == 0) & (F.col("gross_price") > 0)).alias("comped"),
    )
    out = _labelled_by_category(partial, categories).groupBy("category_group", "category").agg(
        F.sum("gross").cast(TOTAL).alias("gross_revenue"),
        F.sum("disc").cast(TOTAL).alias("total_discount"),
        F.sum("discounted").cast("bigint").alias("discounted_lines"),
        F.sum("comped").cast("bigint").alias("comped_lines"),
    )
    return out.select(
        "category_group",
        "category",
        "gross_revenue",
        "total_discount",
        ratio("total_discount", "gross_revenue").alias("discount_share"),
        "discounted_lines",
        "comped_lines",
    )


def discount_depth_by_category(spark: SparkSession, root: str) -> DataFrame:
    """How deeply each category is discounted over the whole period."""
    wh = context.warehouse(spark, root)
    return discount_depth(wh.fact_sales, wh.dim_category)


# ---------------------------------------------------------------- time profiles


def hourly_profile(fact: DataFrame) -> DataFrame:
    sent = non_void(fact).where(F.col("sent_at").isNotNull())
    return sent.groupBy(day_name("sent_at").alias("day_name"), F.hour("sent_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("net_price").cast(TOTAL).alias("net_revenue")
    )


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines and net revenue by weekday and hour the line was sent."""
    return hourly_profile(context.warehouse(spark, root).fact_sales)


def basket_stats(fact: DataFrame) -> DataFrame:
    out = non_void(fact).groupBy("date_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").alias("units"),
        F.sum("net_price").cast(TOTAL).alias("net_revenue"),
    )
    return out.select(
        "date_key",
        F.col("orders").cast("bigint"),
        F.col("lines").cast("bigint"),
        F.col("units").cast("bigint"),
        "net_revenue",
        ratio("net_revenue", "orders").alias("net_per_order"),
    )


def order_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, lines, units, net revenue and net revenue per order."""
    return basket_stats(context.warehouse(spark, root).fact_sales)


def quiet_days(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    sold = non_void(fact).select(F.col("date_key").alias("date_day")).where(F.col("date_day").isNotNull()).distinct()
    return calendar.join(sold, "date_day", "left_anti").select("date_day", "day_name")


def days_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days on which no non-void sale was recorded."""
    wh = context.warehouse(spark, root)
    return quiet_days(wh.fact_sales, wh.dim_date)


def weekend_split(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    daily = non_void(fact).groupBy("date_key").agg(F.count(F.lit(1)).alias("n"), F.sum("net_price").alias("net"))
    joined = daily.join(calendar, daily["date_key"] == calendar["date_day"])
    return joined.groupBy("year", "month_name", "is_weekend").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("net").cast(TOTAL).alias("net_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
    )


def weekend_vs_weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net revenue and lines split into weekend and weekday sales."""
    wh = context.warehouse(spark, root)
    return weekend_split(wh.fact_sales, wh.dim_date)


def trailing_revenue(summary: DataFrame, days: int = 28) -> DataFrame:
    w = (
        Window.partitionBy("category_group", "category")
        .orderBy(F.unix_date("date_key"))
        .rangeBetween(-(days - 1), 0)
    )
    return summary.select(
        "date_key",
        "category_group",
        "category",
        "net_revenue",
        F.sum("net_revenue").over(w).cast(TOTAL).alias("trailing_28d_net_revenue"),
    )


def rolling_28_day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 28-day net revenue per category for every day of the daily summary."""
    return trailing_revenue(context.warehouse(spark, root).fact_daily_sales_summary)


def anomalies(summary: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose net revenue is more than ``threshold`` sample deviations from the trailing window.

    Missing days count as zero. The variance is computed exactly in integer cents,
    so a flat window has a deviation of exactly zero.
    """
    first_day = summary.agg(F.min("date_key")).first()[0]
    if first_day is None:
        first_day = dt.date(1970, 1, 1)
    cents = (F.col("net_revenue") * 100).cast("decimal(38,0)")
    w = (
        Window.partitionBy("category_group", "category")
        .orderBy(F.unix_date("date_key"))
        .rangeBetween(-days, -1)
    )
    n = F.lit(days).cast("decimal(38,0)")
    scored = summary.select(
        "date_key",
        "category_group",
        "category",
        "net_revenue",
        F.coalesce(F.sum(cents).over(w), F.lit(0).cast("decimal(38,0)")).alias("s"),
        F.coalesce(F.sum(cents * cents).over(w), F.lit(0).cast("decimal(38,0)")).alias("ss"),
    )
    numerator = (n * F.col("ss") - F.col("s") * F.col("s")).cast("double")
    sd = F.sqrt(numerator / float(days * (days - 1))) / 100.0
    mean = F.col("s").cast("double") / float(days) / 100.0
    out = scored.where(F.col("date_key") >= F.date_add(F.lit(first_day), days)).select(
        "date_key",
        "category_group",
        "category",
        F.col("net_revenue").cast("double").alias("net_revenue"),
        mean.alias("trailing_mean"),
        F.when(numerator > 0, sd).otherwise(F.lit(0.0)).alias("trailing_sd"),
    )
    out = out.withColumn("z", (F.col("net_revenue") - F.col("trailing_mean")) / F.col("trailing_sd"))
    return out.where((F.col("trailing_sd") > 0) & (F.abs("z") > threshold))


def sales_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Category days more than three standard deviations from the previous four weeks."""
    return anomalies(context.warehouse(spark, root).fact_daily_sales_summary)


# ---------------------------------------------------------------- items


def abc_classes(fact: DataFrame) -> DataFrame:
    per_item = (
        non_void(fact)
        .where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("net_price").cast(TOTAL).alias("net_revenue"))
    )
    ranked = ordering.global_running_total(
        per_item,
        [F.col("net_revenue").desc_nulls_last(), F.col("item_id").asc()],
        "net_revenue",
        running_col="running",
        grand_total_col="total",
    )
    positive = F.col("total") > 0
    share = F.when(positive, F.col("running").cast("double") / F.col("total").cast("double"))
    cls = (
        F.when(~positive | F.col("total").isNull(), F.lit("C"))
        .when(F.col("running") * 5 <= F.col("total") * 4, F.lit("A"))
        .when(F.col("running") * 20 <= F.col("total") * 19, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    return ranked.select("item_id", "net_revenue", "rank", share.alias("cumulative_share"), cls.alias("abc_class"))


def abc_item_classification(spark: SparkSession, root: str) -> DataFrame:
    """Classify items A, B or C by cumulative share of net revenue."""
    return abc_classes(context.warehouse(spark, root).fact_sales)


def co_purchase_pairs(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    """Item pairs bought together in at least ``min_orders`` baskets.

    An item in fewer baskets cannot be part of such a pair, so infrequent items
    are removed before the baskets are paired.
    """
    rows = non_void(fact).where(F.col("order_id").isNotNull())
    total_orders = rows.select("order_id").distinct().count()
    baskets = rows.where(F.col("item_id").isNotNull()).select("order_id", "item_id").distinct()
    item_baskets = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = item_baskets.where(F.col("n") >= min_orders)
    kept = baskets.join(frequent.select("item_id"), "item_id", "left_semi")
    a = kept.select(F.col("order_id"), F.col("item_id").alias("item_a"))
    b = kept.select(F.col("order_id").alias("order_b"), F.col("item_id").alias("item_b"))
    pairs = a.join(b, (F.col("order_id") == F.col("order_b")) & (F.col("item_a") < F.col("item_b")))
    together = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together")).where(
        F.col("orders_together") >= min_orders
    )
    na = frequent.select(F.col("item_id").alias("item_a"), F.col("n").alias("n_a"))
    nb = frequent.select(F.col("item_id").alias("item_b"), F.col("n").alias("n_b"))
    out = together.join(na, "item_a").join(nb, "item_b")
    total = float(total_orders) if total_orders else None
    support = F.col("orders_together") / F.lit(total)
    return out.select(
        "item_a",
        "item_b",
        F.col("orders_together").cast("bigint"),
        support.alias("support"),
        (F.col("orders_together") / F.col("n_a")).alias("confidence_a_b"),
        (F.col("orders_together") / F.col("n_b")).alias("confidence_b_a"),
        (support / ((F.col("n_a") / F.lit(total)) * (F.col("n_b") / F.lit(total)))).alias("lift"),
    )


def item_co_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items often bought in one order, with support, confidence and lift."""
    return co_purchase_pairs(context.warehouse(spark, root).fact_sales)


def price_changes(history: DataFrame, fact: DataFrame, days: int = 28, labels: Sequence[str] = ()) -> DataFrame:
    """Units sold in the ``days`` before and after each price change of an item.

    ``labels`` names columns of the later version to add.
    """
    h = history.where(F.col("item_id").isNotNull())
    a = h.select(
        F.col("item_id"),
        F.col("valid_from").alias("a_from"),
        F.col("valid_to").alias("a_to"),
        F.col("price").alias("old_price"),
    )
    b = h.select(
        F.col("item_id").alias("b_item"),
        F.col("valid_from").alias("change_date"),
        F.col("price").alias("new_price"),
        *labels,
    )
    changes = a.join(
        b,
        (F.col("item_id") == F.col("b_item"))
        & (F.col("a_to") == F.col("change_date"))
        & (F.col("a_from") < F.col("change_date"))
        & ~F.col("old_price").eqNullSafe(F.col("new_price")),
    ).select("item_id", "change_date", "old_price", "new_price", "a_from", *labels)
    # Repeated identical changes stay separate rows.
    changes = changes.withColumn(
        "_cid",
        F.row_number().over(
            Window.partitionBy("item_id").orderBy("change_date", "a_from", "old_price", "new_price")
        ),
    )
    daily = (
        non_void(fact)
        .where(F.col("item_id").isNotNull())
        .groupBy(F.col("item_id").alias("s_item"), F.col("date_key").alias("s_day"))
        .agg(F.sum("qty").alias("q"))
    )
    window = (
        (F.col("item_id") == F.col("s_item"))
        & (F.col("s_day") >= F.date_sub("change_date", days))
        & (F.col("s_day") <= F.date_add("change_date", days - 1))
    )
    joined = changes.join(daily, window, "left")
    before = F.when(F.col("s_day") < F.col("change_date"), F.col("q"))
    after = F.when(F.col("s_day") >= F.col("change_date"), F.col("q"))
    return joined.groupBy("item_id", "change_date", "old_price", "new_price", *labels, "_cid").agg(
        F.coalesce(F.sum(before), F.lit(0)).cast("bigint").alias("units_before"),
        F.coalesce(F.sum(after), F.lit(0)).cast("bigint").alias("units_after"),
    ).drop("_cid")


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Units sold in the four weeks before and after each catalog price change."""
    wh = context.warehouse(spark, root)
    return price_changes(wh.dim_item_history, wh.fact_sales)


def launch_sales(history: DataFrame, snapshots: DataFrame, fact: DataFrame, days: int = 30) -> DataFrame:
    """Sales of items first listed after the first catalog export, in their first ``days`` days."""
    first_export = snapshots.agg(F.min("export_date")).first()[0]
    firsts = history.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("valid_from").alias("launch_date"))
    launches = firsts.where(F.col("launch_date") > F.lit(first_export)) if first_export else firsts.limit(0)
    daily = (
        non_void(fact)
        .where(F.col("item_id").isNotNull())
        .groupBy(F.col("item_id").alias("s_item"), F.col("date_key").alias("s_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("q"), F.sum("net_price").alias("net"))
    )
    joined = launches.join(daily, F.col("item_id") == F.col("s_item"), "left")
    in_window = (F.col("s_day") >= F.col("launch_date")) & (F.col("s_day") <= F.date_add("launch_date", days - 1))
    return joined.groupBy("item_id", "launch_date").agg(
        F.coalesce(F.sum(F.when(in_window, F.col("q"))), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(in_window, F.col("net"))), F.lit(0)).cast(TOTAL).alias("net_revenue"),
        F.coalesce(F.sum(F.when(F.col("s_day") < F.col("launch_date"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("lines_before_launch"),
    )


def new_item_launch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of newly introduced items in their first thirty days, and before launch."""
    wh = context.warehouse(spark, root)
    return launch_sales(wh.dim_item_history, wh.stg_item_snapshots, wh.fact_sales)


def price_overrides(enriched: DataFrame) -> DataFrame:
    """Non-void lines whose gross price differs from the version's price times quantity."""
    rows = enriched.where(
        (F.col("is_voided") == F.lit(False)) & F.col("v_item_id").isNotNull() & (F.col("qty") != 0)
    )
    expected = F.col("v_price") * F.col("qty")
    flagged = rows.where(F.col("v_price").isNull() | (F.col("gross_price") != expected))
    return flagged.select(
        F.md5("item_selection_id").alias("sales_key"),
        "item_selection_id",
        F.col("export_date").alias("date_key"),
        "item_id",
        "qty",
        "gross_price",
        F.col("v_price").alias("catalog_price"),
        ratio("gross_price", expected).alias("price_ratio"),
    )


def price_override_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose gross price differs from the catalog price valid on their date."""
    wh = context.warehouse(spark, root)
    enriched = models.enriched_lines(wh.stg_order_lines, wh.stg_orders, wh.dim_item_history, wh.dim_vendor, wh.dim_category)
    return price_overrides(enriched)


def before_first_version(fact: DataFrame, history: DataFrame) -> DataFrame:
    firsts = history.where(F.col("item_id").isNotNull()).groupBy(F.col("item_id").alias("h_item")).agg(
        F.min("valid_from").alias("first_valid_from")
    )
    joined = fact.join(firsts, F.col("item_id") == F.col("h_item"))
    return joined.where(F.col("date_key") < F.col("first_valid_from")).select(
        "sales_key", "item_selection_id", "item_id", "date_key", "first_valid_from"
    )


def lines_before_first_version(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines dated before their item's first catalog version."""
    wh = context.warehouse(spark, root)
    return before_first_version(wh.fact_sales, wh.dim_item_history)


# ---------------------------------------------------------------- estimates


def distinct_items_estimate(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    return non_void(fact).groupBy("date_key").agg(
        F.approx_count_distinct("item_id", rsd).cast("double").alias("distinct_items_estimate")
    )


def approx_distinct_items_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct items sold each day (HyperLogLog++)."""
    return distinct_items_estimate(context.warehouse(spark, root).fact_sales)


def frequent_items(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items making up at least ``min_share`` of a month's non-void lines (exact shares)."""
    rows = non_void(fact).where(F.col("item_id").isNotNull()).withColumn("month", month_start("date_key"))
    per_item = rows.groupBy("month", "item_id").agg(F.count(F.lit(1)).alias("n"))
    # One row per calendar month, so the broadcast side is bounded by the time span.
    per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    joined = per_item.join(F.broadcast(per_month), per_item["month"].eqNullSafe(per_month["month"])).drop(
        per_month["month"]
    )
    share = F.col("n") / F.col("total")
    return joined.where(share >= min_share).select("month", "item_id", share.alias("share_estimate"))


def frequent_items_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Items that make up at least one percent of a month's sales lines."""
    return frequent_items(context.warehouse(spark, root).fact_sales)


def weekly_item_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast the next four weeks' units per item from weekly non-void sales."""
    fact = non_void(context.warehouse(spark, root).fact_sales)
    return forecast.forecast_items(forecast.weekly_units(fact), horizon=4)


def margin_trend(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Monthly blended margin per vendor with the change from the vendor's previous month of sales."""
    monthly = revenue_by_vendor_and_month(fact, vendors).withColumn(
        "blended_margin_pct", rounded_ratio("total_margin", "net_revenue")
    )
    # One row per vendor and month: the partition is bounded by the number of months.
    # Rows of unknown month form their own partition and have no previous month.
    w = Window.partitionBy("vendor_name", F.col("month").isNull()).orderBy("month")
    prev = F.lag("blended_margin_pct").over(w)
    return monthly.select(
        "month",
        "vendor_name",
        "net_revenue",
        "total_margin",
        "blended_margin_pct",
        prev.alias("previous_margin_pct"),
        (F.col("blended_margin_pct") - prev).alias("margin_pct_change"),
    )


def vendor_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in each vendor's blended margin, to spot cost increases not passed on."""
    wh = context.warehouse(spark, root)
    return margin_trend(wh.fact_sales, wh.dim_vendor)


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Orders per month by number of distinct items (month of the order's first non-void line)."""
    rows = non_void(fact).where(F.col("order_id").isNotNull())
    per_order = rows.groupBy("order_id").agg(
        F.countDistinct("item_id").alias("basket_size"), F.min("date_key").alias("first_day")
    )
    return per_order.groupBy(month_start("first_day").alias("month"), F.col("basket_size").cast("bigint")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct items orders hold, per month."""
    return basket_sizes(context.warehouse(spark, root).fact_sales)
