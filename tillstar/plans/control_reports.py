"""Reports that explain or control the sales figures: where margin came from, what was lost on the way, what doesn't sell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import month_start
from tillstar.functions.money import TOTAL
from tillstar.plans import context, models, tables
from tillstar.plans.catalog_reports import missing_from_latest
from tillstar.plans.sales_reports import price_changes
from tillstar.sources import sinks


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)


def margin_bridge(fact: DataFrame) -> DataFrame:
    """Each month's change in margin, split into the effects of volume, prices, costs and assortment.

    Items sold in both months explain volume (more or fewer units at the old
    margin per unit), price and cost (the new units at the change of each). What
    all other items add or take away is the assortment effect. The four add up
    to the change. A month without sales is compared as 0.
    """
    sold = models.non_void(fact).where("item_id is not null and date_key is not null and margin_amount is not null")
    items = sold.groupBy(month_start("date_key").alias("month"), "item_id").agg(
        F.sum("qty").alias("q"), F.sum("net_price").alias("r"), F.sum("extended_cost").alias("c")
    )
    # An item's month counts as itself, and as the month before the next one.
    roles = items.withColumn("ago", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("month", F.add_months("month", F.col("ago")))
    sums = [F.sum(F.when(F.col("ago") == ago, F.col(c))).alias(f"{c}{1 - ago}") for ago in (0, 1) for c in ("q", "r", "c")]
    both = roles.groupBy("month", "item_id").agg(*sums, F.count_if(F.col("ago") == 0).alias("sold_now"))

    stayed = F.coalesce((F.col("q0") > 0) & (F.col("q1") > 0), F.lit(False))
    before, now = (F.coalesce(F.col(f"r{at}") - F.col(f"c{at}"), F.lit(0)) for at in (0, 1))
    q0, q1 = F.col("q0").cast("double"), F.col("q1").cast("double")
    p0, p1, k0, k1 = (F.try_divide(F.col(f"{v}{at}").cast("double"), F.col(f"q{at}").cast("double")) for v in "rc" for at in (0, 1))

    def effect(value: Column) -> Column:
        # Rounded far below a cent, so that divisions leave no tiny effects where nothing changed.
        return F.round(F.coalesce(F.sum(F.when(stayed, value)), F.lit(0.0)), 6)

    bridge = both.groupBy("month").agg(
        _total(before).alias("previous_margin"),
        _total(now).alias("margin"),
        effect((q1 - q0) * (p0 - k0)).alias("volume_effect"),
        effect(q1 * (p1 - p0)).alias("price_effect"),
        effect(q1 * (k0 - k1)).alias("cost_effect"),
        _total(F.when(~stayed, now - before)).alias("assortment_effect"),
        F.sum("sold_now").alias("sold_now"),
    )
    first = items.agg(F.min("month").alias("first"))
    return bridge.where("sold_now > 0").join(F.broadcast(first), F.col("month") > F.col("first")).drop("sold_now", "first")


def margin_bridge_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Why the margin changed from month to month."""
    return margin_bridge(context.warehouse(spark, root).fact_sales)


def control_totals(lines: DataFrame, fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows and revenue of each day in staged lines, fact and summary, and whether they agree.

    Each table is added up on its own, so a line that was lost or doubled between
    two of them shows on its day.
    """
    sold = F.when(F.col("is_voided") == F.lit(False), F.col("net_price"))
    sides = [
        lines.groupBy(F.col("export_date").alias("date_key")).agg(F.count("*").alias("line_rows"), F.sum("net_price").alias("line_net")),
        fact.groupBy("date_key").agg(F.count("*").alias("fact_rows"), F.sum("net_price").alias("fact_net"), F.sum(sold).alias("nonvoid_net")),
        summary.groupBy("date_key").agg(F.sum("net_revenue").alias("summary_net")),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides).groupBy("date_key")
    rows = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("line_rows", "fact_rows")]
    nets = [_total(c).alias(c) for c in ("line_net", "fact_net", "nonvoid_net", "summary_net")]
    agrees = (F.col("line_rows") == F.col("fact_rows")) & (F.col("line_net") == F.col("fact_net")) & (F.col("nonvoid_net") == F.col("summary_net"))
    return days.agg(*rows, *nets).withColumn("status", F.when(agrees, "match").otherwise("differ"))


def reconcile_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of every day over the tables as they are stored."""
    wh = tables.stored_warehouse(spark, root, "reconcile")
    return control_totals(wh.stg_order_lines, wh.fact_sales, wh.fact_daily_sales_summary)


def price_response(history: DataFrame, fact: DataFrame, days: int = 28) -> DataFrame:
    """Units sold before and after price rises and cuts, per category.

    The ratio covers only changes whose two windows lie within the days the fact
    covers: outside them, sales are unknown and not zero.
    """
    daily = models.non_void(fact).groupBy("item_id", "date_key").agg(F.sum("qty").alias("qty"))
    daily = sinks.stage(daily.withColumn("is_voided", F.lit(False)), "daily-units")
    first, last = daily.agg(F.min("date_key"), F.max("date_key")).first()
    labels = ["category_group", "category"]
    changes = price_changes(history, daily, days, labels)
    direction = F.when(F.col("new_price") > F.col("old_price"), "up").when(F.col("new_price") < F.col("old_price"), "down").otherwise("unknown")
    inside = (F.date_sub("change_date", days) >= F.lit(first)) & (F.date_add("change_date", days - 1) <= F.lit(last))
    measured = F.coalesce(inside, F.lit(False))
    after, before = (F.sum(F.when(measured, F.col(c))).cast("double") for c in ("units_after", "units_before"))
    return changes.groupBy(*labels, direction.alias("direction")).agg(
        F.count("*").alias("price_changes"),
        F.count_if(measured).alias("measured_changes"),
        F.sum("units_before").alias("units_before"),
        F.sum("units_after").alias("units_after"),
        F.when(before != 0, F.try_divide(after, before)).alias("units_ratio"),
    )


def category_price_response(spark: SparkSession, root: str) -> DataFrame:
    """How units sold responded to price changes, per category."""
    wh = context.warehouse(spark, root)
    return price_response(wh.dim_item_history, wh.fact_sales)


def unsold_items(items: DataFrame, history: DataFrame, snapshots: DataFrame, fact: DataFrame, days: int = 30) -> DataFrame:
    """Catalog items on offer for at least ``days`` that had no sale in the last ``days`` of the fact."""
    sales = models.non_void(fact).where("qty > 0 and date_key is not null")
    last = sinks.stage(sales.groupBy(F.col("item_id").alias("sold_item")).agg(F.max("date_key").alias("last_sale_date")), "last-sales")
    today = F.lit(last.agg(F.max("last_sale_date")).first()[0]).cast("date")
    old = history.groupBy("item_id").agg(F.min("valid_from").alias("since")).where(F.col("since") <= F.date_sub(today, days))
    offered = items.where("item_id is not null").join(missing_from_latest(items, snapshots).select("item_id"), "item_id", "left_anti")
    rows = offered.join(old, "item_id", "left_semi").join(last, F.col("item_id") == F.col("sold_item"), "left")
    rows = rows.where(F.col("last_sale_date").isNull() | (F.col("last_sale_date") <= F.date_sub(today, days)))
    return rows.select("item_id", "item_name", "price", "last_sale_date", F.datediff(today, "last_sale_date").alias("days_since_sale"))


def slow_moving_items(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items that have not sold in the last thirty days."""
    wh = context.warehouse(spark, root)
    return unsold_items(wh.dim_item, wh.dim_item_history, wh.stg_item_snapshots, wh.fact_sales)
