"""Reports over the catalog snapshots, the item history and the item dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.operators import graph, joins
from tillstar.plans import context

TRACKED = ["item_name", "category_group", "category", "supplier", "price", "cost"]


def price_history(history: DataFrame) -> DataFrame:
    h = history.where(F.col("item_id").isNotNull())
    return h.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.countDistinct("price").cast("bigint").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("valid_from").alias("first_valid_from"),
        F.max(F.when(F.col("is_current"), F.col("price"))).alias("current_price"),
    )


def item_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Per item: versions, distinct prices, price range and current price."""
    return price_history(context.warehouse(spark, root).dim_item_history)


def margin_by_category(items: DataFrame) -> DataFrame:
    priced = (F.col("price") > 0) & F.col("cost").isNotNull()
    list_margin = F.when(priced, (F.col("price") - F.col("cost")).cast("double") / F.col("price").cast("double"))
    return items.groupBy("category_group", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("items"),
        F.count_if(priced).cast("bigint").alias("priced_items"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg(F.col("cost").cast("double")).alias("avg_cost"),
        F.avg(list_margin).alias("avg_list_margin"),
    )


def catalog_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Price, cost and list margin of the current catalog per category."""
    return margin_by_category(context.warehouse(spark, root).dim_item)


def item_states(snapshots: DataFrame) -> DataFrame:
    """One row per (export date, item): the item's row with the latest export time that day."""
    rows = snapshots.where(F.col("item_id").isNotNull() & F.col("export_ts").isNotNull())
    latest = F.max_by(F.struct(*TRACKED), F.struct("export_ts", *TRACKED))
    return rows.groupBy("export_date", "item_id").agg(latest.alias("state"))


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Items added, removed or changed from each export date to the previous one."""
    states = item_states(snapshots)
    # One row per export date: bounded by the number of exports.
    dates = states.select("export_date").distinct()
    w = Window.orderBy("export_date")
    steps = dates.select(F.col("export_date"), F.lag("export_date").over(w).alias("prev_date"))
    steps = steps.where(F.col("prev_date").isNotNull())
    now = states.join(F.broadcast(steps), "export_date").select(
        "item_id", "export_date", F.col("state").alias("now_state")
    )
    before = states.join(
        F.broadcast(steps.select(F.col("prev_date").alias("export_date"), F.col("export_date").alias("next_date"))),
        "export_date",
    ).select("item_id", F.col("next_date").alias("export_date"), F.col("state").alias("prev_state"))
    both = now.join(before, ["item_id", "export_date"], "full_outer")
    change = (
        F.when(F.col("prev_state").isNull(), F.lit("added"))
        .when(F.col("now_state").isNull(), F.lit("removed"))
        .when(~F.col("now_state").eqNullSafe(F.col("prev_state")), F.lit("changed"))
    )
    return both.select("export_date", "item_id", change.alias("change")).where(F.col("change").isNotNull())


def catalog_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the catalog from each export date to the previous one."""
    return snapshot_diff(context.warehouse(spark, root).stg_item_snapshots)


def missing_from_latest(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    latest = snapshots.agg(F.max("export_date")).first()[0]
    seen = snapshots.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.max("export_date").alias("last_seen_date")
    )
    on_latest = snapshots.where(F.col("export_date") == F.lit(latest)).select("item_id").distinct()
    current = items.where(F.col("item_id").isNotNull())
    if latest is not None:
        current = current.join(on_latest, "item_id", "left_anti")
    return current.join(seen, "item_id", "left").select("item_id", "item_key", "valid_from", "last_seen_date")


def discontinued_items(spark: SparkSession, root: str) -> DataFrame:
    """Items still current in the item dimension but missing from the latest export."""
    wh = context.warehouse(spark, root)
    return missing_from_latest(wh.dim_item, wh.stg_item_snapshots)


def normalized_supplier(col: str = "supplier"):
    """Lower-cased (Unicode rules), trimmed, inner white-space runs collapsed to one space."""
    squeezed = F.regexp_replace(F.lower(F.col(col)), r"(?U)\s+", " ")
    return F.regexp_replace(squeezed, r"(?U)^\s+|\s+$", "")


def supplier_variants(snapshots: DataFrame) -> DataFrame:
    rows = snapshots.where(F.col("supplier").isNotNull())
    grouped = rows.groupBy(normalized_supplier().alias("normalized_name")).agg(
        F.array_sort(F.collect_set("supplier")).alias("spellings"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return grouped.select(
        "normalized_name", "spellings", F.size("spellings").cast("bigint").alias("variant_count"), "rows"
    ).where(F.col("variant_count") > 1)


def supplier_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Supplier spellings that differ only in letter case or white space."""
    return supplier_variants(context.warehouse(spark, root).stg_item_snapshots)


def barcode_clusters(snapshots: DataFrame) -> DataFrame:
    edges = snapshots.where(F.col("item_id").isNotNull() & F.col("barcode").isNotNull()).select("item_id", "barcode")
    components = graph.connected_components(edges, "item_id", "barcode")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return (
        components.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select("item_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


def barcode_item_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Items linked, directly or transitively, by sharing a barcode."""
    return barcode_clusters(context.warehouse(spark, root).stg_item_snapshots)


def category_mismatches(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Counts of (till category, catalog category) pairs that differ on lines with a version.

    Lines are first counted per (item, date, till category); the as-of join then
    sees those counts instead of single lines.
    """
    counted = lines.groupBy("item_id", "export_date", "sales_category").agg(F.count(F.lit(1)).alias("n"))
    versions = history.select("item_id", "category", "valid_from", "valid_to")
    matched = joins.as_of_join(counted, versions, key="item_id", at="export_date").where(F.col("v_item_id").isNotNull())
    differing = matched.where(~F.col("sales_category").eqNullSafe(F.col("v_category")))
    return differing.groupBy("sales_category", F.col("v_category").alias("catalog_category")).agg(
        F.sum("n").cast("bigint").alias("lines")
    )


def pos_category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose till category differs from the catalog category of the version sold."""
    wh = context.warehouse(spark, root)
    return category_mismatches(wh.stg_order_lines, wh.dim_item_history)
