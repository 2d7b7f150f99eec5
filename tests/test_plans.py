"""Physical plan shape: no nested-loop joins, no Python evaluation, pushed filters."""

import datetime as dt

from tillstar.plans import context, models, sales_reports
from tillstar.sources import sinks


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def assert_no_slow_operators(df):
    text = plan_text(df)
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_fact_join_plan(spark, sf0001):
    wh = context.warehouse(spark, sf0001)
    assert_no_slow_operators(wh.fact_sales)
    text = plan_text(wh.fact_sales)
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    wh = context.warehouse(spark, sf0001)
    text = plan_text(sales_reports.void_rates(wh.fact_sales))
    lines_scan = [line for line in text.split("\n") if "pos_order_lines" in line and "ReadSchema" in line]
    assert lines_scan, text
    for line in lines_scan:
        schema = line.split("ReadSchema:")[1]
        assert "menu_item" not in schema and "sales_category" not in schema


def test_top_items_limits_before_the_shuffle(spark, sf0001):
    wh = context.warehouse(spark, sf0001)
    text = optimized_text(sales_reports.top_items_by_month(wh.fact_sales))
    assert "WindowGroupLimit" in text


def test_keyed_replace_prunes_stored_rows_by_id_range(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from tillstar.sources import sinks

    schema = "item_selection_id string, sales_key string, date_key date, v int"
    rows = [(f"SEL-{n:04d}", f"k{n}", dt.date(2026, 1, 1 + n // 10), n) for n in range(60)]
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/t"
    sinks.store_partitioned(df, path, "date_key", cluster=("item_selection_id",))
    stored = spark.read.parquet(path)
    pruned = stored.where(F.col("item_selection_id").between("SEL-0050", "SEL-0059"))
    assert "PushedFilters: [IsNotNull(item_selection_id), GreaterThanOrEqual(item_selection_id,SEL-0050)" in plan_text(pruned)


def test_derived_fact_columns_follow_from_the_shuffled_ones(spark):
    rows = [("S1", "2.00", "1.25"), ("S2", "0.00", "0.50"), (None, "-3.10", None), ("S1", None, "4.00")]
    lines = spark.createDataFrame(rows, "item_selection_id string, net string, cost string")
    enriched = lines.selectExpr(
        "item_selection_id", "'O1' as order_id", "date'2026-07-01' as export_date", "timestamp_ntz'2026-07-01 10:00:00' as sent_at", "'I1' as item_id",
        "'h' as v_item_history_key", "'v' as v_vendor_key", "'c' as v_category_key", "cast(cost as decimal(10,2)) as v_cost", "3 as qty",
        "cast(net as decimal(10,2)) as gross_price", "cast(0 as decimal(10,2)) as discount", "cast(net as decimal(10,2)) as net_price", "false as is_voided",
    )
    fact = models.fact_from_enriched(enriched)
    derived = models.derived_columns()
    again = fact.drop(*derived).withColumns(derived).select(*fact.columns)
    assert [f.dataType for f in again.schema] == [f.dataType for f in fact.schema]
    assert sorted(again.collect(), key=str) == sorted(fact.collect(), key=str)
    laid_out = optimized_text(sinks._layout(fact, "date_key", ("category_key",), derived))
    assert "md5" in laid_out.split("RebalancePartitions")[0] and "md5" not in laid_out.split("RebalancePartitions")[1]
