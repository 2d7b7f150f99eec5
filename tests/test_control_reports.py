"""Margin effects, control totals and unsold items, worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.fixtures import worked_feeds
from tillstar.plans import control_reports, models

FACT = "item_id string, date_key date, qty int, net_price decimal(10,2), extended_cost decimal(18,2), margin_amount decimal(18,2), is_voided boolean"


def sale(item, month, qty, net, cost, voided=False):
    return (item, dt.date(2026, month, 5), qty, Decimal(net), Decimal(cost), Decimal(net) - Decimal(cost), voided)


def test_effects_add_up_to_the_change(spark):
    rows = [
        sale("A", 1, 10, 100, 40), sale("B", 1, 1, 20, 5), sale("A", 1, 5, 50, 20, True),
        # A sells 12 at 11 and costs 5 now; B is gone, C is new, D was only returned.
        sale("A", 2, 12, 132, 60), sale("C", 2, 2, 30, 10), sale("D", 2, -1, -9, -4),
        # Nothing in March, so April is compared with nothing.
        sale("A", 4, 1, 10, 4),
    ]
    got = {r.month.month: tuple(float(v) for v in r[1:]) for r in control_reports.margin_bridge(spark.createDataFrame(rows, FACT)).collect()}
    assert got == {2: (75.0, 87.0, 12.0, 12.0, -12.0, 0.0), 4: (0.0, 6.0, 0.0, 0.0, 0.0, 6.0)}
    assert all(abs(r[1] - r[0] - sum(r[2:])) < 1e-9 for r in got.values())


def test_lost_and_doubled_lines_show_on_their_day(spark):
    wh = models.build_warehouse(spark, worked_feeds(spark))
    lost = wh.fact_sales.where("item_selection_id <> 'L8'")
    damaged = lost.union(lost.where("item_selection_id = 'L1'"))

    def status(fact, summary):
        return {str(r.date_key): r.status for r in control_reports.control_totals(wh.stg_order_lines, fact, summary).collect()}

    whole = status(wh.fact_sales, wh.fact_daily_sales_summary)
    assert whole == dict.fromkeys(["2026-01-15", "2026-02-28", "2026-03-01"], "match")
    assert status(damaged, wh.fact_daily_sales_summary) == {**whole, "2026-01-15": "differ", "2026-02-28": "differ"}
    assert status(wh.fact_sales, wh.fact_daily_sales_summary.where(F.col("date_key") != "2026-03-01")) == {**whole, "2026-03-01": "differ"}


def test_only_items_on_offer_long_enough_count_as_unsold(spark):
    wh = models.build_warehouse(spark, worked_feeds(spark))
    rows = control_reports.unsold_items(wh.dim_item, wh.dim_item_history, wh.stg_item_snapshots, wh.fact_sales.where("item_id <> 'B'"), 20).collect()
    assert [(r.item_id, r.last_sale_date, r.days_since_sale) for r in rows] == [("B", None, None)]
