import datetime as dt
from decimal import Decimal

from tests.fixtures import worked_feeds
from tillstar.plans import models


def d(s):
    return dt.date.fromisoformat(s)


def test_history_versions(spark):
    wh = models.build_warehouse(spark, worked_feeds(spark))
    rows = {(r.item_id, r.valid_from, r.valid_to, r.is_current, r.barcode) for r in wh.dim_item_history.collect()}
    assert rows == {
        ("A", d("2026-01-01"), d("2026-03-01"), False, "a"),
        ("A", d("2026-03-01"), None, True, "a"),
        ("B", d("2026-01-01"), d("2026-02-01"), False, "b"),
        ("B", d("2026-02-01"), d("2026-03-01"), False, "b"),
        ("B", d("2026-03-01"), None, True, "b"),
        ("C", d("2026-01-01"), None, True, "c"),
        ("D", d("2026-02-01"), None, True, "z9"),
    }
    assert wh.dim_item.count() == 4
    assert wh.dim_vendor.count() == 2
    assert wh.dim_category.count() == 3


def test_fact_lines(spark):
    wh = models.build_warehouse(spark, worked_feeds(spark))
    fact = {r.item_selection_id: r for r in wh.fact_sales.collect()}
    assert len(fact) == 9
    assert fact["L1"].extended_cost == Decimal("8.00") and fact["L1"].margin_pct == 0.5556
    assert fact["L2"].margin_pct == 0.6
    assert fact["L3"].extended_cost == Decimal("5.00") and fact["L3"].margin_pct == 0.5833
    assert fact["L4"].margin_pct is None and fact["L4"].vendor_key is None
    assert fact["L5"].category_key is None and fact["L5"].margin_pct == 0.625
    assert fact["L6"].is_voided is True
    assert fact["L7"].is_voided is None
    assert fact["L8"].item_history_key is None and fact["L8"].margin_amount is None
    assert fact["L9"].margin_amount == Decimal("-7.00") and fact["L9"].margin_pct == 7.0


def test_summary(spark):
    wh = models.build_warehouse(spark, worked_feeds(spark))
    got = {
        (r.date_key, r.category_group, r.category): (
            r.line_item_count, r.units_sold, r.gross_revenue, r.total_discount, r.net_revenue, r.total_margin,
            r.blended_margin_pct,
        )
        for r in wh.fact_daily_sales_summary.collect()
    }
    D = Decimal
    assert got == {
        (d("2026-01-15"), None, None): (1, 1, D("20.00"), D("0.00"), D("20.00"), None, None),
        (d("2026-02-28"), "Home", "Kitchen"): (2, 3, D("25.00"), D("2.00"), D("23.00"), D("13.00"), 0.5652),
        (d("2026-03-01"), "Home", "Kitchen"): (2, 2, D("32.00"), D("20.00"), D("12.00"), D("-3.00"), -0.25),
        (d("2026-03-01"), "Gifts", "Paper"): (1, 3, D("15.00"), D("16.00"), D("-1.00"), D("-7.00"), 7.0),
        (d("2026-03-01"), None, None): (1, 1, D("8.00"), D("0.00"), D("8.00"), D("5.00"), 0.625),
    }


def test_blended_margin_is_ratio_of_sums(spark):
    wh = models.build_warehouse(spark, worked_feeds(spark))
    got = {r.date_key: r.blended_margin_pct for r in models.blended_margin(wh.fact_sales, ["date_key"]).collect()}
    # 02-28: margin 13 on net 23; 03-01: margin 7 - 10 + 5 - 7 on net 12 + 0 + 8 - 1.
    assert got[d("2026-02-28")] == 0.5652
    assert got[d("2026-03-01")] == round(-5 / 19, 4)
    assert got[d("2026-01-15")] is None
