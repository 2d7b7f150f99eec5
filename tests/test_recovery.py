"""The daily run after a crash, ordinary CSV quoting, and full refreshes. All file contents are made up for the tests."""

import csv
import datetime as dt
import os

import pytest

from tests.fixtures import feeds, line_row, order_row, snapshot_row
from tillstar.operators import graph, staging
from tillstar.sources import feeds as feeds_module
from tillstar.sources import schemas

NAMES = ['12" candle', 'tray, large "XL"', "back\\slash", "two\nlines"]


def write_landing(root, days, names=NAMES):
    fields = schemas.CATALOG_FEED.fieldNames()
    for day in days:
        folder = f"{root}/item_catalog_snapshots/{day}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/retail_items_export.csv", "w", newline="") as file:
            rows = csv.writer(file)
            rows.writerow(fields)
            for k, name in enumerate(names):
                rows.writerow(snapshot_row(f"i{k}", day, name, "G", "C", "V", 10.0, 4.0, "b")[: len(fields)])
        compact = day.replace("-", "")
        folder = f"{root}/pos_exports/{compact}"
        os.makedirs(folder, exist_ok=True)
        for file_name, schema, row in (
            ("OrderDetails.csv", schemas.ORDER_FEED, order_row(f"O{compact}", day)),
            ("ItemSelectionDetails.csv", schemas.LINE_FEED, line_row(f"L{compact}", f"O{compact}", day, "i0", 1, 10.0, 0.0, 10.0)),
        ):
            with open(f"{folder}/{file_name}", "w", newline="") as file:
                csv.writer(file).writerows([schema.fieldNames(), row[: len(schema.fieldNames())]])


def test_each_feed_reads_all_its_files(spark, scratch):
    write_landing(scratch, ["2026-01-05", "2026-01-06"])
    assert feeds_module.read_catalog_exports(spark, f"{scratch}/item_catalog_snapshots").count() == 2 * len(NAMES)
    orders = feeds_module.read_order_exports(spark, f"{scratch}/pos_exports").collect()
    assert {(r.order_id, r.source_file) for r in orders} == {(f"O{day}", f"{day}/OrderDetails.csv") for day in ("20260105", "20260106")}
    assert {r.item_selection_id for r in feeds_module.read_line_exports(spark, f"{scratch}/pos_exports").collect()} == {"L20260105", "L20260106"}


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(500, 501), (None, 3)], "a int, b int")
    assert {(r.node, r.component) for r in graph.link_components(chain).collect()} == {(k, 0) for k in range(301)} | {(500, 500), (501, 500)}


def test_date_with_a_line_break_does_not_parse(spark):
    rows = feeds(spark, [], [order_row("O1", "2026-01-05\n"), order_row("O2", "2026-01-05")], []).orders
    assert {r.order_id: r.export_date for r in staging.stage_orders(rows).collect()} == {"O1": None, "O2": dt.date(2026, 1, 5)}


def test_forecast_ignores_weeks_covered_in_part(spark):
    from tillstar.operators import forecast

    days = [(("A"), dt.date(2026, 1, 1) + dt.timedelta(days=k), 2) for k in range(50)]
    weekly = forecast.weekly_units(spark.createDataFrame(days, "item_id string, date_key date, qty int"))
    assert {r.units for r in weekly.collect()} == {14.0}
    ahead = forecast.forecast_items(weekly).collect()
    assert all(r.forecast_units == pytest.approx(14.0) for r in ahead)
    assert min(r.forecast_week for r in ahead) == dt.date(2026, 2, 16)
