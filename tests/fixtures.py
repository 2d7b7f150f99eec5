"""Small hand-made feeds for the scenario tests.

The worked example: items A to D over snapshots on 2026-01-01, 02-01 and
03-01, orders O1 to O4 (O3 void, O9 missing), and nine lines that exercise the
as-of join, void propagation, NULL keys, zero and negative net. Every value is
made up for the tests.
"""

from __future__ import annotations

from tillstar.sources import schemas
from tillstar.sources.feeds import Feeds


def snapshot_row(item, day, name, group, category, supplier, price, cost, barcode, time="09:00:00", margin=None):
    folder = day
    return (
        item, f"{day} {time}", "retail_items_export.csv", name, group, category, supplier, price, cost,
        margin, barcode, f"{folder}/retail_items_export.csv",
    )


def order_row(order, day, voided=0, total=0.0, discount=0.0):
    folder = day.replace("-", "")
    return (order, day, "OrderDetails.csv", f"{day} 10:00:00.000000", 2, discount, total, voided, f"{folder}/OrderDetails.csv")


def line_row(line, order, day, item, qty, gross, discount, net, void=0, sent=None, category="Till"):
    folder = day.replace("-", "")
    sent = sent if sent is not None else f"{day} 12:00:00.000000"
    return (
        line, day, "ItemSelectionDetails.csv", order, sent, item, f"item {item}", category,
        gross, discount, net, qty, void, f"{folder}/ItemSelectionDetails.csv",
    )


def feeds(spark, snapshots, orders, lines) -> Feeds:
    return Feeds(
        catalog=spark.createDataFrame(snapshots, schemas.with_source_file(schemas.CATALOG_FEED)),
        orders=spark.createDataFrame(orders, schemas.with_source_file(schemas.ORDER_FEED)),
        lines=spark.createDataFrame(lines, schemas.with_source_file(schemas.LINE_FEED)),
    )


WORKED_SNAPSHOTS = [
    snapshot_row("A", "2026-01-01", "Mug", "Home", "Kitchen", "V1", 10.0, 4.0, "a"),
    snapshot_row("A", "2026-02-01", "Mug", "Home", "Kitchen", "V1", 10.0, 4.0, "a"),
    snapshot_row("A", "2026-03-01", "Mug", "Home", "Kitchen", "V1", 12.0, 5.0, "a"),
    snapshot_row("B", "2026-01-01", "Pen", "Gifts", "Paper", "V2", 5.0, 2.0, "b"),
    snapshot_row("B", "2026-02-01", "Pen", "Home", "Kitchen", "V2", 5.0, 2.0, "b"),
    snapshot_row("B", "2026-03-01", "Pen", "Gifts", "Paper", "V2", 5.0, 2.0, "b"),
    snapshot_row("C", "2026-01-01", "Cap", None, "Hats", "V2", 8.0, 3.0, "c"),
    snapshot_row("D", "2026-02-01", "Jar", "Home", "Kitchen", None, 20.0, 10.0, "z9"),
    snapshot_row("D", "2026-03-01", "Jar", "Home", "Kitchen", None, 20.0, 10.0, "a1"),
]

WORKED_ORDERS = [
    order_row("O1", "2026-02-28"),
    order_row("O2", "2026-03-01"),
    order_row("O3", "2026-03-01", voided=1),
    order_row("O4", "2026-01-15"),
]

WORKED_LINES = [
    line_row("L1", "O1", "2026-02-28", "A", 2, 20.0, 2.0, 18.0),
    line_row("L2", "O1", "2026-02-28", "B", 1, 5.0, 0.0, 5.0),
    line_row("L3", "O2", "2026-03-01", "A", 1, 12.0, 0.0, 12.0),
    line_row("L4", "O2", "2026-03-01", "D", 1, 20.0, 20.0, 0.0),
    line_row("L5", "O2", "2026-03-01", "C", 1, 8.0, 0.0, 8.0),
    line_row("L6", "O3", "2026-03-01", "A", 1, 12.0, 0.0, 12.0),
    line_row("L7", "O9", "2026-03-01", "A", 1, 12.0, 0.0, 12.0),
    line_row("L8", "O4", "2026-01-15", "D", 1, 20.0, 0.0, 20.0),
    line_row("L9", "O2", "2026-03-01", "B", 3, 15.0, 16.0, -1.0),
]


def worked_feeds(spark) -> Feeds:
    return feeds(spark, WORKED_SNAPSHOTS, WORKED_ORDERS, WORKED_LINES)
