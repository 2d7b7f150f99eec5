import datetime as dt

from tests.fixtures import feeds, snapshot_row
from tillstar.plans import models


def history(spark, snapshots):
    return models.build_warehouse(spark, feeds(spark, snapshots, [], [])).dim_item_history


def test_value_that_reverts_makes_three_versions(spark):
    rows = [
        snapshot_row("X", "2026-01-01", "Mug", "G", "C", "V", 10.0, 4.0, "b"),
        snapshot_row("X", "2026-02-01", "Mug", "G", "C", "V", 11.0, 4.0, "b"),
        snapshot_row("X", "2026-03-01", "Mug", "G", "C", "V", 10.0, 4.0, "b"),
    ]
    h = history(spark, rows).orderBy("valid_from").collect()
    assert [r.valid_from.month for r in h] == [1, 2, 3]
    assert [r.is_current for r in h] == [False, False, True]


def test_row_after_null_name_opens_version(spark):
    rows = [
        snapshot_row("X", "2026-01-01", None, "G", "C", "V", 10.0, 4.0, "b"),
        snapshot_row("X", "2026-02-01", None, "G", "C", "V", 10.0, 4.0, "b"),
    ]
    assert history(spark, rows).count() == 2


def test_disappearance_closes_nothing(spark):
    rows = [
        snapshot_row("X", "2026-01-01", "Mug", "G", "C", "V", 10.0, 4.0, "b"),
        snapshot_row("Y", "2026-01-01", "Pen", "G", "C", "V", 1.0, 0.5, "c"),
        snapshot_row("Y", "2026-02-01", "Pen", "G", "C", "V", 1.0, 0.5, "c"),
    ]
    x = history(spark, rows).where("item_id = 'X'").collect()
    assert len(x) == 1 and x[0].is_current and x[0].valid_to is None


def test_untracked_attributes_take_maximum(spark):
    rows = [
        snapshot_row("X", "2026-01-01", "Mug", "G", "C", "V", 10.0, 4.0, "b1", margin=0.6),
        snapshot_row("X", "2026-02-01", "Mug", "G", "C", "V", 10.0, 4.0, "a9", margin=0.5),
    ]
    (r,) = history(spark, rows).collect()
    assert r.barcode == "b1" and float(r.gross_margin) == 0.6
