"""The item history extended export by export, against the derivation from all snapshots. All rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from tests.fixtures import feeds, snapshot_row
from tillstar.operators import staging
from tillstar.plans import history, models
from tillstar.sources import sinks

EXPORTS = {
    "2026-01-01 09:00:00": [("A", "Mug", 4.0, "m"), ("B", "Pen", 2.0, "b"), ("C", None, 3.0, "c"), ("C", None, 3.0, "c"), (None, "Lost", 1.0, "x")],
    "2026-02-01 09:00:00": [("A", "Mug", 4.0, "z"), ("C", None, 3.0, "c")],
    "2026-02-01 15:30:00": [("A", "Mug", 5.0, "a")],
    "2026-03-01 09:00:00": [("A", "Mug", 4.0, "a"), ("B", "Pen", 2.0, "bb"), ("C", "Cap", 3.0, None), ("D", "Jar", None, "d"), ("D", "Jar", None, "d")],
    "2026-04-01 09:00:00": [("B", "pen", 2.0, "b"), ("C", "Cap", 3.0, "c"), ("D", "Jar", None, None)],
}


def staged(spark, times):
    rows = [snapshot_row(i, at[:10], name, "G", "C", "V", 9.0, cost, code, at[11:]) for at in times for i, name, cost, code in EXPORTS[at]]
    return staging.stage_item_snapshots(feeds(spark, rows, [], []).catalog)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def add(spark, path, at):
    return history.extend_history(spark, path, staged(spark, [at]), dt.datetime.fromisoformat(at))


def test_every_export_gives_the_history_of_all_snapshots_so_far(spark, scratch):
    path, closed = f"{scratch}/history", Counter()
    for n, at in enumerate(EXPORTS, 1):
        assert add(spark, path, at)
        seen = staged(spark, list(EXPORTS)[:n])
        stored = history.stored_history(spark, path, seen)
        assert stored.columns == models.dim_item_history(seen).columns
        assert rows(stored) == rows(models.dim_item_history(seen))
        now_closed = rows(stored.where("not is_current"))
        assert closed <= now_closed
        closed = now_closed
    # B missed two exports and came back unchanged, so its first version went on until it was renamed.
    b = stored.where("item_id = 'B'").sort("valid_from").collect()
    assert [(r.item_name, r.barcode, str(r.valid_from), r.is_current) for r in b] == [("Pen", "bb", "2026-01-01", False), ("pen", "b", "2026-04-01", True)]


def test_an_export_offered_again_changes_nothing(spark, scratch):
    path = f"{scratch}/history"
    times = list(EXPORTS)[:3]
    for at in times:
        add(spark, path, at)
    before = sinks.finished_versions(spark, path)
    assert [add(spark, path, at) for at in times] == [False] * 3
    assert sinks.finished_versions(spark, path) == before


def test_a_stopped_run_leaves_the_history_as_it_was(spark, scratch, monkeypatch):
    path = f"{scratch}/history"
    first, second = list(EXPORTS)[:2]
    add(spark, path, first)
    whole = sinks.store_table

    def stop_midway(df, folder, partition=()):
        df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*partition).parquet(folder)
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "store_table", stop_midway)
        with pytest.raises(OSError, match="stopped"):
            add(spark, path, second)
    assert rows(history.stored_history(spark, path, staged(spark, [first]))) == rows(models.dim_item_history(staged(spark, [first])))
    assert sinks.store_table is whole and add(spark, path, second)
    both = staged(spark, [first, second])
    assert rows(history.stored_history(spark, path, both)) == rows(models.dim_item_history(both))
