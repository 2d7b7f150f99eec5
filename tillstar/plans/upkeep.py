"""Keep the stored summary and check results in step with the stored fact, and restate dates that late rows changed.

All these tables are partitioned by date, and only dates whose content changes
are written. The dates that a change of the fact is about to touch are noted
first, so a run that stops between two tables leaves a list of what to recompute.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL
from tillstar.operators import incremental
from tillstar.operators.differences import differing_partitions
from tillstar.plans import checks, context, maintenance, models
from tillstar.sources import sinks


class FollowingTable:
    """A stored table, partitioned by date, whose rows of a date follow from the fact's rows of that date."""

    name: str
    cluster: str

    def __init__(self, spark: SparkSession, folder: str, fact: DataFrame):
        self.spark = spark
        self.path = sinks.table_path(folder, self.name)
        self.owed = sinks.table_path(folder, f"{self.name}_dates_owed")
        self.schema = self.derive(fact).schema

    def derive(self, fact: DataFrame) -> DataFrame:
        """This table's rows for some dates of the fact."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        return sinks.read_stored(self.spark, self.path, self.schema)

    def build(self, fact: DataFrame) -> None:
        """Derive every date."""
        sinks.store_partitioned(self.derive(fact), self.path, cluster=(self.cluster,))
        self.note([])

    def note(self, dates: Iterable) -> None:
        """Store the list of dates that are out of date."""
        sinks.store_version(self.spark.createDataFrame([(d,) for d in dates], "date_key date").coalesce(1), self.owed)

    def noted(self) -> list:
        newest = sinks.newest_version(self.spark, self.owed)
        return [r.date_key for r in self.spark.read.parquet(newest).collect()] if newest else []

    def will_change(self, dates: Iterable) -> None:
        """Add dates to the list before their fact rows change."""
        self.note({*self.noted(), *dates})

    def catch_up(self, fact: DataFrame) -> list:
        """Derive the noted dates again from the fact as it is now; returns them."""
        dates = self.noted()
        if dates:
            rows = self.derive(fact.where(incremental.in_values("date_key", dates)))
            sinks.replace_partitions(sinks.stage(rows, self.name), self.path, dates, cluster=(self.cluster,))
            self.note([])
        return dates


class StoredSummary(FollowingTable):
    """The daily category summary of a warehouse folder."""

    name, cluster = "fact_daily_sales_summary", "category"

    def __init__(self, spark: SparkSession, folder: str, categories: DataFrame, fact: DataFrame):
        self.categories = categories
        super().__init__(spark, folder, fact)

    def derive(self, fact: DataFrame) -> DataFrame:
        return models.daily_sales_summary(fact, self.categories)


class StoredChecks(FollowingTable):
    """Failures of the fact's data checks on each date.

    Whether a key is unique depends on all dates. So that check runs over the
    whole fact each time, and its few failures are kept in a table of their own.
    """

    name, cluster = "fact_checks", "check_name"

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame, calendar: DataFrame, fact: DataFrame):
        self.history, self.calendar = history, calendar
        super().__init__(spark, folder, fact)
        self.repeated = sinks.table_path(folder, "fact_checks_repeated_keys")

    def derive(self, fact: DataFrame) -> DataFrame:
        return checks.fact_failures_by_date(fact, self.history, self.calendar)

    def build(self, fact: DataFrame) -> None:
        sinks.store_version(checks.repeated_keys_by_date(fact), self.repeated)
        super().build(fact)

    def catch_up(self, fact: DataFrame) -> list:
        if self.noted():
            sinks.store_version(checks.repeated_keys_by_date(fact), self.repeated)
        return super().catch_up(fact)

    def read(self) -> DataFrame:
        """(date_key, check_name, failures, status): one row for each date of the fact and check."""
        by_date = super().read()
        repeated = self.spark.read.parquet(sinks.newest_version(self.spark, self.repeated))
        dates = by_date.select("date_key", F.lit(checks.UNIQUE_SALES).alias("check_name"), F.lit(0).cast("long").alias("failures")).distinct()
        rows = by_date.unionByName(dates).unionByName(repeated).groupBy("date_key", "check_name").agg(F.sum("failures").alias("failures"))
        return rows.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def daily_summary_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The daily category summary as it stands after the daily runs of the fact, each followed by its own dates only."""
    feeds = context.feeds(spark, root)
    wh = models.build_warehouse(spark, feeds)
    folder = context.run_folder(spark, "summary-by-run", fresh=True)
    summary = StoredSummary(spark, folder, wh.dim_category, wh.fact_sales)
    path, schema = maintenance.maintained_fact(spark, wh, folder, feeds.lines, summary.build, summary.will_change)
    summary.catch_up(sinks.read_stored(spark, path, schema))
    return summary.read()


def restate_late_changes(spark: SparkSession, path: str, target: DataFrame, *followers: FollowingTable) -> DataFrame:
    """Bring the fact stored at ``path``, and tables that follow it, to what ``target`` holds; return the dates that differed.

    One row per date, NULL being one: old_rows, new_rows, and old_net, new_net over
    rows that are known not to be void. Other dates are left as they are stored.
    The target is computed once, for the comparison and for the dates written.
    """
    target = sinks.stage(target, "target")
    stored = sinks.read_stored(spark, path, target.schema)
    sold = F.when(F.col("is_voided") == F.lit(False), F.col("net_price"))
    nets = [F.coalesce(f"{side}_net", F.lit(0)).cast(TOTAL).alias(f"{side}_net") for side in ("old", "new")]
    found = differing_partitions(stored, target, "date_key", ("net", sold)).select("date_key", "old_rows", "new_rows", *nets)
    found = sinks.stage(found, "late-changes")
    dates = [r.date_key for r in found.select("date_key").collect()]
    if dates:
        for table in followers:
            table.will_change(dates)
        sinks.replace_partitions(target.where(incremental.in_values("date_key", dates)), path, dates, derived=models.derived_columns())
    for table in followers:
        table.catch_up(sinks.read_stored(spark, path, target.schema))
    return found


def apply_late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which the fact of the daily runs misses late lines, voids or catalog corrections; they are restated."""
    feeds = context.feeds(spark, root)
    wh = models.build_warehouse(spark, feeds)
    folder = context.run_folder(spark, "late-changes", fresh=True)
    path, schema = maintenance.maintained_fact(spark, wh, folder, feeds.lines)
    summary = StoredSummary(spark, folder, wh.dim_category, wh.fact_sales)
    summary.build(sinks.read_stored(spark, path, schema))
    return restate_late_changes(spark, path, wh.fact_sales, summary)


def fact_checks_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the fact's checks per date: first of the fact that daily runs leave, then again where late changes restated it."""
    feeds = context.feeds(spark, root)
    wh = models.build_warehouse(spark, feeds)
    folder = context.run_folder(spark, "checks-by-date", fresh=True)
    path, schema = maintenance.maintained_fact(spark, wh, folder, feeds.lines)
    results = StoredChecks(spark, folder, wh.dim_item_history, wh.dim_date, wh.fact_sales)
    results.build(sinks.read_stored(spark, path, schema))
    restate_late_changes(spark, path, wh.fact_sales, results)
    return results.read()
