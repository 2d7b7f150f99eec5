"""The item history, kept up to date export by export.

Each catalog export adds one version folder to the stored table. It holds the
item versions that the export closed and, apart from them, all that are open
after it. The history is every closed version ever written and the open ones of
the newest folder. So an export reads open versions only, closed versions are
never written again, and a run that stops midway leaves the history as it was:
its folder lacks the mark of a finished write and is replaced by the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators import scd2, staging
from tillstar.plans import context, models
from tillstar.sources import sinks

EXPORT_TIME = "%Y-%m-%d %H:%M:%S"


def _stored_schema(snapshots: DataFrame) -> T.StructType:
    taken = T.StructField("taken_at", snapshots.schema["export_ts"].dataType)
    return T.StructType([*models.dim_item_history(snapshots).schema.fields, taken])


def last_export(spark: SparkSession, path: str) -> dt.datetime | None:
    """Time of the newest catalog export in the history stored at ``path``."""
    newest = sinks.newest_version(spark, path)
    row = spark.read.parquet(newest).select("taken_at").first() if newest else None
    return row and row[0]


def stored_history(spark: SparkSession, path: str, snapshots: DataFrame) -> DataFrame:
    """The history stored at ``path``; ``snapshots`` are staged catalog rows, which give the types."""
    schema = _stored_schema(snapshots)
    folders = sinks.finished_versions(spark, path)
    if not folders:
        return spark.createDataFrame([], schema).drop("taken_at")
    closed = [f"{folder}/is_current=false" for folder in folders if sinks.path_exists(spark, f"{folder}/is_current=false")]
    versions = sinks.read_stored(spark, folders[-1], schema).where("is_current")
    if closed:
        data = T.StructType([f for f in schema.fields if f.name != "is_current"])
        old = spark.read.schema(data).parquet(*closed).withColumn("is_current", F.lit(False))
        versions = versions.unionByName(old)
    return versions.drop("taken_at")


def extend_history(spark: SparkSession, path: str, export: DataFrame, taken_at: dt.datetime) -> bool:
    """Add one catalog export to the history stored at ``path``; tells whether it was new.

    ``export`` holds the staged rows of that export. Exports come in the order
    they were taken: one that is not later than the newest in the table counts as
    known and changes nothing. Should an old export turn up late, build the
    history anew from all snapshots.
    """
    known = last_export(spark, path)
    if known is not None and taken_at <= known:
        return False
    schema = _stored_schema(export)
    newest = sinks.newest_version(spark, path)
    before = sinks.read_stored(spark, newest, schema) if newest else spark.createDataFrame([], schema)
    versions = scd2.extend_versions(before.where("is_current"), export.where(F.col("export_ts") == F.lit(taken_at)))
    sinks.store_version(versions.withColumn("taken_at", F.lit(taken_at).cast(schema["taken_at"].dataType)), path, ["is_current"])
    return True


def item_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The item history after every catalog export in turn, each extending the table that the one before stored."""
    catalog = context.feeds(spark, root).catalog
    staged = staging.stage_item_snapshots(catalog)
    path = sinks.table_path(context.run_folder(spark, "history-by-export", fresh=True), "dim_item_history")
    times = [r[0] for r in staged.select("export_ts").where("export_ts is not null").distinct().sort("export_ts").collect()]
    for taken_at in times:
        # The raw text of the time can be checked while files are read.
        rows = staging.stage_item_snapshots(catalog.where(F.col("export_date") == taken_at.strftime(EXPORT_TIME)))
        extend_history(spark, path, rows, taken_at)
    return stored_history(spark, path, staged)
