"""Shared set-up for jobs that run over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillstar import session
from tillstar.plans.models import Warehouse, build_warehouse
from tillstar.sources.feeds import Feeds, read_feed_tables


def feeds(spark: SparkSession, root: str) -> Feeds:
    """The three raw feeds stored as tables in ``root``."""
    session.apply_runtime_conf(spark)
    return read_feed_tables(spark, root)


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Every warehouse table, lazily, from the feeds in ``root``."""
    return build_warehouse(spark, feeds(spark, root))


WAREHOUSE_CONF = "tillstar.warehouse.dir"


def run_folder(spark: SparkSession, label: str, fresh: bool = False) -> str:
    """The folder a job stores its tables in.

    With ``tillstar.warehouse.dir`` set, that folder: every run replaces the
    tables it builds there. Otherwise, or with ``fresh``, a new folder below the
    checkpoint folder, so runs never see each other's tables.
    """
    stable = spark.conf.get(WAREHOUSE_CONF, None)
    if stable and not fresh:
        return stable
    return session.fresh_dir(spark, label)
