"""Session construction and the shared work folder.

Every job that cuts lineage or stores a table writes below the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared storage set by
the operator; only a local session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Feed rows take a few bytes in files and shuffles, but hundreds in memory where a task groups or sorts them.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # A product on a tenth of all lines may still take less than Spark's own threshold of 256 MB in a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillstar", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL options that can change on a running session."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
        "spark.sql.sources.partitionOverwriteMode",
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    ):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tillstar jobs")
        current = tempfile.mkdtemp(prefix="tillstar-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


@contextmanager
def setting(spark: SparkSession, option: str, value: str) -> Iterator[None]:
    """Run the block with a session option changed."""
    before = spark.conf.get(option)
    spark.conf.set(option, value)
    try:
        yield
    finally:
        spark.conf.set(option, before)


def stored(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and read from files below the checkpoint folder; cuts lineage as a checkpoint does.

    Columns that a later step does not need are not read, and the size is known to
    the planner. Shuffle files are freed at once, not when the driver collects garbage.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "step")
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint folder for one job run."""
    base = checkpoint_dir(spark)
    return _join(base, f"tillstar-{label}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)
