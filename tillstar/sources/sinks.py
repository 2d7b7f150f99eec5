"""Writing warehouse tables.

* ``store_table`` fully replaces an unpartitioned table and returns it read back,
  which also cuts the lineage of everything that produced it.
* ``store_partitioned`` lays a table out by a partition column. A rebalance on
  the partition column lets adaptive execution split a hot day across several
  writers and merge small days, without the sampling pass (and second
  computation of the input) that range partitioning needs; rows inside each
  file are sorted by the cluster columns for row-group skipping.
  Columns that follow from others in the row (``derived``) are left out of that
  shuffle and computed after it.
* ``replace_partitions`` rewrites only the named partitions of a stored table;
  a partition that ends up with no rows is overwritten with an empty file set.

Tables are compressed with Zstandard, which halves the hex digits of surrogate keys;
faster codecs store them as they are. Writes go through Spark's own overwrite
semantics; nothing here removes files.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar import session


CODEC = "zstd"
# Shuffled bytes for each writer of a partitioned table; fewer would give many small files.
WRITER_BYTES = "16m"
NOTHING: Mapping[str, Column] = MappingProxyType({})


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame, name: str, kind: str = "table", warehouse: str | None = None) -> DataFrame:
    """Publish a model as a temporary view (lazy, recomputed on use) or as a fully replaced table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or warehouse is None:
        raise ValueError("kind must be 'view', or 'table' with a warehouse folder")
    return store_table(df, table_path(warehouse, name))


def store_table(df: DataFrame, path: str, partition: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition) or None, compression=CODEC)
    return read_stored(df.sparkSession, path, df.schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def any_file(spark: SparkSession, pattern: str) -> bool:
    """Whether a path, which may hold wildcards, names any file or folder."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found))


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of all completely written versions below ``path``, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    return [f"{path}/{n}" for n in names if n.startswith("v") and path_exists(spark, f"{path}/{n}/_SUCCESS")]


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completely written version below ``path``."""
    return next(reversed(finished_versions(spark, path)), None)


def store_version(df: DataFrame, path: str, partition: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version below ``path``; a crash leaves the version before as the newest."""
    last = newest_version(df.sparkSession, path)
    number = int(last.rsplit("/v", 1)[1]) + 1 if last else 1
    return store_table(df, f"{path}/v{number:010d}", partition)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table back with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def _layout(df: DataFrame, partition: str, cluster: Sequence[str], derived: Mapping[str, Column]) -> DataFrame:
    sent = df.drop(*derived).hint("rebalance", partition)
    return sent.withColumns(dict(derived)).select(*df.columns).sortWithinPartitions(partition, *cluster)


def _write_layout(rows: DataFrame, path: str, partition: str, mode: str) -> None:
    with session.setting(rows.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", WRITER_BYTES):
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(partition).parquet(path, compression=CODEC)


def store_partitioned(
    df: DataFrame,
    path: str,
    partition: str = "date_key",
    cluster: Sequence[str] = ("category_key",),
    derived: Mapping[str, Column] = NOTHING,
) -> DataFrame:
    """Replace the whole table at ``path``, partitioned by ``partition``.

    ``derived`` gives the expressions of columns that follow from the row's others.
    """
    _write_layout(_layout(df, partition, cluster, derived), path, partition, "static")
    return read_stored(df.sparkSession, path, df.schema)


def _partition_folder(path: str, partition: str, value) -> str:
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    return f"{path.rstrip('/')}/{partition}={text}"


def replace_partitions(
    new_rows: DataFrame,
    path: str,
    touched: Iterable,
    partition: str = "date_key",
    cluster: Sequence[str] = ("category_key",),
    derived: Mapping[str, Column] = NOTHING,
    gathered: bool = False,
) -> None:
    """Rewrite the ``touched`` partitions of the table at ``path`` with ``new_rows``.

    ``new_rows`` must hold the complete new content of every touched partition
    and nothing else; it should not read from ``path`` itself (stage it first).
    Touched partitions without new rows are overwritten with an empty file set.
    ``gathered`` says that few tasks hold each partition's rows, as where a file
    is one partition; they are then written without a shuffle.
    """
    spark = new_rows.sparkSession
    touched = sorted(set(touched), key=lambda v: (v is None, v))
    present = {r[0] for r in new_rows.select(partition).distinct().collect()}
    if present:
        rows = new_rows.sortWithinPartitions(partition, *cluster) if gathered else _layout(new_rows, partition, cluster, derived)
        _write_layout(rows, path, partition, "dynamic")
    data_schema = T.StructType([f for f in new_rows.schema.fields if f.name != partition])
    for value in touched:
        if value not in present:
            empty = spark.createDataFrame([], data_schema)
            empty.write.mode("overwrite").parquet(_partition_folder(path, partition, value))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint folder and read it back.

    Used before rewriting a table from rows that were read from it, and to cut
    long lineages in iterative jobs.
    """
    path = session.fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path, compression=CODEC)
    return read_stored(df.sparkSession, path, df.schema)
