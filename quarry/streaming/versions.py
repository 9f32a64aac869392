"""Exactly-once table versions written from ``foreachBatch``.

Each micro-batch writes a complete new version of its output table into
``<table>/v<batch id>``, computed from the newest version of an earlier batch.
If the query restarts and replays a batch, the replay rewrites the same
version from the same inputs, so nothing is lost or counted twice. Readers
take the newest complete version (the one with a ``_SUCCESS`` marker).
Partitioned tables (below) rewrite only the partitions a batch touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v"


def version_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{batch_id:012d}"


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit()):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name[len(_PREFIX):]))
    return sorted(found)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest complete version (older than ``before`` if given)."""
    ids = [v for v in _versions(spark, table) if before is None or v < before]
    return version_path(table, ids[-1]) if ids else None


def read_latest(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest complete version, or an empty table of ``schema``."""
    path = latest_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def previous(spark: SparkSession, table: str, batch_id: int, schema: StructType) -> DataFrame:
    """The version the batch ``batch_id`` builds on (empty before the first batch)."""
    path = latest_version(spark, table, before=batch_id)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def upsert(prev: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``prev`` whose keys did not change, plus every changed row."""
    return prev.join(changed.select(*keys), keys, "left_anti").unionByName(
        changed.select(*prev.columns)
    )


# Partitioned versions: a batch rewrites only the partitions (for example the
# seasons) its changed rows fall in. Version ``v<batch>`` then holds just those
# partition folders; the current content of a partition is its folder in the
# newest complete version that has one.


def _partition_folders(spark: SparkSession, table: str, before: int | None) -> dict[str, str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(conf)
    current: dict[str, str] = {}
    for version in _versions(spark, table):
        if before is not None and version >= before:
            break
        folder = jvm.org.apache.hadoop.fs.Path(version_path(table, version))
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and "=" in name:
                current[name] = status.getPath().toString()
    return current


def read_partitioned(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_col: str,
    values: list | None = None,
    before: int | None = None,
) -> DataFrame:
    """Current rows of the given partitions (all when ``values`` is None),
    from versions older than ``before``; an empty table if there are none.

    Folders are read with one scan per version that holds any of them.
    """
    folders = _partition_folders(spark, table, before)
    wanted = None if values is None else {f"{partition_col}={v}" for v in values}
    by_version: dict[str, list[str]] = {}
    for name, path in sorted(folders.items()):
        if wanted is None or name in wanted:
            by_version.setdefault(path.rsplit("/", 1)[0], []).append(path)
    parts = [
        spark.read.schema(schema).option("basePath", version).parquet(*paths).select(*schema.names)
        for version, paths in sorted(by_version.items())
    ]
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def write_partitioned_version(
    changed: DataFrame,
    table: str,
    batch_id: int,
    schema: StructType,
    keys: list[str],
    partition_col: str,
) -> DataFrame:
    """Write version ``batch_id``: the touched partitions with ``changed`` merged in.

    Returns the previous rows of the changed keys (their state before this
    batch), for jobs that revise totals. Only the distinct partition values
    of the batch reach the driver.
    """
    spark = changed.sparkSession
    values = [r[0] for r in changed.select(partition_col).distinct().collect()]
    prev = read_partitioned(spark, table, schema, partition_col, values, before=batch_id)
    merged = upsert(prev, changed.select(*schema.names), keys)
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(version_path(table, batch_id))
    return prev.join(changed.select(*keys), keys, "left_semi")
