"""Versioned folders: replace a table without deleting the old one, and keep it if a write fails.

Each write goes to a fresh sub-folder ``<root>/v=<time>-<id>``.  Spark's commit
protocol writes ``_SUCCESS`` only when the job commits, so a reader that takes
the newest sub-folder with ``_SUCCESS`` sees either the previous complete
version or the new one, never a half-written table.  Nothing is ever deleted;
retention of old versions is left to the owner of the folder.
"""

from __future__ import annotations

import time
import uuid
from typing import Optional

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into `path` committed (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the sub-folders of `root` that start with `prefix` (empty if `root` is absent)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(prefix))


def new_version_name() -> str:
    seconds, nanoseconds = divmod(time.time_ns(), 10**9)
    return f"v={time.strftime('%Y%m%d%H%M%S', time.gmtime(seconds))}{nanoseconds:09d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by=(), **options) -> str:
    """Write `df` as a new version under `root`; returns its folder."""
    path = f"{root.rstrip('/')}/{new_version_name()}"
    w = df.write.format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions of a table that `df` has rows of, and leave all others as they are.

    Spark writes the new files aside and puts them in place when the job commits, so a failed job changes nothing. Each
    partition is written by one task, so this is for rollups, whose partitions are small.
    """
    df.repartition(by).sortWithinPartitions(*df.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def latest_version(spark: SparkSession, root: str) -> Optional[str]:
    """Folder of the newest committed version under `root`, or None."""
    for name in reversed(list_dirs(spark, root, "v=")):
        path = f"{root.rstrip('/')}/{name}"
        if complete(spark, path):
            return path
    return None


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None, **options) -> Optional[DataFrame]:
    """The newest committed version under `root` as a DataFrame, or None when there is none."""
    path = latest_version(spark, root)
    if path is None:
        return None
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)
