"""Session helpers: recommended settings and the reliable checkpoint folder."""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
# and splits skewed shuffle partitions; the session time zone pins date
# arithmetic on timestamps to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def default_checkpoint_dir(master: str, warehouse: str) -> str:
    """A fresh folder under the warehouse for a local session; a cluster has to name a folder that all its machines share."""
    if master != "local" and not master.startswith("local["):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{warehouse.rstrip('/')}/_checkpoints/{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and streaming state.

    Uses the context's checkpoint folder or the `spark.checkpoint.dir`
    setting.  When neither is set, a local session gets a fresh folder under the
    warehouse location; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = default_checkpoint_dir(sc.master, spark.conf.get("spark.sql.warehouse.dir"))
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def reliable_checkpoint(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """A function that materialises a DataFrame as a Parquet table in the shared checkpoint folder.

    The table is computed once, written, and read back, so the returned
    DataFrame has no lineage behind it and survives the loss of any executor.
    Zstandard keeps texts in about two thirds of the space that Snappy takes.
    """
    root = checkpoint_dir(spark).rstrip("/")

    def cut(df: DataFrame) -> DataFrame:
        path = f"{root}/tables/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return spark.read.parquet(path)

    return cut
