"""Keep a table current from a stream, through a change log that holds what each batch altered.

The stream's checkpoint records the input files read, so a restart neither loses nor repeats a row. Values that add up
(`follow_sums`) are summed per batch and logged; the current table is the total over all batches, so nothing has to be held between
them, and a batch costs what its own rows cost. For other values (`follow`) Spark's state store keeps one running value per key,
and a batch logs the keys it altered; the current table is the latest value of each key. Each batch has a folder of its own in the
log. If it is repeated after a stop, only what it logged last is read, so values add up without a search for repeated rows.

After every few batches a snapshot takes the current value of each key. Readers start from it and add only newer changes, so what
a read costs depends on the number of keys, not of batches. The log itself is kept as the history.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnlink.sources import store

BATCHES_PER_SNAPSHOT = 10


def read_new(stream: DataFrame, root: str, log: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Give `log` each batch of what has arrived since the last call, with its number, then stop."""
    query = stream.writeStream.outputMode(mode).foreachBatch(log).option("checkpointLocation", f"{root}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def log_batch(rows: DataFrame, root: str, batch_id: int, current: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's rows to the change log. After every few batches, `current` of all changes becomes the snapshot."""
    store.write_version(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/changes/batch={batch_id:012d}")
    if batch_id % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1:
        store.write_version(current(changes(rows.sparkSession, root)), f"{root}/snapshot")


def follow(aggregated: DataFrame, root: str, keys: list[str]) -> None:
    """Log the altered keys of an aggregated stream, with their running values."""
    newest = lambda logged: latest(logged, keys, "batch_id")
    read_new(aggregated, root, lambda batch, batch_id: log_batch(batch, root, batch_id, newest), "update")


def follow_sums(
    rows: DataFrame, root: str, keys: list[str], summed: Callable[[DataFrame], DataFrame], then: Callable[[int], None] | None = None
) -> None:
    """Log the sums per key that `summed` makes of each batch; `then` is called with the batch's number once they are logged."""

    def log(batch: DataFrame, batch_id: int) -> None:
        log_batch(summed(batch), root, batch_id, lambda logged: totals(logged, keys, "batch_id"))
        if then:
            then(batch_id)

    read_new(rows, root, log)


def _logged(spark: SparkSession, root: str, after: int = -1) -> DataFrame | None:
    newer = lambda kind: [f"{root}/changes/{n}" for n in store.list_dirs(spark, f"{root}/changes", kind) if int(n.split("=")[1]) > after]
    batches = [path for path in (store.latest_version(spark, folder) for folder in newer("batch=")) if path]
    parts = [spark.read.parquet(*batches)] if batches else []
    if several := newer("since="):  # folders for several batches, as older logs have them; a repeated batch is in them twice
        parts.append(spark.read.parquet(*several).distinct())
    return reduce(DataFrame.unionByName, parts) if parts else None


def batch_changes(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The rows that one batch logged."""
    return store.read_latest(spark, f"{root}/changes/batch={batch_id:012d}")


def history(spark: SparkSession, root: str) -> DataFrame:
    """All logged rows, with the batch that logged each; a repeated batch counts once."""
    return _logged(spark, root)


def changes(spark: SparkSession, root: str) -> DataFrame:
    """The last snapshot and all rows logged since, for `latest` or `totals`; a repeated batch counts once."""
    snapshot = store.read_latest(spark, f"{root}/snapshot")
    if snapshot is None:
        return _logged(spark, root)
    newer = _logged(spark, root, snapshot.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
    return snapshot if newer is None else snapshot.unionByName(newer)


def latest(logged: DataFrame, keys: list[str], *kept: str) -> DataFrame:
    """The newest logged row of each key, without its batch unless that is `kept`."""
    values = [c for c in logged.columns if c not in keys and (c != "batch_id" or c in kept)]
    newest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
    return newest.select(*keys, "newest.*")


def totals(logged: DataFrame, keys: list[str], *kept: str) -> DataFrame:
    """The sums of each key over all batches; with its last batch if that is `kept`."""
    values = [F.sum(c).alias(c) for c in logged.columns if c not in keys and c != "batch_id"]
    return logged.groupBy(*keys).agg(*values, *[F.max(c).alias(c) for c in kept])
