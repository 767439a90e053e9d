"""Streaming versions of the rollup, scoring and ledger jobs.

Every job reads its growing input once, as a file stream with a declared schema. Nominations are summed by location role
before anything is joined, so a role with a large share of the feed is one row per task in the shuffle and
one value per month (or day) and batch in the log. The mapping is joined when the current table is read.

`root` is a job's folder on shared storage; a later call with the same folder goes on where the last one stopped.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnlink import schemas
from burnlink.functions import columns as C
from burnlink.functions.scoring import status_from_text
from burnlink.operators import rollup as R
from burnlink.operators import scoring as SC
from burnlink.session import checkpoint_dir, reliable_checkpoint
from burnlink.sources import ledger_text as LT
from burnlink.sources import series_docs as SD
from burnlink.sources import store
from burnlink.sources.tables import Tables, table_path
from burnlink.streaming.changes import batch_changes, changes, follow, follow_sums, latest, log_batch

MASTER_KEYS = ["month", "location_id", "plant_code"]
ROLE_MONTH = ["month", "location_role_id"]
ROLE_DAY = ["gas_day", "location_role_id"]
SCORE_COLUMNS = ["plant_code", "n_months", "r2", "status"]

# A gas day closes this many days after it starts; rows posted later are dropped.
CLOSE_AFTER_DAYS = 8

# After each batch the current table is worked out anew, so a backlog of many files is read in this many batches at most.
MOST_BATCHES = 8


def read_stream(spark: SparkSession, tables_dir: str, table: str, source: str | None = None) -> DataFrame:
    """A stream of a table's rows from `source` (a folder or a glob), by default the table's own files.

    A batch takes one file, or several if the source has more than `MOST_BATCHES`.
    """
    path = source or table_path(tables_dir, table).replace(".parquet", "*.parquet")
    n_files = len(spark.read.schema(schemas.TABLES[table]).parquet(path).inputFiles())
    files_per_batch = max(1, math.ceil(n_files / MOST_BATCHES))
    return spark.readStream.schema(schemas.TABLES[table]).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def new_root(spark: SparkSession) -> str:
    """A fresh job folder in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{uuid.uuid4().hex}"


def _lookup(t: Tables) -> DataFrame:
    return R.mapping_lookup(t.location_roles, t.roles, t.location_plants, t.plants)


def stream_master_monthly(spark: SparkSession, tables_dir: str, source: str | None = None, root: str | None = None) -> DataFrame:
    """The monthly master over all nominations that have arrived; late rows correct past months.

    After each batch the months that it touched are replaced in the master under `root`/master, which is what is returned.
    """
    root = root or new_root(spark)
    lookup = reliable_checkpoint(spark)(_lookup(Tables(spark, tables_dir)))  # it doesn't change while the stream is read

    def publish(batch_id: int) -> None:
        months = batch_changes(spark, root, batch_id).select("month").distinct()
        volumes = changes(spark, root).join(F.broadcast(months), "month", "left_semi")
        store.replace_partitions(R.master_of_roles(volumes, lookup), f"{root}/master", "month")

    follow_sums(read_stream(spark, tables_dir, "nominations", source), root, ROLE_MONTH, R.monthly_role_volume, publish)
    return spark.read.schema(schemas.MASTER).parquet(f"{root}/master").select(*MASTER_KEYS, "nominated")


def stream_late_adjustments(spark: SparkSession, tables_dir: str, source: str | None = None, root: str | None = None) -> DataFrame:
    """Each master cell split into volume posted before its month closed and later corrections."""
    root = root or new_root(spark)
    late = C.posted_on_or_after("posted_at", F.add_months(C.month_bucket("gas_day"), 1))
    sums = [
        F.sum(F.when(~late, C.total_volume())).alias("on_time"),
        F.sum(F.when(late, C.total_volume())).alias("late"),
        F.count_if(late).alias("n_late"),
    ]
    split = lambda rows: R.in_window(rows).groupBy(C.month_bucket("gas_day").alias("month"), "location_role_id").agg(*sums)
    follow_sums(read_stream(spark, tables_dir, "nominations", source), root, ROLE_MONTH, split)
    signed = [F.sum(C.signed(c)).alias(c) for c in ("on_time", "late")]
    joined = changes(spark, root).join(_lookup(Tables(spark, tables_dir)), "location_role_id")
    return joined.groupBy(*MASTER_KEYS).agg(*signed, F.sum("n_late").alias("n_late"))


def _daily_roles(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    signs = reliable_checkpoint(spark)(R.role_signs(t.location_roles, t.roles))  # as a table its size is known, so that Spark broadcasts a small one
    return changes(spark, root).join(signs, "location_role_id")


def stream_daily_location_volume(
    spark: SparkSession, tables_dir: str, source: str | None = None, root: str | None = None, close_after_days: int = CLOSE_AFTER_DAYS
) -> DataFrame:
    """Daily net volume per location; rows posted after their gas day closed are left out (see `dropped_rows`)."""
    root = root or new_root(spark)
    too_late = C.posted_on_or_after("posted_at", F.date_add("gas_day", close_after_days))
    sums = [
        F.sum(F.when(~too_late, C.total_volume())).alias("volume"),
        F.count_if(~too_late).alias("n_rows"),
        F.count_if(too_late).alias("n_dropped"),
    ]
    follow_sums(read_stream(spark, tables_dir, "nominations", source), root, ROLE_DAY, lambda rows: rows.groupBy(*ROLE_DAY).agg(*sums))
    kept = _daily_roles(spark, tables_dir, root).where("n_rows > 0")
    return kept.groupBy("gas_day", "location_id").agg(F.sum(C.signed("volume")).alias("net"), F.sum("n_rows").alias("n_rows"))


def dropped_rows(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Per gas day, the rows that `stream_daily_location_volume` left out as too late."""
    return _daily_roles(spark, tables_dir, root).where("n_dropped > 0").groupBy("gas_day").agg(F.sum("n_dropped").alias("n_dropped"))


def stream_attribution_updates(spark: SparkSession, tables_dir: str, source: str | None = None, root: str | None = None) -> DataFrame:
    """The score and verdict of each plant over all nominations that have arrived.

    After each batch the plants are scored from the monthly volumes, whose log is under `root`/volumes, and the scores that differ
    from the plant's last one are logged, so `changes.history` shows how verdicts developed.
    """
    root = root or new_root(spark)
    t = Tables(spark, tables_dir)
    cut = reliable_checkpoint(spark)  # neither changes while the stream is read, so the documents are parsed once
    reported, lookup = cut(SD.load_series_docs(t.plant_series_docs)), cut(_lookup(t))

    def rescore(batch_id: int) -> None:
        master = R.master_of_roles(changes(spark, f"{root}/volumes"), lookup)
        fresh = SC.classify(SC.plant_scores(master, reported)).select(*SCORE_COLUMNS)
        if store.exists(spark, f"{root}/changes"):
            before = latest(changes(spark, root).where(F.col("batch_id") < batch_id), ["plant_code"]).alias("before")
            same = [F.col(f"fresh.{c}").eqNullSafe(F.col(f"before.{c}")) for c in SCORE_COLUMNS]
            fresh = fresh.alias("fresh").join(before, same, "left_anti")
        log_batch(fresh, root, batch_id, lambda logged: latest(logged, ["plant_code"], "batch_id"))

    follow_sums(read_stream(spark, tables_dir, "nominations", source), f"{root}/volumes", ROLE_MONTH, R.monthly_role_volume, rescore)
    return latest(changes(spark, root), ["plant_code"]).select(*SCORE_COLUMNS)


def stream_ledger_status(spark: SparkSession, tables_dir: str, source: str | None = None, root: str | None = None) -> DataFrame:
    """The current verdict per plant from all ledger lines that have arrived; see `unread_lines` for the others."""
    root = root or new_root(spark)
    parsed = LT.parse_attribution_log(read_stream(spark, tables_dir, "attribution_log", source), keep=("line",))
    parsed = parsed.withColumn("status", status_from_text("r2")).withColumn("_log", LT.log_rank())
    line = F.struct("run_date", "_log", "line_no", F.col("loc_id").alias("location_ids"), "r2", "status")
    unread = F.when(~F.col("valid"), F.struct("log_name", "line_no", "line")).alias("unread")
    follow(parsed.groupBy("plant_code", unread).agg(F.max(line).alias("newest_line")), root, ["plant_code", "unread"])
    verdicts = latest(changes(spark, root).where("unread is null"), ["plant_code"])
    return verdicts.select("plant_code", *[f"newest_line.{c}" for c in ("location_ids", "r2", "status", "run_date")])


def unread_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines that `stream_ledger_status` could not read."""
    return changes(spark, root).where("unread is not null").select("unread.*").distinct()
