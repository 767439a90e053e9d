"""Jobs that persist their results: the master, the ledger, the reports and the worklist.

Tables that a job *replaces* (master, reports, exports, the merged ledger) are
written as a new committed version next to the old ones (`sources.store`), so
a failed run leaves the previous version current. A refresh of the master
replaces single months of the current version instead.
Tables a job *appends to* (the ledger, the worklist) are guarded by an anti
join against what is already there, so a rerun after a stop appends nothing
twice.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnlink import config, schemas
from burnlink.functions import columns as C
from burnlink.operators import feed_quality as FQ
from burnlink.operators import ledger as LG
from burnlink.operators import rollup as R
from burnlink.operators import scoring as SC
from burnlink.operators import worklist as WL
from burnlink.session import reliable_checkpoint
from burnlink.sources import ledger_text as LT
from burnlink.sources import series_docs as SD
from burnlink.sources import store
from burnlink.sources.tables import Tables

# Columns of the Parquet ledger (partitioned by status on disk).
LEDGER_SCHEMA = (
    "plant_code long, location_id long, location_ids string, n_months int, r2 double, run_date date, log_name string, line string, status string"
)
LEDGER_COLUMNS = ["plant_code", "location_id", "location_ids", "n_months", "r2", "run_date", "log_name", "line", "status"]


# ---- master -------------------------------------------------------------------


def build_master_job(
    spark: SparkSession, tables_dir: str, master_root: str, start=config.WINDOW_START, end=config.WINDOW_END
) -> str:
    """Write the master as a new version under `master_root`; the previous one stays current on failure.

    Files are partitioned by month, so a refresh rewrites only some, and sorted by plant inside, so
    Parquet min/max statistics let per-plant reads (`rollup.plant_slice`) skip row groups.
    """
    t = Tables(spark, tables_dir)
    master = R.build_master(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants, start, end)
    by_month = master.repartition("month").sortWithinPartitions("plant_code", "location_id")
    return store.write_version(by_month, master_root, partition_by=("month",))


def refresh_master_job(
    spark: SparkSession, tables_dir: str, master_root: str, since: dt.datetime, start=config.WINDOW_START, end=config.WINDOW_END
) -> list[dt.date]:
    """Take nominations posted from `since` (UTC) on into the current master; returns the months that were rewritten.

    The touched months, 53 at most, are built anew from the whole feed, so running the job twice adds nothing twice.
    Their partitions are replaced when the job commits; all other months stay as they were written.
    """
    t = Tables(spark, tables_dir)
    new = t.nominations.where(F.col("posted_at") >= R.posted_from(since))
    touched = R.build_master(new, t.location_roles, t.roles, t.location_plants, t.plants, start, end)
    months = sorted(r["month"] for r in touched.select("month").distinct().collect())
    if months:
        feed = t.nominations.where(C.month_bucket("gas_day").isin(months) & F.col("gas_day").between(months[0], F.last_day(F.lit(months[-1]))))
        master = R.build_master(feed, t.location_roles, t.roles, t.location_plants, t.plants, start, end)
        store.replace_partitions(master.select("plant_code", "location_id", "month", "nominated"), store.latest_version(spark, master_root), "month")
    return months


def read_master(spark: SparkSession, master_root: str) -> DataFrame:
    """The current master written by `build_master_job`."""
    df = store.read_latest(spark, master_root, schema=schemas.MASTER)
    if df is None:
        raise FileNotFoundError(f"no committed master under {master_root}")
    return df.select("month", "location_id", "plant_code", "nominated")


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """A master exported as CSV with a header (repeated header lines are dropped by the typed read)."""
    df = spark.read.schema(schemas.MASTER).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.where(F.col("month").isNotNull() & F.col("plant_code").isNotNull())


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """A results report written by `consolidate_results_job`; loc_id and R2 stay text as written."""
    schema = "date_attr date, plant_code long, loc_id string, R2 string, status string"
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.where(F.col("plant_code").isNotNull()).withColumnRenamed("R2", "r2")


def ordered_master_export_job(spark: SparkSession, tables_dir: str, export_root: str) -> str:
    """One CSV with header month,location_id,plant_code,nominated, ordered by plant, location, month."""
    t = Tables(spark, tables_dir)
    master = R.build_master(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants)
    ordered = master.orderBy("plant_code", "location_id", "month").select("month", "location_id", "plant_code", "nominated")
    return store.write_version(ordered.coalesce(1), export_root, fmt="csv", header=True)


# ---- reported series ------------------------------------------------------------


def load_series_docs_job(spark: SparkSession, tables_dir: str, reported_root: str, quarantine_root: str) -> tuple:
    """Write the reported table and the quarantine of chosen documents that yield no rows."""
    docs = Tables(spark, tables_dir).plant_series_docs
    reported = store.write_version(SD.load_series_docs(docs), reported_root)
    quarantine = store.write_version(SD.quarantined_documents(docs), quarantine_root)
    return reported, quarantine


# ---- ledger ---------------------------------------------------------------------


def read_ledger(spark: SparkSession, ledger_root: str) -> Optional[DataFrame]:
    """The Parquet ledger appended to by the scoring jobs, or None before the first append."""
    if not store.exists(spark, ledger_root):
        return None
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_root)


def _appended_at():
    """Line numbers for appended outcomes: later than all landed lines, and ascending with the time of the append."""
    return (F.lit(LT.APPENDED_FROM) + F.unix_micros("_metadata.file_modification_time")).alias("line_no")


def parsed_ledger(spark: SparkSession, tables_dir: str, ledger_root: Optional[str] = None) -> DataFrame:
    """Every ledger line as typed fields: those landed with the tables, then those the scoring jobs appended."""
    lines = Tables(spark, tables_dir).attribution_log.select("log_name", "line_no", "line")
    ledger = read_ledger(spark, ledger_root) if ledger_root else None
    if ledger is not None:
        lines = lines.unionByName(ledger.select("log_name", _appended_at(), "line"))
    return LT.parse_attribution_log(lines)


def _ledger_rows(outcomes: DataFrame) -> DataFrame:
    rows = LT.with_ledger_line(outcomes)
    if "location_id" not in rows.columns:
        rows = rows.withColumn("location_id", F.lit(None).cast("bigint"))
    return rows.select(*LEDGER_COLUMNS)


def append_ledger(outcomes: DataFrame, ledger_root: str) -> None:
    """Append good, bad and N/A outcomes to the ledger, partitioned by status; unscored ones are never logged."""
    _ledger_rows(outcomes).write.mode("append").partitionBy("status").parquet(ledger_root)


def attribute_plants_job(
    spark: SparkSession,
    tables_dir: str,
    master_root: str,
    ledger_root: str,
    run_date=None,
    threshold: float = config.THRESHOLD,
) -> DataFrame:
    """Score every plant of the current master not yet on any ledger line, and append the outcomes.

    Plants in the text logs or already in the Parquet ledger are skipped, so a
    rerun after a stop appends nothing twice.  Returns the outcomes just
    scored, unscored ones included.
    """
    t = Tables(spark, tables_dir)
    logged = LG.logged_plants(parsed_ledger(spark, tables_dir, ledger_root))
    outcomes = SC.attribute_plants(read_master(spark, master_root), SD.load_series_docs(t.plant_series_docs), logged, run_date, threshold)
    # Computed once into the shared checkpoint folder, then both appended and returned.
    result = reliable_checkpoint(spark)(outcomes)
    append_ledger(result, ledger_root)
    return result


def retry_undefined_plants_job(
    spark: SparkSession, tables_dir: str, master_root: str, ledger_root: str, run_date=None
) -> DataFrame:
    """Rescore plants whose every logged outcome is undefined and append the new loggable outcomes.

    A line that the ledger already holds isn't appended again, so a rerun on the same day adds nothing.
    """
    t = Tables(spark, tables_dir)
    parsed = parsed_ledger(spark, tables_dir, ledger_root)
    outcomes = LG.retry_undefined_plants(read_master(spark, master_root), SD.load_series_docs(t.plant_series_docs), parsed, run_date)
    return _append_new(spark, outcomes, ledger_root)


def _append_new(spark: SparkSession, outcomes: DataFrame, ledger_root: str) -> DataFrame:
    """Append the outcomes whose line the ledger doesn't hold yet; returns them."""
    rows = LT.with_ledger_line(outcomes)
    ledger = read_ledger(spark, ledger_root)
    if ledger is not None:
        rows = rows.join(ledger.select("plant_code", "line"), ["plant_code", "line"], "left_anti")
    result = reliable_checkpoint(spark)(rows.select(*outcomes.columns))
    append_ledger(result, ledger_root)
    return result


# ---- merged ledger ----------------------------------------------------------------

# Appends that were running during the last merge may hold files from before its mark, so this much is read again.
OVERLAP_MICROS = 3600 * 10**6
APPENDED = "appended"


def _own_lines(merged_root: str) -> str:
    """Where the outcomes logged for a merged ledger go if the caller names no ledger for them."""
    return f"{merged_root.rstrip('/')}/lines"


def merge_ledger_job(spark: SparkSession, tables_dir: str, merged_root: str, ledger_root: Optional[str] = None) -> str:
    """Bring the merged ledger (the latest outcome per plant) up to date with all lines logged since the last merge.

    Lines landed with the tables and outcomes that scoring jobs appended count alike. For each log the position up to which
    it was merged is kept beside the ledger, so a merge reads only newer lines. The latest outcome is a maximum, which is the same however the
    lines were split over merges; a line merged twice changes nothing, so the positions may safely be written last.
    """
    ledger_root = ledger_root or _own_lines(merged_root)
    log, ledger = Tables(spark, tables_dir).attribution_log, read_ledger(spark, ledger_root)
    marks = store.read_latest(spark, f"{merged_root}/marks")
    before = {r["log_name"]: r["line_no"] for r in marks.collect()} if marks is not None else {}
    after = before | {r["log_name"]: r["line_no"] for r in log.groupBy("log_name").agg(F.max("line_no").alias("line_no")).collect()}
    appended = ledger.select(_appended_at()).agg(F.max("line_no")).first()[0] if ledger is not None else None
    after |= {APPENDED: appended} if appended else {}
    current = store.latest_version(spark, merged_root)
    if current and before == after:
        return current

    known = F.lit(False)
    for name, line_no in before.items():
        known |= (F.col("log_name") == name) & (F.col("line_no") <= line_no)
    rows = LG.logged_outcomes(LT.parse_attribution_log(log.where(~known)), "prior")
    if appended:
        columns = ["plant_code", "location_ids", "r2", "status", "run_date", "log_name"]
        newer = ledger.select(*columns, _appended_at()).where(F.col("line_no") >= before.get(APPENDED, 0) - OVERLAP_MICROS)
        rows = rows.unionByName(newer.withColumn("source", F.lit("new")))
    if current:
        rows = rows.unionByName(spark.read.parquet(current))
    path = store.write_version(LG.latest_outcomes(rows), merged_root)
    store.write_version(spark.createDataFrame(sorted(after.items()), "log_name string, line_no long"), f"{merged_root}/marks")
    return path


def rescore_changed_mappings_job(
    spark: SparkSession, tables_dir: str, master_root: str, merged_root: str, run_date=None, ledger_root: Optional[str] = None
) -> str:
    """Rescore logged plants whose location set changed, log them, and merge the ledger (a new version)."""
    ledger_root = ledger_root or _own_lines(merged_root)
    reported = SD.load_series_docs(Tables(spark, tables_dir).plant_series_docs)
    parsed = parsed_ledger(spark, tables_dir, ledger_root)
    _append_new(spark, LG.rescore_changed_mappings(read_master(spark, master_root), reported, parsed, run_date), ledger_root)
    return merge_ledger_job(spark, tables_dir, merged_root, ledger_root)


def attribute_pairs_job(
    spark: SparkSession, tables_dir: str, ledger_root: str, run_date=None, threshold: float = config.THRESHOLD
) -> DataFrame:
    """Live mode: score on scheduled volume and append one ledger line per mapping row."""
    t = Tables(spark, tables_dir)
    monthly = R.plant_monthly_scheduled(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants)
    pairs = SC.attribute_pairs(monthly, R.location_plant_map(t.location_plants, t.plants), SD.load_series_docs(t.plant_series_docs), run_date, threshold)
    # Live-mode lines name the one location of their mapping row.
    rows = pairs.withColumn("location_ids", F.col("location_id").cast("string"))
    append_ledger(rows, ledger_root)
    return pairs


def ledger_text_lines_job(outcomes: DataFrame, log_root: str) -> None:
    """Append each rendered line to its log: text files under ``<log_root>/log_name=<log>/``."""
    LT.render_ledger_lines(outcomes).select("log_name", "line").write.mode("append").partitionBy("log_name").text(log_root)


def consolidate_results_job(spark: SparkSession, tables_dir: str, report_root: str, ledger_root: Optional[str] = None) -> str:
    """Write the results report as one CSV with header date_attr,plant_code,loc_id,R2,status (a new version).

    With `ledger_root`, the outcomes that the scoring jobs appended there are part of it.
    """
    results = LG.consolidate_results(parsed_ledger(spark, tables_dir, ledger_root))
    report = results.orderBy("log_name", "line_no").select(
        F.date_format("date_attr", "yyyy-MM-dd").alias("date_attr"), "plant_code", "loc_id", F.col("r2").alias("R2"), "status"
    )
    return store.write_version(report.coalesce(1), report_root, fmt="csv", header=True)


def quarantine_log_lines_job(spark: SparkSession, tables_dir: str, quarantine_root: str) -> str:
    """Write the unreadable ledger lines with their log and position."""
    log = Tables(spark, tables_dir).attribution_log
    return store.write_version(LT.invalid_lines(LT.parse_attribution_log(log), log), quarantine_root)


def ledger_upsert_job(
    spark: SparkSession, tables_dir: str, master_root: str, merged_root: str, run_date=None, ledger_root: Optional[str] = None
) -> str:
    """Score the plants that no line names, log them, and merge the ledger, keyed by plant_code, as a new version.

    Rerunning it on the same inputs logs nothing and leaves the merged ledger as it is.
    """
    ledger_root = ledger_root or _own_lines(merged_root)
    attribute_plants_job(spark, tables_dir, master_root, ledger_root, run_date)
    return merge_ledger_job(spark, tables_dir, merged_root, ledger_root)


def ledger_refresh_job(
    spark: SparkSession, tables_dir: str, master_root: str, merged_root: str, run_date=None, ledger_root: Optional[str] = None
) -> str:
    """Score new plants, retry undefined ones, rescore changed mappings, log all of them, and merge the ledger.

    Give `ledger_root` the folder that the report and the worklist read, and all of them tell the same outcomes. Lines are logged before
    they are merged, so a run that was stopped in between is completed by the next one, which logs nothing twice.
    """
    ledger_root = ledger_root or _own_lines(merged_root)
    prior = spark.read.parquet(merge_ledger_job(spark, tables_dir, merged_root, ledger_root))
    reported = SD.load_series_docs(Tables(spark, tables_dir).plant_series_docs)
    refreshed = LG.ledger_refresh(read_master(spark, master_root), reported, prior, run_date)
    _append_new(spark, refreshed.where("reason <> 'kept'").drop("reason"), ledger_root)
    return merge_ledger_job(spark, tables_dir, merged_root, ledger_root)


# ---- worklist -------------------------------------------------------------------


def read_worklist(spark: SparkSession, worklist_root: str) -> Optional[DataFrame]:
    """The worklist CSV files written so far, or None."""
    if not store.exists(spark, worklist_root):
        return None
    schema = ", ".join(f"{c} string" for c in WL.WORKLIST_HEADER)
    df = spark.read.schema(schema).option("header", True).csv(worklist_root)
    return df.select(
        *[F.col(h).alias(c) for h, c in zip(WL.WORKLIST_HEADER, WL.WORKLIST_COLUMNS) if c not in ("plant_code",)],
        F.col("plant_code").try_cast("bigint").alias("plant_code"),
    ).select(*WL.WORKLIST_COLUMNS)


def analyst_worklist_job(spark: SparkSession, tables_dir: str, worklist_root: str, ledger_root: Optional[str] = None) -> DataFrame:
    """Append the worklist rows not yet on the worklist (by plant and primary location); returns them.

    With `ledger_root`, the outcomes that the scoring jobs appended there are part of it.
    """
    t = Tables(spark, tables_dir)
    results = LG.consolidate_results(parsed_ledger(spark, tables_dir, ledger_root))
    rows = WL.analyst_worklist(results, WL.location_owners(t.locations, t.pipeline_attributes))
    existing = read_worklist(spark, worklist_root)
    new = rows if existing is None else WL.worklist_resume(rows, existing)
    staged = reliable_checkpoint(spark)(new)
    staged.select(*[F.col(c).alias(h) for c, h in zip(WL.WORKLIST_COLUMNS, WL.WORKLIST_HEADER)]).write.mode(
        "append"
    ).option("header", True).csv(worklist_root)
    return staged


def attribution_round_job(
    spark: SparkSession, tables_dir: str, master_root: str, ledger_root: str, report_root: str, worklist_root: str, run_date=None
) -> DataFrame:
    """One full round: log the pending plants, report the whole ledger, and extend the worklist; returns its new rows.

    Each step skips what is there already, so a round that was stopped can simply be run again.
    """
    attribute_plants_job(spark, tables_dir, master_root, ledger_root, run_date)
    consolidate_results_job(spark, tables_dir, report_root, ledger_root)
    return analyst_worklist_job(spark, tables_dir, worklist_root, ledger_root)


# ---- feed quality ---------------------------------------------------------------


def quarantine_unknown_roles_job(spark: SparkSession, tables_dir: str, quarantine_root: str) -> str:
    """Write the nomination rows whose location role is unknown."""
    t = Tables(spark, tables_dir)
    return store.write_version(FQ.unknown_role_rows(t.nominations, t.location_roles), quarantine_root)
