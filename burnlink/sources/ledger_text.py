"""Ledger text lines: parse them into typed fields and render outcomes back into lines.

A line reads ``loc_id : 3;4 | plant_code : 1003 | R2 : 0.9674 | date_att: 2020-01-31``.
Fields are taken by position and labels are ignored.  Lines that cannot be read
are kept with ``valid = false`` so they can be quarantined with their log and
position instead of failing the job or vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions import columns as C
from burnlink.functions import scoring as S


# Outcomes that the scoring jobs append get line numbers from here on, by the time of their append.
APPENDED_FROM = 1 << 62


def _value(field):
    """Text after the first ':' of a field ('' when there is none)."""
    return F.regexp_extract(field, r"(?s)^[^:]*:(.*)$", 1)


def parse_attribution_log(log: DataFrame, keep=()) -> DataFrame:
    """One row per log line: log_name, line_no, valid, location_ids, plant_code, r2_text, r2, run_date.

    Columns of `log` named in `keep` are carried along.
    """
    fields = F.split(F.regexp_replace("line", r"\s+$", ""), r"\|")
    f = [F.get(F.col("_f"), i) for i in range(4)]
    parsed = log.select("log_name", "line_no", *keep, fields.alias("_f")).select(
        "log_name",
        "line_no",
        *keep,
        F.size("_f").alias("_n"),
        F.trim(_value(f[0])).alias("loc_id"),
        C.integer_value(_value(f[1])).alias("_plant"),
        F.trim(_value(f[2])).alias("_r2_text"),
        C.parse_iso_date(F.trim(_value(f[3]))).alias("_run_date"),
    )
    valid = (F.col("_n") >= 4) & F.col("_plant").isNotNull() & F.col("_run_date").isNotNull()

    def readable(c):
        return F.when(F.col("valid"), c)

    ids = F.transform(F.split(F.col("loc_id"), ";"), lambda t: C.integer_value(t))
    return parsed.withColumn("valid", valid).select(
        "log_name",
        "line_no",
        "valid",
        readable(ids).alias("location_ids"),
        readable(F.col("_plant")).alias("plant_code"),
        readable(F.col("_r2_text")).alias("r2_text"),
        readable(C.decimal_value("_r2_text")).alias("r2"),
        readable(F.col("_run_date")).alias("run_date"),
        readable(F.col("loc_id")).alias("loc_id"),
        *keep,
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Readable lines with their re-derived status (from the logged score text)."""
    return parsed.where(F.col("valid")).withColumn("status", S.status_from_text("r2"))


def invalid_lines(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """Quarantine: unreadable lines with their log, position and raw text."""
    return parsed.where(~F.col("valid")).select("log_name", "line_no").join(log, ["log_name", "line_no"])


def log_rank():
    """0, 1, 2 for the confirmed, issues and undefined logs (ties between lines of one run date), 3 for appended outcomes."""
    r = F.lit(len(config.LOG_ORDER))
    for i, name in reversed(list(enumerate(config.LOG_ORDER))):
        r = F.when(F.col("log_name") == name, F.lit(i)).otherwise(r)
    return F.when(F.col("line_no") >= APPENDED_FROM, F.lit(len(config.LOG_ORDER))).otherwise(r)


def with_ledger_line(outcomes: DataFrame) -> DataFrame:
    """Loggable outcomes (good, bad, N/A) with their log_name and rendered line added."""
    log = F.lit(None).cast("string")
    for status, name in reversed(list(config.LOG_FOR_STATUS.items())):
        log = F.when(F.col("status") == status, F.lit(name)).otherwise(log)
    return outcomes.where(F.col("status").isin(*config.LOG_FOR_STATUS)).select(
        "*",
        log.alias("log_name"),
        C.ledger_line("location_ids", "plant_code", "r2", "run_date").alias("line"),
    )


def render_ledger_lines(outcomes: DataFrame) -> DataFrame:
    """Outcomes with status good, bad or N/A as (plant_code, log_name, line); unscored ones are not logged."""
    return with_ledger_line(outcomes).select("plant_code", "log_name", "line")


def read_log_files(spark, paths) -> DataFrame:
    """Ledger text files as (log_name, line_no, line) rows, ready for `parse_attribution_log`.

    The log name is the file's base name without extension (``confirmed.txt`` ->
    ``confirmed``) and line_no its 1-based line position.  Each file is read
    whole so that positions are exact; large histories belong in the Parquet
    ledger, which the scoring jobs append to.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^([^.]*)", 1).alias("log_name"), "value"
    )
    lines = files.select(
        "log_name", F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line")
    )
    return lines.select("log_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
