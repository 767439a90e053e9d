"""Ledger operators: what earlier runs logged, the consolidated report, merges and change checks.

Every per-plant choice ("latest line", "first line") is a min/max over a
struct ordering key, a partial aggregate, so a plant logged many times is
never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink.functions import columns as C
from burnlink.functions import scoring as S
from burnlink.operators import scoring
from burnlink.sources.ledger_text import log_rank, valid_lines


def logged_plants(parsed: DataFrame) -> DataFrame:
    """Distinct plant codes on any valid line, whatever the log or score."""
    return parsed.where(F.col("valid")).select("plant_code").distinct()


def pending_plants(master: DataFrame, parsed: DataFrame) -> DataFrame:
    """Plants of the master that no valid ledger line names."""
    return master.select("plant_code").distinct().join(logged_plants(parsed), "plant_code", "left_anti")


def analyzed_plants(parsed: DataFrame) -> DataFrame:
    """Per logged plant: its number of valid lines and the sorted logs they are in."""
    return (
        parsed.where(F.col("valid"))
        .groupBy("plant_code")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_set("log_name")).alias("logs"))
    )


def consolidate_results(parsed: DataFrame) -> DataFrame:
    """The results report: one row per valid line, status re-derived from the logged score text."""
    return valid_lines(parsed).select(
        "log_name",
        "line_no",
        F.col("run_date").alias("date_attr"),
        "plant_code",
        "loc_id",
        F.col("r2_text").alias("r2"),
        "status",
    )


def _ordered(parsed: DataFrame) -> DataFrame:
    return valid_lines(parsed).withColumn("_log_rank", log_rank())


def _line_struct():
    return F.struct(
        F.col("run_date"),
        F.col("_log_rank"),
        F.col("line_no"),
        F.col("loc_id"),
        F.col("location_ids"),
        F.col("r2"),
        F.col("status"),
        F.col("log_name"),
    )


def latest_prior(parsed: DataFrame) -> DataFrame:
    """Per plant, its latest valid line: latest run date, then later log, then larger line_no."""
    latest = _ordered(parsed).groupBy("plant_code").agg(F.max(_line_struct()).alias("_l"))
    return latest.select(
        "plant_code",
        F.col("_l.loc_id").alias("loc_id"),
        F.col("_l.location_ids").alias("location_ids"),
        F.col("_l.r2").alias("r2"),
        F.col("_l.status").alias("status"),
        F.col("_l.run_date").alias("run_date"),
    )


def prior_outcomes(parsed: DataFrame) -> DataFrame:
    """The latest logged outcome per plant in the merged-ledger layout (source 'prior')."""
    return latest_prior(parsed).select(
        "plant_code",
        F.col("loc_id").alias("location_ids"),
        "r2",
        "status",
        "run_date",
        F.lit("prior").alias("source"),
    )


def ledger_upsert(parsed: DataFrame, new_outcomes: DataFrame) -> DataFrame:
    """Latest outcome per plant: a new good/bad/N/A outcome replaces every prior line of the plant.

    New and prior outcomes are unioned with a priority and reduced per plant
    in one aggregation, so each input is read once.
    """
    cols = ["location_ids", "r2", "status", "run_date", "source"]
    new = new_outcomes.where(F.col("status").isin("good", "bad", "N/A")).select(
        "plant_code", F.lit(0).alias("_p"), "location_ids", "r2", "status", "run_date", F.lit("new").alias("source")
    )
    prior = prior_outcomes(parsed).withColumn("_p", F.lit(1))
    merged = new.unionByName(prior).groupBy("plant_code").agg(F.min(F.struct("_p", *cols)).alias("_w"))
    return merged.select("plant_code", *[F.col(f"_w.{c}").alias(c) for c in cols])


def logged_outcomes(parsed: DataFrame, source: str) -> DataFrame:
    """Valid lines in the layout of the merged ledger, each with its log and position."""
    return valid_lines(parsed).select(
        "plant_code", F.col("loc_id").alias("location_ids"), "r2", "status", "run_date", "log_name", "line_no", F.lit(source).alias("source")
    )


def latest_outcomes(rows: DataFrame) -> DataFrame:
    """The latest of these outcomes per plant: latest run date, then later log, then larger line_no."""
    values = ["location_ids", "r2", "status", "source", "log_name"]
    newest = F.max(F.struct("run_date", log_rank().alias("_log_rank"), "line_no", *values)).alias("_l")
    return rows.groupBy("plant_code").agg(newest).select("plant_code", *[F.col(f"_l.{c}").alias(c) for c in ("run_date", "line_no", *values)])


def ledger_refresh(master: DataFrame, reported: DataFrame, prior: DataFrame, run_date=None) -> DataFrame:
    """The whole ledger brought up to date: one outcome per plant, and the reason why it was scored or kept.

    `prior` holds the latest outcome per plant (plant_code, location_ids as text, r2, status, run_date). Master plants without one are
    'new', those with status N/A 'retried', and those whose locations changed 'remapped'. An outcome that can't be logged
    leaves the prior one, which is 'kept' like all others.
    """
    ids = F.transform(F.split("location_ids", ";"), C.integer_value)
    known = F.when(~F.exists(ids, lambda i: i.isNull()), C.join_ids(ids))
    columns = ["location_ids", "n_months", "r2", "status", "run_date"]
    old = prior.withColumn("n_months", F.lit(None).cast("int")).select("plant_code", F.struct(*columns, known.alias("known")).alias("old"))
    new = scoring.outcomes(master, reported, run_date).select("plant_code", F.struct(*columns).alias("new"))
    both = new.join(old, "plant_code", "full")
    reason = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("old.status") == "N/A", "retried")
        .when(~F.col("old.known").eqNullSafe(F.col("new.location_ids")), "remapped")
    )
    scored = F.col("new.status").isin("good", "bad", "N/A") & reason.isNotNull()
    rows = both.withColumn("reason", F.when(scored, reason).when(F.col("old").isNotNull(), "kept")).where("reason is not null")
    chosen = [F.when(F.col("reason") == "kept", F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in columns]
    return rows.select("plant_code", *chosen, "reason")


def status_changes_between_runs(parsed: DataFrame) -> DataFrame:
    """Plants whose first and latest valid lines carry different statuses."""
    key = F.struct("run_date", "_log_rank", "line_no", "status")
    agg = _ordered(parsed).groupBy("plant_code").agg(
        F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("n_lines")
    )
    return agg.where((F.col("n_lines") >= 2) & (F.col("_first.status") != F.col("_last.status"))).select(
        "plant_code",
        F.col("_first.run_date").alias("first_run_date"),
        F.col("_first.status").alias("first_status"),
        F.col("_last.run_date").alias("last_run_date"),
        F.col("_last.status").alias("last_status"),
        "n_lines",
    )


def duplicate_ledger_entries(parsed: DataFrame) -> DataFrame:
    """Plants with two or more valid lines, their distinct run dates and statuses."""
    return (
        valid_lines(parsed)
        .groupBy("plant_code")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_set("run_date")).alias("run_dates"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("n_lines") >= 2)
    )


def retry_undefined_plants(master: DataFrame, reported: DataFrame, parsed: DataFrame, run_date=None) -> DataFrame:
    """Rescore master plants whose every valid line so far has status 'N/A'."""
    retry = (
        valid_lines(parsed)
        .groupBy("plant_code")
        .agg(F.bool_and(F.col("status") == "N/A").alias("_all_na"))
        .where(F.col("_all_na"))
        .select("plant_code")
    )
    return scoring.outcomes(master.join(retry, "plant_code", "left_semi"), reported, run_date)


def _prior_vs_current(master: DataFrame, parsed: DataFrame, how: str) -> DataFrame:
    prior = latest_prior(parsed).select(
        "plant_code", F.col("loc_id").alias("prior_location_ids"), F.col("location_ids").alias("_prior_ids")
    )
    current = master.groupBy("plant_code").agg(F.array_sort(F.collect_set("location_id")).alias("_current_ids"))
    both = prior.join(current, "plant_code", how)
    prior_set = F.array_sort(F.array_distinct(F.col("_prior_ids")))
    current_set = F.coalesce(F.col("_current_ids"), F.array().cast("array<bigint>"))
    return both.withColumn("_prior_set", prior_set).withColumn("_current_set", current_set).where(
        ~F.col("_prior_set").eqNullSafe(F.col("_current_set"))
    )


def rescore_changed_mappings(master: DataFrame, reported: DataFrame, parsed: DataFrame, run_date=None) -> DataFrame:
    """Ledger plants whose master location set differs from the set of their latest line, rescored.

    One pass over the master: the outcome already carries the plant's sorted
    location list, which is compared with the latest line's ids as a set.
    """
    prior = latest_prior(parsed).select(
        "plant_code", F.col("loc_id").alias("prior_location_ids"), F.col("location_ids").alias("_prior_ids")
    )
    fresh = scoring.outcomes(master, reported, run_date)
    prior_set = F.array_join(F.array_sort(F.array_distinct(F.col("_prior_ids"))), ";")
    has_null = F.exists(F.col("_prior_ids"), lambda x: x.isNull())
    return (
        fresh.join(prior, "plant_code")
        .where(has_null | (prior_set != F.col("location_ids")))
        .select("plant_code", "prior_location_ids", "location_ids", "n_months", "r2", "status", "run_date")
    )


def mapping_changes(master: DataFrame, parsed: DataFrame) -> DataFrame:
    """Ledger plants whose mapped locations changed since their latest line, or that left the master."""
    d = _prior_vs_current(master, parsed, "left")
    return d.select(
        "plant_code",
        F.array_sort(F.array_except("_current_set", "_prior_set")).alias("added"),
        F.array_sort(F.array_except("_prior_set", "_current_set")).alias("removed"),
        (F.size("_current_set") > 0).alias("in_master"),
    )


def ledger_score_drift(master: DataFrame, reported: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each logged plant's latest logged score against the score the current data gives."""
    prior = latest_prior(parsed).select(
        "plant_code", F.col("r2").alias("prior_r2"), F.col("status").alias("prior_status")
    )
    current = scoring.plant_scores(master, reported).select(
        "plant_code", F.col("r2").alias("current_r2"), S.verdict("r2", "_unscored").alias("current_status")
    )
    return prior.join(current, "plant_code").select(
        "plant_code",
        "prior_r2",
        "prior_status",
        "current_r2",
        "current_status",
        (F.col("current_r2") - F.col("prior_r2")).alias("delta"),
        (F.col("prior_status") != F.col("current_status")).alias("changed"),
    )




def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Run summary: plants per (run_date, status), with the share of the run they make up."""
    per = outcomes.groupBy("run_date", "status").agg(F.count(F.lit(1)).alias("n_plants"))
    from pyspark.sql import Window

    return per.withColumn("share", F.col("n_plants") / F.sum("n_plants").over(Window.partitionBy("run_date")))
