"""How far the scores can be relied on: how old their data is, how many months they need, how much burn they cover, and how well
confirmed mappings foretell it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions import scoring as S
from burnlink.operators import rollup as R
from burnlink.operators import scoring as SC


def _plant() -> WindowSpec:
    return Window.partitionBy("plant_code")


def _aligned(master: DataFrame, reported: DataFrame) -> DataFrame:
    return SC.aligned_series(R.plant_monthly_nominated(master), reported)


def stale_mappings(master: DataFrame, reported: DataFrame, min_age: int = 3, end: str = config.WINDOW_END) -> DataFrame:
    """Scored plants whose latest common month lies at least `min_age` months before the window's last."""
    last = dt.date.fromisoformat(str(end))
    latest = F.max("month").alias("last_month")
    scored = S.finish_scores(_aligned(master, reported).groupBy("plant_code").agg(latest, *S.score_aggregates())).where("r2 is not null")
    age = F.lit(12 * last.year + last.month) - 12 * F.year("last_month") - F.month("last_month")
    return scored.select("plant_code", "last_month", age.alias("age_months"), "n_months", "r2").where(F.col("age_months") >= min_age)


def overlap_needed(master: DataFrame, reported: DataFrame) -> DataFrame:
    """For each number of common months, how many plants already had their final verdict after the first so many.

    The early scores are running aggregates over a plant's months, at most one row each.
    """
    so_far = _plant().orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = S.finish_scores(_aligned(master, reported).select("plant_code", *S.score_aggregates(window=so_far))).withColumnRenamed("n_months", "k")
    early = running.select("plant_code", "k", "r2", S.verdict("r2", "_unscored").alias("early"))
    whole = [F.max("k").over(_plant()).alias("n"), F.max_by("r2", "k").over(_plant()).alias("final_r2"), F.max_by("early", "k").over(_plant()).alias("final")]
    verdicts = early.select("*", *whole).where("final_r2 is not null and k < n")
    return verdicts.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_plants"),
        F.count_if(F.col("early") == F.col("final")).alias("n_same"),
        F.count_if((F.col("early") == "good") & (F.col("final") == "bad")).alias("n_false_good"),
        F.count_if((F.col("early") == "bad") & (F.col("final") == "good")).alias("n_false_bad"),
    )


def burn_coverage(master: DataFrame, reported: DataFrame, start: str = config.WINDOW_START, end: str = config.WINDOW_END) -> DataFrame:
    """Reported burn per month and verdict of its plant; plants outside the master are 'unmapped'."""
    verdicts = SC.outcomes(master, reported).select("plant_code", "status")
    burn = reported.where(F.col("month").between(F.trunc(F.lit(start).cast("date"), "month"), F.lit(end).cast("date")) & F.col("reported").isNotNull())
    status = F.coalesce("status", F.lit("unmapped")).alias("status")
    sums = burn.join(verdicts, "plant_code", "left").groupBy("month", status).agg(F.count(F.lit(1)).alias("n_plants"), F.sum("reported").alias("reported"))
    total = F.sum("reported").over(Window.partitionBy("month"))
    return sums.withColumn("share", F.when(total != 0, F.col("reported") / total))


def burn_backtest(master: DataFrame, reported: DataFrame, min_history: int = 12) -> DataFrame:
    """For plants with a confirmed mapping, each month's burn beside what a line through all earlier months foretells.

    With constant nominations so far, the mean burn is foretold.
    """
    x, y = F.col("nominated").cast("double"), F.col("reported")
    earlier = _plant().orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    flat = F.min(x).over(earlier) == F.max(x).over(earlier)
    slope = F.when(flat, 0.0).otherwise(F.regr_slope(y, x).over(earlier))
    line = F.avg(y).over(earlier) + slope * (x - F.avg(x).over(earlier))
    history = F.count(F.lit(1)).over(earlier).cast("int").alias("n_history")
    scores = S.score_aggregates(window=_plant())
    rows = _aligned(master, reported).select("plant_code", "month", history, "reported", line.alias("predicted"), *scores)
    good = SC.classify(S.finish_scores(rows)).where(F.col("status") == "good")
    return good.where(F.col("n_history") >= min_history).select("plant_code", "month", "n_history", "reported", "predicted")
