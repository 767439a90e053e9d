"""Align each plant's nominated volume with its reported burn and score the mapping.

Everything here is keyed by plant_code (plus a month, location or lag), and
the per-plant groups are small after the monthly rollup: at most one row per
month of the window and location.  Scores come from partial aggregates
(count, min, max, regr_r2), so Spark combines them map-side and no group is
ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions import scoring as S
from burnlink.operators import rollup


def aligned_series(monthly: DataFrame, reported: DataFrame, keys=("plant_code",), value: str = "nominated") -> DataFrame:
    """Rows of `monthly` with a non-NULL value whose (plant_code, month) has a reported row; reported may be NULL."""
    return (
        monthly.where(F.col(value).isNotNull())
        .select(*keys, "month", value)
        .join(reported.select("plant_code", "month", "reported"), ["plant_code", "month"])
        .select(*keys, "month", "reported", value)
    )


def score_groups(aligned: DataFrame, keys, value: str = "nominated") -> DataFrame:
    """Per group of `keys`: the score aggregates of its aligned months (groups with none are absent)."""
    return aligned.groupBy(*keys).agg(*S.score_aggregates("reported", value))


def attach_scores(universe: DataFrame, aggregates: DataFrame, keys) -> DataFrame:
    """Left-join aggregates onto every key of `universe`, then derive n_months, r2 and `_unscored`."""
    return S.finish_scores(universe.join(aggregates, list(keys), "left"))


def plant_month_frame(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Per (plant_code, month) of the master: nominated total, its locations, and the reported value if any.

    `_aligned` marks the months that count for the score: a non-NULL nominated
    total and a reported row (whose value may be NULL).
    """
    monthly = master.groupBy("plant_code", "month").agg(
        F.sum("nominated").alias("nominated"), F.collect_set("location_id").alias("_locs")
    )
    rep = reported.select("plant_code", "month", "reported", F.lit(True).alias("_has_rep"))
    return monthly.join(rep, ["plant_code", "month"], "left").withColumn(
        "_aligned", F.col("nominated").isNotNull() & F.col("_has_rep").isNotNull()
    )


def plant_stats(master: DataFrame, reported: DataFrame) -> DataFrame:
    """One pass over the master: per plant, location_ids, n_months, r2, `_unscored` and `_n_volume`.

    Locations and score come from the same aggregation, so the nominations
    are read and rolled up once however many per-plant columns are needed.
    Monthly location sets are collected as a set of sets: a plant whose
    locations repeat month after month contributes one set, not one per month.
    """
    f = plant_month_frame(master, reported)
    agg = f.groupBy("plant_code").agg(
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_locs")))), ";").alias("location_ids"),
        F.count("nominated").alias("_n_volume"),
        *S.score_aggregates("reported", "nominated", where=F.col("_aligned")),
    )
    return S.finish_scores(agg)


def plant_scores(master: DataFrame, reported: DataFrame) -> DataFrame:
    """plant_code, n_months, r2, _unscored for every plant of the master."""
    return plant_stats(master, reported).select("plant_code", "n_months", "r2", "_unscored")


def plant_r2_scores(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Score of every plant in the master, ignoring the ledger; short_overlap flags at most five months."""
    return plant_scores(master, reported).select(
        "plant_code", "n_months", "r2", (F.col("n_months") <= 5).alias("short_overlap")
    )


def classify(scores: DataFrame, threshold: float = config.THRESHOLD, min_months: int = 1) -> DataFrame:
    """Add the verdict: good, bad, unscored or N/A. With fewer than `min_months` common months there is no score."""
    enough = F.col("n_months") >= min_months
    scores = scores.withColumn("r2", F.when(enough, F.col("r2"))).withColumn("_unscored", F.col("_unscored") & enough)
    return scores.withColumn("status", S.verdict("r2", "_unscored", threshold)).drop("_unscored")


def outcomes(
    master: DataFrame, reported: DataFrame, run_date=None, threshold: float = config.THRESHOLD, min_months: int = 1
) -> DataFrame:
    """One outcome per plant of `master`: location_ids, n_months, r2, status, run_date."""
    run = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    return classify(plant_stats(master, reported), threshold, min_months).select(
        "plant_code", "location_ids", "n_months", "r2", "status", run.alias("run_date")
    )


def attribute_plants(
    master: DataFrame,
    reported: DataFrame,
    logged_plants: DataFrame,
    run_date=None,
    threshold: float = config.THRESHOLD,
    min_months: int = 1,
) -> DataFrame:
    """Score and classify every plant of the master that is not in `logged_plants`.

    The anti join runs before any scoring, so finished plants cost only the
    join; the master stays partitioned by plant_code through it.
    """
    pending = master.join(logged_plants.select("plant_code"), "plant_code", "left_anti")
    return outcomes(pending, reported, run_date, threshold, min_months)


def attribute_pairs(
    scheduled_monthly: DataFrame,
    mapping: DataFrame,
    reported: DataFrame,
    run_date=None,
    threshold: float = config.THRESHOLD,
) -> DataFrame:
    """Live mode: the plant score on scheduled volume, repeated for every mapping row of the plant."""
    run = F.current_date() if run_date is None else F.lit(run_date).cast("date")
    agg = score_groups(aligned_series(scheduled_monthly, reported, value="scheduled_net"), ["plant_code"], "scheduled_net")
    scores = classify(attach_scores(mapping.select("plant_code").distinct(), agg, ["plant_code"]), threshold)
    return mapping.join(scores, "plant_code").select(
        "location_id", "plant_code", "n_months", "r2", "status", run.alias("run_date")
    )


def comparison_series(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Both aligned monthly series of every plant in long form, labelled with locations, n_months and r2.

    The labels are window aggregates over the plant's months (at most one row
    per month of the window), so the series and its labels come from one pass.
    """
    f = plant_month_frame(master, reported)
    w = Window.partitionBy("plant_code")
    labelled = f.select(
        "plant_code",
        "month",
        "_aligned",
        "reported",
        F.col("nominated").cast("double").alias("nominated"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_locs").over(w)))), ";").alias("location_ids"),
        *S.score_aggregates("reported", "nominated", where=F.col("_aligned"), window=w),
    ).where(F.col("_aligned"))
    scored = S.finish_scores(labelled)
    return scored.unpivot(
        ["plant_code", "month", "location_ids", "n_months", "r2"], ["reported", "nominated"], "series", "value"
    ).select("plant_code", "month", "series", "value", "location_ids", "n_months", "r2")


def undefined_plants(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Plants with no aligned month and why: no_series, no_nominations or no_common_month."""
    has_series = reported.select("plant_code").distinct().withColumn("_has_series", F.lit(True))
    return (
        plant_stats(master, reported)
        .where(F.col("n_months") == 0)
        .join(has_series, "plant_code", "left")
        .select(
            "plant_code",
            F.when(F.col("_has_series").isNull(), F.lit("no_series"))
            .when(F.col("_n_volume") == 0, F.lit("no_nominations"))
            .otherwise(F.lit("no_common_month"))
            .alias("reason"),
            "location_ids",
        )
    )


def location_r2_scores(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Each (plant_code, location_id) of the master scored alone against the plant's reported burn."""
    rep = reported.select("plant_code", "month", "reported", F.lit(True).alias("_has_rep"))
    rows = master.join(rep, ["plant_code", "month"], "left")
    aligned = F.col("nominated").isNotNull() & F.col("_has_rep").isNotNull()
    agg = rows.groupBy("plant_code", "location_id").agg(*S.score_aggregates("reported", "nominated", where=aligned))
    return S.finish_scores(agg).select("plant_code", "location_id", "n_months", "r2")


def _plant_month_values(master: DataFrame) -> DataFrame:
    """Per (plant_code, month): total and count of non-NULL values, a location -> value map, and the
    plant's ascending location list (a window over the plant's months, at most one row per month)."""
    from pyspark.sql import Window

    pm = master.groupBy("plant_code", "month").agg(
        F.sum("nominated").alias("_total"),
        F.count("nominated").alias("_n_values"),
        F.map_from_entries(F.collect_list(F.struct("location_id", "nominated"))).alias("_vals"),
    )
    w = Window.partitionBy("plant_code")
    locs = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("_vals")).over(w))))
    return pm.withColumn("_locs", locs)


def _with_reported(rows: DataFrame, reported: DataFrame) -> DataFrame:
    rep = reported.select("plant_code", "month", "reported", F.lit(True).alias("_has_rep"))
    return rows.join(rep, ["plant_code", "month"], "left")


def leave_one_out_r2(master: DataFrame, reported: DataFrame) -> DataFrame:
    """For plants with two or more locations: the score with each location left out in turn.

    One pass: each plant month is expanded to one row per left-out location
    (plus one row with nothing left out, which gives r2_all); the series
    without location d is the month's total minus d's value, with a count of
    the remaining non-NULL values to tell a zero sum from a NULL one.
    """
    from pyspark.sql import Window

    pm = _plant_month_values(master).where(F.size("_locs") >= 2)
    rows = pm.select(
        "plant_code",
        "month",
        "_total",
        "_n_values",
        "_vals",
        F.explode(F.concat(F.array(F.lit(None).cast("bigint")), F.col("_locs"))).alias("dropped_location_id"),
    )
    own = F.when(F.col("dropped_location_id").isNotNull(), F.try_element_at("_vals", F.col("dropped_location_id")))
    rest = rows.select(
        "plant_code",
        "month",
        "dropped_location_id",
        F.when(
            F.col("_n_values") - own.isNotNull().cast("long") > 0, F.col("_total") - F.coalesce(own, F.lit(0))
        ).alias("nominated"),
    )
    joined = _with_reported(rest, reported)
    aligned = F.col("nominated").isNotNull() & F.col("_has_rep").isNotNull()
    keys = ["plant_code", "dropped_location_id"]
    scored = S.finish_scores(joined.groupBy(*keys).agg(*S.score_aggregates("reported", "nominated", where=aligned)))
    w = Window.partitionBy("plant_code")
    return (
        scored.withColumn("r2_all", F.max(F.when(F.col("dropped_location_id").isNull(), F.col("r2"))).over(w))
        .where(F.col("dropped_location_id").isNotNull())
        .select(*keys, "n_months", "r2", "r2_all")
    )


def lagged_r2(master: DataFrame, reported: DataFrame, lags=(-1, 0, 1)) -> DataFrame:
    """Scores with the reported series shifted: nominated of month m against reported of month m + lag."""
    monthly = rollup.plant_monthly_nominated(master)
    lag_values = F.array(*[F.lit(int(v)) for v in lags])
    rows = monthly.select("plant_code", "month", "nominated", F.explode(lag_values).alias("lag")).withColumn(
        "_rep_month", F.add_months("month", F.col("lag"))
    )
    rep = reported.select(
        "plant_code", F.col("month").alias("_rep_month"), "reported", F.lit(True).alias("_has_rep")
    )
    joined = rows.join(rep, ["plant_code", "_rep_month"], "left")
    aligned = F.col("nominated").isNotNull() & F.col("_has_rep").isNotNull()
    agg = joined.groupBy("plant_code", "lag").agg(*S.score_aggregates("reported", "nominated", where=aligned))
    return S.finish_scores(agg).select("plant_code", F.col("lag").cast("int").alias("lag"), "n_months", "r2")


def score_distribution(outcomes_df: DataFrame) -> DataFrame:
    """Plants per (status, bin) with bin = floor(r2 * 10) / 10 and r2 = 1 in bin 0.9; without a score, bin is NULL."""
    b = F.when(F.col("r2").isNotNull(), F.least(F.floor(F.col("r2") * 10), F.lit(9)) / 10.0)
    return outcomes_df.groupBy("status", b.cast("double").alias("bin")).agg(F.count(F.lit(1)).alias("n_plants"))


def threshold_sensitivity(scores: DataFrame, thresholds=None) -> DataFrame:
    """Plants confirmed or rejected at each of several thresholds (0.30 to 0.80 by 0.05 by default)."""
    if thresholds is None:
        thresholds = [round(0.30 + 0.05 * i, 2) for i in range(11)]
    r = F.round("r2", config.THRESHOLD_DECIMALS)
    return (
        scores.where(F.col("r2").isNotNull())
        .select(r.alias("r"), F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
        .groupBy("threshold")
        .agg(F.count_if(F.col("r") >= F.col("threshold")).alias("n_good"), F.count_if(F.col("r") < F.col("threshold")).alias("n_bad"))
    )


def min_overlap_effect(outcomes_df: DataFrame, most: int) -> DataFrame:
    """Plants per verdict if a score needed at least 1, 2, .. `most` common months.

    Plants are first counted by overlap and verdict, so only those few counts are repeated per minimum.
    """
    counts = outcomes_df.groupBy("n_months", "status").agg(F.count(F.lit(1)).alias("n"))
    none = outcomes_df.sparkSession.range(1).select(F.lit(0).alias("n_months"), F.lit("N/A").alias("status"), F.lit(0).cast("long").alias("n"))
    rows = counts.unionByName(none).withColumn("min_months", F.explode(F.sequence(F.lit(1), F.lit(most))))
    status = F.when(F.col("n_months") < F.col("min_months"), F.lit("N/A")).otherwise(F.col("status"))
    names = {"n_good": "good", "n_bad": "bad", "n_undefined": "N/A", "n_unscored": "unscored"}
    return rows.groupBy("min_months").agg(*[F.sum(F.when(status == s, F.col("n")).otherwise(0)).alias(name) for name, s in names.items()])
