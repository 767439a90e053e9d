"""Models on top of the aligned series: regression fit, outliers, location weights,
a verdict classifier and a next-month burn forecast.

Fits and residuals are grouped aggregates (regr_slope, regr_intercept) and
per-plant windows over at most one row per month.  The only Python in a task is
the small non-negative least-squares solve, run per plant with
``applyInPandas`` on that plant's locations-by-months matrix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions import columns as C
from burnlink.functions import scoring as S
from burnlink.operators import rollup as R
from burnlink.operators import scoring as SC


def _fit_columns(aligned, w=None):
    """Score aggregates plus slope and intercept of nominated on reported, over aligned months."""
    x = F.when(aligned, F.col("reported"))
    y = F.when(aligned, F.col("nominated").cast("double"))

    def over(c):
        return c if w is None else c.over(w)

    return S.score_aggregates("reported", "nominated", where=aligned, window=w) + [
        over(F.regr_slope(y, x)).alias("slope"),
        over(F.regr_intercept(y, x)).alias("intercept"),
    ]


def _fittable():
    return F.col("r2").isNotNull() & (F.col("n_months") >= 2) & (F.col("_fit_min_x") < F.col("_fit_max_x"))


def plant_regression_fit(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Least-squares line nominated = slope * reported + intercept per plant with a score and a varying x."""
    f = SC.plant_month_frame(master, reported)
    agg = f.groupBy("plant_code").agg(*_fit_columns(F.col("_aligned")))
    return (
        S.finish_scores(agg.withColumn("_fit_min_x", F.col("_min_x")).withColumn("_fit_max_x", F.col("_max_x")))
        .where(_fittable())
        .select("plant_code", "n_months", "slope", "intercept", "r2")
    )


def reconciliation_outliers(master: DataFrame, reported: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Aligned plant months whose residual from the plant's fitted line exceeds `z_limit` standard errors.

    Fit, residuals and their spread are window aggregates over the plant's
    months (at most one row per month), so the data is read once.
    """
    f = SC.plant_month_frame(master, reported)
    w = Window.partitionBy("plant_code")
    fitted = S.finish_scores(
        f.select("plant_code", "month", "reported", "nominated", "_aligned", *_fit_columns(F.col("_aligned"), w))
        .withColumn("_fit_min_x", F.col("_min_x"))
        .withColumn("_fit_max_x", F.col("_max_x"))
    ).where(F.col("_aligned") & _fittable() & (F.col("n_months") >= 3))
    res = fitted.withColumn("residual", F.col("nominated") - (F.col("slope") * F.col("reported") + F.col("intercept")))
    s = F.sqrt(F.sum(F.col("residual") * F.col("residual")).over(w) / (F.col("n_months") - 2))
    return (
        res.withColumn("_s", s)
        .where((F.col("_s") > 0) & (F.abs("residual") > z_limit * F.col("_s")))
        .select("plant_code", "month", "reported", "nominated", "residual", (F.col("residual") / F.col("_s")).alias("z"))
    )


def _make_nnls():
    # Built inside a factory so that Spark ships the solver to Python workers by value.
    import numpy as np

    def nnls(a, b):
        """Non-negative least squares min ||a w - b|| subject to w >= 0 (Lawson-Hanson active set).

        Every step fits a new set of columns better than all before, so the loop ends; it also ends when
        rounding leaves nothing to gain.
        """
        m, n = a.shape
        w = np.zeros(n)
        passive = np.zeros(n, dtype=bool)
        tol = 1e-10 * max(1.0, np.abs(a).max(initial=0.0)) * max(m, n)
        error = np.inf
        while (now := float(((b - a @ w) ** 2).sum())) < error:
            error = now
            grad = a.T @ (b - a @ w)
            if passive.all() or grad[~passive].max(initial=-np.inf) <= tol:
                break
            j = np.argmax(np.where(passive, -np.inf, grad))
            passive[j] = True
            while True:
                z = np.zeros(n)
                z[passive] = np.linalg.lstsq(a[:, passive], b, rcond=None)[0]
                if (z[passive] > 0).all():
                    w = z
                    break
                neg = passive & (z <= 0)
                alpha = np.min(w[neg] / (w[neg] - z[neg]))
                w = w + alpha * (z - w)
                passive &= w > tol
                w[~passive] = 0.0
        return w

    return nnls


nnls = _make_nnls()

WEIGHTS_SCHEMA = "plant_code long, location_id long, weight double, n_months int, fit_r2 double"


def _make_plant_solver(solve_nnls):
    import numpy as np
    import pandas as pd

    def solve_plant(pdf):
        """One plant's months-by-locations matrix in, one weight per location out."""
        code = int(pdf["plant_code"].iloc[0])
        wide = pdf.pivot_table(index="month", columns="location_id", values="nominated", aggfunc="sum").fillna(0.0)
        rep = pdf.groupby("month")["reported"].first().reindex(wide.index)
        a = wide.to_numpy(dtype=float)
        b = rep.to_numpy(dtype=float)
        scale = np.abs(a).max(initial=0.0) or 1.0
        w = solve_nnls(a / scale, b) / scale
        fitted = a @ w
        ss_tot = float(((b - b.mean()) ** 2).sum())
        fit_r2 = 1.0 - float(((b - fitted) ** 2).sum()) / ss_tot if ss_tot > 0 else None
        return pd.DataFrame(
            {
                "plant_code": code,
                "location_id": wide.columns.astype("int64"),
                "weight": w,
                "n_months": len(b),
                "fit_r2": fit_r2,
            }
        )

    return solve_plant


def nonneg_location_weights(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Per plant: non-negative weights w_l minimising sum over months of (reported - sum_l w_l * nominated_l)^2.

    Months are the plant's aligned months with a non-NULL reported value; a
    location without a value in such a month contributes 0.  fit_r2 is
    1 - SSE / SST of the weighted fit.
    """
    months = (
        SC.aligned_series(R.plant_monthly_nominated(master), reported)
        .where(F.col("reported").isNotNull() & ~F.isnan("reported"))
        .select("plant_code", "month", "reported")
    )
    rows = master.where(F.col("nominated").isNotNull()).join(months, ["plant_code", "month"]).select(
        "plant_code", "month", "location_id", F.col("nominated").cast("double").alias("nominated"), "reported"
    )
    return rows.groupBy("plant_code").applyInPandas(_make_plant_solver(nnls), WEIGHTS_SCHEMA)


def plant_features(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Numeric features of each master plant's series, for the verdict classifier."""
    scores = SC.plant_scores(master, reported)
    lags = SC.lagged_r2(master, reported).where(F.col("lag") != 0).groupBy("plant_code").agg(
        F.max("r2").alias("_lag_r2")
    )
    aligned = SC.aligned_series(R.plant_monthly_nominated(master), reported)
    shape = aligned.groupBy("plant_code").agg(
        F.try_divide(F.stddev_pop("nominated"), F.abs(F.avg("nominated"))).alias("_cv_nom"),
        F.try_divide(F.stddev_pop("reported"), F.abs(F.avg("reported"))).alias("_cv_rep"),
        F.regr_slope(F.col("nominated").cast("double"), "reported").alias("_slope"),
    )
    locs = R.location_sets(master).select("plant_code", "n_locations")
    f = scores.join(lags, "plant_code", "left").join(shape, "plant_code", "left").join(locs, "plant_code")

    def num(c):
        v = F.col(c).cast("double")
        return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)

    return f.select(
        "plant_code",
        num("r2").alias("f_r2"),
        F.col("r2").isNull().cast("double").alias("f_r2_missing"),
        (num("n_months") / 53.0).alias("f_months"),
        num("_lag_r2").alias("f_lag_r2"),
        F.log1p(num("_cv_nom")).alias("f_cv_nominated"),
        F.log1p(num("_cv_rep")).alias("f_cv_reported"),
        (num("_slope") > 0).cast("double").alias("f_positive"),
        num("n_locations").alias("f_locations"),
    )


FEATURES = ["f_r2", "f_r2_missing", "f_months", "f_lag_r2", "f_cv_nominated", "f_cv_reported", "f_positive", "f_locations"]


def train_status_classifier(features: DataFrame, labels: DataFrame, reg: float = 0.01):
    """Fit a logistic regression of confirmed (1) vs rejected (0) on plant features with Spark ML."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = features.join(labels, "plant_code")
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(data)


def predict_status(model, features: DataFrame) -> DataFrame:
    """plant_code, p_confirmed and predicted status from a fitted classifier."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(
        "plant_code",
        p.alias("p_confirmed"),
        F.when(p >= 0.5, F.lit("good")).otherwise(F.lit("bad")).alias("predicted_status"),
    )


def mapping_status_classifier(
    master: DataFrame, reported: DataFrame, prior_latest: DataFrame, cut: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Predict the verdict of each unlogged master plant from a classifier trained on logged verdicts.

    Labels are the latest logged line per plant with status good (1) or bad
    (0).  Output: plant_code, the features, p_confirmed, predicted_status and
    method.  With fewer than two labelled classes there is nothing to learn
    from, so p_confirmed and predicted_status are NULL. `cut` writes the features, which training reads many times.
    """
    feats = cut(plant_features(master, reported))
    labels = prior_latest.where(F.col("status").isin("good", "bad")).select(
        "plant_code", (F.col("status") == "good").cast("double").alias("label")
    )
    unlogged = feats.join(prior_latest.select("plant_code"), "plant_code", "left_anti")
    n_classes = feats.join(labels, "plant_code").agg(F.count_distinct("label")).collect()[0][0]
    if n_classes < 2:
        nothing = [F.lit(None).cast("double").alias("p_confirmed"), F.lit(None).cast("string").alias("predicted_status")]
        return unlogged.select("*", *nothing, F.lit("logistic").alias("method"))
    model = train_status_classifier(feats, labels)
    return unlogged.join(predict_status(model, unlogged), "plant_code").withColumn("method", F.lit("logistic"))


def burn_forecast(monthly: DataFrame, reported: DataFrame) -> DataFrame:
    """The reported burn to expect in the month after each plant's last reported value.

    `monthly` is the plant's monthly nominated volume (plant_code, month, nominated) over all nominations to
    date. Every plant with nominations and a reported value has a row. `method` says where its forecast
    comes from: 'line', fitted of reported on nominated volume and read at the month's nominations, or
    'mean', its mean reported burn, when the month has no nominations or no line can be fitted.
    """
    aligned = SC.aligned_series(monthly, reported).where(F.col("reported").isNotNull())
    x = F.col("nominated").cast("double")
    fit = aligned.groupBy("plant_code").agg(
        F.regr_slope("reported", x).alias("slope"),
        F.regr_intercept("reported", x).alias("intercept"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
    )
    told = reported.where(F.col("reported").isNotNull()).groupBy("plant_code")
    last = told.agg(F.add_months(F.max("month"), 1).alias("month"), F.avg("reported").alias("_mean"))
    rows = (
        last.join(monthly.select("plant_code"), "plant_code", "left_semi")
        .join(monthly.select("plant_code", "month", "nominated"), ["plant_code", "month"], "left")
        .join(fit, "plant_code", "left")
    )
    on_line = F.col("slope") * F.col("nominated") + F.col("intercept")
    return rows.select(
        "plant_code",
        "month",
        "nominated",
        F.coalesce(on_line, "_mean").alias("forecast"),
        F.when(on_line.isNotNull(), "line").otherwise("mean").alias("method"),
        "slope",
        "intercept",
        F.coalesce("n_months", F.lit(0)).alias("n_months"),
    )


def daily_burn_estimate(
    nominations: DataFrame, lookup: DataFrame, reported: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END
) -> DataFrame:
    """The daily burn of plants with a good score: each reported month spread over its gas days as nominated.

    The feed is read once, and summed by day and role before the join. A plant's month then holds its days (31 at most),
    so the month's total, the plant's score and the days themselves come from the same rows.
    """
    daily = (
        R.in_window(nominations, start, end)
        .groupBy("gas_day", "location_role_id")
        .agg(F.sum(C.total_volume()).alias("volume"))
        .join(lookup, "location_role_id")
        .groupBy("plant_code", "gas_day")
        .agg(F.sum(C.signed("volume")).alias("nominated"))
    )
    months = daily.groupBy("plant_code", C.month_bucket("gas_day").alias("month")).agg(
        F.sum("nominated").alias("total"), F.collect_list(F.struct("gas_day", "nominated")).alias("days")
    )
    aligned = months.where("total is not null").join(reported, ["plant_code", "month"])
    scores = S.score_aggregates("reported", "total", window=Window.partitionBy("plant_code"))
    scored = SC.classify(S.finish_scores(aligned.select("*", *scores))).where("status = 'good'")
    days = scored.select("plant_code", "reported", "total", F.inline("days"))
    burn = F.when(F.col("total") != 0, F.col("reported") * F.col("nominated") / F.col("total"))
    return days.select("plant_code", "gas_day", "nominated", burn.alias("burn"))


MIN_PART_MONTHS = 6


def mapping_breaks(master: DataFrame, reported: DataFrame) -> DataFrame:
    """Per plant, the month from which its nominations follow another line of reported burn than before.

    Each cut of a plant's common months into two parts of at least six is tried, with a least-squares line of nominated on
    reported volume in each part; the cut with the least squared error wins, the earliest if several are equally
    good. Plants with under 12 common months, a constant series or a perfect score have no row. All
    fits are window aggregates over a plant's months.
    """
    x, y = F.col("reported"), F.col("nominated").cast("double")
    plant = Window.partitionBy("plant_code")
    ordered = plant.orderBy("month")
    parts = {
        "all": plant,
        "before": ordered.rowsBetween(Window.unboundedPreceding, -1),
        "after": ordered.rowsBetween(0, Window.unboundedFollowing),
    }

    def fits(name: str, w) -> list:
        flat_x, flat_y = (F.min(c).over(w) == F.max(c).over(w) for c in (x, y))
        spread = F.regr_syy(y, x).over(w)
        explained = F.regr_sxy(y, x).over(w) ** 2 / F.when(~flat_x, F.regr_sxx(y, x).over(w))
        return [
            F.count(F.lit(1)).over(w).cast("int").alias(f"n_{name}"),
            spread.alias(f"spread_{name}"),
            F.greatest(spread - F.coalesce(explained, F.lit(0.0)), F.lit(0.0)).alias(f"error_{name}"),
            F.when(flat_x | flat_y, 0.0).otherwise(F.regr_r2(y, x).over(w)).alias(f"r2_{name}"),
            (flat_x | flat_y).alias(f"flat_{name}"),
        ]

    unread = F.count_if(x.isNull() | F.isnan(x)).over(plant).alias("unread")
    aligned = SC.aligned_series(R.plant_monthly_nominated(master), reported)
    cuts = aligned.select("plant_code", "month", unread, *[c for name, w in parts.items() for c in fits(name, w)]).where(
        (F.col("unread") == 0)
        & (F.least("n_before", "n_after") >= MIN_PART_MONTHS)
        & ~F.col("flat_all")
        & (F.round("r2_all", 6) < 1)
    )
    error = F.col("error_before") + F.col("error_after")
    near = error <= F.min(error).over(plant) + 1e-9 * F.col("spread_all")
    chosen = cuts.withColumn("near", near).where("near").withColumn("error", error)
    first = F.min(F.struct("month", "n_all", "r2_before", "r2_after", "error", "error_all")).alias("first")
    return chosen.groupBy("plant_code").agg(first).select(
        "plant_code",
        F.col("first.n_all").alias("n_months"),
        F.col("first.month").alias("break_month"),
        "first.r2_before",
        "first.r2_after",
        (1 - F.col("first.error") / F.col("first.error_all")).alias("gain"),
    )
