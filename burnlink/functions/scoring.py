"""The score of a mapping: R-squared of nominated against reported volume, with guards.

Spark's ``regr_r2`` alone is wrong on degenerate input (1.0 for a flat
nominated series, NULL for a flat reported one), so the aggregate is wrapped in
explicit rules, applied in order per group:

1. no aligned month: NULL ('N/A');
2. an aligned month with a NULL or NaN reported value: NULL ('unscored');
3. either series constant over the aligned months (one month included): 0.0;
4. otherwise the squared Pearson correlation ``regr_r2(y, x)``.

The score ignores sign and scale of either series, row order and how a group's
volume is split over rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnlink import config


def score_aggregates(x: str = "reported", y: str = "nominated", where=None, window=None) -> list[Column]:
    """Partial-aggregatable statistics of one group's aligned (x, y) pairs.

    With `where`, only rows where that condition is true count as aligned, so
    one aggregation can score a group while also computing other columns.
    With `window`, the same statistics are computed as window aggregates.
    """
    xd = F.col(x).cast("double")
    yd = F.col(y).cast("double")
    if where is None:
        n = F.count(F.lit(1))
        bad = F.count_if(xd.isNull() | F.isnan(xd))
    else:
        n = F.count_if(where)
        bad = F.count_if(where & (xd.isNull() | F.isnan(xd)))
        xd = F.when(where, xd)
        yd = F.when(where, yd)
    def over(c):
        return c if window is None else c.over(window)

    return [
        over(n).cast("int").alias("n_months"),
        over(bad).alias("_n_bad_x"),
        over(F.min(xd)).alias("_min_x"),
        over(F.max(xd)).alias("_max_x"),
        over(F.min(yd)).alias("_min_y"),
        over(F.max(yd)).alias("_max_y"),
        over(F.regr_r2(yd, xd)).alias("_r2"),
    ]


def r2_from_aggregates() -> Column:
    """Guarded score from the columns of `score_aggregates` (NULL n_months means no aligned month)."""
    n = F.coalesce(F.col("n_months"), F.lit(0))
    flat = (F.col("_min_x") == F.col("_max_x")) | (F.col("_min_y") == F.col("_max_y"))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(F.col("_n_bad_x") > 0, F.lit(None).cast("double"))
        .when(flat, F.lit(0.0))
        .otherwise(F.col("_r2"))
    )


def finish_scores(agg: DataFrame) -> DataFrame:
    """Replace the helper columns of `score_aggregates` by n_months (0 if absent), r2 and `_unscored`."""
    return (
        agg.withColumn("r2", r2_from_aggregates())
        .withColumn("_unscored", F.coalesce(F.col("_n_bad_x") > 0, F.lit(False)) & (F.col("n_months") > 0))
        .withColumn("n_months", F.coalesce(F.col("n_months"), F.lit(0)).cast("int"))
        .drop("_n_bad_x", "_min_x", "_max_x", "_min_y", "_max_y", "_r2")
    )


def verdict(r2, unscored, threshold: float = config.THRESHOLD) -> Column:
    """'good' / 'bad' from the unrounded score, 'unscored' for a NULL reported value, else 'N/A'."""
    r2 = F.col(r2) if isinstance(r2, str) else r2
    unscored = F.col(unscored) if isinstance(unscored, str) else unscored
    return (
        F.when(r2.isNotNull() & (F.round(r2, config.THRESHOLD_DECIMALS) >= F.lit(threshold)), F.lit("good"))
        .when(r2.isNotNull(), F.lit("bad"))
        .when(unscored, F.lit("unscored"))
        .otherwise(F.lit("N/A"))
    )


def status_from_text(r2_number) -> Column:
    """Status re-derived from a logged score read as a number: good, bad, or 'N/A' if not a number."""
    c = F.col(r2_number) if isinstance(r2_number, str) else r2_number
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("N/A"))
        .when(c >= F.lit(config.THRESHOLD), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
