"""Data-quality views of the nomination feed: repeats, late rows, unknown roles.

Row-level checks that need every column (exact repeats) group by all five
columns, which spreads even the busiest location role over many keys.  Checks
that need a dimension first collapse the feed to (month, location_role_id), so
a hot role reaches the join as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink.functions import columns as C

ROW_COLUMNS = ["gas_day", "location_role_id", "scheduled", "no_notice", "posted_at"]


def is_late(posted_at="posted_at", gas_day="gas_day"):
    """Posted at or after 00:00 UTC of the day after the gas day."""
    return C.posted_on_or_after(posted_at, F.date_add(F.col(gas_day), 1))


def distinct_rows(nominations: DataFrame) -> DataFrame:
    """Each distinct full row (NULLs equal) with n_copies, its number of occurrences."""
    return nominations.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_nominations(nominations: DataFrame) -> DataFrame:
    """Full rows that occur two or more times, with their count."""
    return distinct_rows(nominations).where(F.col("n_copies") >= 2)


def nomination_quality_report(nominations: DataFrame, location_roles: DataFrame) -> DataFrame:
    """Per month of gas_day (no window): rows, NULLs, negatives, repeats, late and unknown-role rows."""
    d = distinct_rows(nominations)
    c = F.col("n_copies")
    per_role = d.groupBy(C.month_bucket("gas_day").alias("month"), "location_role_id").agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(F.col("scheduled").isNull(), c).otherwise(0)).alias("n_null_scheduled"),
        F.sum(F.when(F.col("no_notice").isNull(), c).otherwise(0)).alias("n_null_no_notice"),
        F.sum(F.when(F.col("scheduled") < 0, c).otherwise(0)).alias("n_negative"),
        (F.sum(c) - F.count(F.lit(1))).alias("n_repeated"),
        F.sum(F.when(is_late(), c).otherwise(0)).alias("n_late"),
    )
    known = location_roles.select("location_role_id").distinct().withColumn("_known", F.lit(True))
    counts = ["n_rows", "n_null_scheduled", "n_null_no_notice", "n_negative", "n_repeated", "n_late"]
    return (
        per_role.join(known, "location_role_id", "left")
        .groupBy("month")
        .agg(
            *[F.sum(x).cast("long").alias(x) for x in counts],
            F.sum(F.when(F.col("_known").isNull(), F.col("n_rows")).otherwise(0)).cast("long").alias("n_unknown_role"),
        )
    )


def unknown_role_rows(nominations: DataFrame, location_roles: DataFrame) -> DataFrame:
    """Quarantine: nomination rows whose location_role_id has no location_roles row (hot roles salted)."""
    from burnlink.operators.skew import join_dimension

    return join_dimension(nominations, location_roles.select("location_role_id").distinct(), "location_role_id", "left_anti")


def late_nominations(nominations: DataFrame) -> DataFrame:
    """Late rows per (month, location_role_id): count, scheduled volume, largest delay in days."""
    delay = F.datediff(C.utc_day("posted_at"), F.col("gas_day"))
    return (
        nominations.where(is_late())
        .groupBy(C.month_bucket("gas_day").alias("month"), "location_role_id")
        .agg(
            F.count(F.lit(1)).alias("n_late"),
            F.sum("scheduled").alias("late_scheduled"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )
