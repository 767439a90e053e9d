"""Route ledger results to the analysts who own the pipelines of their locations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions import columns as C

WORKLIST_COLUMNS = [
    "analyst",
    "pipeline_id",
    "location_name",
    "location_ids",
    "facility_id",
    "county",
    "state",
    "plant_code",
    "r2",
]

# Header of the worklist CSV, in column order.
WORKLIST_HEADER = [
    "analyst",
    "pipeline_id",
    "location_name",
    "loc_id",
    "facility_id",
    "county",
    "state",
    "plant_code",
    "R2",
]


def pipeline_owners(pipeline_attributes: DataFrame, analysts=config.ANALYSTS) -> DataFrame:
    """pipeline_id -> the alphabetically first allow-listed analyst value (exact match, case and blanks count)."""
    return (
        pipeline_attributes.where(F.col("value").isin(*analysts))
        .groupBy("pipeline_id")
        .agg(F.min("value").alias("analyst"))
    )


def location_owners(locations: DataFrame, pipeline_attributes: DataFrame, analysts=config.ANALYSTS) -> DataFrame:
    """Named locations whose pipeline has an allow-listed analyst, with the details the worklist shows.

    The owner table has one row per pipeline of the fixed attribute table, a
    proven small bound, so it is broadcast to the locations scan.
    """
    owners = F.broadcast(pipeline_owners(pipeline_attributes, analysts))
    return (
        locations.where(F.col("name").isNotNull())
        .join(owners, "pipeline_id")
        .select(
            "location_id",
            "analyst",
            "pipeline_id",
            C.clean_location_name("name").alias("location_name"),
            "facility_id",
            "county",
            "state",
        )
    )


def analyst_worklist(results: DataFrame, owners: DataFrame, keep=()) -> DataFrame:
    """One worklist row per result, routed by its primary location; unmatched rows get six 'NA' fields.

    `results` needs loc_id, plant_code and r2 (text); columns named in `keep` are carried along.
    """
    o = owners.select(
        F.col("location_id").alias("_primary"),
        *[C.text_or_na(c).alias(f"_o_{c}") for c in ["analyst", "pipeline_id", "location_name", "facility_id", "county", "state"]],
    )
    r = results.select("loc_id", "plant_code", "r2", *keep, C.primary_location("loc_id").alias("_primary"))
    joined = r.join(o, "_primary", "left")

    def owned(c):
        return F.coalesce(F.col(f"_o_{c}"), F.lit("NA")).alias(c)

    return joined.select(
        owned("analyst"),
        owned("pipeline_id"),
        owned("location_name"),
        F.col("loc_id").alias("location_ids"),
        owned("facility_id"),
        owned("county"),
        owned("state"),
        "plant_code",
        "r2",
        *keep,
    )


def resume_key(df: DataFrame) -> DataFrame:
    return df.select("plant_code", C.primary_location("location_ids").alias("_primary"))


def worklist_resume(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidate worklist rows whose (plant_code, primary location) is not on the existing worklist."""
    keyed = candidates.withColumn("_primary", C.primary_location("location_ids"))
    done = resume_key(existing).distinct()
    # The null-safe key match treats an unreadable primary location like any other value.
    return keyed.join(
        done,
        (keyed["plant_code"].eqNullSafe(done["plant_code"])) & (keyed["_primary"].eqNullSafe(done["_primary"])),
        "left_anti",
    ).drop("_primary")


def analyst_workload(worklist_with_status: DataFrame) -> DataFrame:
    """Review items per (analyst, status): rows and distinct plants."""
    return worklist_with_status.groupBy("analyst", "status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("plant_code").alias("n_plants")
    )


def worklist_by_status(worklist: DataFrame, cut: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The worklist with `position`: good results first, then bad, then undefined; within good and bad, the best score first.

    `worklist` carries log_name, line_no and status. Rows are sorted over all tasks by range; a row's position is its
    place in its task after the rows of the tasks before it, so no task holds the whole list. `cut` writes a
    table to shared storage and returns it, which fixes the ranges.
    """
    rank = F.when(F.col("status") == "good", 0).when(F.col("status") == "bad", 1).otherwise(2)
    rows = worklist.withColumn("_rank", rank).withColumn("_below", F.when(F.col("_rank") < 2, -C.decimal_value("r2")))
    order = ["_rank", "_below", "plant_code", "log_name", "line_no"]
    ranged = cut(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    placed = ranged.withColumn("_place", place).join(offsets, "_part")
    return placed.select((F.col("_before") + F.col("_place")).alias("position"), "status", "log_name", "line_no", *WORKLIST_COLUMNS)
