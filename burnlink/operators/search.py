"""Search the network for locations that may belong to a plant's mapping.

A plant's candidates are the locations on the pipelines of its mapped
locations that are not mapped to it already.  Monthly series are packed to one
row each; the plants and locations of a pipeline meet in blocks of bounded
size, so a large pipeline spreads over many tasks and no pair is a row.  Every
candidate is scored, with no cap.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions import columns as C
from burnlink.functions.packed import BLOCK_ROWS, PROPOSED, best_locations, dealt, packed_burn, packed_volume
from burnlink.operators import rollup as R
from burnlink.operators import scoring as SC


def location_monthly_signed(
    nominations, location_roles, roles, start=config.WINDOW_START, end=config.WINDOW_END
) -> DataFrame:
    """Monthly signed volume per location over all its roles (sum of non-NULL terms; NULL if none)."""
    return (
        R.monthly_role_volume(nominations, start, end)
        .join(R.role_signs(location_roles, roles), "location_role_id")
        .groupBy("location_id", "month")
        .agg(F.sum(C.signed("volume")).alias("value"))
    )


def _best_on_pipelines(plants: DataFrame, plant_pipes: DataFrame, volume: DataFrame, pipes: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The `k` best candidates on each plant's pipelines, ranked from 1."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("pipeline_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).alias(name))

    sizes = blocks(plant_pipes, "n_plants").join(blocks(pipes, "n_locations"), "pipeline_id")
    sides = plants.join(plant_pipes, "plant_code"), volume.join(pipes, "location_id")
    left, right = (side.join(sizes, "pipeline_id") for side in sides)
    keys = ["pipeline_id", "p", "l"]
    left = dealt(left, "plant_code", "p", "l", F.col("n_plants"), F.col("n_locations")).groupBy(*keys)
    right = dealt(right, "location_id", "l", "p", F.col("n_locations"), F.col("n_plants")).groupBy(*keys)
    best = lambda plants, locations: best_locations(plants, locations, k, min_months=1, least=0.0)
    found = left.cogroup(right).applyInPandas(best, PROPOSED)
    order = Window.partitionBy("plant_code").orderBy(F.desc("score"), "location_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def _own_and_pipes(master: DataFrame, pipes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each plant's mapped locations as one array `own`, and the pipelines that they are on."""
    own = master.groupBy("plant_code").agg(F.collect_set("location_id").alias("own"))
    mapped = master.select("plant_code", "location_id").distinct()
    return own, mapped.join(pipes, "location_id").select("plant_code", "pipeline_id").distinct()


def candidate_location_search(
    master, reported, nominations, location_roles, roles, locations, k: int = 5,
    start=config.WINDOW_START, end=config.WINDOW_END, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The `k` best-scoring candidate locations per plant with a reported series, ranked 1..k."""
    pipes = locations.select("location_id", "pipeline_id")
    own, plant_pipes = _own_and_pipes(master, pipes)
    plants = packed_burn(reported, start, end).join(own, "plant_code")
    volume = packed_volume(location_monthly_signed(nominations, location_roles, roles, start, end), "location_id", "value", start, end)
    found = _best_on_pipelines(plants, plant_pipes, volume, pipes, k, block_rows)
    return found.select("plant_code", "rank", "location_id", "n_months", "r2")


def greedy_mapping_expansion(
    master, reported, nominations, location_roles, roles, locations,
    min_gain: float = 0.01,
    checkpoint: Callable[[DataFrame], DataFrame] = lambda df: df,
    start=config.WINDOW_START, end=config.WINDOW_END, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Grow each scorable plant's mapping one candidate at a time while the score rises by `min_gain`.

    Each step scores every remaining candidate of every still-growing plant in
    one distributed pass, on top of the plant's running sum, and keeps the best per plant.  A step raises r2 by at
    least `min_gain` and r2 is at most 1, so there are at most 1 / min_gain
    steps whatever the number of plants.  `checkpoint` cuts the lineage of the
    running state after each step.
    """
    pipes = locations.select("location_id", "pipeline_id")
    own, plant_pipes = _own_and_pipes(master, pipes)
    plant_pipes = checkpoint(plant_pipes)
    scored = SC.plant_scores(master, reported).where(F.col("r2").isNotNull()).select("plant_code", "r2")
    base = packed_volume(R.plant_monthly_nominated(master), "plant_code", "nominated", start, end).withColumnRenamed("series", "base")
    growing = checkpoint(scored.join(own, "plant_code").join(base, "plant_code").join(packed_burn(reported, start, end), "plant_code"))
    volume = location_monthly_signed(nominations, location_roles, roles, start, end)
    volume = checkpoint(packed_volume(volume, "location_id", "value", start, end))
    added = volume.select("location_id", F.col("series").alias("more"))
    steps = growing.select("plant_code", F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("added_location_id"), "r2")
    summed = F.zip_with("base", "more", lambda a, b: F.coalesce(a + b, a, b))
    step = 0
    while True:
        step += 1
        on_pipes = plant_pipes.join(growing, "plant_code", "left_semi")
        best = _best_on_pipelines(growing.drop("r2"), on_pipes, volume, pipes, 1, block_rows)
        best = best.select("plant_code", "location_id", F.col("r2").alias("new_r2"))
        growing = checkpoint(
            growing.join(best, "plant_code")
            .where(F.col("new_r2") >= F.col("r2") + F.lit(min_gain))
            .join(added, "location_id")
            .select(
                "plant_code", F.col("new_r2").alias("r2"), F.array_append("own", F.col("location_id")).alias("own"),
                summed.alias("base"), "series", "location_id",
            )
        )
        if growing.isEmpty():
            return steps.select("plant_code", F.col("step").cast("int").alias("step"), "added_location_id", "r2")
        steps = steps.unionByName(growing.select("plant_code", F.lit(step).alias("step"), F.col("location_id").alias("added_location_id"), "r2"))
        growing = growing.drop("location_id")
