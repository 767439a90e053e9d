"""Propose locations from volume that tracks a plant's reported burn, whatever pipeline they are on.

Every plant in question is compared with every location in question, block by block (`burnlink.functions.packed`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions.packed import BLOCK_ROWS, PROPOSED, SMALLEST_SCORE, best_locations, dealt, n_blocks, packed_burn, packed_volume
from burnlink.operators.search import location_monthly_signed

CHOICES = 20


def _best_of_all(
    burn: DataFrame, volume: DataFrame, n_plants: Column, n_locations: Column, k: int, min_months: int, least: float = SMALLEST_SCORE
) -> DataFrame:
    """The `k` best locations of all for each plant, ranked from 1."""
    left = dealt(burn, "plant_code", "p", "l", n_plants, n_locations).groupBy("p", "l")
    right = dealt(volume, "location_id", "l", "p", n_locations, n_plants).groupBy("p", "l")
    best = lambda plants, locations: best_locations(plants, locations, k, min_months, least)
    found = left.cogroup(right).applyInPandas(best, PROPOSED)
    order = Window.partitionBy("plant_code").orderBy(F.desc("score"), "location_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def unmapped_plant_search(
    nominations, location_roles, roles, location_plants, mapping, plants, reported,
    k: int = 5, min_months: int = 6, start=config.WINDOW_START, end=config.WINDOW_END, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The `k` unmapped locations that best track each plant without a mapping, ranked from 1.

    `mapping` is the location-plant map. Locations with fewer than `min_months` months in common with the plant don't count.
    """
    free = plants.select("plant_code").distinct().join(mapping, "plant_code", "left_anti")
    burn = packed_burn(reported.join(free, "plant_code", "left_semi"), start, end)
    volume = location_monthly_signed(nominations, location_roles, roles, start, end).join(location_plants, "location_id", "left_anti")
    volume = packed_volume(volume, "location_id", "value", start, end)
    blocks = n_blocks(free, "plant_code", block_rows), n_blocks(location_roles, "location_id", block_rows)
    return _best_of_all(burn, volume, *blocks, k, min_months).select("plant_code", "rank", "location_id", "n_months", "r2")


def one_location_each(
    burn: DataFrame, volume: DataFrame, cut: Callable[[DataFrame], DataFrame], least: float, min_months: int, choices: int, block_rows: int
) -> DataFrame:
    """Pairs of packed plants and locations in which none occurs twice: plant_code, location_id, n_months and r2.

    These are the pairs that taking the best one left, again and again, gives (highest score, then smaller plant, then smaller
    location), but found in parallel: each plant asks for its best location, a location keeps the best plant that asked, and the
    others go on to their next choice. Only `choices` locations per plant are held at a time; a plant that
    loses them all is searched again, among the locations that it can still win.
    """
    n_locations = n_blocks(volume, "location_id", block_rows)
    claim = F.struct("score", (-F.col("plant_code")).alias("neg_plant"), (-F.col("location_id")).alias("neg_location"), "n_months", "r2")
    seeking, open_locations, wishes, unfinished = burn, volume, None, burn.select("plant_code")
    while True:
        offers = _best_of_all(seeking, open_locations, n_blocks(seeking, "plant_code", block_rows), n_locations, choices, min_months, least)
        offers = cut(offers.select("plant_code", "location_id", "rank", claim.alias("claim")))
        wishes = offers if wishes is None else wishes.unionByName(offers)
        while True:
            asked = wishes.groupBy("plant_code").agg(F.max_by(F.struct("location_id", "claim"), "claim").alias("first"))
            held = cut(asked.groupBy("first.location_id").agg(F.max("first.claim").alias("held"), F.count(F.lit(1)).alias("plants")))
            if held.where("plants > 1").isEmpty():
                break
            wishes = cut(wishes.join(held.drop("plants"), "location_id", "left").where("held is null or claim >= held").drop("held"))
        # A search that found fewer than it might is a plant's last one. The others go on when they have lost all, in whichever round.
        unfinished = unfinished.join(seeking, "plant_code", "left_anti").unionByName(offers.where(F.col("rank") == choices).select("plant_code"))
        unfinished = cut(unfinished)
        seeking = cut(burn.join(unfinished.join(wishes, "plant_code", "left_anti"), "plant_code", "left_semi"))
        if seeking.isEmpty():
            return held.select((-F.col("held.neg_plant")).alias("plant_code"), "location_id", "held.n_months", "held.r2")
        holders = held.select("location_id", F.col("held.score").alias("held_at"), (-F.col("held.neg_plant")).alias("held_by"))
        open_locations = volume.join(holders, "location_id", "left").fillna({"held_at": -1.0, "held_by": 0})


def remapping_plan(
    nominations, location_roles, roles, mapping, plants, reported, outcomes, cut: Callable[[DataFrame], DataFrame],
    least: float = config.THRESHOLD, min_months: int = 6, choices: int = CHOICES,
    start=config.WINDOW_START, end=config.WINDOW_END, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """At most one new location for each plant without a confirmed mapping, and no location for two plants.

    `outcomes` holds the verdict of each scored plant. Locations of confirmed plants are left out. `was_mapped` tells whether the
    plant has the location already, beside others that spoil its score. `cut` writes a table to shared storage and returns it.
    """
    confirmed = cut(outcomes.where("status = 'good'").select("plant_code").distinct())
    seekers = plants.select("plant_code").distinct().join(confirmed, "plant_code", "left_anti")
    taken = mapping.join(confirmed, "plant_code", "left_semi").select("location_id")
    burn = cut(packed_burn(reported.join(seekers, "plant_code", "left_semi"), start, end))
    volume = location_monthly_signed(nominations, location_roles, roles, start, end).join(taken, "location_id", "left_anti")
    volume = cut(packed_volume(volume, "location_id", "value", start, end))
    chosen = one_location_each(burn, volume, cut, least, min_months, choices, block_rows)
    before = mapping.select("plant_code", "location_id").distinct().withColumn("mapped", F.lit(True))
    return chosen.join(before, ["plant_code", "location_id"], "left").select(
        "plant_code", "location_id", "n_months", "r2", F.coalesce("mapped", F.lit(False)).alias("was_mapped")
    )
