"""The subset of a plant's locations that fits its reported burn best, over all subsets.

A plant's series are packed into one row. The sums of all subsets of its first locations form a table, built by adding one
location at a time to the sums so far. Plants with more locations are spread over further rows, one for each choice of the others, which
only shifts that table. So neither subsets nor their months are ever rows, and a task holds one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions.packed import row_scores

# Locations whose subsets one table holds.
TABLE_LOCATIONS = 13
BEST = "plant_code long, neg double, n int, ids array<long>, n_months int, r2 double, r2_all double"


def best_of_part(locations: np.ndarray, volume: np.ndarray, burn: np.ndarray, part: int) -> tuple | None:
    """The best subset whose choice of locations beyond the table is `part`, and the score of all locations if it is among them.

    `volume` has a row per location. Equal scores go to fewer locations, then to the smaller ids.
    """
    known = ~np.isnan(volume)
    held = np.where(known, volume, 0.0)
    rest = [TABLE_LOCATIONS + k for k in range(len(locations) - TABLE_LOCATIONS) if part >> k & 1]
    sums, counts = held[rest].sum(axis=0)[None], known[rest].sum(axis=0)[None]
    for row, has in zip(held[:TABLE_LOCATIONS], known[:TABLE_LOCATIONS]):
        sums, counts = np.concatenate([sums, sums + row]), np.concatenate([counts, counts + has])
    n_months, r2 = row_scores(np.where(counts > 0, sums, np.nan), burn)
    if np.isnan(r2).all():
        return None
    everything = r2[-1] if len(rest) == max(0, len(locations) - TABLE_LOCATIONS) and not np.isnan(r2[-1]) else None
    rounded = np.round(r2, config.THRESHOLD_DECIMALS)
    ties = np.flatnonzero(rounded == np.nanmax(rounded))
    size = np.bitwise_count(ties)
    chosen = lambda mask: [int(i) for k, i in enumerate(locations[:TABLE_LOCATIONS]) if mask >> k & 1] + [int(i) for i in locations[rest]]
    ids, best = min((chosen(int(mask)), mask) for mask in ties[size == size.min()])
    return -float(rounded[best]), len(ids), ids, int(n_months[best]), float(r2[best]), everything


def best_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best subset for each packed row of a plant."""
    for batch in batches:
        found = []
        for row in batch.itertuples():
            months = {m: k for k, m in enumerate(sorted({v["month"] for v in row.volumes}))}
            locations = np.array(sorted({v["location_id"] for v in row.volumes}))
            place = {i: k for k, i in enumerate(locations.tolist())}
            volume, burn = np.full((len(locations), len(months)), np.nan), np.full(len(months), np.inf)
            for v in row.volumes:
                if v["nominated"] is not None:
                    volume[place[v["location_id"]], months[v["month"]]] = v["nominated"]
            for r in row.burn:
                if r["month"] in months:
                    burn[months[r["month"]]] = np.nan if r["reported"] is None else r["reported"]
            best = best_of_part(locations, volume, burn, row.part)
            if best:
                found.append((row.plant_code, *best))
        yield pd.DataFrame(found, columns=["plant_code", "neg", "n", "ids", "n_months", "r2", "r2_all"])


def best_location_subset(master: DataFrame, reported: DataFrame) -> DataFrame:
    """The subset of each plant's locations whose summed series scores best, over every non-empty subset."""
    volumes = master.groupBy("plant_code").agg(F.collect_list(F.struct("location_id", "month", "nominated")).alias("volumes"))
    burn = reported.groupBy("plant_code").agg(F.collect_list(F.struct("month", "reported")).alias("burn"))
    beyond = F.greatest(F.size(F.array_distinct("volumes.location_id")) - TABLE_LOCATIONS, F.lit(0))
    parts = F.sequence(F.lit(0).cast("long"), F.pow(F.lit(2), beyond).cast("long") - 1)
    rows = volumes.join(burn, "plant_code").withColumn("part", F.explode(parts)).repartition("plant_code", "part")
    found = rows.mapInPandas(best_rows, BEST)
    best = found.groupBy("plant_code").agg(F.min(F.struct("neg", "n", "ids", "n_months", "r2")).alias("b"), F.max("r2_all").alias("r2_all"))
    chosen = [F.array_join("b.ids", ";").alias("location_ids"), F.col("b.n").alias("n_locations"), "b.n_months", "b.r2"]
    return best.select("plant_code", *chosen, "r2_all")
