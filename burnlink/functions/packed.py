"""Monthly series packed to one row each, compared block by block inside tasks.

Two sides that have to meet in full are dealt into blocks of bounded size. A task compares one block of each side and returns
only the best few per row, so neither the pairs nor their months are ever rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnlink import config

BLOCK_ROWS = 2000
PLANTS_AT_ONCE = 64
# Rounding errors of a sum over a window's months, relative to its terms, and the most that a score may be off by for them.
ROUNDING = 1e-13
MOST_ERROR = 1e-6
SMALLEST_SCORE = 10.0**-config.THRESHOLD_DECIMALS
PROPOSED = "plant_code long, location_id long, n_months int, r2 double, score double"


def packed(rows: DataFrame, key: str, value: Column, start: str, end: str) -> DataFrame:
    """One row per key with `series`: `value` for each month of the window, NULL where there is none."""
    months = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))
    held = rows.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("month", value.alias("value")))).alias("held"))
    return held.select(key, F.transform(months, lambda m: F.try_element_at("held", F.trunc(m, "month"))).alias("series"))


def packed_burn(reported: DataFrame, start: str, end: str) -> DataFrame:
    """Reported burn per plant, as `row_scores` reads it."""
    burn = packed(reported, "plant_code", F.coalesce("reported", F.lit(float("nan"))), start, end)
    return burn.withColumn("series", F.transform("series", lambda v: F.coalesce(v, F.lit(float("inf")))))


def packed_volume(volumes: DataFrame, key: str, value: str, start: str, end: str) -> DataFrame:
    """Monthly volume per `key`, as `row_scores` reads it; a key without any volume has no row."""
    return packed(volumes.where(F.col(value).isNotNull()), key, F.col(value).cast("double"), start, end)


def n_blocks(rows: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> Column:
    """The number of blocks for all distinct keys of a table."""
    return F.lit(1 + rows.select(key).distinct().count() // block_rows)


def dealt(rows: DataFrame, key: str, own: str, other: str, n_own: Column, n_other: Column) -> DataFrame:
    """Each row with its own block, once for every block of the other side.

    The columns are new ones, so that two sides that come from one table can be grouped together.
    """
    blocks = F.sequence(F.lit(0).cast("long"), n_other.cast("long") - 1)
    found = rows.withColumn(own, F.pmod(F.xxhash64(key), n_own)).withColumn(other, F.explode(blocks))
    return found.toDF(*found.columns)


def row_scores(volume: np.ndarray, burn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of `volume`: its months in common with `burn`, and the score over them.

    A volume is NaN where there is none. A burn is infinite in months that aren't reported, and NaN in those reported without
    a value. A row has no score (NaN) if it shares no month, or one without a value; a constant series scores 0.
    """
    shared = ~np.isnan(volume) & ~np.isinf(burn)
    n = shared.sum(axis=1)
    scored = (n > 0) & ~(shared & np.isnan(burn)).any(axis=1)
    x, y = np.where(shared & scored[:, None], burn, 0.0), np.where(shared, volume, 0.0)
    varied = [np.where(shared, v, -np.inf).max(axis=1, initial=-np.inf) > np.where(shared, v, np.inf).min(axis=1, initial=np.inf) for v in (x, y)]
    x, y = (np.where(shared, v - (v.sum(axis=1) / np.maximum(n, 1))[:, None], 0.0) for v in (x, y))
    spread = (x * x).sum(axis=1) * (y * y).sum(axis=1)
    r2 = np.where(varied[0] & varied[1], (x * y).sum(axis=1) ** 2 / np.where(spread > 0, spread, 1.0), 0.0)
    return n, np.where(scored, r2, np.nan)


def score_bounds(volume: np.ndarray, base: np.ndarray, burn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of `burn` and of `volume` (added to the same row of `base`): months in common, and bounds of the score.

    The sums behind all scores are products of whole matrices, many times faster than `row_scores` pair by pair. They are rounded
    otherwise, so each score is only known to lie between two bounds; pairs without a score have NaN for both.
    """
    held, volume = (~np.isnan(volume)).astype(float), np.nan_to_num(volume)
    based, base = ~np.isnan(base), np.nan_to_num(base)
    reported, unknown = ~np.isinf(burn), np.isnan(burn)
    y = np.where(reported & ~unknown, burn, 0.0)
    y = np.where(reported & ~unknown, y - y.sum(axis=1, keepdims=True) / np.maximum((reported & ~unknown).sum(axis=1, keepdims=True), 1), 0.0)

    def over_shared(values: np.ndarray) -> np.ndarray:
        return (values * (reported & based)).sum(axis=1, keepdims=True) + (values * (reported & ~based)) @ held.T

    n, sum_y, sum_yy = over_shared(np.ones_like(y)), over_shared(y), over_shared(y * y)
    scored = (n > 0) & (over_shared(unknown.astype(float)) == 0)
    known = base * reported
    sum_x = known.sum(axis=1, keepdims=True) + reported.astype(float) @ volume.T
    sum_xx = (known * known).sum(axis=1, keepdims=True) + 2 * known @ volume.T + reported.astype(float) @ (volume * volume).T
    sum_xy = (known * y).sum(axis=1, keepdims=True) + y @ volume.T
    # Sums of squares of base and volume apart are what rounding errors are relative to, as the two may cancel out.
    size_x = 2 * ((known * known).sum(axis=1, keepdims=True) + reported.astype(float) @ (volume * volume).T)
    months = np.maximum(n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_x, spread_y = sum_xx - sum_x**2 / months, sum_yy - sum_y**2 / months
        r2 = (sum_xy - sum_x * sum_y / months) ** 2 / (spread_x * spread_y)
        error = ROUNDING * (size_x / spread_x + (y * y).sum(axis=1, keepdims=True) / spread_y)
        sure = (spread_x > 0) & (spread_y > 0) & (error < MOST_ERROR)
    flat = (n == 1) | (size_x == 0)  # a constant series scores 0
    low = np.where(flat, 0.0, np.where(sure, r2 - MOST_ERROR, 0.0))
    high = np.where(flat, 0.0, np.where(sure, r2 + MOST_ERROR, 1.0))
    return n, np.where(scored, low, np.nan), np.where(scored, high, np.nan)


def _owned(ids: np.ndarray, own: list) -> np.ndarray:
    """For each list in `own`, which of the sorted `ids` it holds."""
    found = np.zeros((len(own), len(ids)), bool)
    row, wanted = np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate([np.asarray(o, ids.dtype) for o in own])
    at, end = np.searchsorted(ids, wanted), np.searchsorted(ids, wanted, "right")
    while (open_ := at < end).any():
        found[row[open_], at[open_]] = True
        at = at + 1
    return found


def best_locations(plants: pd.DataFrame, locations: pd.DataFrame, k: int, min_months: int, least: float = SMALLEST_SCORE) -> pd.DataFrame:
    """The `k` best of these locations for each of these plants; equal scores go to the smaller id.

    Scores are compared rounded, and those under `least` don't count. A plant may have a `base`, the volume that a location's is added
    to before scoring, and `own`, location ids that are left out. A location may be held by another plant (`held_by`, at the score
    `held_at`); then only plants with a better claim get it. `score` is r2 as compared.

    Every pair is compared by the bounds of its score; those that may be among the best are then scored exactly.
    """
    found = [pd.DataFrame({"plant_code": [], "location_id": [], "n_months": [], "r2": [], "score": []})]
    if len(plants) and len(locations):
        locations = locations.sort_values("location_id")
        ids, volume = locations["location_id"].to_numpy(), np.stack(locations["series"]).astype(float)
        at, by = (locations[c].to_numpy() if c in locations else np.full(len(ids), none) for c, none in (("held_at", -1.0), ("held_by", 0)))
        for start in range(0, len(plants), PLANTS_AT_ONCE):
            some = plants.iloc[start : start + PLANTS_AT_ONCE]
            codes, burn = some["plant_code"].to_numpy(), np.stack(some["series"]).astype(float)
            base = np.stack(some["base"]).astype(float) if "base" in some else np.full_like(burn, np.nan)
            n, low, high = score_bounds(volume, base, burn)
            low, high = np.round(low, config.THRESHOLD_DECIMALS), np.round(high, config.THRESHOLD_DECIMALS)
            usable = (n >= min_months) & (high >= least) & (high >= at)
            if "own" in some:
                usable &= ~_owned(ids, list(some["own"]))
            certain = np.where(usable & (low >= least) & (low > at), low, -1.0)
            enough = np.partition(certain, -k, axis=1)[:, -k, None] if k <= len(ids) else -1.0
            p, i = np.nonzero(usable & (high >= enough))
            summed = np.where(np.isnan(volume[i]) & np.isnan(base[p]), np.nan, np.nan_to_num(volume[i]) + np.nan_to_num(base[p]))
            n, r2 = row_scores(summed, burn[p])
            rounded = np.round(r2, config.THRESHOLD_DECIMALS)
            pairs = pd.DataFrame({"plant_code": codes[p], "location_id": ids[i], "n_months": n, "r2": r2, "score": rounded, "p": p})
            pairs = pairs[(rounded >= least) & ((rounded > at[i]) | ((rounded == at[i]) & (codes[p] < by[i])))]
            best = pairs.sort_values(["p", "score"], ascending=[True, False], kind="stable").groupby("p").head(k)
            found.append(best.drop(columns="p"))
    return pd.concat(found[1:] or found, ignore_index=True)
