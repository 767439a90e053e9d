"""The best locations for a plant without a mapping, on small made-up series."""

import numpy as np
import pandas as pd

from burnlink import config
from burnlink.functions import packed
from burnlink.operators.unmapped import best_locations

NAN, UNREPORTED = float("nan"), float("inf")
BURN = np.array([1.0, 2, 3, 5, 8, 13, 21])


def ranked(burn, locations, k=5):
    plants = pd.DataFrame({"plant_code": [1], "series": [burn]})
    series = pd.DataFrame({"location_id": list(locations), "series": [np.array(s, float) for s in locations.values()]})
    return [(r.location_id, r.n_months, round(r.r2, 9)) for r in best_locations(plants, series, k, 6).itertuples()]


def test_scale_and_sign_tie_and_go_to_the_smaller_id():
    assert ranked(BURN, {9: -3 * BURN, 4: 7 * BURN, 5: BURN[::-1] ** 2}, k=2) == [(4, 7, 1.0), (9, 7, 1.0)]


def test_constant_and_short_series_are_not_proposed():
    assert ranked(BURN, {1: [5] * 7, 2: [1, 2, 3, 5, 8, NAN, NAN]}) == []


def test_month_reported_without_value_leaves_no_score():
    burn = np.where(BURN == 21, NAN, BURN)
    assert ranked(burn, {1: BURN, 2: np.where(BURN == 21, NAN, BURN)}) == [(2, 6, 1.0)]


def test_months_that_are_not_reported_do_not_count():
    burn = np.where(BURN == 21, UNREPORTED, BURN)
    assert ranked(burn, {1: np.where(BURN == 21, -99, BURN)}) == [(1, 6, 1.0)]


def test_empty_sides():
    none = pd.DataFrame({"location_id": [], "series": []})
    assert best_locations(pd.DataFrame({"plant_code": [1], "series": [BURN]}), none, 5, 6).empty


def test_only_likely_pairs_are_scored_one_by_one(monkeypatch):
    """Invented series, some of them constant or with gaps: the best are those of scoring all pairs, for a few of the work."""
    rng = np.random.default_rng(3)
    volume = np.round(rng.lognormal(8, 2, (300, 1)) * rng.random((300, 53)))
    volume[rng.random(volume.shape) < 0.2] = np.nan
    volume[:5] = 4
    burn = np.where(np.isnan(volume[:200]), np.inf, volume[:200] * 2 + rng.normal(0, 900, (200, 53)))
    base, own = np.round(900 * rng.random((200, 53))), [[i, 299 - i] for i in range(200)]
    expected = []
    for code in range(200):
        n, r2 = packed.row_scores(np.nan_to_num(volume) + base[code], burn[code])
        order = [i for i in np.lexsort((np.arange(300), -np.round(r2, config.THRESHOLD_DECIMALS))) if i not in own[code] and n[i]][:2]
        expected += [(code, i, n[i], r2[i]) for i in order]

    scored, score = [], packed.row_scores
    monkeypatch.setattr(packed, "row_scores", lambda v, b: scored.append(len(v)) or score(v, b))
    plants = pd.DataFrame({"plant_code": range(200), "series": list(burn), "base": list(base), "own": own})
    found = best_locations(plants, pd.DataFrame({"location_id": range(300), "series": list(volume)}), 2, 1, 0.0)
    assert [tuple(r)[:4] for r in found.itertuples(index=False)] == expected
    assert sum(scored) < 0.1 * 200 * 300
