"""Search and grouping jobs against row-by-row brute force on an invented network."""

import pytest

from burnlink.plans import queries as Q

import bruteforce as BF
from builders import network_tables, write_tables


@pytest.fixture(scope="module")
def network(spark, scratch):
    import tempfile

    t = network_tables()
    folder = write_tables(spark, tempfile.mkdtemp(prefix="network-", dir=scratch), **t)
    m = BF.master(t)
    return t, folder, m, BF.reported(t)


def test_master_matches_row_by_row(spark, network):
    t, folder, m, _ = network
    got = {(r["month"], r["location_id"], r["plant_code"]): r["nominated"] for r in Q.build_master(spark, folder).collect()}
    assert got == m


def test_best_location_subset(spark, network):
    _, folder, m, rep = network
    got = {r["plant_code"]: (r["location_ids"], r["n_locations"], r["n_months"], r["r2"]) for r in Q.best_location_subset(spark, folder).collect()}
    want = BF.best_subsets(m, rep)
    assert set(got) == set(want)
    for code, (ids, n, months, r2) in want.items():
        assert got[code][:3] == (ids, n, months)
        assert got[code][3] == pytest.approx(r2, rel=1e-9, abs=1e-12)


def test_leave_one_out(spark, network):
    _, folder, m, rep = network
    got = {(r["plant_code"], r["dropped_location_id"]): (r["n_months"], r["r2"]) for r in Q.leave_one_out_r2(spark, folder).collect()}
    want = BF.leave_one_out(m, rep)
    assert set(got) == set(want)
    for k, (n, r2) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and r2 is None) or got[k][1] == pytest.approx(r2, rel=1e-9, abs=1e-12)


def test_candidate_search(spark, network):
    t, folder, m, rep = network
    ls = BF.location_series(t)
    want = {}
    for code, cands in BF.candidates(t, m).items():
        if not any(k[0] == code for k in rep):
            continue
        scored = []
        for c in cands:
            series = {month: v for (loc, month), v in ls.items() if loc == c}
            n, r2, _ = BF.score(BF.aligned_pairs(series, rep, code))
            if r2 is not None:
                scored.append((-r2, c, n, r2))
        for rank, (_, c, n, r2) in enumerate(sorted(scored)[:5], 1):
            want[(code, rank)] = (c, n, r2)
    got = {(r["plant_code"], r["rank"]): (r["location_id"], r["n_months"], r["r2"]) for r in Q.candidate_location_search(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (c, n, r2) in want.items():
        assert got[k][:2] == (c, n) and got[k][2] == pytest.approx(r2, rel=1e-9, abs=1e-12)


def test_greedy_expansion(spark, network):
    t, folder, m, rep = network
    want = BF.greedy(t, m, rep)
    got = {}
    for r in Q.greedy_mapping_expansion(spark, folder).collect():
        got.setdefault(r["plant_code"], []).append((r["step"], r["added_location_id"], r["r2"]))
    assert set(got) == set(want)
    for code, steps in want.items():
        g = sorted(got[code])
        assert [(s, a) for s, a, _ in g] == [(s, a) for s, a, _ in steps]
        for (_, _, r1), (_, _, r2) in zip(g, steps):
            assert r1 == pytest.approx(r2, rel=1e-9, abs=1e-12)


def test_lagged_scores(spark, network):
    import datetime as dt

    _, folder, m, rep = network
    got = {(r["plant_code"], r["lag"]): (r["n_months"], r["r2"]) for r in Q.lagged_r2(spark, folder).collect()}
    for code, locs in BF.plant_locations(m).items():
        series = BF.series_of(m, code, locs)
        for lag in (-1, 0, 1):
            pairs = []
            for month, v in sorted(series.items()):
                y, mo = month.year, month.month + lag
                if mo == 0:
                    y, mo = y - 1, 12
                if mo == 13:
                    y, mo = y + 1, 1
                key = (code, dt.date(y, mo, 1))
                if v is not None and key in rep:
                    pairs.append((rep[key], v))
            n, r2, _ = BF.score(pairs)
            assert got[(code, lag)][0] == n
            assert (r2 is None and got[(code, lag)][1] is None) or got[(code, lag)][1] == pytest.approx(r2, rel=1e-9, abs=1e-12)


def test_twenty_locations_take_seconds():
    """A million subsets of invented series over 53 months, in the parts that tasks get."""
    import time

    import numpy as np

    from burnlink.operators.subsets import TABLE_LOCATIONS, best_of_part

    rng = np.random.default_rng(4)
    ids, volume = np.arange(100, 120), rng.integers(1, 10_000, (20, 53)).astype(float)
    burn = 3 * volume[[2, 7, 11, 16, 19]].sum(axis=0) + 5
    began = time.monotonic()
    best = min(found[:5] for part in range(1 << 20 - TABLE_LOCATIONS) if (found := best_of_part(ids, volume, burn, part)))
    assert best[2] == [102, 107, 111, 116, 119] and best[3] == 53
    assert time.monotonic() - began < 60
