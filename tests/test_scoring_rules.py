"""The score and verdict rules on hand-computed cases, and the score's invariances."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from burnlink import schemas
from burnlink.operators import rollup as R
from burnlink.operators import scoring as SC
from burnlink.plans import queries as Q

from builders import series_doc, ts, write_tables


def months(n, start=dt.date(2015, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def outcome(spark, reported, nominated, locations=None):
    """Score one invented plant: `reported` and `nominated` are per-month lists (None = missing value)."""
    ms = months(max(len(reported), len(nominated)))
    master_rows = []
    if locations is None:
        for m, v in zip(ms, nominated):
            master_rows.append((m, 1, 100, v))
    else:
        for loc, values in locations.items():
            for m, v in zip(ms, values):
                if v is not None:
                    master_rows.append((m, loc, 100, v))
    rep_rows = [(100, m, None if v is None else float(v)) for m, v in zip(ms, reported) if v != "absent"]
    master = spark.createDataFrame(master_rows, schemas.MASTER)
    rep = spark.createDataFrame(rep_rows, schemas.REPORTED)
    return SC.outcomes(master, rep, "2020-01-31").collect()[0]


CASES = [
    ("ordinary", [1, 2, 3, 4, 5], [2, 4, 5, 4, 5], 0.6, "good"),
    ("weak", [1, 2, 3, 4, 5], [2, 1, 3, 1, 3], 0.1, "bad"),
    ("on the threshold", [0, 0, 1, 1], [0, 1, 1, 2], 0.5, "good"),
    ("inverse", [1, 2, 3], [6, 4, 2], 1.0, "good"),
    ("two months", [1, 3], [2, 9], 1.0, "good"),
    ("one month", [1], [2], 0.0, "bad"),
    ("flat nominated", [1, 2, 4], [0, 0, 0], 0.0, "bad"),
    ("flat reported", [5, 5, 5], [1, 2, 4], 0.0, "bad"),
    ("missing reported value", [1, None, 3, 4], [2, 4, 5, 9], None, "unscored"),
    ("missing nominated value", [1, 2, 3, 4], [2, None, 6, 8], 1.0, "good"),
    ("no common month", [1, None], [None, None], None, "N/A"),
]


@pytest.mark.parametrize("name,reported,nominated,r2,status", CASES, ids=[c[0] for c in CASES])
def test_hand_computed_cases(spark, name, reported, nominated, r2, status):
    row = outcome(spark, reported, nominated)
    assert row["status"] == status
    if r2 is None:
        assert row["r2"] is None
    else:
        assert row["r2"] == pytest.approx(r2, abs=1e-12)


def test_uneven_locations_are_summed_per_month(spark):
    # Location 1 has 10, 20, 30; location 2 has 5 in the first month only.
    row = outcome(spark, [1, 2, 3], [0, 0, 0], locations={1: [10, 20, 30], 2: [5, None, None]})
    assert row["r2"] == pytest.approx(0.9642857142857143, abs=1e-12)
    assert row["status"] == "good"
    assert row["location_ids"] == "1;2"


def test_location_ids_sort_as_numbers(spark):
    master = spark.createDataFrame(
        [(dt.date(2015, 1, 1), 100, 7, 1), (dt.date(2015, 1, 1), 9, 7, 1), (dt.date(2015, 2, 1), 100, 7, 2)], schemas.MASTER
    )
    assert R.location_sets(master).collect()[0]["location_ids"] == "9;100"


def test_plant_without_series_is_undefined(spark):
    master = spark.createDataFrame([(dt.date(2015, 1, 1), 1, 5, 10)], schemas.MASTER)
    rep = spark.createDataFrame([], schemas.REPORTED)
    row = SC.outcomes(master, rep, "2020-01-31").collect()[0]
    assert (row["n_months"], row["r2"], row["status"]) == (0, None, "N/A")


def _random_plant(seed):
    rng = random.Random(seed)
    n = rng.randint(3, 30)
    x = [rng.uniform(0, 1000) for _ in range(n)]
    y = [int(rng.uniform(-500, 500) + (rng.random() * 2 - 1) * xi) for xi in x]
    return x, y


def _numpy_r2(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if x.min() == x.max() or y.min() == y.max():
        return 0.0
    return float(np.corrcoef(x, y)[0, 1] ** 2)


@pytest.mark.parametrize("seed", range(5))
def test_score_matches_numpy_and_ignores_sign_scale_and_order(spark, seed):
    x, y = _random_plant(seed)
    base = outcome(spark, x, y)["r2"]
    assert base == pytest.approx(_numpy_r2(x, y), rel=1e-9, abs=1e-12)
    scaled = outcome(spark, [-3.5 * v for v in x], [-7 * v for v in y])["r2"]
    assert scaled == pytest.approx(base, rel=1e-9, abs=1e-12)
    order = list(range(len(x)))
    random.Random(seed).shuffle(order)
    ms = months(len(x))
    master = spark.createDataFrame([(ms[i], 1, 100, y[i]) for i in order], schemas.MASTER).repartition(5)
    rep = spark.createDataFrame([(100, ms[i], float(x[i])) for i in order], schemas.REPORTED).repartition(3)
    shuffled = SC.outcomes(master, rep, "2020-01-31").collect()[0]["r2"]
    assert shuffled == pytest.approx(base, rel=1e-9, abs=1e-12)
    assert 0.0 <= base <= 1.0


def test_splitting_volume_over_rows_and_locations_keeps_score(spark, tmp_dir):
    x, y = _random_plant(11)
    y = [abs(v) + 1 for v in y]
    ms = months(len(x))
    # One delivery role at location 10 feeds plant 500; nominations are split over two rows and two locations.
    location_roles = [(101, 10, 2), (201, 20, 2)]
    location_plants = [(10, 5), (20, 5)]
    plants = [(5, 500, "P")]
    one = [(m, 101, v, 0, ts(m)) for m, v in zip(ms, y)]
    split = []
    for m, v in zip(ms, y):
        a = v // 3
        split += [(m, 101, a, 0, ts(m)), (m, 201, v - a - 1, 0, ts(m)), (m, 201, 1, 0, ts(m))]
    docs = [(500, dt.datetime(2018, 10, 1), _doc(ms, x))]
    d1 = write_tables(spark, tmp_dir + "/one", nominations=one, location_roles=location_roles,
                      location_plants=location_plants[:1], plants=plants, plant_series_docs=docs)
    d2 = write_tables(spark, tmp_dir + "/split", nominations=split, location_roles=location_roles,
                      location_plants=location_plants, plants=plants, plant_series_docs=docs)
    r1 = Q.plant_r2_scores(spark, d1).collect()[0]["r2"]
    r2 = Q.plant_r2_scores(spark, d2).collect()[0]["r2"]
    assert r1 == pytest.approx(r2, rel=1e-9)
    assert r1 == pytest.approx(_numpy_r2(x, y), rel=1e-9)


def _doc(ms, x):
    return series_doc([[f"{m.year:04d}{m.month:02d}", v] for m, v in reversed(list(zip(ms, x)))])


def test_threshold_rounds_to_twelve_decimals(spark):
    from burnlink.functions import scoring as S

    df = spark.createDataFrame([(0.49999999999999994,), (0.4999999,), (0.5,)], "r2 double")
    got = [r[0] for r in df.select(S.verdict(F.col("r2"), F.lit(False))).collect()]
    assert got == ["good", "bad", "good"]
