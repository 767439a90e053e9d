"""Models and sketches: exact fits against NumPy, error bounds of the sketches, held-out accuracy."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from burnlink import schemas
from burnlink.operators import modeling as MD
from burnlink.plans import queries as Q
from burnlink.sources.tables import Tables

import bruteforce as BF
from builders import network_tables, write_tables


@pytest.fixture(scope="module")
def network(spark, scratch):
    import tempfile

    t = network_tables(seed=3)
    return t, write_tables(spark, tempfile.mkdtemp(prefix="models-", dir=scratch), **t)


def test_nnls_matches_exhaustive_active_sets():
    rng = np.random.default_rng(0)
    for _ in range(20):
        a = rng.normal(size=(12, 4))
        b = a @ rng.normal(size=4) + rng.normal(scale=0.3, size=12)
        w = MD.nnls(a, b)
        assert (w >= 0).all()
        best = np.inf
        for k in range(5):
            for cols in itertools.combinations(range(4), k):
                z = np.zeros(4)
                if cols:
                    z[list(cols)] = np.linalg.lstsq(a[:, cols], b, rcond=None)[0]
                if (z >= 0).all():
                    best = min(best, float(((a @ z - b) ** 2).sum()))
        assert float(((a @ w - b) ** 2).sum()) == pytest.approx(best, rel=1e-7, abs=1e-9)


def test_location_weights_recover_a_known_mix(spark):
    # Reported burn is exactly 0.5 * location 1 + 2 * location 2; location 3 is noise.
    rng = random.Random(1)
    rows, rep = [], []
    for i in range(24):
        m = dt.date(2015 + i // 12, i % 12 + 1, 1)
        v = [rng.randint(100, 1000) for _ in range(3)]
        rows += [(m, loc, 9, v[loc - 1]) for loc in (1, 2, 3)]
        rep.append((9, m, 0.5 * v[0] + 2 * v[1]))
    master = spark.createDataFrame(rows, schemas.MASTER)
    reported = spark.createDataFrame(rep, schemas.REPORTED)
    w = {r["location_id"]: r["weight"] for r in MD.nonneg_location_weights(master, reported).collect()}
    assert w[1] == pytest.approx(0.5, abs=1e-6) and w[2] == pytest.approx(2.0, abs=1e-6) and w[3] == pytest.approx(0.0, abs=1e-6)


def test_regression_fit_and_outliers_match_numpy(spark, network):
    t, folder = network
    m, rep = BF.master(t), BF.reported(t)
    fits = {r["plant_code"]: r for r in Q.plant_regression_fit(spark, folder).collect()}
    outliers = {(r["plant_code"], r["month"]) for r in Q.reconciliation_outliers(spark, folder).collect()}
    want_outliers = set()
    for code, locs in BF.plant_locations(m).items():
        series = BF.series_of(m, code, locs)
        pairs = [(month, rep[(code, month)], v) for month, v in sorted(series.items()) if v is not None and (code, month) in rep]
        n, r2, _ = BF.score([(x, y) for _, x, y in pairs])
        xs = np.array([p[1] for p in pairs], float) if pairs else np.array([])
        if r2 is None or n < 2 or xs.min() == xs.max():
            assert code not in fits
            continue
        ys = np.array([p[2] for p in pairs], float)
        slope, intercept = np.polyfit(xs, ys, 1)
        assert fits[code]["slope"] == pytest.approx(slope, rel=1e-6)
        assert fits[code]["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6 * max(1, abs(ys).max()))
        if n >= 3:
            res = ys - (slope * xs + intercept)
            s = np.sqrt((res ** 2).sum() / (n - 2))
            want_outliers |= {(code, p[0]) for p, r in zip(pairs, res) if s > 0 and abs(r) > 3 * s}
    assert outliers == want_outliers


def test_classifier_held_out_accuracy(spark):
    from burnlink.operators.modeling import FEATURES, predict_status, train_status_classifier

    # Invented features: confirmed mappings have high scores and positive slopes.
    rng = random.Random(5)
    rows = []
    for code in range(400):
        good = rng.random() < 0.5
        r2 = rng.uniform(0.55, 1.0) if good else rng.uniform(0.0, 0.45)
        feats = [r2, 0.0, rng.uniform(0.5, 1), max(0.0, r2 - rng.uniform(0, 0.4)), rng.uniform(0, 1), rng.uniform(0, 1),
                 1.0 if good or rng.random() < 0.3 else 0.0, float(rng.randint(1, 4))]
        rows.append((code, *feats, 1.0 if good else 0.0))
    df = spark.createDataFrame(rows, ["plant_code", *FEATURES, "label"])
    train = df.where(F.col("plant_code") % 4 != 0)
    test = df.where(F.col("plant_code") % 4 == 0)
    model = train_status_classifier(train.drop("label"), train.select("plant_code", "label"))
    pred = predict_status(model, test.drop("label")).join(test.select("plant_code", "label"), "plant_code")
    acc = pred.select(F.avg(((F.col("predicted_status") == "good") == (F.col("label") == 1.0)).cast("double"))).collect()[0][0]
    assert acc >= 0.9


def test_forecast_uses_the_fitted_line(spark):
    rows, rep = [], []
    for i in range(13):
        m = dt.date(2017, 1, 1) if i == 0 else dt.date(2017 + i // 12, i % 12 + 1, 1)
        rows.append((9, m, 100 + 10 * i))
        if i < 12:
            rep.append((9, m, 3.0 * (100 + 10 * i) + 5))
    monthly = spark.createDataFrame(rows, "plant_code long, month date, nominated long")
    reported = spark.createDataFrame(rep, schemas.REPORTED)
    row = MD.burn_forecast(monthly, reported).collect()[0]
    assert row["month"] == dt.date(2018, 1, 1)
    assert row["forecast"] == pytest.approx(3.0 * 220 + 5, rel=1e-9)


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))
