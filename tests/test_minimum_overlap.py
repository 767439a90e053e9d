"""A score can need a minimum number of common months (small made-up rows)."""

from burnlink.operators import scoring as SC


def test_short_overlap_gives_no_score(spark):
    rows = [(1, 3, 0.9, False), (2, 8, 0.9, False), (3, 2, None, True)]
    scores = spark.createDataFrame(rows, "plant_code long, n_months int, r2 double, _unscored boolean")
    plain = {r["plant_code"]: (r["r2"], r["status"]) for r in SC.classify(scores).collect()}
    assert plain == {1: (0.9, "good"), 2: (0.9, "good"), 3: (None, "unscored")}
    strict = {r["plant_code"]: (r["r2"], r["status"]) for r in SC.classify(scores, min_months=5).collect()}
    assert strict == {1: (None, "N/A"), 2: (0.9, "good"), 3: (None, "N/A")}


def test_effect_of_no_plants_is_zero(spark):
    none = spark.createDataFrame([], "n_months int, status string")
    assert [tuple(r) for r in SC.min_overlap_effect(none, 2).orderBy("min_months").collect()] == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]
