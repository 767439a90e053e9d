"""Property tests: rendering a ledger line and parsing it back loses nothing but digits past four."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from burnlink.sources import ledger_text as LT

outcome = st.tuples(
    st.integers(min_value=1, max_value=10**12),
    st.lists(st.integers(min_value=1, max_value=10**12), min_size=1, max_size=4, unique=True),
    st.one_of(st.none(), st.floats(min_value=0.0, max_value=1.0, allow_nan=False)),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(outcome, min_size=1, max_size=40, unique_by=lambda o: o[0]))
def test_render_parse_round_trip(spark, rows):
    data = [
        (code, ";".join(str(i) for i in sorted(ids)), r2, "N/A" if r2 is None else ("good" if r2 >= 0.5 else "bad"), dt.date(2020, 1, 31))
        for code, ids, r2 in rows
    ]
    df = spark.createDataFrame(data, "plant_code long, location_ids string, r2 double, status string, run_date date")
    lines = LT.render_ledger_lines(df).selectExpr("log_name", "CAST(plant_code AS BIGINT) AS line_no", "line")
    parsed = {r["plant_code"]: r for r in LT.parse_attribution_log(lines).collect()}
    assert len(parsed) == len(data)
    for code, ids, r2, _, _ in data:
        p = parsed[code]
        assert p["valid"] and p["loc_id"] == ids and p["run_date"] == dt.date(2020, 1, 31)
        assert p["location_ids"] == [int(x) for x in ids.split(";")]
        if r2 is None:
            assert p["r2_text"] == "undefined" and p["r2"] is None
        else:
            assert p["r2_text"] == f"{r2:.4f}" and abs(p["r2"] - r2) <= 5e-5 + 1e-12


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(-10**6, 10**6)), min_size=1, max_size=30),
    st.sampled_from([-3.0, -0.5, 0.25, 7.0]),
    st.sampled_from([-2, 1, 9]),
)
def test_score_is_blind_to_sign_scale_and_order(spark, pairs, sx, sy):
    from burnlink.functions import scoring as S

    rows = [(0, float(x), y) for x, y in pairs]
    rows += [(1, sx * x, sy * y) for _, x, y in rows]
    rows += [(2, x, y) for _, x, y in reversed(rows[: len(pairs)])]
    df = spark.createDataFrame(rows, "g int, reported double, nominated long").repartition(3)
    got = {r["g"]: r["r2"] for r in S.finish_scores(df.groupBy("g").agg(*S.score_aggregates())).collect()}
    assert got[0] is not None and 0.0 <= got[0] <= 1.0 + 1e-12
    for g in (1, 2):
        assert abs(got[g] - got[0]) <= 1e-9 * max(1.0, got[0])
