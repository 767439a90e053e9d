"""A location role holding a third of all rows: rollups pre-aggregate it away, and the row-level
star join has its skewed partition split at run time, with exact results either way."""

import datetime as dt
import os
import random

import pytest

from burnlink.plans import queries as Q

from builders import ts, write_tables


@pytest.fixture(scope="module")
def skewed(spark, scratch):
    import tempfile

    rng = random.Random(9)
    location_roles = [(loc * 10 + 2, loc, 2) for loc in range(1, 201)]
    location_plants = [(loc, 1000 + loc % 50) for loc in range(1, 201)]
    plants = [(1000 + p, 5000 + p, "P") for p in range(50)]
    rows = []
    for i in range(60000):
        hot = i % 3 == 0
        lr = 12 if hot else (rng.randint(2, 200) * 10 + 2)
        d = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 700))
        rows.append((d, lr, rng.randint(1, 100), rng.choice([0, 1, None]), ts(d)))
    folder = tempfile.mkdtemp(prefix="skew-", dir=scratch)
    return write_tables(spark, folder, nominations=rows, location_roles=location_roles,
                        location_plants=location_plants, plants=plants)


def test_rollup_collapses_the_hot_role_before_the_join(spark, skewed):
    from burnlink.operators import rollup as R
    from burnlink.sources.tables import Tables

    t = Tables(spark, skewed)
    per_role = R.monthly_role_volume(t.nominations)
    hot_rows = per_role.where("location_role_id = 12").count()
    assert hot_rows <= 24
    m = {(r[0], r[1], r[2]): r[3] for r in Q.build_master(spark, skewed).collect()}
    # Plain row-by-row sum for the hot location.
    raw = t.nominations.where("location_role_id = 12").collect()
    by_month = {}
    for r in raw:
        if r["scheduled"] is not None and r["no_notice"] is not None:
            k = dt.date(r["gas_day"].year, r["gas_day"].month, 1)
            by_month[k] = by_month.get(k, 0) + (r["scheduled"] + r["no_notice"])
    for month, v in by_month.items():
        assert m[(month, 1, 5001)] == v


def test_star_join_salts_the_hot_role(spark, skewed):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = Q.nomination_star_join(spark, skewed)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "xxhash64" in plan
        rows = df.collect()
    finally:
        if old is None:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    broadcast = Q.nomination_star_join(spark, skewed)
    assert "xxhash64" not in broadcast._jdf.queryExecution().executedPlan().toString()
    from compare import diff_rows, spark_rows

    assert diff_rows([tuple(r) for r in rows], spark_rows(broadcast)) == []
    assert sum(1 for r in rows if r["location_role_id"] == 12) == 20000


def test_salted_join_keeps_every_join_type_exact(spark):
    from burnlink.operators.skew import join_dimension

    # Invented rows: key 1 holds half of the fact rows; key 3 has no dimension row.
    fact = spark.createDataFrame([(1, i) for i in range(500)] + [(k, i) for k in (2, 3, 4) for i in range(100)], "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d"), (5, "e")], "k long, d string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for how in ("inner", "left", "left_semi", "left_anti"):
            got = join_dimension(fact, dim, "k", how, min_share=0.2, buckets=7)
            want = fact.join(dim, "k", how)
            assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str), how
    finally:
        if old is None:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_candidate_search_is_the_same_when_salted(spark, data_root):
    import os

    tables = os.path.join(data_root, "sf0.01")
    from compare import diff_rows, spark_rows

    plain = spark_rows(Q.candidate_location_search(spark, tables))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        df = Q.candidate_location_search(spark, tables)
        assert "xxhash64" in df._jdf.queryExecution().executedPlan().toString()
        salted = spark_rows(df)
    finally:
        if old is None:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        else:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert diff_rows(salted, plain) == []
