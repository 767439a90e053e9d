"""A written master takes in later nominations by rewriting only the months they touch. All rows are invented."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from burnlink.operators import rollup as R
from burnlink.plans import jobs as J
from burnlink.sources import store
from burnlink.sources.tables import Tables

from builders import network_tables, ts, write_tables

SINCE = dt.datetime(2016, 6, 1)


def tables_with(spark, path, late):
    tables = network_tables(seed=9)
    tables["nominations"] = [r for r in tables["nominations"] if r[4] < SINCE] + late
    return write_tables(spark, path, **tables)


LATE = [
    (dt.date(2015, 3, 3), 102, 500, 1, SINCE),
    (dt.date(2015, 3, 4), 102, None, 1, SINCE),
    (dt.date(2015, 7, 4), 122, 700, 0, ts(SINCE, 40)),
    (dt.date(2012, 1, 1), 122, 700, 0, SINCE),
    (dt.date(2015, 9, 9), 332, 900, 0, SINCE),
]


def contents(folder):
    return {p: (os.path.getmtime(p), open(p, "rb").read()) for p in glob.glob(f"{folder}/month=*/*.parquet")}


def master_rows(df):
    return sorted(tuple(r) for r in df.select("month", "location_id", "plant_code", "nominated").collect())


def test_only_touched_months_are_rewritten(spark, tmp_dir):
    before, after = tables_with(spark, f"{tmp_dir}/before", []), tables_with(spark, f"{tmp_dir}/after", LATE)
    root = os.path.join(tmp_dir, "master")
    folder = J.build_master_job(spark, before, root)
    files = contents(folder)
    assert J.refresh_master_job(spark, before, root, SINCE) == [] and contents(folder) == files
    for _ in range(2):
        assert J.refresh_master_job(spark, after, root, SINCE) == [dt.date(2015, 3, 1), dt.date(2015, 7, 1)]
        kept = {p: c for p, c in contents(folder).items() if "2015-03" not in p and "2015-07" not in p}
        assert kept and kept.items() <= files.items()
        t = Tables(spark, after)
        assert master_rows(J.read_master(spark, root)) == master_rows(R.build_master(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants))


def test_cells_before_and_after(spark, tmp_dir):
    t = Tables(spark, tables_with(spark, f"{tmp_dir}/t", LATE))
    dimensions = (t.location_roles, t.roles, t.location_plants, t.plants)
    old = {r[:3]: r[3] for r in master_rows(R.build_master(t.nominations.where(F.col("posted_at") < R.posted_from(SINCE)), *dimensions))}
    new = {r[:3]: r[3] for r in master_rows(R.build_master(t.nominations, *dimensions))}
    cells = {tuple(r)[:3]: tuple(r)[3:] for r in R.refreshed_cells(t.nominations, *dimensions, SINCE).collect()}
    assert {c[0] for c in cells} == {dt.date(2015, 3, 1), dt.date(2015, 7, 1)}
    assert all(told[:2] == (old.get(cell), new[cell]) for cell, told in cells.items())
    assert old | {cell: told[1] for cell, told in cells.items()} == new
    assert [n for (month, *_), (_, _, n) in cells.items() if month.month == 3] == [2]


def test_a_failed_refresh_keeps_the_master(spark, tmp_dir):
    path = os.path.join(tmp_dir, "table")
    rows = spark.createDataFrame([(1, 10), (2, 20)], "month int, value int")
    store.replace_partitions(rows, path, "month")
    with pytest.raises(Exception, match="made to fail"):
        store.replace_partitions(rows.withColumn("value", F.when(F.col("month") == 2, F.raise_error(F.lit("made to fail")).cast("int")).otherwise(0)), path, "month")
    assert {(r["month"], r["value"]) for r in spark.read.parquet(path).collect()} == {(1, 10), (2, 20)}
