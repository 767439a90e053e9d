"""Edge cases of the window, the two volume measures and owner routing, on invented rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from burnlink import schemas
from burnlink.operators import worklist as WL
from burnlink.plans import queries as Q

from builders import ts, write_tables


def test_window_keeps_first_and_last_day_and_drops_the_day_after(spark, tmp_dir):
    days = [dt.date(2013, 12, 31), dt.date(2014, 1, 1), dt.date(2018, 5, 31), dt.date(2018, 6, 1)]
    folder = write_tables(
        spark, os.path.join(tmp_dir, "t"),
        nominations=[(d, 12, 10, 0, ts(d)) for d in days],
        location_roles=[(12, 1, 2)], location_plants=[(1, 5)], plants=[(5, 500, "P")],
    )
    months = sorted(r["month"] for r in Q.build_master(spark, folder).collect())
    assert months == [dt.date(2014, 1, 1), dt.date(2018, 5, 1)]


def test_null_no_notice_voids_the_total_but_not_the_scheduled_measure(spark, tmp_dir):
    d = dt.date(2015, 3, 2)
    folder = write_tables(
        spark, os.path.join(tmp_dir, "t"),
        nominations=[(d, 12, 10, None, ts(d))],
        location_roles=[(12, 1, 2)], location_plants=[(1, 5)], plants=[(5, 500, "P")],
    )
    assert [r["nominated"] for r in Q.build_master(spark, folder).collect()] == [None]
    assert [r["scheduled_net"] for r in Q.plant_monthly_scheduled(spark, folder).collect()] == [10]
    star = Q.nomination_star_join(spark, folder).collect()[0]
    assert (star["signed_scheduled"], star["signed_total"]) == (10, None)


def test_bidirectional_role_has_no_signed_volume(spark, tmp_dir):
    d = dt.date(2015, 3, 2)
    folder = write_tables(
        spark, os.path.join(tmp_dir, "t"),
        nominations=[(d, 16, 10, 1, ts(d)), (d, 12, 4, 1, ts(d))],
        location_roles=[(16, 1, 6), (12, 1, 2)], location_plants=[(1, 5)], plants=[(5, 500, "P")],
    )
    assert [r["nominated"] for r in Q.build_master(spark, folder).collect()] == [5]


def test_owner_routing(spark):
    # Invented locations and pipeline attributes.
    locations = spark.createDataFrame(
        [(1, 100, "A, B", 7, "X", "TX"), (2, 200, "C", None, None, None), (3, 300, None, 9, "Y", "LA"), (4, 100, "D", 1, "Z", "OK")],
        schemas.LOCATIONS,
    )
    attrs = spark.createDataFrame(
        [(100, "analyst_07"), (100, "analyst_03"), (100, "analyst_03"), (200, "Analyst_01"), (200, "analyst_10"),
         (200, "analyst_02 "), (300, "analyst_01")],
        schemas.PIPELINE_ATTRIBUTES,
    )
    owners = WL.location_owners(locations, attrs)
    assert {r["location_id"]: (r["analyst"], r["location_name"]) for r in owners.collect()} == {
        1: ("analyst_03", "A  B"), 4: ("analyst_03", "D")}
    results = spark.createDataFrame(
        [("1;2", 11, "0.9"), ("2", 12, "0.1"), ("3", 13, "undefined"), ("x", 14, "0.2"), (" 4 ; 1", 15, "0.7")],
        "loc_id string, plant_code long, r2 string",
    )
    rows = {r["plant_code"]: r for r in WL.analyst_worklist(results, owners).collect()}
    assert (rows[11]["analyst"], rows[11]["pipeline_id"], rows[11]["facility_id"], rows[11]["location_ids"]) == ("analyst_03", "100", "7", "1;2")
    for code in (12, 13, 14):
        r = rows[code]
        assert [r[c] for c in ("analyst", "pipeline_id", "location_name", "facility_id", "county", "state")] == ["NA"] * 6
    assert rows[15]["analyst"] == "analyst_03" and rows[15]["county"] == "Z"
    assert rows[13]["r2"] == "undefined"
    existing = WL.analyst_worklist(results.where(F.col("plant_code") == 11), owners)
    resumed = WL.worklist_resume(WL.analyst_worklist(results, owners), existing)
    assert sorted(r["plant_code"] for r in resumed.collect()) == [12, 13, 14, 15]
    again = WL.worklist_resume(WL.analyst_worklist(results, owners), existing.unionByName(resumed))
    assert again.count() == 0
