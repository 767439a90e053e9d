"""Ledger lines, score text and landed documents: formats, round trips and unreadable input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from burnlink import schemas
from burnlink.functions import columns as C
from burnlink.functions import scoring as S
from burnlink.operators import ledger as LG
from burnlink.sources import ledger_text as LT
from burnlink.sources import series_docs as SD

from builders import monthly_series, series_doc


def test_score_text_is_correctly_rounded(spark):
    values = [0.03125, 0.49996, 0.0, 1.0, None, 0.96745, 5e-05, 0.00015, 0.12345]
    df = spark.createDataFrame([(v,) for v in values], "r2 double")
    got = [r[0] for r in df.select(C.format_score("r2")).collect()]
    assert got == ["undefined" if v is None else f"{v:.4f}" for v in values]
    assert got[:2] == ["0.0312", "0.5000"] and got[6] == "0.0001"


def test_rounded_text_can_change_the_status(spark):
    # 0.49996 is an issue when scored, but its logged text 0.5000 reads as confirmed.
    df = spark.createDataFrame([(0.49996,)], "r2 double")
    row = df.select(
        S.verdict(F.col("r2"), F.lit(False)).alias("scored"),
        S.status_from_text(C.decimal_value(C.format_score("r2"))).alias("from_text"),
    ).collect()[0]
    assert (row["scored"], row["from_text"]) == ("bad", "good")


def _outcomes(spark):
    rows = [
        (1003, "3;4", 0.96741, "good", dt.date(2020, 1, 31)),
        (1002, "2", 0.0016, "bad", dt.date(2020, 1, 31)),
        (1006, "6", None, "N/A", dt.date(2020, 1, 31)),
        (1007, "7", None, "unscored", dt.date(2020, 1, 31)),
    ]
    return spark.createDataFrame(rows, "plant_code long, location_ids string, r2 double, status string, run_date date")


def test_rendered_lines_and_routing(spark):
    lines = {r["plant_code"]: (r["log_name"], r["line"]) for r in LT.render_ledger_lines(_outcomes(spark)).collect()}
    assert lines == {
        1003: ("confirmed", "loc_id : 3;4 | plant_code : 1003 | R2 : 0.9674 | date_att: 2020-01-31"),
        1002: ("issues", "loc_id : 2 | plant_code : 1002 | R2 : 0.0016 | date_att: 2020-01-31"),
        1006: ("undefined", "loc_id : 6 | plant_code : 1006 | R2 : undefined | date_att: 2020-01-31"),
    }


def test_render_then_parse_is_identity_at_four_decimals(spark):
    rendered = LT.render_ledger_lines(_outcomes(spark)).withColumn("line_no", F.lit(1).cast("long"))
    parsed = LT.parse_attribution_log(rendered.select("log_name", "line_no", "line"))
    got = {r["plant_code"]: (r["loc_id"], r["r2_text"], r["run_date"]) for r in parsed.collect()}
    assert got == {
        1003: ("3;4", "0.9674", dt.date(2020, 1, 31)),
        1002: ("2", "0.0016", dt.date(2020, 1, 31)),
        1006: ("6", "undefined", dt.date(2020, 1, 31)),
    }


def test_unreadable_lines_are_flagged_not_dropped(spark):
    # Invented ledger lines, some deliberately broken.
    lines = [
        ("confirmed", 1, "loc_id : 3;4 | plant_code : 1003 | R2 : 0.9674 | date_att: 2018-10-04"),
        ("confirmed", 2, ""),
        ("issues", 1, "loc_id : 2 | plant_code : 1002"),
        ("issues", 2, "loc_id : 2 | plant_code : None | R2 : 0.1 | date_att: 2018-10-04"),
        ("undefined", 1, "loc_id : 6|plant_code : 1006|R2 : nan|date_att: 2018-09-20 \r"),
        ("undefined", 2, "loc_id : 8 ; x | plant_code : 1008 | R2 : undefined | date_att: 2018-09-20"),
        ("undefined", 3, "loc_id : 9 | plant_code : 1009 | R2 : 0.5 | date_att: 2018-13-45"),
    ]
    df = spark.createDataFrame(lines, schemas.ATTRIBUTION_LOG)
    parsed = {(r["log_name"], r["line_no"]): r for r in LT.parse_attribution_log(df).collect()}
    assert parsed[("confirmed", 1)]["valid"] and parsed[("confirmed", 1)]["location_ids"] == [3, 4]
    for key in [("confirmed", 2), ("issues", 1), ("issues", 2), ("undefined", 3)]:
        row = parsed[key]
        assert row["valid"] is False and row["plant_code"] is None and row["location_ids"] is None
    nan_line = parsed[("undefined", 1)]
    assert nan_line["valid"] and nan_line["r2"] is None and nan_line["r2_text"] == "nan"
    assert parsed[("undefined", 2)]["location_ids"] == [8, None]
    quarantined = LT.invalid_lines(LT.parse_attribution_log(df), df).count()
    assert quarantined == 4
    statuses = {r["plant_code"]: r["status"] for r in LG.consolidate_results(LT.parse_attribution_log(df)).collect()}
    assert statuses == {1003: "good", 1006: "N/A", 1008: "N/A"}


def _docs(spark, rows):
    return spark.createDataFrame(rows, schemas.PLANT_SERIES_DOCS)


def test_documents_bom_missing_series_two_series_and_cut_off(spark):
    t0 = dt.datetime(2018, 10, 1)
    pts = monthly_series(dt.date(2014, 1, 1), [1.5, "2.5", None, "--", 7])
    docs = _docs(spark, [
        (1, t0, series_doc(pts, bom=True)),
        (2, t0, '{"request": {}, "data": {"error": "invalid series_id"}}'),
        (3, t0, series_doc(pts, extra_series=True)),
        (4, t0, series_doc(pts)[:40]),  # deliberately cut off, as a failed download would be
    ])
    rep = {(r["plant_code"], r["month"]): r["reported"] for r in SD.load_series_docs(docs).collect()}
    assert rep[(1, dt.date(2014, 1, 1))] == 1.5 and rep[(1, dt.date(2014, 2, 1))] == 2.5
    assert rep[(1, dt.date(2014, 3, 1))] is None and rep[(1, dt.date(2014, 4, 1))] is None
    assert rep[(1, dt.date(2014, 5, 1))] == 7.0
    assert {k[0] for k in rep} == {1, 3}
    assert rep[(3, dt.date(2014, 1, 1))] == 1.5
    q = {r["plant_code"]: r["reason"] for r in SD.quarantined_documents(docs).collect()}
    assert q == {2: "no_series", 4: "invalid_json"}
    quality = {r["plant_code"]: r for r in SD.series_doc_quality(docs).collect()}
    assert quality[1]["has_bom"] and quality[1]["state"] == "ok" and quality[1]["n_non_numeric"] == 2
    assert quality[3]["n_series"] == 2 and quality[4]["state"] == "invalid_json"


def test_latest_fetch_wins_and_first_repeat_of_a_month_wins(spark):
    old = series_doc([["201402", 1], ["201401", 1]])
    new = series_doc([["201402", 5], ["201401", 9], ["20140", 3], ["201401", 4]])
    docs = _docs(spark, [
        (7, dt.datetime(2018, 10, 1), old),
        (7, dt.datetime(2018, 11, 1), new),
        (7, dt.datetime(2018, 11, 1), new),
    ])
    rep = {r["month"]: r["reported"] for r in SD.load_series_docs(docs).collect()}
    assert rep == {dt.date(2014, 2, 1): 5.0, dt.date(2014, 1, 1): 9.0}
    rev = {r["month"]: (r["old_value"], r["new_value"]) for r in SD.series_revisions(docs).collect()}
    assert rev == {dt.date(2014, 2, 1): (1.0, 5.0), dt.date(2014, 1, 1): (1.0, 9.0)}
    quality = {r["fetched_at"]: (r["n_copies"], r["chosen"]) for r in SD.series_doc_quality(docs).collect()}
    assert quality == {dt.datetime(2018, 10, 1): (1, False), dt.datetime(2018, 11, 1): (2, True)}


def test_primary_location_and_name_cleaning(spark):
    df = spark.createDataFrame([(" 12;3 ", "A, B ,C"), ("x;1", None)], "ids string, name string")
    rows = df.select(C.primary_location("ids").alias("p"), C.clean_location_name("name").alias("n")).collect()
    assert [(r["p"], r["n"]) for r in rows] == [(12, "A  B  C"), (None, None)]


@pytest.mark.parametrize("text,value", [("12", 12.0), (" 1.5 ", 1.5), ("-3e2", -300.0), (".5", 0.5), ("--", None), ("NaN", None), ("", None), ("1,5", None)])
def test_decimal_text(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(C.decimal_value("t")).collect()[0][0] == value


def test_score_text_is_correctly_rounded(spark):
    """Scores at and right beside every tie at four decimals read as Python writes them."""
    import math

    from burnlink.functions.columns import format_score

    ties = [(2 * k + 1) / 20_000 for k in range(10_000)]
    values = [*ties, *(math.nextafter(t, 0) for t in ties), *(math.nextafter(t, 2) for t in ties), 0.0, 0.03125, 1.0, 1.0000000000000002, 1e-300]
    rows = spark.createDataFrame([(v,) for v in [*values, None, math.nan]], "v double").select("v", format_score("v").alias("text")).collect()
    assert [r["text"] for r in rows] == [*(f"{v:.4f}" for v in values), "undefined", "undefined"]


def test_reading_points_parses_a_document_once(spark):
    docs = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), series_doc([["202001", 5]]))], schemas.PLANT_SERIES_DOCS)
    points = SD.series_points(SD.parse_documents(docs))
    plan = points._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert points.count() == 1 and not [line for line in plan if "Filter" in line and "parseJson" in line]
