"""Burn documents of unusual form; every document here is made up."""

import datetime as dt

import pytest

from burnlink import schemas
from burnlink.sources import series_docs as SD

GOOD = '{"series": [{"data": [["201401", 5]]}]}'
CASES = {
    "element that isn't a pair": ('{"series": [{"data": [["201401", 5], 7, "x", {"a": 1}, ["201402", "6.5"]]}]}', "ok", 2),
    "second series is text": ('{"series": [{"data": [["201401", 5]]}, "text"]}', "ok", 1),
    "first series is text": ('{"series": ["text"]}', "ok", 0),
    "data is text": ('{"series": [{"lat": "1.5", "data": "none"}]}', "ok", 0),
    "byte-order mark": ("﻿" + GOOD, "ok", 1),
    "empty body": ("", "invalid_json", 0),
    "single quotes": (GOOD.replace('"', "'"), "invalid_json", 0),
    "text after the document": (GOOD + " x", "invalid_json", 0),
    "two documents": (GOOD + "," + GOOD, "invalid_json", 0),
    "cut off": (GOOD[:-3], "invalid_json", 0),
    "series is an object": ('{"series": {"data": []}}', "no_series", 0),
    "repeated key in a series": ('{"series": [{"lat": 1, "lat": 2, "data": [["201401", 5], 7, ["201402", "6"]]}]}', "ok", 2),
    "repeated key beside the series": ('{"id": 1, "id": {"a": 2}, "series": [{"data": [["201401", null]]}, {}]}', "ok", 1),
    "repeated series": ('{"series": [], "series": [{"data": [["201401", 5]]}]}', "ok", 1),
    "repeated key, no series": ('{"error": "a", "error": "b"}', "no_series", 0),
    "repeated key, cut off": ('{"id": 1, "id": 2, "series": [{"data": [["201401", 5]]}]', "invalid_json", 0),
    "repeated key, then text": ('{"id": 1, "id": 2, "series": [{"data": [["201401", 5]]}]} x', "invalid_json", 0),
    "no object": ("[1, 2]", "no_series", 0),
    "empty series": ('{"series": []}', "no_series", 0),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [(k, dt.datetime(2018, 10, 1), body) for k, (body, _, _) in enumerate(CASES.values())]
    docs = spark.createDataFrame(rows, schemas.PLANT_SERIES_DOCS).cache()
    states = {r["plant_code"]: r["state"] for r in SD.series_doc_quality(docs).collect()}
    months = [r["plant_code"] for r in SD.load_series_docs(docs).collect()]
    return [(states[k], months.count(k)) for k in range(len(CASES))]


@pytest.mark.parametrize("case", CASES)
def test_state_and_months(found, case):
    assert found[list(CASES).index(case)] == CASES[case][1:]
