"""Matches by name, on a few made-up names."""

from math import log

import pytest

from burnlink.operators.names import name_matches

PLANTS = [(1, 71, "Río Verde Power Plant"), (2, 72, None), (3, 73, "..."), (4, 74, "Elm power")]
LOCATIONS = [
    (10, "POWER/VERDE, Río plant plant"),  # the accent is a character of its own
    (11, "Rio Verde"),
    (12, "Power Station"),
    (13, None),
    (14, "power station"),
    (15, "Oak"),
]


@pytest.fixture(scope="module", params=[1, 2000])
def matches(spark, request):
    plants = spark.createDataFrame(PLANTS, "plant_id long, plant_code long, name string")
    locations = spark.createDataFrame(LOCATIONS, "location_id long, name string")
    bridge = spark.createDataFrame([(11, 1), (11, 1), (12, 1)], "location_id long, plant_id long")
    return {(r["plant_id"], r["rank"]): r for r in name_matches(plants, locations, bridge, block_rows=request.param).collect()}


def test_same_words_score_one_whatever_their_form(matches):
    best = matches[1, 1]
    assert (best["plant_code"], best["location_id"], best["mapped"]) == (71, 10, False)
    assert best["score"] == pytest.approx(1)


def test_rare_words_weigh_more_and_accents_count(matches):
    n = 8  # names in both tables
    second = matches[1, 2]
    verde, power, plant, rio_accented, rio = log(n / 3), log(n / 5), log(n / 2), log(n / 2), log(n / 1)
    assert (second["location_id"], second["mapped"]) == (11, True)
    assert second["score"] == pytest.approx(verde / (verde + power + plant + rio_accented + rio))


def test_ties_go_to_the_smaller_id_and_nameless_rows_match_nothing(matches):
    assert [matches[4, rank]["location_id"] for rank in (1, 2, 3)] == [12, 14, 10]
    assert {plant for plant, _ in matches} == {1, 4}
