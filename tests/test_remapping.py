"""One location per plant, against taking the best pair left one by one, on made-up series."""

import numpy as np
import pytest

from burnlink.functions.packed import best_locations
from burnlink.operators.unmapped import one_location_each
from burnlink.session import reliable_checkpoint


def one_by_one(burn, volume, least):
    """The best pair left, again and again."""
    pairs = []
    for plant, x in burn.items():
        for location, y in volume.items():
            r2 = np.corrcoef(x, y)[0, 1] ** 2
            if round(r2, 12) >= least:
                pairs.append((-round(r2, 12), plant, location))
    plan = {}
    for _, plant, location in sorted(pairs):
        if plant not in plan and location not in plan.values():
            plan[plant] = location
    return plan


@pytest.mark.parametrize("choices", [1, 3, 20])
def test_equals_taking_pairs_one_by_one(spark, choices):
    rng = np.random.default_rng(11)
    trend = np.arange(8.0)
    burn = {code: trend + rng.normal(0, 2, 8) for code in range(1, 13)}
    volume = {location: trend + rng.normal(0, 2, 8) for location in range(101, 111)}
    burn[20] = 3 * burn[1]  # ties with plant 1 everywhere
    volume[120] = -volume[101]  # ties with location 101 everywhere
    plants, locations = (
        spark.createDataFrame([(k, v.tolist()) for k, v in side.items()], f"{key} long, series array<double>")
        for key, side in (("plant_code", burn), ("location_id", volume))
    )
    plan = one_location_each(plants, locations, reliable_checkpoint(spark), 0.3, 6, choices, block_rows=5).collect()
    assert len(plan) > 5
    assert {r["plant_code"]: r["location_id"] for r in plan} == one_by_one(burn, volume, 0.3)


def test_no_plants(spark):
    none = spark.createDataFrame([], "plant_code long, series array<double>")
    one = spark.createDataFrame([(1, [1.0] * 8)], "location_id long, series array<double>")
    assert one_location_each(none, one, reliable_checkpoint(spark), 0.5, 6, 3, 5).collect() == []


def test_a_held_location_goes_to_a_better_claim_only():
    import pandas as pd

    series = np.array([1.0, 2, 3, 5, 8, 13])
    plants = pd.DataFrame({"plant_code": [4, 9], "series": [series, series]})
    locations = pd.DataFrame({"location_id": [1, 2], "series": [series, series], "held_at": [1.0, -1.0], "held_by": [7, 0]})
    found = best_locations(plants, locations, 5, 6)
    assert list(zip(found["plant_code"], found["location_id"])) == [(4, 1), (4, 2), (9, 2)]
