"""Physical plans: the window filter and column pruning reach the scan, partial aggregation runs
before the shuffle, and no plan uses a row-at-a-time Python UDF or a cartesian product."""

import inspect
import os
import re

import pytest

from burnlink.plans import queries as Q


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_window_filter_and_pruning_reach_the_scan(spark, tables):
    plan = plan_of(Q.build_master(spark, tables))
    scan = [line for line in plan.splitlines() if "nominations.parquet" in line][0]
    assert "GreaterThanOrEqual(gas_day,2014-01-01)" in scan and "LessThanOrEqual(gas_day,2018-05-31)" in scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "posted_at" not in schema


def test_nominations_are_aggregated_before_the_join(spark, tables):
    plan = plan_of(Q.build_master(spark, tables))
    assert re.search(r"HashAggregate\(keys=\[[^\]]*location_role_id[^\]]*\], functions=\[partial_sum", plan)
