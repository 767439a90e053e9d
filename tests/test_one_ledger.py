"""Scoring, retry, report and worklist share one ledger; a few rules checked on small invented rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from burnlink.operators import modeling as MD
from burnlink.operators import scoring as SC
from burnlink.plans import jobs as J


def test_new_outcomes_reach_report_and_worklist(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    master, ledger = os.path.join(tmp_dir, "master"), os.path.join(tmp_dir, "ledger")
    J.build_master_job(spark, tables, master)
    before = J.parsed_ledger(spark, tables, ledger).where("valid").count()
    J.retry_undefined_plants_job(spark, tables, master, ledger, run_date="2020-01-31")
    retried = J.read_ledger(spark, ledger).count()
    J.retry_undefined_plants_job(spark, tables, master, ledger, run_date="2020-01-31")
    assert J.read_ledger(spark, ledger).count() == retried
    scored = J.attribute_plants_job(spark, tables, master, ledger, run_date="2020-01-31")
    new = {r["plant_code"] for r in scored.where("status in ('good', 'bad', 'N/A')").collect()}
    report = J.consolidate_results_job(spark, tables, os.path.join(tmp_dir, "report"), ledger)
    rows = spark.read.option("header", True).csv(report)
    assert new and new <= {int(r["plant_code"]) for r in rows.select("plant_code").collect()}
    assert rows.count() == before + retried + len(new)
    worklist = os.path.join(tmp_dir, "worklist")
    J.analyst_worklist_job(spark, tables, worklist)
    later = {int(r["plant_code"]) for r in J.analyst_worklist_job(spark, tables, worklist, ledger).collect()}
    assert later and later <= new | {r["plant_code"] for r in J.read_ledger(spark, ledger).select("plant_code").collect()}


def test_empty_append_leaves_a_readable_ledger(spark, data_root, tmp_dir):
    ledger = os.path.join(tmp_dir, "ledger")
    J.append_ledger(spark.createDataFrame([], J.LEDGER_SCHEMA).drop("line", "log_name"), ledger)
    assert J.parsed_ledger(spark, os.path.join(data_root, "sf0.001"), ledger).count() > 0


def test_plants_without_score_have_no_bin(spark):
    rows = [("good", 1.0), ("good", 0.95), ("bad", 0.05), ("N/A", None), ("unscored", None)]
    found = SC.score_distribution(spark.createDataFrame(rows, "status string, r2 double")).collect()
    assert {tuple(r) for r in found} == {("good", 0.9, 2), ("bad", 0.0, 1), ("N/A", None, 1), ("unscored", None, 1)}


def test_forecast_has_every_plant(spark):
    """Plant 2 has no nominations in the forecast month; plant 3 reports nothing."""
    months = [dt.date(2018, m, 1) for m in range(1, 5)]
    monthly = [(p, m, 10 * k) for p in (1, 2, 3) for k, m in enumerate(months, 1) if (p, k) != (2, 4)]
    reported = [(p, m, 5.0 * k) for p in (1, 2) for k, m in enumerate(months[:3], 1)]
    found = MD.burn_forecast(
        spark.createDataFrame(monthly, "plant_code long, month date, nominated long"),
        spark.createDataFrame(reported, "plant_code long, month date, reported double"),
    ).select("plant_code", F.round("forecast", 6), "method")
    assert {tuple(r) for r in found.collect()} == {(1, 20.0, "line"), (2, 10.0, "mean")}
