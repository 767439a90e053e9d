"""The merged ledger equals the latest outcome over all lines, whatever ran in between. All plants and lines are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from burnlink import schemas
from burnlink.operators import ledger as LG
from burnlink.plans import jobs as J

from builders import network_tables, write_tables

OLD = "loc_id : {} | plant_code : {} | R2 : {} | date_att: {}"


@pytest.fixture()
def folder(spark, tmp_dir):
    tables = network_tables(seed=5)
    lines = [
        ("confirmed", 1, OLD.format("10;11", 1001, "0.9000", "2018-10-04")),
        ("issues", 1, OLD.format("99", 1003, "0.2000", "2018-10-04")),
        ("undefined", 1, OLD.format("12", 1002, "undefined", "2018-10-04")),
        ("undefined", 2, OLD.format("7", 9999, "undefined", "2018-10-04")),
    ]
    return write_tables(spark, os.path.join(tmp_dir, "tables"), attribution_log=lines, **tables)


def land(spark, folder, rows):
    """Later lines arrive in the landed log."""
    spark.createDataFrame(rows, schemas.TABLES["attribution_log"]).write.mode("append").parquet(f"{folder}/attribution_log.parquet")


def ledger(spark, path):
    return {r["plant_code"]: r.asDict() for r in spark.read.parquet(path).collect()}


def of_all_lines(spark, folder, lines_root):
    rows = LG.latest_prior(J.parsed_ledger(spark, folder, lines_root)).collect()
    return {r["plant_code"]: (r["loc_id"], r["status"], r["run_date"]) for r in rows}


def told(merged):
    return {p: (r["location_ids"], r["status"], r["run_date"]) for p, r in merged.items()}


def test_any_sequence_of_runs_equals_all_lines(spark, folder, tmp_dir):
    master, merged, lines = (os.path.join(tmp_dir, n) for n in ("master", "merged", "lines"))
    J.build_master_job(spark, folder, master)
    first = J.ledger_upsert_job(spark, folder, master, merged, "2020-01-31", lines)
    assert told(ledger(spark, first)) == of_all_lines(spark, folder, lines)
    assert J.ledger_upsert_job(spark, folder, master, merged, "2020-02-01", lines) == first
    # A newer verdict, a plant that no job has seen, an older line, and one that can't be read.
    land(spark, folder, [
        ("issues", 2, OLD.format("10", 1001, "0.1000", "2021-01-01")),
        ("confirmed", 2, OLD.format("5", 7777, "0.8000", "2021-01-01")),
        ("confirmed", 3, OLD.format("99", 1003, "0.9900", "2017-01-01")),
        ("confirmed", 4, "no fields"),
    ])
    second = ledger(spark, J.merge_ledger_job(spark, folder, merged, lines))
    assert told(second) == of_all_lines(spark, folder, lines)
    assert second[1001]["status"] == "bad" and second[7777]["status"] == "good" and second[1003]["location_ids"] == "99"
    J.retry_undefined_plants_job(spark, folder, master, lines, "2021-02-01")
    J.rescore_changed_mappings_job(spark, folder, master, merged, "2021-02-01", lines)
    third = J.merge_ledger_job(spark, folder, merged, lines)
    assert told(ledger(spark, third)) == of_all_lines(spark, folder, lines)
    assert ledger(spark, third)[1003]["run_date"] == dt.date(2021, 2, 1)
    assert J.merge_ledger_job(spark, folder, merged, lines) == third


def test_refresh_scores_what_is_due_once(spark, folder, tmp_dir):
    master, merged, lines = (os.path.join(tmp_dir, n) for n in ("master", "merged", "lines"))
    J.build_master_job(spark, folder, master)
    first = ledger(spark, J.ledger_refresh_job(spark, folder, master, merged, "2020-01-31", lines))
    assert told(first) == of_all_lines(spark, folder, lines)
    assert first[1001]["run_date"] == dt.date(2018, 10, 4) and first[9999]["status"] == "N/A"
    assert all(first[p]["run_date"] == dt.date(2020, 1, 31) for p in (1003, 1004, 1005))
    logged = J.read_ledger(spark, lines).count()
    again = ledger(spark, J.ledger_refresh_job(spark, folder, master, merged, "2020-01-31", lines))
    assert again == first and J.read_ledger(spark, lines).count() == logged
    # The report reads the same lines.
    report = spark.read.option("header", True).csv(J.consolidate_results_job(spark, folder, os.path.join(tmp_dir, "report"), lines))
    assert report.where(F.col("date_attr") == "2020-01-31").count() == logged
