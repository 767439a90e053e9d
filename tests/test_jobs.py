"""Jobs that write: versioned replacement, ledger appends that a rerun does not repeat, reports."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from burnlink.plans import jobs as J
from burnlink.plans import queries as Q
from burnlink.sources import store

from builders import network_tables, write_tables


@pytest.fixture()
def folder(spark, tmp_dir):
    return write_tables(spark, os.path.join(tmp_dir, "tables"), **network_tables(seed=5))


def test_master_versions_replace_without_deleting(spark, folder, tmp_dir):
    root = os.path.join(tmp_dir, "master")
    first = J.build_master_job(spark, folder, root)
    second = J.build_master_job(spark, folder, root, end="2015-06-30")
    assert store.latest_version(spark, root) == second and os.path.isdir(first)
    assert J.read_master(spark, root).agg(F.max("month")).collect()[0][0].isoformat() == "2015-06-01"
    # A version without a commit marker is ignored by readers.
    os.makedirs(os.path.join(root, "v=99999999999999999999999-broken"))
    assert store.latest_version(spark, root) == second


def test_attribute_rerun_appends_nothing(spark, folder, tmp_dir):
    master_root = os.path.join(tmp_dir, "master")
    ledger = os.path.join(tmp_dir, "ledger")
    J.build_master_job(spark, folder, master_root)
    first = J.attribute_plants_job(spark, folder, master_root, ledger, run_date="2020-01-31")
    logged = spark.read.parquet(ledger)
    n = logged.count()
    assert n == first.where(F.col("status") != "unscored").count() and n > 0
    assert logged.where(F.col("status") == "unscored").count() == 0
    assert {os.path.basename(p) for p in glob.glob(os.path.join(ledger, "status=*"))} <= {"status=N%2FA", "status=bad", "status=good"}
    second = J.attribute_plants_job(spark, folder, master_root, ledger, run_date="2020-02-01")
    assert second.where(F.col("status") != "unscored").count() == 0
    assert spark.read.parquet(ledger).count() == n


def test_worklist_rerun_appends_nothing(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(tmp_dir, "worklist")
    first = J.analyst_worklist_job(spark, tables, root).count()
    assert first == Q.analyst_worklist(spark, tables).count()
    assert J.analyst_worklist_job(spark, tables, root).count() == 0
    header = open(sorted(glob.glob(os.path.join(root, "part-*.csv")))[0]).readline().strip()
    assert header == "analyst,pipeline_id,location_name,loc_id,facility_id,county,state,plant_code,R2"


def test_results_report_and_export_headers(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    report = J.consolidate_results_job(spark, tables, os.path.join(tmp_dir, "report"))
    files = glob.glob(os.path.join(report, "part-*.csv"))
    assert len(files) == 1 and open(files[0]).readline().strip() == "date_attr,plant_code,loc_id,R2,status"
    export = J.ordered_master_export_job(spark, tables, os.path.join(tmp_dir, "export"))
    files = glob.glob(os.path.join(export, "part-*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "month,location_id,plant_code,nominated"
    keys = [(int(line.split(",")[2]), int(line.split(",")[1]), line.split(",")[0]) for line in lines[1:]]
    assert keys == sorted(keys) and len(keys) == Q.build_master(spark, tables).count()
    back = J.read_master_csv(spark, export)
    assert back.count() == len(keys)


def test_upsert_is_repeatable(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    master_root = os.path.join(tmp_dir, "master")
    J.build_master_job(spark, tables, master_root)
    merged = os.path.join(tmp_dir, "merged")
    a = spark.read.parquet(J.ledger_upsert_job(spark, tables, master_root, merged, "2020-01-31"))
    b = spark.read.parquet(J.ledger_upsert_job(spark, tables, master_root, merged, "2020-01-31"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.groupBy("plant_code").count().where("count > 1").count() == 0


def test_quarantines(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    reported, quarantine = J.load_series_docs_job(spark, tables, os.path.join(tmp_dir, "rep"), os.path.join(tmp_dir, "q"))
    q = spark.read.parquet(quarantine)
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {"invalid_json", "no_series"}
    lines = spark.read.parquet(J.quarantine_log_lines_job(spark, tables, os.path.join(tmp_dir, "ql")))
    assert lines.count() == Q.parse_attribution_log(spark, tables).where(~F.col("valid")).count()
    roles = spark.read.parquet(J.quarantine_unknown_roles_job(spark, tables, os.path.join(tmp_dir, "qr")))
    assert roles.count() == Q.nomination_quality_report(spark, tables).agg(F.sum("n_unknown_role")).collect()[0][0]


def test_text_logs_and_results_csv_round_trip(spark, data_root, tmp_dir):
    from burnlink.sources import ledger_text as LT

    tables = os.path.join(data_root, "sf0.01")
    log = Q.parse_attribution_log(spark, tables)
    # Write the logs as plain text files, one per log, then read them back by file name and position.
    for name in ("confirmed", "issues", "undefined"):
        rows = spark.read.parquet(os.path.join(tables, "attribution_log.parquet")).where(F.col("log_name") == name).orderBy("line_no")
        with open(os.path.join(tmp_dir, f"{name}.txt"), "w") as f:
            for r in rows.collect():
                f.write(r["line"] + "\n")
    back = LT.parse_attribution_log(LT.read_log_files(spark, os.path.join(tmp_dir, "*.txt"))).drop("loc_id")
    original = spark.read.parquet(os.path.join(tables, "attribution_log.parquet"))
    # Line numbers in the table may have gaps; compare by the order within each log.
    from pyspark.sql import Window

    renum = original.withColumn("line_no", F.row_number().over(Window.partitionBy("log_name").orderBy("line_no")).cast("long"))
    from burnlink.sources.ledger_text import parse_attribution_log

    assert back.exceptAll(parse_attribution_log(renum).drop("loc_id")).count() == 0
    assert back.count() == log.count()
    report = J.consolidate_results_job(spark, tables, os.path.join(tmp_dir, "report"))
    results = J.read_results_csv(spark, report)
    assert results.count() == Q.consolidate_results(spark, tables).count()


def test_live_mode_appends_one_line_per_mapping_row(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    ledger = os.path.join(tmp_dir, "live")
    pairs = J.attribute_pairs_job(spark, tables, ledger, run_date="2020-01-31")
    logged = spark.read.parquet(ledger)
    assert logged.count() == pairs.where(F.col("status") != "unscored").count()
    assert logged.where(~F.col("line").startswith(F.concat(F.lit("loc_id : "), F.col("location_id").cast("string"), F.lit(" |")))).count() == 0


def test_text_lines_are_appended_per_log(spark, data_root, tmp_dir):
    from burnlink.sources import ledger_text as LT

    tables = os.path.join(data_root, "sf0.01")
    root = os.path.join(tmp_dir, "logs")
    outcomes = Q.attribute_plants(spark, tables)
    J.ledger_text_lines_job(outcomes, root)
    text = spark.read.text(root)
    assert {r[0] for r in text.select("log_name").distinct().collect()} <= {"confirmed", "issues", "undefined"}
    assert text.count() == Q.ledger_text_lines(spark, tables).count()
    parsed = LT.parse_attribution_log(text.select("log_name", F.lit(1).cast("long").alias("line_no"), F.col("value").alias("line")))
    assert parsed.where(~F.col("valid")).count() == 0


def test_retry_and_rescore_jobs(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.01")
    master_root = os.path.join(tmp_dir, "master")
    J.build_master_job(spark, tables, master_root)
    ledger = os.path.join(tmp_dir, "ledger")
    retried = J.retry_undefined_plants_job(spark, tables, master_root, ledger, run_date="2020-01-31")
    assert retried.count() == Q.retry_undefined_plants(spark, tables).count()
    merged_root = os.path.join(tmp_dir, "merged")
    merged = spark.read.parquet(J.rescore_changed_mappings_job(spark, tables, master_root, merged_root, "2020-01-31"))
    assert merged.groupBy("plant_code").count().where("count > 1").count() == 0
    changed = {r["plant_code"] for r in Q.rescore_changed_mappings(spark, tables).where(F.col("status") != "unscored").collect()}
    new_rows = {r["plant_code"] for r in merged.where(F.col("source") == "new").collect()}
    assert new_rows == changed
    assert merged.count() == Q.analyzed_plants(spark, tables).count()
