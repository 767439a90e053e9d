"""Streaming jobs over several micro-batches equal the batch jobs, survive restarts and repeated batches."""

import os
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from burnlink.plans import queries as Q
from burnlink.streaming import jobs as ST
from burnlink.streaming.changes import changes, follow, follow_sums, history, latest, log_batch, totals
from burnlink.sources.tables import Tables

from builders import network_tables, write_tables
from compare import diff_rows, spark_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def split_feed(spark, tables, folder, parts=4, table="nominations", order="posted_at"):
    """Write a table as `parts` Parquet files in arrival order, so a stream sees several batches."""
    df = getattr(Tables(spark, tables), table)
    # A small test table, so one global ordering window is fine here.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_dir(spark, paths, folder, upto):
    src = os.path.join(folder, "source")
    os.makedirs(src, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(src, f"batch{i}.parquet")
        if not os.path.exists(target):
            f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
            os.link(os.path.join(p, f), target)
    return src


def test_master_stream_with_restart_equals_batch(spark, tables, tmp_dir):
    paths = split_feed(spark, tables, tmp_dir)
    root = os.path.join(tmp_dir, "job")
    ST.stream_master_monthly(spark, tables, source=_stream_dir(spark, paths, tmp_dir, 2), root=root)
    got = ST.stream_master_monthly(spark, tables, source=_stream_dir(spark, paths, tmp_dir, 4), root=root)
    assert changes(spark, root).select("batch_id").distinct().count() == 4
    assert diff_rows(spark_rows(got), spark_rows(Q.build_master(spark, tables))) == []


def test_repeated_batch_changes_nothing(spark, tmp_dir):
    rows = spark.createDataFrame([(1, 10, 0), (2, 20, 0), (1, 11, 1), (1, 11, 1)], "k int, v int, batch_id long")
    rows.write.parquet(f"{tmp_dir}/changes/since=000000000000")
    assert spark_rows(latest(changes(spark, tmp_dir), ["k"]).orderBy("k")) == spark_rows(spark.createDataFrame([(1, 11), (2, 20)], "k int, v int"))


def test_late_split_sums_to_master(spark, tables, tmp_dir):
    paths = split_feed(spark, tables, tmp_dir, parts=3)
    got = ST.stream_late_adjustments(spark, tables, source=_stream_dir(spark, paths, tmp_dir, 3), root=os.path.join(tmp_dir, "job"))
    master = Q.build_master(spark, tables)
    joined = got.join(master, ["month", "location_id", "plant_code"], "full")
    assert joined.where(F.col("nominated").isNull() & (F.col("on_time").isNotNull() | F.col("late").isNotNull())).count() == 0
    both = joined.where(F.col("on_time").isNotNull() & F.col("late").isNotNull())
    assert both.where(F.col("on_time") + F.col("late") != F.col("nominated")).count() == 0
    assert got.count() == master.count()


def test_daily_volume_counts_late_rows_apart(spark, tables, tmp_dir):
    paths = split_feed(spark, tables, tmp_dir, parts=2)
    root = os.path.join(tmp_dir, "job")
    got = ST.stream_daily_location_volume(spark, tables, source=_stream_dir(spark, paths, tmp_dir, 2), root=root)
    t = Tables(spark, tables)
    joined = t.nominations.join(t.location_roles, "location_role_id").join(t.roles, "role_id")
    late = F.unix_seconds("posted_at") >= (F.unix_date("gas_day") + 8) * 86400
    assert ST.dropped_rows(spark, tables, root).agg(F.sum("n_dropped")).first()[0] == joined.where(late).count()
    assert got.agg(F.sum("n_rows")).first()[0] == joined.where(~late).count()


def test_attribution_updates_log_changed_scores_only(spark, tables, tmp_dir):
    paths = split_feed(spark, tables, tmp_dir, parts=3)
    root = os.path.join(tmp_dir, "job")
    got = ST.stream_attribution_updates(spark, tables, source=_stream_dir(spark, paths, tmp_dir, 3), root=root)
    batch = Q.plant_r2_scores(spark, tables).select("plant_code", "n_months", "r2")
    assert diff_rows(spark_rows(got.select("plant_code", "n_months", "r2")), spark_rows(batch)) == []
    logged = {}
    for row in changes(spark, root).orderBy("batch_id").collect():
        score = (row["n_months"], row["r2"], row["status"])
        assert logged.get(row["plant_code"]) != score
        logged[row["plant_code"]] = score
    assert len(logged) == batch.count()


def test_ledger_stream_keeps_unread_lines_apart(spark, tables, tmp_dir):
    paths = split_feed(spark, tables, tmp_dir, parts=2, table="attribution_log", order="line_no")
    root = os.path.join(tmp_dir, "job")
    got = ST.stream_ledger_status(spark, tables, source=_stream_dir(spark, paths, tmp_dir, 2), root=root)
    parsed = Q.parse_attribution_log(spark, tables)
    assert ST.unread_lines(spark, root).count() == parsed.where(~F.col("valid")).count()
    assert got.count() == parsed.where(F.col("valid")).select("plant_code").distinct().count()


def test_reads_start_from_the_last_snapshot(spark, tmp_dir):
    """After 23 invented batches only the three since the last snapshot are read besides it; the history has them all."""
    source, root = f"{tmp_dir}/source", f"{tmp_dir}/job"
    for k in range(23):
        spark.createDataFrame([(k % 3, 1), (100 + k, 1)], "k int, v int").coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema("k int, v int").option("maxFilesPerTrigger", 1).parquet(source)
    follow(stream.groupBy("k").agg(F.sum("v").alias("v")), root, ["k"])
    logged = changes(spark, root)
    assert {tuple(r) for r in latest(logged, ["k"]).collect()} == {(0, 8), (1, 8), (2, 7)} | {(100 + k, 1) for k in range(23)}
    assert history(spark, root).count() == 46 and logged.count() == 3 + 20 + 6


@pytest.fixture(scope="module")
def backlog(spark, scratch):
    """Invented nominations in one file, and the same rows in 20 files."""
    tables = write_tables(spark, os.path.join(scratch, "backlog"), **network_tables())
    Tables(spark, tables).nominations.repartition(20).write.parquet(f"{tables}/many")
    return tables, f"{tables}/many"


@pytest.mark.parametrize(
    "job", [ST.stream_late_adjustments, ST.stream_attribution_updates, ST.stream_daily_location_volume, ST.stream_master_monthly]
)
def test_a_backlog_of_many_files_takes_few_batches(spark, backlog, tmp_dir, job):
    tables, many = backlog
    got = job(spark, tables, source=many, root=f"{tmp_dir}/job")
    assert 1 < len(list(Path(tmp_dir).glob("job/**/commits/[0-9]*"))) <= ST.MOST_BATCHES
    expected = spark_rows(job(spark, tables))
    assert expected and diff_rows(spark_rows(got), expected) == []


def test_sums_count_a_repeated_batch_once(spark, tmp_dir):
    """Invented sums over 12 batches, each logged twice, so that a snapshot lies between them."""
    current = lambda logged: totals(logged, ["k"], "batch_id")
    for batch_id in range(12):
        for _ in range(2):
            log_batch(spark.createDataFrame([(1, 5, None), (100 + batch_id, 1, None)], "k long, v long, w long"), tmp_dir, batch_id, current)
    found = {tuple(r) for r in totals(changes(spark, tmp_dir), ["k"]).collect()}
    assert found == {(1, 60, None)} | {(100 + k, 1, None) for k in range(12)}
    assert history(spark, tmp_dir).count() == 24


def test_a_repeated_batch_is_read_once(spark, tmp_dir):
    """The current rows hold an invented batch once though it was logged twice, so that sums need no search for repeated rows."""
    for _ in range(2):
        log_batch(spark.createDataFrame([(1, 5), (2, 7)], "k long, v long"), tmp_dir, 0, lambda logged: logged)
    assert sorted(tuple(r) for r in changes(spark, tmp_dir).collect()) == [(1, 5, 0), (2, 7, 0)]


def test_daily_volume_shuffles_the_log_once(spark, backlog, tmp_dir):
    """Location roles are joined by broadcast, so that only the sum per day and location moves the logged rows."""
    tables, many = backlog
    got = ST.stream_daily_location_volume(spark, tables, source=many, root=f"{tmp_dir}/job")
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_sums_go_on_after_a_restart(spark, tmp_dir):
    source, root = f"{tmp_dir}/source", f"{tmp_dir}/job"
    for run in (1, 2):
        spark.createDataFrame([(1, run), (run, 10)], "k int, v long").coalesce(1).write.mode("append").parquet(source)
        follow_sums(spark.readStream.schema("k int, v long").parquet(source), root, ["k"], lambda rows: rows.groupBy("k").agg(F.sum("v").alias("v")))
    assert {tuple(r) for r in totals(changes(spark, root), ["k"]).collect()} == {(1, 13), (2, 10)}
