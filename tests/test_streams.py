"""Streaming jobs: stream equals batch, and restarts on a checkpoint lose or repeat nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from aerolake.operators import quality as Q
from aerolake.operators import readings as R
from aerolake.operators import sites as S
from aerolake.operators import stats as St
from aerolake.plans import common
from aerolake.sources.merged import read_merged
from aerolake.sources.messages import read_landed
from aerolake.streaming import jobs, sinks
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def split_topic(folder: str, out: str, parts: int = 4):
    """Copy the landed topic into ``parts`` Parquet files, in offset order."""
    table = pq.read_table(f"{folder}/sensor_messages.parquet")
    n = table.num_rows
    os.makedirs(out, exist_ok=True)
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        files.append(path)
    return files


def run(query):
    query.awaitTermination()
    query.stop()
    assert query.exception() is None


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    """The sf0.01 topic as four files, plus an incoming folder that is filled in two steps."""
    base = tmp_path_factory.mktemp("topic")
    files = split_topic(data_dir("sf0.01"), str(base / "all"))
    return base, files


def grow(staged, name: str, upto: int) -> str:
    base, files = staged
    incoming = base / name
    incoming.mkdir(exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = incoming / os.path.basename(f)
        if not target.exists():
            target.write_bytes(open(f, "rb").read())
    return str(incoming)


def stream(spark, folder):
    return read_landed(spark, folder, streaming=True, max_files_per_trigger=1)


def restart_twice(spark, staged, name, start_query, scratch):
    """Run a job on half the topic, then on all of it, then again: same checkpoint throughout."""
    ck = os.path.join(scratch, "checkpoint")
    for upto in (2, 4, 4):
        folder = grow(staged, name, upto)
        run(start_query(stream(spark, folder), ck))
    return os.path.join(staged[0], "all")


def test_archive_survives_restarts(spark, staged, scratch):
    archive = os.path.join(scratch, "archive")
    whole = restart_twice(spark, staged, "archive", lambda s, ck: jobs.archive_readings(s, archive, ck), scratch)
    expected = spark_rows(R.flatten_readings(spark.read.parquet(whole)))
    assert_same_rows(spark_rows(sinks.read_archive(spark, archive)), expected)
    table = sinks.register_archive(spark, "tests_db", "archive", archive, os.path.join(scratch, "db"))
    assert_same_rows(spark_rows(table), expected)
    sinks.register_archive(spark, "tests_db", "archive", archive, os.path.join(scratch, "db"))
    assert table.count() == len(expected)


def test_dedupe_stream_suppresses_repeats_across_restarts(spark, staged, scratch):
    out = os.path.join(scratch, "out")
    whole = restart_twice(spark, staged, "dedupe", lambda s, ck: jobs.deduplicated_readings(s, out, ck), scratch)
    msgs = spark.read.parquet(whole).dropDuplicates(["key", "value"])
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(R.flatten_readings(msgs)))


def test_hourly_means_stream_equals_batch(spark, staged, scratch):
    table = os.path.join(scratch, "table")
    whole = restart_twice(spark, staged, "hourly", lambda s, ck: jobs.hourly_means(s, table, ck), scratch)
    rows = R.flatten_readings(spark.read.parquet(whole)).where(R.is_clean())
    from pyspark.sql import functions as F

    expected = rows.groupBy("sensor_id", "metric", F.date_trunc("hour", "from_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.col("value").cast("double")).alias("mean"))
    assert_same_rows(spark_rows(jobs.read_hourly_means(spark, table)), spark_rows(expected))


def test_latest_state_stream_equals_batch(spark, staged, scratch):
    table = os.path.join(scratch, "table")
    whole = restart_twice(spark, staged, "latest", lambda s, ck: jobs.latest_state(s, table, ck), scratch)
    expected = St.latest_values(R.flatten_readings(spark.read.parquet(whole), keep=("timestamp", "partition", "offset")))
    assert_same_rows(spark_rows(jobs.read_latest_state(spark, table)), spark_rows(expected))


def test_quarantine_stream_splits_every_message(spark, staged, scratch):
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    whole = restart_twice(spark, staged, "quarantine", lambda s, ck: jobs.quarantine_split(s, good, bad, ck), scratch)
    msgs = spark.read.parquet(whole)
    assert_same_rows(spark_rows(sinks.read_batch_log(spark, bad).drop("batch_id")),
                     spark_rows(Q.message_quarantine(msgs)))
    clean_msgs = Q.with_quarantine_reason(msgs).where("reason IS NULL").drop("reason")
    assert_same_rows(spark_rows(sinks.read_batch_log(spark, good).drop("batch_id")),
                     spark_rows(R.flatten_readings(clean_msgs)))


def test_quarantine_stream_keeps_no_bodies(spark, staged, monkeypatch):
    kept = []
    monkeypatch.setattr(sinks, "write_batches", lambda rows, *_: kept.extend(rows.columns))
    jobs.quarantine_split(stream(spark, grow(staged, "bodies", 1)), "good", "bad", "checkpoint")
    assert "reason" in kept and "value" not in kept


def test_site_report_stream_equals_batch(spark, scratch):
    folder = data_dir("sf0.1")
    sites = common.table(spark, folder, "sites")
    table = os.path.join(scratch, "table")
    run(jobs.site_report(read_landed(spark, f"{folder}/sensor_messages.parquet", streaming=True), sites, table,
                         os.path.join(scratch, "ck")))
    expected = S.compare_sites(common.readings(spark, folder), sites)
    got = spark_rows(jobs.read_site_report(spark, table))
    assert len(got) > 0
    assert_same_rows(got, spark_rows(expected), ordered=True)


def test_upserts_equal_newest_message(spark, staged, scratch):
    table = os.path.join(scratch, "table")
    whole = restart_twice(spark, staged, "upsert", lambda s, ck: jobs.upsert_readings(s, table, ck), scratch)
    from aerolake.operators.history import upsert_latest_readings

    expected = upsert_latest_readings(None, R.flatten_readings(spark.read.parquet(whole),
                                                               keep=("timestamp", "partition", "offset")))
    assert_same_rows(spark_rows(jobs.read_upserted(spark, table)),
                     spark_rows(expected.select("sensor_id", "from_time", "metric", "until_time", "value", "version")))


def test_memory_table_and_console(spark, capsys):
    folder = data_dir("sf0.001")
    expected = spark_rows(common.readings(spark, folder))
    run(jobs.live_readings(read_landed(spark, f"{folder}/sensor_messages.parquet", streaming=True), "test_live"))
    assert_same_rows(spark_rows(spark.table("test_live")), expected)


def test_live_table_goes_on_after_a_restart(spark, staged, scratch):
    for upto in (2, 4):
        folder = grow(staged, "live", upto)
        run(jobs.live_readings(stream(spark, folder), "test_live_restarted", os.path.join(scratch, "ck")))
        assert_same_rows(spark_rows(spark.table("test_live_restarted")), spark_rows(R.flatten_readings(spark.read.parquet(folder))))


def test_streams_over_an_empty_topic_give_empty_tables(spark, scratch):
    from aerolake import schemas

    empty = os.path.join(scratch, "empty")
    spark.createDataFrame([], schemas.MESSAGES).write.parquet(empty)
    for start, read in (
        (lambda s, ck: jobs.hourly_means(s, os.path.join(scratch, "h"), ck),
         lambda: jobs.read_hourly_means(spark, os.path.join(scratch, "h"))),
        (lambda s, ck: jobs.latest_state(s, os.path.join(scratch, "l"), ck),
         lambda: jobs.read_latest_state(spark, os.path.join(scratch, "l"))),
        (lambda s, ck: jobs.upsert_readings(s, os.path.join(scratch, "u"), ck),
         lambda: jobs.read_upserted(spark, os.path.join(scratch, "u"))),
    ):
        run(start(stream(spark, empty), os.path.join(scratch, "ck", str(id(start)))))
        assert read().count() == 0


def test_site_report_state_survives_restarts(spark, staged, scratch):
    sites = common.table(spark, data_dir("sf0.01"), "sites")
    table = os.path.join(scratch, "table")
    whole = restart_twice(spark, staged, "report", lambda s, ck: jobs.site_report(
        s, sites, table, ck, start="2021-04-01 00:00:00", end="2021-07-01 00:00:00"), scratch)
    layout = S.report_layout(S.REPORT_SITES, S.CATCH_ALL)
    got = read_merged(spark, table, jobs.report_table_schema(len(layout)))
    picked = S.report_readings(R.flatten_readings(spark.read.parquet(whole)), "PM25",
                               "2021-04-01 00:00:00", "2021-07-01 00:00:00")
    labelled = S.report_labels(S.label_sites(picked, sites), S.REPORT_SITES, S.CATCH_ALL)
    expected = S.wide_sums(S.bucket_values(labelled), layout)
    rows = spark_rows(got.select(*expected.columns))
    assert len(rows) > 0
    assert_same_rows(rows, spark_rows(expected))
