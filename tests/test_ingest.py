"""Ingest jobs: whatever is repeated or stopped, every round and record is there once."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest

from aerolake.operators.offsets import offset_ranges, unknown_records
from aerolake.plans import ingest, reports
from aerolake.schemas import MESSAGES
from aerolake.sources import parts
from aerolake.sources.transport import fetch_measurements
from aerolake.streaming import ingest as streams
from aerolake.streaming.sinks import finish
from tests.compare import assert_same_rows, duck, spark_rows, sql_rows
from tests.conftest import data_dir

FOLDER = "sf0.001"


def expected(sql: str) -> list:
    return sql_rows(duck(data_dir(FOLDER)), sql)


def test_repeated_polling_publishes_nothing_twice(spark, scratch):
    folder = data_dir(FOLDER)
    for run in range(3):
        root = scratch if run < 2 else f"{scratch}/"
        if run == 2:
            # A lost checkpoint makes the stream start from the first round again.
            os.rename(f"{scratch}/poll-checkpoint", f"{scratch}/lost")
        outcomes = ingest.stream_poll_round(spark, folder, root)
        assert_same_rows(spark_rows(outcomes), expected(ingest.STREAM_POLL_ROUND_SQL))
        published = parts.read_parts(spark, f"{scratch}/topic", streams.PUBLISHED)
        good = [(r["key"], r["value"], "sensor") for r in outcomes.where("ok").collect()]
        assert_same_rows(spark_rows(published), good)


def test_publishing_resumes_between_the_tables(spark, scratch, monkeypatch):
    folder = data_dir(FOLDER)
    publish = streams.PollTables.publish
    calls = []

    def stops_once(self, session):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped before publishing")
        publish(self, session)

    monkeypatch.setattr(streams.PollTables, "publish", stops_once)
    with pytest.raises(Exception, match="stopped before publishing"):
        ingest.poll_to_archive(spark, folder, scratch)
    assert parts.part_names(spark, f"{scratch}/outcomes") and not parts.part_names(spark, f"{scratch}/topic")
    for _ in range(2):
        archive = ingest.poll_to_archive(spark, folder, scratch)
        assert_same_rows(spark_rows(archive), expected(ingest.POLL_TO_ARCHIVE_SQL))


def test_landing_skips_copies_restarts_and_new_runs(spark, scratch):
    source = spark.read.parquet(f"{data_dir(FOLDER)}/sensor_messages.parquet")
    early = source.where("offset % 3 = 0")
    for i, rows in enumerate((early, source.where("offset % 3 = 1").unionByName(early), source)):
        parts.add_part(rows, f"{scratch}/topic", f"batch{i}")

        def land(checkpoint):
            topic = parts.stream_parts(spark, f"{scratch}/topic", MESSAGES, max_files_per_trigger=1)
            finish(streams.land_topic(topic, f"{scratch}/messages", f"{scratch}/offsets", f"{scratch}/{checkpoint}"))

        land("checkpoint")
        land(f"fresh{i}")
    landed = parts.read_parts(spark, f"{scratch}/messages", MESSAGES)
    assert_same_rows(spark_rows(landed.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")),
                     expected(ingest.LAND_TOPIC_STREAM_SQL))


def test_offset_ranges(spark):
    def records(offsets):
        return spark.createDataFrame([("t", p, o) for p, o in offsets], "topic string, partition int, offset long")

    edge = 1 << 20
    first = records([(0, o) for o in (1, 2, 3, 7, edge - 1, edge, edge + 1)] + [(1, 5)])
    ranges = offset_ranges(first)
    assert sorted((r["partition"], r["first"], r["last"]) for r in ranges.collect()) == [
        (0, 1, 3), (0, 7, 7), (0, edge - 1, edge - 1), (0, edge, edge + 1), (1, 5, 5)]
    more = ranges.unionByName(offset_ranges(records([(0, 4), (0, 5)])))
    left = unknown_records(records([(0, o) for o in (0, 3, 4, 6, 6, 7, 8, edge, edge + 2)] + [(1, 4), (2, 5)]), more)
    assert sorted((r["partition"], r["offset"]) for r in left.collect()) == [(0, 0), (0, 6), (0, 8), (0, edge + 2), (1, 4), (2, 5)]


def test_parts_are_added_once(spark, scratch):
    table = f"{scratch}/table"
    assert parts.add_part(spark.range(3), table, "a") and not parts.add_part(spark.range(9), table, "a")
    assert parts.read_parts(spark, table, spark.range(1).schema).count() == 3
    assert parts.read_parts(spark, f"{scratch}/none", spark.range(1).schema).count() == 0


def test_a_slow_sensor_delays_no_other(spark):
    def fetch(sensor_id):
        time.sleep(4 if sensor_id == 0 else 0.1)
        return {"sensor_id": sensor_id, "requested_at": None, "http_status": 200, "content_type": None, "body": str(time.time()),
                "error": None, "elapsed_ms": 1}

    rows = fetch_measurements(spark.range(60).withColumnRenamed("id", "sensor_id"), fetch, concurrency=1, in_flight=8).collect()
    answered = {r["sensor_id"]: float(r["body"]) for r in rows}
    assert Counter(answered.keys()) == Counter(range(60))
    assert max(answered, key=answered.get) == 0 and max(answered.values()) - min(answered.values()) < 5


def test_reports_read_only_the_registered_table(spark, scratch):
    folder = data_dir("sf0.01")
    report = reports.archive_site_reports(spark, folder)
    read = report.inputFiles()
    assert read and not any("sensor_messages" in f for f in read)
    day = report.where("day = '2021-05-22' AND metric = 'PM25'").select("bucket", "site", "value")
    assert_same_rows(spark_rows(day), spark_rows(reports.compare_pm25(spark, folder)), ordered=True)
