"""Archive compaction, watermarked windows, console capture and the poll stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter

from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.plans import common, streams
from aerolake.sources.messages import read_landed
from aerolake.sources.parts import part_names, read_parts
from aerolake.streaming import jobs
from aerolake.streaming.ingest import OUTCOMES, PUBLISHED, PollTables, poll_live_rounds
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.messages import message_rows, one_value


def test_compaction_partitions_by_day_and_replaces_on_rerun(spark, scratch):
    folder = data_dir("odd")
    readings = common.readings(spark, folder)
    out = os.path.join(scratch, "by_day")
    streams.compact_by_day(readings, out)
    streams.compact_by_day(readings, out)
    back = spark.read.parquet(out)
    assert back.count() == readings.count()
    expected = readings.withColumn("day", F.to_date("from_time"))
    assert_same_rows(spark_rows(back.select(*expected.columns)), spark_rows(expected))
    folders = [d for d in os.listdir(out) if d.startswith("day=")]
    assert "day=__HIVE_DEFAULT_PARTITION__" in folders
    assert len(folders) == expected.select("day").distinct().count()


def test_watermark_drops_rows_older_than_the_watermark(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # Periods invented for the test: the third file's 10:30 period is behind the watermark.
    batches = [
        [("1", one_value(1.0, since="2021-05-22T10:10:00Z")), ("1", one_value(3.0, since="2021-05-22T10:20:00Z"))],
        [("1", one_value(5.0, since="2021-05-22T16:00:00Z"))],
        [("1", one_value(7.0, since="2021-05-22T10:30:00Z")), ("1", one_value(9.0, since="2021-05-22T20:00:00Z"))],
    ]
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i, items in enumerate(batches):
        spark.createDataFrame(message_rows(items), schemas.MESSAGES).coalesce(1).write.parquet(
            os.path.join(src, f"b{i}"))
        stream = read_landed(spark, os.path.join(src, "*"), streaming=True)
        q = jobs.watermarked_windows(stream, out, ck)
        q.awaitTermination()
        assert q.exception() is None
    rows = sorted((r.window_start, r.sensor_id, r.metric, r.readings, r.mean) for r in spark.read.parquet(out).collect())
    assert rows == [
        (dt.datetime(2021, 5, 22, 10), 1, "PM25", 2, 2.0),
        (dt.datetime(2021, 5, 22, 16), 1, "PM25", 1, 5.0),
    ]


def test_console_stream_prints_every_batch(spark, capsys):
    folder = data_dir("sf0.001")
    out = streams.console_readings_stream(spark, folder)
    assert_same_rows(spark_rows(out), spark_rows(common.readings(spark, folder)))


def test_poll_stream_with_stub_transport(spark, scratch):
    doc = json.dumps(one_value())

    def fetch(sensor_id):
        # Made-up transport for the test: one id fails, one returns non-JSON.
        if sensor_id == 2:
            raise ConnectionError("connection refused")
        body = "<html>busy</html>" if sensor_id == 3 else doc
        return {"sensor_id": sensor_id, "requested_at": dt.datetime(2021, 5, 22, 12), "http_status": 200,
                "content_type": "application/json", "body": body, "error": None, "elapsed_ms": 5}

    inst = spark.createDataFrame([(i, 50.0, 20.0, True) for i in range(1, 6)] + [(6, 50.0, 20.0, False)],
                                 "sensor_id long, lat double, lon double, active boolean")
    tables = PollTables(scratch)
    q = poll_live_rounds(spark, inst, fetch, tables, os.path.join(scratch, "ck"), every=2, concurrency=2)

    # The clock always brings another round; wait for the first three.
    deadline = time.time() + 120
    while len(part_names(spark, tables.topic)) < 3 and time.time() < deadline and q.isActive:
        time.sleep(0.5)
    q.stop()
    assert q.exception() is None
    tables.publish(spark)
    rows = read_parts(spark, tables.outcomes, OUTCOMES).collect()
    rounds = {r["round"] for r in rows}
    assert len(rounds) >= 3
    assert len({r.response_id for r in rows}) == len(rows) == 5 * len(rounds)
    assert {r.sensor_id for r in rows if not r.ok} == {2, 3} and all(r.error for r in rows if not r.ok)
    published = Counter(p.key.decode() for p in read_parts(spark, tables.topic, PUBLISHED).collect())
    assert published == {"1": len(rounds), "4": len(rounds), "5": len(rounds)}
