"""Small building blocks: decoding, filters, console and generic stream sinks, the fetcher."""

from __future__ import annotations

import datetime as dt
import os

from aerolake.operators import sites as S
from aerolake.operators.readings import decode_messages, flatten_readings
from aerolake.sources.messages import read_landed
from aerolake.sources.transport import fetch_measurements, http_fetcher
from aerolake.streaming import jobs, sinks
from tests.conftest import data_dir
from tests.messages import messages_df, one_value


def test_decode_messages(spark):
    rows = decode_messages(messages_df(spark, [(" 42 ", "{}"), ("x", None)])).collect()
    assert [(r.sensor_id, r.body) for r in rows] == [(42, "{}"), (None, None)]


def test_metric_and_period_filters_are_exact_and_exclusive(spark):
    items = [("1", one_value(1.0, name="PM25", since="2021-05-22T00:00:00Z")),
             ("1", one_value(2.0, name="PM25", since="2021-05-22T00:00:01Z")),
             ("1", one_value(3.0, name="pm25", since="2021-05-22T12:00:00Z")),
             ("1", one_value(4.0, name="PM25", since="2021-05-23T00:00:00Z"))]
    r = flatten_readings(messages_df(spark, items))
    picked = S.filter_period(S.filter_metric(r, "PM25"), "2021-05-22 00:00:00", "2021-05-23 00:00:00")
    assert [x.value for x in picked.collect()] == [2.0]


def test_console_sink_and_generic_stream(spark, scratch, capfd):
    folder = data_dir("sf0.001")
    q = jobs.console_readings(read_landed(spark, f"{folder}/sensor_messages.parquet", streaming=True),
                              os.path.join(scratch, "ck1"))
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in q.recentProgress) > 0
    out = os.path.join(scratch, "out")
    q2 = sinks.run_stream(flatten_readings(read_landed(spark, f"{folder}/sensor_messages.parquet", streaming=True)),
                          "parquet", os.path.join(scratch, "ck2"), options={"path": out})
    q2.awaitTermination()
    assert spark.read.parquet(out).count() == flatten_readings(
        read_landed(spark, f"{folder}/sensor_messages.parquet")).count()


def test_fetch_failures_become_rows(spark, scratch):
    fetch = http_fetcher("file://" + os.path.join(scratch, "missing-{sensor_id}.json"))
    sensors = spark.createDataFrame([(1,), (2,)], "sensor_id long")
    rows = fetch_measurements(sensors, fetch, concurrency=2).collect()
    assert sorted(r.sensor_id for r in rows) == [1, 2]
    assert all(r.http_status is None and r.error for r in rows)
    assert all(isinstance(r.requested_at, dt.datetime) for r in rows)


def test_register_archive_with_older_column_names(spark, scratch):
    import json

    folder = os.path.join(scratch, "older")
    os.makedirs(folder)
    # Lines in the older layout, invented for the test.
    lines = [{"key": "9941", "fromTime": "2021-05-22 10:00:29", "untilTime": "2021-05-22 11:00:29",
              "name": "PM25", "value": "12.5"},
             {"key": "9002", "fromTime": "2021-05-22 10:00:00", "untilTime": "2021-05-22 11:00:00", "name": "PM1"}]
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(x) for x in lines) + "\n")
    t = sinks.register_archive(spark, "tests_older", "current_data", folder, os.path.join(scratch, "db"),
                               columns=sinks.LEGACY_COLUMNS_DDL)
    rows = sorted(tuple(r) for r in t.collect())
    assert rows == [("9002", dt.datetime(2021, 5, 22, 10), dt.datetime(2021, 5, 22, 11), "PM1", None),
                    ("9941", dt.datetime(2021, 5, 22, 10, 0, 29), dt.datetime(2021, 5, 22, 11, 0, 29), "PM25", "12.5")]
