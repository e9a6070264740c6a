"""Bodies and numbers that only look right, large values, and inputs at the edge of what jobs accept.

All bodies are made up for the tests; several are deliberately damaged.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerolake.functions import to_float, zoned_time
from aerolake.operators import quality, sites, stats
from aerolake.operators.polling import response_ok
from aerolake.operators.readings import flatten_readings
from aerolake.sources.messages import read_landed
from aerolake.streaming import sinks

GOOD = ('{"current": {"fromDateTime": "2021-05-22T10:00:00Z", "tillDateTime": "2021-05-22T11:00:00Z", '
        '"values": [{"name": "PM25", "value": 7.5}]}}')
DAMAGED = [GOOD + " x", GOOD + GOOD, f"{GOOD}, {GOOD}", GOOD.replace('"', "'"), GOOD[:-2], f"[{GOOD}]", "null", "OK", "", "7",
           GOOD.replace("7.5", "NaN"), GOOD + '],"x":[1', GOOD + '],"end":1}', GOOD + ',{"end_of_text":"1"}', GOOD + "]", GOOD + ",",
           f"{GOOD},null", "{", "1,2"]


@pytest.mark.parametrize("body", DAMAGED)
def test_anything_but_one_object_is_rejected_everywhere(spark, body):
    df = spark.createDataFrame([(b"5", body.encode(), 0, 1, 200, body)],
                               "key binary, value binary, partition int, offset long, status int, body string")
    assert flatten_readings(df).count() == 0
    assert quality.message_quarantine(df).first()["reason"] == "not_json"
    assert df.select(response_ok(F.col("status"), F.col("body"))).first()[0] is False


def test_only_plain_numbers_are_numbers(spark):
    texts = ["1.5", " 2 ", "-3e2", "1.5d", "7f", "0x1p3", "NaN", "Infinity", "1e999", "n/a", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(to_float(F.col("t"))).collect()
    assert [r[0] for r in found] == [1.5, 2.0, -300.0] + [None] * 8


def test_wide_report_columns_can_be_told_apart(spark):
    """Labels that differ in case, hold a backtick or a dot, or are called like the time column."""
    labels = ["Brzeg", "BRZEG", "a`b", "a.b", "bucket", "Bucket (2)"]
    rows = [(f"2021-05-22 10:0{m}:00", s, float(i)) for m in range(2) for i, s in enumerate(labels) if m == 0 or i]
    matrix = spark.createDataFrame(rows, "t string, site string, value double").select(F.to_timestamp("t").alias("bucket"), "site", "value")
    wide = sites.site_matrix_wide(matrix)
    assert wide.columns == ["bucket", "BRZEG", "Brzeg (2)", "Bucket (2)", "a.b", "a`b", "bucket (3)"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(1.0, 0.0, 5.0, 3.0, 2.0, 4.0)]


def test_zone_offsets_are_applied(spark):
    texts = {"2021-05-22T10:00:29.999Z": "2021-05-22 10:00:29", "2021-05-22 10:00:00": "2021-05-22 10:00:00",
             "2021-05-22T01:30:00+02:00": "2021-05-21 23:30:00", "2021-05-22T23:30:00.5-05:30": "2021-05-23 05:00:00",
             "2021-13-22T10:00:00Z": None, "2021-02-30T10:00:00": None, "2021-05-22  10:00:00": None, "2021-05-22T10:00:00Z ": None,
             "2021-05-22T10:00:00+2:00": None, "2021-05-22T10:00": None, "": None, "2021-05-22T10:00:00Z\n": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", zoned_time(F.col("t")).cast("string")).collect()} == texts


def test_reports_hold_any_finite_value(spark):
    rows = [(1, "2021-05-22 10:00:00", v) for v in (1.0, 2.0)] + [(2, "2021-05-22 10:00:00", v) for v in (1e17, 3e38)]
    readings = (spark.createDataFrame(rows, "sensor_id int, t string, value float")
                .select("sensor_id", F.to_timestamp("t").alias("from_time"), F.lit("PM25").alias("metric"), "value"))
    table = spark.createDataFrame([(1, "a"), (2, "b")], "sensor_id long, site string")
    found = {r["site"]: r["value"] for r in sites.pivot_sites(readings, table).collect()}
    assert found == {"a": 1.5, "b": pytest.approx(1.5e38, rel=1e-6)}


def test_correlation_with_a_constant_side_is_null(spark):
    rows = [(1, 5.0, 60.0), (1, 7.0, 60.0), (2, 5.0, 60.0), (2, 5.0, 70.0), (3, 5.0, 60.0), (3, 7.0, 50.0), (4, 5.0, 60.0)]
    wide = spark.createDataFrame(rows, "sensor_id int, pm25 double, humidity double")
    found = {r["sensor_id"]: (r["pairs"], r["r"]) for r in stats.pm_humidity_correlation(wide).collect()}
    assert found == {1: (2, None), 2: (2, None), 3: (2, pytest.approx(-1.0))}


def test_registered_archive_follows_its_folder(spark, scratch):
    row = "SELECT 1 AS sensor_id, TIMESTAMP '2021-05-22 10:00:00' AS from_time, 'PM25' AS metric, 1.0F AS value"
    for name, copies in (("one", 1), ("two", 2)):
        spark.sql(row).crossJoin(spark.range(copies)).drop("id").write.json(f"{scratch}/{name}")
        table = sinks.register_archive(spark, "followed", "readings", f"{scratch}/{name}", f"{scratch}/db")
        assert table.count() == copies


def test_streams_read_folders_on_any_file_system(spark, scratch):
    """A folder named like a file, reached through a mount that only Hadoop's file systems know."""
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.landed.link./in", f"file://{scratch}")
    spark.sql("SELECT CAST('5' AS BINARY) AS key, CAST('{}' AS BINARY) AS value").write.parquet(f"{scratch}/topic.parquet")
    path = "viewfs://landed/in/topic.parquet"
    stream = read_landed(spark, path, streaming=True)
    query = sinks.write_parquet(stream.select("key"), f"{scratch}/out", f"{scratch}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 1
