"""Flattening messages into readings: rules for keys, times, values and bad input."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from aerolake.operators.readings import flatten_readings, history_readings, forecast_readings
from aerolake.plans import common
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir
from tests.messages import messages_df, one_value

T = dt.datetime


def flat(spark, items):
    return spark_rows(flatten_readings(messages_df(spark, items)))


def test_full_document_gives_current_values_only(spark):
    doc = {
        "current": {"fromDateTime": "2021-05-22T10:00:29.999Z", "tillDateTime": "2021-05-22T11:00:29.999Z",
                    "values": [{"name": "PM25", "value": 12.5}, {"name": "PRESSURE", "value": 1013.25}],
                    "indexes": [{"name": "INDEX_A", "value": 20.8, "level": "LOW", "description": "Good",
                                 "advice": "None", "color": "#00AA00"}],
                    "standards": [{"name": "NORM_A", "pollutant": "PM25", "limit": 25, "percent": 50.0,
                                   "averaging": "24h"}]},
        "history": [{"fromDateTime": "2021-05-22T09:00:00.000Z", "tillDateTime": "2021-05-22T10:00:00.000Z",
                     "values": [{"name": "PM25", "value": 11.0}], "indexes": [], "standards": []}],
        "forecast": [{"fromDateTime": "2021-05-22T11:00:00.000Z", "tillDateTime": "2021-05-22T12:00:00.000Z",
                      "values": [{"name": "PM25", "value": 14.0}], "indexes": [], "standards": []}],
    }
    got = flat(spark, [("9941", doc)])
    a, b = T(2021, 5, 22, 10, 0, 29), T(2021, 5, 22, 11, 0, 29)
    assert_same_rows(got, [(9941, a, b, "PM25", 12.5), (9941, a, b, "PRESSURE", 1013.25)])
    hist = spark_rows(history_readings(messages_df(spark, [("9941", doc)])))
    assert_same_rows(hist, [(9941, T(2021, 5, 22, 9), T(2021, 5, 22, 10), "PM25", 11.0)])
    fc = spark_rows(forecast_readings(messages_df(spark, [("9941", doc)])).select(
        "sensor_id", "issued_time", "from_time", "metric", "value"))
    assert_same_rows(fc, [(9941, b, T(2021, 5, 22, 11), "PM25", 14.0)])


@pytest.mark.parametrize("value,expected", [("2.5", 2.5), ("n/a", None), (None, None), (1.5, 1.5)])
def test_values_as_numbers_or_text(spark, value, expected):
    got = flat(spark, [("9002", one_value(value))])
    assert [r[4] for r in got] == [expected]


@pytest.mark.parametrize("key,expected", [
    ("9941", 9941), (" 4021", 4021), ("4021 ", 4021), ("12.0", 12), ("-7", -7), ("+5", 5),
    ("abc", None), ("", None), ("sensor-1", None), ("99999999999", None), (None, None),
])
def test_key_rule(spark, key, expected):
    got = flat(spark, [(key, one_value())])
    assert [r[0] for r in got] == [expected]


@pytest.mark.parametrize("text,expected", [
    ("2021-05-22T10:00:29.999Z", T(2021, 5, 22, 10, 0, 29)),
    ("2021-05-22T10:00:00+02:00", T(2021, 5, 22, 10, 0, 0)),
    ("2021-05-22T10:00:00Z", T(2021, 5, 22, 10, 0, 0)),
    ("2021-05-22 10:00:00", None),
    ("2021-13-40T10:00:00Z", None),
    (None, None),
])
def test_time_rule(spark, text, expected):
    got = flat(spark, [("1", one_value(since=text))])
    assert [r[1] for r in got] == [expected]


@pytest.mark.parametrize("body", [
    None, "{oops", "<html><body>Server error</body></html>", "[]", "null", "OK", "",
    # Truncated document, made up for the test.
    '{"current":{"fromDateTime":"2021-05-22T10:00:29Z","values":[{"name":"PM25","value":1}]},"history":[{"x":',
    {"history": []}, {"current": None}, {"current": {"values": []}}, {"current": {"values": None}},
    {"current": {"values": "PM25"}},
])
def test_unusable_messages_give_no_rows(spark, body):
    assert flat(spark, [("1", body)]) == []


def test_null_element_gives_null_metric_and_value(spark):
    doc = one_value()
    doc["current"]["values"] = [None, {"name": "pm25", "value": 3}]
    got = flat(spark, [("1", doc)])
    assert sorted((r[3], r[4]) for r in got if r[3]) == [("pm25", 3.0)]
    assert [(r[3], r[4]) for r in got if r[3] is None] == [(None, None)]


def test_repeats_are_kept(spark):
    got = flat(spark, [("1", one_value()), ("1", one_value())])
    assert len(got) == 2


def _python_flatten(folder):
    """Independent reading of the flatten rules in plain Python."""
    import re

    table = pq.read_table(f"{folder}/sensor_messages.parquet", columns=["key", "value"]).to_pylist()
    out = []

    def sid(k):
        if k is None:
            return None
        m = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", k.decode("utf-8", "replace"))
        if not m:
            return None
        v = int(m.group(1))
        return v if -2**31 <= v < 2**31 else None

    def tm(s):
        if not isinstance(s, str) or "T" not in s:
            return None
        d, rest = s.split("T", 1)
        try:
            return dt.datetime.strptime(f"{d} {rest[:8]}", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    def val(v):
        if v is None or isinstance(v, (bool, dict, list)):
            return None
        try:
            import numpy as np

            return float(np.float32(float(v)))
        except (TypeError, ValueError):
            return None

    for row in table:
        body = row["value"]
        if body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("current"), dict):
            continue
        cur = doc["current"]
        values = cur.get("values")
        if not isinstance(values, list):
            continue
        for e in values:
            e = e if isinstance(e, dict) else {}
            name = e.get("name")
            out.append((sid(row["key"]), tm(cur.get("fromDateTime")), tm(cur.get("tillDateTime")),
                        None if name is None else str(name), val(e.get("value"))))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_flatten_matches_plain_python(spark, folder):
    path = data_dir(folder)
    assert_same_rows(spark_rows(common.readings(spark, path)), _python_flatten(path))
