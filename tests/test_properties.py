"""Properties over generated messages: counts, rules and partitioning independence."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolake.operators import sites as S
from aerolake.operators.readings import flatten_readings
from tests.compare import assert_same_rows, spark_rows
from tests.messages import messages_df

# Generated values, keys and times are made up for the tests.
values = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 4)),
    st.sampled_from(["2.5", "n/a", "", " 7", "1e3", None]),
)
elements = st.one_of(st.none(), st.fixed_dictionaries({"name": st.sampled_from(["PM25", "pm25", "PM1", None]),
                                                       "value": values}))
times = st.one_of(
    st.datetimes(min_value=dt.datetime(2021, 5, 21), max_value=dt.datetime(2021, 5, 24)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")),
    st.sampled_from(["2021-05-22 10:00:00", "2021-13-40T10:00:00Z", "2021-05-22T10:00:00+02:00", None]),
)
documents = st.one_of(
    st.fixed_dictionaries({"current": st.fixed_dictionaries({
        "fromDateTime": times, "tillDateTime": times,
        "values": st.one_of(st.none(), st.lists(elements, max_size=4))})}),
    st.sampled_from(["{oops", None, "[]", {"history": []}]),
)
keys = st.one_of(st.integers(min_value=-5, max_value=99999).map(str), st.sampled_from([" 12 ", "12.0", "x", None]))
batches = st.lists(st.tuples(keys, documents), min_size=1, max_size=30)


def python_key(k):
    if k is None:
        return None
    m = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", k)
    return int(m.group(1)) if m else None


def python_value(v):
    if v is None:
        return None
    try:
        return float(np.float32(float(v)))
    except ValueError:
        return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=batches)
def test_one_reading_per_value_element(spark, batch):
    got = spark_rows(flatten_readings(messages_df(spark, batch)))
    expected = []
    for key, doc in batch:
        if not isinstance(doc, dict) or not isinstance(doc.get("current"), dict):
            continue
        vals = doc["current"]["values"]
        for e in vals or []:
            e = e or {}
            expected.append((python_key(key), e.get("name"), python_value(e.get("value"))))
    assert len(got) == len(expected)
    assert_same_rows([(r[0], r[3], r[4]) for r in got], expected)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=batches, parts=st.integers(min_value=1, max_value=7))
def test_report_does_not_depend_on_partitioning(spark, batch, parts):
    readings = flatten_readings(messages_df(spark, batch))
    sites = spark.createDataFrame([(12, "a"), (7, "b")], "sensor_id long, site string")
    one = S.pivot_sites(readings.coalesce(1), sites, "PM25", bucket_seconds=3600)
    many = S.pivot_sites(readings.repartition(parts), sites, "PM25", bucket_seconds=3600)
    assert_same_rows(spark_rows(one), spark_rows(many))
