"""Approximate aggregates stay within their stated error; label variants and models behave."""

from __future__ import annotations

import collections
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolake.operators import stats as St
from aerolake.plans import common, polling, quality, stats
from tests.conftest import data_dir


def _within_rank(values, q, x, tol=0.01):
    n = len(values)
    s = sorted(values)
    lo = sum(1 for v in s if v < x)
    hi = sum(1 for v in s if v <= x)
    return hi >= q * n - tol * n - 1 and lo <= q * n + tol * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_percentiles_within_rank_tolerance(spark, folder):
    path = data_dir(folder)
    clean = common.clean(spark, path)
    labelled = St.label_sites(clean.where(F.col("metric") == "PM25"), common.table(spark, path, "sites"), "other")
    groups = collections.defaultdict(list)
    for r in labelled.select("site", F.to_date("from_time").alias("day"), "value").collect():
        groups[(r.site, r.day)].append(r.value)
    got = stats.approx_daily_percentiles(spark, path).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.site, r.day)]
        assert r.readings == len(values)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values, q, x)


def test_latency_quantiles_within_rank_tolerance(spark):
    path = data_dir("sf0.1")
    rows = common.table(spark, path, "api_responses").where("http_status IS NOT NULL AND elapsed_ms IS NOT NULL")
    groups = collections.defaultdict(list)
    for r in rows.select("http_status", "elapsed_ms").collect():
        groups[f"{r.http_status // 100}xx"].append(r.elapsed_ms)
    got = polling.poll_latency_quantiles(spark, path).collect()
    assert {r.status_class for r in got} == set(groups)
    for r in got:
        assert r.requests == len(groups[r.status_class])
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(groups[r.status_class], q, x)


def test_distinct_sensors_within_five_percent(spark):
    path = data_dir("sf0.1")
    exact = {(r.day, r.metric): r.n for r in common.clean(spark, path).groupBy(
        F.to_date("from_time").alias("day"), "metric").agg(F.count_distinct("sensor_id").alias("n")).collect()}
    for r in stats.approx_distinct_sensors(spark, path).collect():
        c = exact[(r.day, r.metric)]
        assert abs(r.sensors - c) <= max(1, 0.05 * c)


def test_site_label_variants_match_python(spark):
    path = data_dir("sf0.01")
    labels = [r["site"] for r in pq.read_table(f"{path}/sites.parquet", columns=["site"]).to_pylist()
              if r["site"] is not None]
    counts = collections.Counter(labels)
    norm = {v: unicodedata.normalize("NFC", v).strip().lower() for v in counts}
    by_norm = collections.defaultdict(set)
    for v, n in norm.items():
        by_norm[n].add(v)
    expected = sorted((norm[v], v, counts[v]) for v in counts if len(by_norm[norm[v]]) >= 2)
    got = sorted(tuple(r) for r in quality.site_label_variants(spark, path).collect())
    assert got == expected
