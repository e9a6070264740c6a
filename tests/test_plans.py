"""Plan shape: every job over the topic parses each message body once per scan."""

from __future__ import annotations

import re

import pytest

from aerolake.operators import history, readings
from aerolake.plans import documents, geo, legacy, polling, quality, reports, stats
from tests.conftest import data_dir
from tests.messages import messages_df, one_value

JOBS = [
    reports.compare_pm25, reports.compare_sites_daily, reports.pivot_sites, reports.ordered_series,
    stats.hourly_sensor_stats, stats.sensor_latest_values, stats.stuck_values, stats.sensor_sessions,
    stats.rolling_24h_means, stats.site_pair_correlation,
    quality.message_quarantine, quality.message_quality_daily, quality.late_arrivals, quality.metric_catalog,
    documents.history_readings, documents.forecast_readings, documents.forecast_vs_actual,
    documents.current_indexes, documents.standard_exceedances, documents.backfill_from_history,
    legacy.merge_archive_and_topic, polling.response_quarantine,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_each_body_parsed_once_per_scan(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    scans = plan.count("sensor_messages.parquet") + plan.count("api_responses.parquet")
    assert plan.count("from_json") <= scans
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def planned(df, capsys) -> tuple[int, int]:
    """How often a job parses the documents, and how often it shuffles rows by key."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    return plan.count("from_json("), plan.count("hashpartitioning(")


@pytest.mark.parametrize("job, shuffles", [
    (documents.backfill_from_history, 1), (documents.forecast_vs_actual, 1), (documents.forecast_skill, 3)])
def test_documents_are_parsed_once_and_readings_stay_in_place(spark, scratch, capsys, job, shuffles):
    messages_df(spark, [("1", one_value())]).write.parquet(f"{scratch}/sensor_messages.parquet")
    assert planned(job(spark, scratch), capsys) == (1, shuffles)


def test_latest_air_reads_the_messages_once(spark, capsys):
    found = geo.point_latest_air(spark, data_dir("sf0.001"))
    found.collect()
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("from_json(") == 1


@pytest.mark.parametrize("job", [documents.forecast_vs_actual, documents.forecast_readings], ids=lambda j: j.__name__)
def test_periods_are_listed_without_a_copy_of_their_document(spark, scratch, capsys, job):
    messages_df(spark, [("1", one_value())]).write.parquet(f"{scratch}/sensor_messages.parquet")
    capsys.readouterr()
    job(spark, scratch).explain()
    beside = re.findall(r"\[([^\[\]]*)\], (?:true|false), \[p#", capsys.readouterr().out)
    assert [re.sub(r"#\w+", "", columns) for columns in beside] == ["sensor_id, issued"]


def period(hour, value):
    """An hour with one value and one null element (invented for the tests)."""
    return {"fromDateTime": f"2021-05-22T{hour}:00:00Z", "tillDateTime": None, "values": [{"name": "PM25", "value": value}, None]}


def test_forecasts_meet_the_distinct_values_measured_for_their_hour(spark, scratch):
    """Two messages report an hour differently, and one of them comes twice (all invented for the test)."""
    issue = one_value(till="2021-05-22T10:30:00Z") | {"forecast": [period(11, 9.0), period(12, 1.0)], "history": [period("09", 5.0)]}
    later = [one_value() | {"history": [period(11, v)]} for v in (6.0, 8.0, 8.0)]
    messages_df(spark, [("1", issue), *(("1", d) for d in later), ("2", later[0])]).write.parquet(f"{scratch}/sensor_messages.parquet")
    scored = documents.forecast_vs_actual(spark, scratch).select("sensor_id", "forecast", "actual", "lead_hours", "error").collect()
    assert [tuple(r) for r in scored] == [(1, 9.0, 7.0, 0.5, 2.0)]
    assert [tuple(r) for r in documents.forecast_skill(spark, scratch).collect()] == [("PM25", 0, 1, 2.0, 2.0, 2.0, 0.0)]


def test_a_measured_hour_is_passed_on_once(spark):
    """Messages report an hour differently or twice; some forecasts have no issue time, sensor or measured hour (all invented for the test)."""
    issued = one_value() | {"forecast": [period(13, 9.0), period(14, 1.0)]}
    measured = [one_value() | {"history": [period(13, v)]} for v in (6.0, 8.0, 8.0, "none")]
    rows = messages_df(spark, [("1", issued), ("1", issued), ("1", {"forecast": [period(13, 2.0)]}), (None, issued), *(("1", d) for d in measured)])
    known = history.with_actuals(readings.distinct_period_readings(rows))
    passed_on = history.forecast_vs_actual(known, measured=True).select("forecast", "actual").collect()
    assert sorted(map(tuple, passed_on), key=str) == [(9.0, 7.0), (None, 7.0)]
    assert history.forecast_skill(known).count() == 0
