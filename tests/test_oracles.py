"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from aerolake.plans import documents, geo, ingest, legacy, polling, quality, reports, stats
from aerolake.plans import readings as readings_plan
from tests.compare import assert_same_rows, duck, spark_rows, sql_rows
from tests.conftest import data_dir

CASES = {
    "flatten_readings": (readings_plan.flatten_readings, readings_plan.FLATTEN_READINGS_SQL),
    "compare_pm25": (reports.compare_pm25, reports.COMPARE_PM25_SQL),
    "compare_pm1": (reports.compare_pm1, reports.COMPARE_PM1_SQL),
    "compare_pressure": (reports.compare_pressure, reports.COMPARE_PRESSURE_SQL),
    "compare_temperature": (reports.compare_temperature, reports.COMPARE_TEMPERATURE_SQL),
    "compare_humidity": (reports.compare_humidity, reports.COMPARE_HUMIDITY_SQL),
    "compare_pm10": (reports.compare_pm10, reports.COMPARE_PM10_SQL),
    "compare_sites_daily": (reports.compare_sites_daily, reports.COMPARE_SITES_DAILY_SQL),
    "pivot_sites": (reports.pivot_sites, reports.PIVOT_SITES_SQL),
    "label_sites": (reports.label_sites, reports.LABEL_SITES_SQL),
    "ordered_series": (reports.ordered_series, reports.ORDERED_SERIES_SQL),
    "report_time_labels": (reports.report_time_labels, reports.REPORT_TIME_LABELS_SQL),
    "incomplete_buckets": (reports.incomplete_buckets, reports.INCOMPLETE_BUCKETS_SQL),
    "hourly_sensor_stats": (stats.hourly_sensor_stats, stats.HOURLY_SENSOR_STATS_SQL),
    "daily_site_stats": (stats.daily_site_stats, stats.DAILY_SITE_STATS_SQL),
    "diurnal_site_profile": (stats.diurnal_site_profile, stats.DIURNAL_SITE_PROFILE_SQL),
    "sensor_hour_wide": (stats.sensor_hour_wide, stats.SENSOR_HOUR_WIDE_SQL),
    "rolling_24h_means": (stats.rolling_24h_means, stats.ROLLING_24H_MEANS_SQL),
    "daily_limit_exceedances": (stats.daily_limit_exceedances, stats.DAILY_LIMIT_EXCEEDANCES_SQL),
    "weekly_site_trend": (stats.weekly_site_trend, stats.WEEKLY_SITE_TREND_SQL),
    "pressure_tendency": (stats.pressure_tendency, stats.PRESSURE_TENDENCY_SQL),
    "sensor_uptime_daily": (stats.sensor_uptime_daily, stats.SENSOR_UPTIME_DAILY_SQL),
    "sensor_metric_coverage": (stats.sensor_metric_coverage, stats.SENSOR_METRIC_COVERAGE_SQL),
    "spike_outliers": (stats.spike_outliers, stats.SPIKE_OUTLIERS_SQL),
    "sensor_gaps": (stats.sensor_gaps, stats.SENSOR_GAPS_SQL),
    "stuck_values": (stats.stuck_values, stats.STUCK_VALUES_SQL),
    "approx_distinct_sensors": (stats.approx_distinct_sensors, stats.APPROX_DISTINCT_SENSORS_SQL),
    "pm_humidity_correlation": (stats.pm_humidity_correlation, stats.PM_HUMIDITY_CORRELATION_SQL),
    "site_pair_correlation": (stats.site_pair_correlation, stats.SITE_PAIR_CORRELATION_SQL),
    "sensor_latest_values": (stats.sensor_latest_values, stats.SENSOR_LATEST_VALUES_SQL),
    "top_sensors_by_messages": (stats.top_sensors_by_messages, stats.TOP_SENSORS_BY_MESSAGES_SQL),
    "sensor_sessions": (stats.sensor_sessions, stats.SENSOR_SESSIONS_SQL),
    "dedupe_readings": (quality.dedupe_readings, quality.DEDUPE_READINGS_SQL),
    "message_quarantine": (quality.message_quarantine, quality.MESSAGE_QUARANTINE_SQL),
    "message_quality_daily": (quality.message_quality_daily, quality.MESSAGE_QUALITY_DAILY_SQL),
    "duplicate_messages": (quality.duplicate_messages, quality.DUPLICATE_MESSAGES_SQL),
    "unknown_sensor_messages": (quality.unknown_sensor_messages, quality.UNKNOWN_SENSOR_MESSAGES_SQL),
    "silent_installations": (quality.silent_installations, quality.SILENT_INSTALLATIONS_SQL),
    "late_arrivals": (quality.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "offset_gaps": (quality.offset_gaps, quality.OFFSET_GAPS_SQL),
    "invalid_locations": (quality.invalid_locations, quality.INVALID_LOCATIONS_SQL),
    "metric_catalog": (quality.metric_catalog, quality.METRIC_CATALOG_SQL),
    "history_readings": (documents.history_readings, documents.HISTORY_READINGS_SQL),
    "forecast_readings": (documents.forecast_readings, documents.FORECAST_READINGS_SQL),
    "current_indexes": (documents.current_indexes, documents.CURRENT_INDEXES_SQL),
    "standard_exceedances": (documents.standard_exceedances, documents.STANDARD_EXCEEDANCES_SQL),
    "index_level_daily": (documents.index_level_daily, documents.INDEX_LEVEL_DAILY_SQL),
    "daily_aqi_exceedance_hours": (documents.daily_aqi_exceedance_hours, documents.DAILY_AQI_EXCEEDANCE_HOURS_SQL),
    "backfill_from_history": (documents.backfill_from_history, documents.BACKFILL_FROM_HISTORY_SQL),
    "forecast_vs_actual": (documents.forecast_vs_actual, documents.FORECAST_VS_ACTUAL_SQL),
    "forecast_skill": (documents.forecast_skill, documents.FORECAST_SKILL_SQL),
    "installation_scorecard": (quality.installation_scorecard, quality.INSTALLATION_SCORECARD_SQL),
    "import_legacy_archive": (legacy.import_legacy_archive, legacy.IMPORT_LEGACY_ARCHIVE_SQL),
    "legacy_archive_dedupe": (legacy.legacy_archive_dedupe, legacy.LEGACY_ARCHIVE_DEDUPE_SQL),
    "merge_archive_and_topic": (legacy.merge_archive_and_topic, legacy.MERGE_ARCHIVE_AND_TOPIC_SQL),
    "reconcile_archive_vs_topic": (legacy.reconcile_archive_vs_topic, legacy.RECONCILE_ARCHIVE_VS_TOPIC_SQL),
    "poll_error_summary": (polling.poll_error_summary, polling.POLL_ERROR_SUMMARY_SQL),
    "response_quarantine": (polling.response_quarantine, polling.RESPONSE_QUARANTINE_SQL),
    "poll_and_publish": (ingest.poll_and_publish, ingest.POLL_AND_PUBLISH_SQL),
    "stream_poll_round": (ingest.stream_poll_round, ingest.STREAM_POLL_ROUND_SQL),
    "poll_to_archive": (ingest.poll_to_archive, ingest.POLL_TO_ARCHIVE_SQL),
    "land_topic_stream": (ingest.land_topic_stream, ingest.LAND_TOPIC_STREAM_SQL),
    "archive_site_reports": (reports.archive_site_reports, reports.ARCHIVE_SITE_REPORTS_SQL),
    "canonical_readings": (readings_plan.canonical_readings, readings_plan.CANONICAL_READINGS_SQL),
    "nearest_sensor": (geo.nearest_sensor, geo.NEAREST_SENSOR_SQL),
    "nearest_k_sensors": (geo.nearest_k_sensors, geo.NEAREST_K_SENSORS_SQL),
    "nearest_sensor_within_radius": (geo.nearest_sensor_within_radius, geo.NEAREST_SENSOR_WITHIN_RADIUS_SQL),
    "sensor_neighbours": (geo.sensor_neighbours, geo.SENSOR_NEIGHBOURS_SQL),
    "neighbour_bias": (geo.neighbour_bias, geo.NEIGHBOUR_BIAS_SQL),
    "grid_daily_pm25": (geo.grid_daily_pm25, geo.GRID_DAILY_PM25_SQL),
    "point_pm25_estimate": (geo.point_pm25_estimate, geo.POINT_PM25_ESTIMATE_SQL),
    "point_latest_air": (geo.point_latest_air, geo.POINT_LATEST_AIR_SQL),
}

ORDERED = {"compare_pm25", "compare_pm1", "compare_pressure", "compare_temperature", "compare_humidity", "compare_pm10",
           "top_sensors_by_messages", "archive_site_reports"}
# Correlations are compared to fewer digits: the two engines sum in different orders.
DIGITS = {"pm_humidity_correlation": 7, "site_pair_correlation": 7, "spike_outliers": 8,
          "nearest_sensor": 9, "nearest_k_sensors": 9, "nearest_sensor_within_radius": 9, "sensor_neighbours": 9,
          "point_pm25_estimate": 9, "neighbour_bias": 7, "forecast_skill": 7}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    actual = spark_rows(job(spark, path))
    expected = sql_rows(duck(path), sql)
    assert_same_rows(actual, expected, digits=DIGITS.get(name, 10), ordered=name in ORDERED)


REPORTS = ["compare_pm25", "compare_pm1", "compare_pressure", "compare_temperature", "compare_humidity", "compare_pm10",
           "pivot_sites", "ordered_series", "report_time_labels", "incomplete_buckets",
           "nearest_sensor", "nearest_k_sensors", "sensor_neighbours", "point_latest_air"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_reference_sql_at_larger_scale(spark, name):
    job, sql = CASES[name]
    path = data_dir("sf0.1")
    actual = spark_rows(job(spark, path))
    expected = sql_rows(duck(path), sql)
    assert_same_rows(actual, expected, digits=DIGITS.get(name, 10),
                     ordered=name in ORDERED and name != "ordered_series")
