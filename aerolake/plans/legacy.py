"""Jobs over the older archiver's readings and their reconciliation with the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import history as H
from aerolake.plans.common import readings, table
from aerolake.plans.readings import FLATTEN_READINGS_SQL, sensor_id_sql


def import_legacy_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy archive coerced to typed readings."""
    return H.import_legacy_archive(table(spark, folder, "legacy_archive"))


def legacy_archive_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct legacy readings with their copy counts."""
    return H.legacy_archive_dedupe(import_legacy_archive(spark, folder))


def merge_archive_and_topic(spark: SparkSession, folder: str) -> DataFrame:
    """One reading history from archive and topic, the topic winning."""
    return H.merge_archive_and_topic(import_legacy_archive(spark, folder), readings(spark, folder))


def reconcile_archive_vs_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day, identities held by archive, topic or both."""
    return H.reconcile_archive_vs_topic(import_legacy_archive(spark, folder), readings(spark, folder))


# Reference SQL (DuckDB) of the legacy-archive jobs.
IMPORT_LEGACY_ARCHIVE_SQL = f"""
SELECT {sensor_id_sql("key")} AS sensor_id,
  CASE WHEN regexp_full_match(fromTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(fromTime, '%Y-%m-%d %H:%M:%S') END AS from_time,
  CASE WHEN regexp_full_match(untilTime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime(untilTime, '%Y-%m-%d %H:%M:%S') END AS until_time,
  name AS metric,
  CASE WHEN isfinite(TRY_CAST(value AS FLOAT)) THEN TRY_CAST(value AS FLOAT) END AS value
FROM legacy_archive
"""

LEGACY_ARCHIVE_DEDUPE_SQL = f"""
SELECT sensor_id, from_time, until_time, metric, value, count(*) AS copies FROM ({IMPORT_LEGACY_ARCHIVE_SQL}) GROUP BY ALL
"""

_CLEAN = "sensor_id IS NOT NULL AND from_time IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL AND isfinite(value)"

MERGE_ARCHIVE_AND_TOPIC_SQL = f"""
WITH u AS (
  SELECT sensor_id, from_time, metric, until_time, value, 1 AS pref FROM ({FLATTEN_READINGS_SQL}) WHERE {_CLEAN}
  UNION ALL
  SELECT sensor_id, from_time, metric, until_time, value, 0 FROM ({IMPORT_LEGACY_ARCHIVE_SQL}) WHERE {_CLEAN}),
w AS (SELECT *, max(pref) OVER (PARTITION BY sensor_id, from_time, metric) AS best FROM u)
SELECT sensor_id, from_time, metric, max(until_time) AS until_time, max(value) AS value,
       CASE WHEN max(pref) = 1 THEN 'topic' ELSE 'archive' END AS source
FROM w WHERE pref = best GROUP BY 1, 2, 3
"""

RECONCILE_ARCHIVE_VS_TOPIC_SQL = f"""
WITH a AS (SELECT DISTINCT sensor_id, from_time, metric FROM ({IMPORT_LEGACY_ARCHIVE_SQL}) WHERE {_CLEAN}),
t AS (SELECT DISTINCT sensor_id, from_time, metric FROM ({FLATTEN_READINGS_SQL}) WHERE {_CLEAN}),
ids AS (SELECT coalesce(a.sensor_id, t.sensor_id) AS sensor_id, coalesce(a.from_time, t.from_time) AS from_time,
               a.sensor_id IS NOT NULL AS ina, t.sensor_id IS NOT NULL AS int_
        FROM a FULL JOIN t ON a.sensor_id = t.sensor_id AND a.from_time = t.from_time AND a.metric = t.metric)
SELECT sensor_id, CAST(from_time AS DATE) AS day, count(*) FILTER (ina) AS in_archive,
       count(*) FILTER (int_) AS in_topic, count(*) FILTER (ina AND int_) AS in_both,
       count(*) FILTER (ina AND NOT int_) AS only_archive, count(*) FILTER (int_ AND NOT ina) AS only_topic
FROM ids GROUP BY 1, 2
"""
