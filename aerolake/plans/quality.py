"""Data-quality jobs over the landed topic, the catalogues and the site table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import quality as Q
from aerolake.operators import readings as R
from aerolake.plans.common import messages, readings, table
from aerolake.plans.polling import POLL_ERROR_SUMMARY_SQL
from aerolake.plans.readings import DOCUMENTS_SQL, FLATTEN_READINGS_SQL, sensor_id_sql, wall_clock_sql


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot give clean readings, with the first failed check."""
    return Q.message_quarantine(messages(spark, folder))


def message_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily received, clean and quarantined message counts per sensor."""
    return Q.message_quality_daily(messages(spark, folder))


def installation_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every installation's poll failures, message quality and last reading, to see which need attention."""
    return Q.installation_scorecard(table(spark, folder, "installations"), table(spark, folder, "api_responses"), messages(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once, with copies and positions."""
    return Q.duplicate_messages(messages(spark, folder))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct readings with their delivery counts."""
    return R.dedupe_readings(readings(spark, folder))


def unknown_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages from sensors absent from the installation catalogue."""
    return Q.unknown_sensor_messages(messages(spark, folder), table(spark, folder, "installations"))


def silent_installations(spark: SparkSession, folder: str, start: str = "2021-06-24 00:00:00",
                         end: str = "2021-07-01 00:00:00") -> DataFrame:
    """Active installations without readings in ``[start, end)``."""
    return Q.silent_installations(table(spark, folder, "installations"), readings(spark, folder), start, end)


def late_arrivals(spark: SparkSession, folder: str, threshold_seconds: int = 3600) -> DataFrame:
    """Messages published long after their period ended."""
    return Q.late_arrivals(messages(spark, folder), threshold_seconds)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each topic partition."""
    return Q.offset_gaps(messages(spark, folder))


def invalid_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Installations and points with unusable coordinates."""
    return Q.invalid_locations(table(spark, folder, "installations"), table(spark, folder, "points"))


def site_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Site labels written in several ways."""
    return Q.site_label_variants(table(spark, folder, "sites"))


def metric_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Metric names as sent, with volumes and coverage."""
    return Q.metric_catalog(readings(spark, folder))


# Reference SQL (DuckDB) of the quality jobs.
DEDUPE_READINGS_SQL = f"""
SELECT sensor_id, from_time, until_time, metric, value, count(*) AS copies
FROM ({FLATTEN_READINGS_SQL}) GROUP BY ALL
"""

MESSAGE_QUARANTINE_SQL = f"""
WITH c AS ({DOCUMENTS_SQL}),
r AS (
  SELECT "partition", "offset", key, "timestamp", {sensor_id_sql("k")} AS sensor_id, CASE
    WHEN value IS NULL THEN 'null_body'
    WHEN doc IS NULL THEN 'not_json'
    WHEN cur IS NULL THEN 'no_current'
    WHEN json_type(cur -> 'values') IS DISTINCT FROM 'ARRAY' OR json_array_length(cur -> 'values') = 0 THEN 'no_values'
    WHEN {sensor_id_sql("k")} IS NULL THEN 'bad_key'
    WHEN {wall_clock_sql("cur ->> 'fromDateTime'")} IS NULL OR {wall_clock_sql("cur ->> 'tillDateTime'")} IS NULL
      THEN 'bad_time'
    WHEN EXISTS (SELECT 1 FROM unnest((cur -> 'values')::JSON[]) AS t(e)
                 WHERE json_type(e) <> 'OBJECT' OR (e ->> 'name') IS NULL OR TRY_CAST(e ->> 'value' AS FLOAT) IS NULL)
      THEN 'bad_value'
  END AS reason
  FROM c)
SELECT "partition", "offset", key, reason FROM r WHERE reason IS NOT NULL
"""

MESSAGE_QUALITY_DAILY_SQL = f"""
WITH c AS ({DOCUMENTS_SQL}),
q AS (SELECT "partition", "offset", key, reason FROM ({MESSAGE_QUARANTINE_SQL})),
m AS (SELECT CAST("timestamp" AS DATE) AS day, {sensor_id_sql("k")} AS sensor_id, "partition", "offset", key
      FROM c),
qn AS (SELECT "partition", "offset", count(*) AS n FROM q GROUP BY 1, 2),
mn AS (SELECT "partition", "offset", count(*) AS n FROM m GROUP BY 1, 2)
SELECT day, sensor_id, count(*) AS messages, count(*) - count(qn.n) AS clean, count(qn.n) AS quarantined
FROM m LEFT JOIN qn USING ("partition", "offset") GROUP BY 1, 2
"""

DUPLICATE_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, count(DISTINCT CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR))
       AS positions, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM sensor_messages GROUP BY key, value HAVING count(*) > 1
"""

UNKNOWN_SENSOR_MESSAGES_SQL = f"""
WITH k AS (SELECT {sensor_id_sql("decode(key)")} AS sensor_id, "timestamp" FROM sensor_messages)
SELECT sensor_id, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM k WHERE sensor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM installations i WHERE i.sensor_id = k.sensor_id)
GROUP BY 1
"""

SILENT_INSTALLATIONS_SQL = f"""
WITH r AS ({FLATTEN_READINGS_SQL})
SELECT i.sensor_id, (SELECT max(from_time) FROM r WHERE r.sensor_id = i.sensor_id) AS last_from_time
FROM installations i
WHERE i.active AND NOT EXISTS (
  SELECT 1 FROM r WHERE r.sensor_id = i.sensor_id
    AND r.from_time >= TIMESTAMP '2021-06-24 00:00:00' AND r.from_time < TIMESTAMP '2021-07-01 00:00:00')
"""

LATE_ARRIVALS_SQL = f"""
WITH c AS ({DOCUMENTS_SQL}),
u AS (SELECT "partition", "offset", {sensor_id_sql("k")} AS sensor_id,
             {wall_clock_sql("cur ->> 'tillDateTime'")} AS until_time, "timestamp" FROM c WHERE cur IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(floor((epoch_us("timestamp") - epoch_us(until_time)) / 1000000.0) AS BIGINT) AS delay_seconds
  FROM u WHERE until_time IS NOT NULL)
WHERE delay_seconds > 3600
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM sensor_messages),
p AS (SELECT "partition", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS prev, "offset" FROM o)
SELECT "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM p WHERE "offset" - prev > 1
"""

INVALID_LOCATIONS_SQL = """
WITH a AS (SELECT 'installations' AS source, sensor_id AS id, lat, lon FROM installations
           UNION ALL SELECT 'points', point_id, lat, lon FROM points)
SELECT source, id, CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'missing'
                        ELSE 'out_of_range' END AS reason
FROM a WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)
   OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
"""

METRIC_CATALOG_SQL = f"""
SELECT metric, count(*) AS readings, count(value) AS with_value, count(DISTINCT sensor_id) AS sensors,
       min(from_time) AS first_from, max(from_time) AS last_from
FROM ({FLATTEN_READINGS_SQL}) GROUP BY metric
"""

INSTALLATION_SCORECARD_SQL = f"""
WITH p AS (SELECT sensor_id, sum(requests) AS requests, sum(requests - ok) AS failed FROM ({POLL_ERROR_SUMMARY_SQL}) GROUP BY 1),
m AS (SELECT sensor_id, sum(messages) AS messages, sum(quarantined) AS quarantined FROM ({MESSAGE_QUALITY_DAILY_SQL}) GROUP BY 1),
r AS (SELECT sensor_id, count(*) AS readings, max(from_time) AS last_from_time FROM ({DEDUPE_READINGS_SQL})
      WHERE from_time IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL AND isfinite(value) GROUP BY 1)
SELECT i.sensor_id, i.active, CAST(coalesce(requests, 0) AS BIGINT) AS requests, CAST(coalesce(failed, 0) AS BIGINT) AS failed_requests,
       CAST(coalesce(messages, 0) AS BIGINT) AS messages, CAST(coalesce(quarantined, 0) AS BIGINT) AS quarantined,
       coalesce(readings, 0) AS readings, last_from_time
FROM installations i LEFT JOIN p ON p.sensor_id = i.sensor_id LEFT JOIN m ON m.sensor_id = i.sensor_id
     LEFT JOIN r ON r.sensor_id = i.sensor_id
"""
