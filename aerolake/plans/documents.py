"""Jobs over the other parts of the documents: history, forecast, indexes, standards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import history as H
from aerolake.operators import readings as R
from aerolake.operators import stats as St
from aerolake.plans.common import messages, table
from aerolake.plans.readings import DOCUMENTS_SQL, FLATTEN_READINGS_SQL, sensor_id_sql, wall_clock_sql


def history_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the past-hour periods carried in each response."""
    return R.history_readings(messages(spark, folder))


def forecast_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the forecast periods, tagged with their issue time."""
    return R.forecast_readings(messages(spark, folder)).select(
        "sensor_id", "issued_time", "from_time", "until_time", "metric", "value"
    )


def forecast_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts scored against the later reported values."""
    return H.forecast_vs_actual(H.with_actuals(R.distinct_period_readings(messages(spark, folder))))


def forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """How good forecasts are at each lead time, against assuming that the last measured hour persists."""
    return H.forecast_skill(H.with_actuals(R.distinct_period_readings(messages(spark, folder))))


def backfill_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings completed by history periods."""
    return H.backfill_from_history(R.period_readings(messages(spark, folder), ["current", "history"]))


def current_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Air-quality indexes of each response's current period."""
    return R.current_indexes(messages(spark, folder))


def standard_exceedances(spark: SparkSession, folder: str) -> DataFrame:
    """Current periods above a standard, as the documents report them."""
    return R.standard_exceedances(messages(spark, folder))


def index_level_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distribution of index levels per sensor."""
    return R.index_level_daily(R.current_indexes(messages(spark, folder)))


def daily_aqi_exceedance_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per site and day with a high reported air-quality index level."""
    return St.daily_aqi_exceedance_hours(R.current_indexes(messages(spark, folder)), table(spark, folder, "sites"))


def _period_values_sql(section: str) -> str:
    return f"""
WITH c AS ({DOCUMENTS_SQL}),
p AS (SELECT k, cur, unnest(CASE WHEN json_type(doc -> '{section}') = 'ARRAY' THEN (doc -> '{section}')::JSON[] END) AS p
      FROM c WHERE doc IS NOT NULL),
e AS (SELECT k, cur, p ->> 'fromDateTime' AS f, p ->> 'tillDateTime' AS u,
             unnest(CASE WHEN json_type(p -> 'values') = 'ARRAY' THEN (p -> 'values')::JSON[] END) AS e
      FROM p WHERE json_type(p) = 'OBJECT')
SELECT {sensor_id_sql("k")} AS sensor_id, {wall_clock_sql("cur ->> 'tillDateTime'")} AS issued_time,
       {wall_clock_sql("f")} AS from_time, {wall_clock_sql("u")} AS until_time,
       e ->> 'name' AS metric, TRY_CAST(e ->> 'value' AS FLOAT) AS value
FROM e
"""


# Reference SQL (DuckDB) of the jobs over history, forecast, indexes and standards.
HISTORY_READINGS_SQL = f"SELECT sensor_id, from_time, until_time, metric, value FROM ({_period_values_sql('history')})"
FORECAST_READINGS_SQL = f"SELECT sensor_id, issued_time, from_time, until_time, metric, value FROM ({_period_values_sql('forecast')})"

CURRENT_INDEXES_SQL = f"""
WITH c AS ({DOCUMENTS_SQL}),
i AS (SELECT k, cur, unnest(CASE WHEN json_type(cur -> 'indexes') = 'ARRAY' THEN (cur -> 'indexes')::JSON[] END) AS i
      FROM c WHERE cur IS NOT NULL)
SELECT {sensor_id_sql("k")} AS sensor_id, {wall_clock_sql("cur ->> 'fromDateTime'")} AS from_time,
       {wall_clock_sql("cur ->> 'tillDateTime'")} AS until_time, i ->> 'name' AS index_name,
       CASE WHEN json_type(i -> 'value') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(i ->> 'value' AS DOUBLE) END
         AS index_value,
       i ->> 'level' AS level, i ->> 'description' AS description, i ->> 'advice' AS advice, i ->> 'color' AS color
FROM i
"""

STANDARD_EXCEEDANCES_SQL = f"""
WITH c AS ({DOCUMENTS_SQL}),
s AS (SELECT k, cur, unnest(CASE WHEN json_type(cur -> 'standards') = 'ARRAY' THEN (cur -> 'standards')::JSON[] END)
             AS s FROM c WHERE cur IS NOT NULL)
SELECT {sensor_id_sql("k")} AS sensor_id, {wall_clock_sql("cur ->> 'fromDateTime'")} AS from_time,
       {wall_clock_sql("cur ->> 'tillDateTime'")} AS until_time, s ->> 'name' AS standard_name,
       s ->> 'pollutant' AS pollutant, TRY_CAST(s ->> 'limit' AS DOUBLE) AS "limit",
       CAST(s ->> 'percent' AS DOUBLE) AS percent, s ->> 'averaging' AS averaging
FROM s WHERE json_type(s -> 'percent') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND CAST(s ->> 'percent' AS DOUBLE) > 100
"""

INDEX_LEVEL_DAILY_SQL = f"""
SELECT sensor_id, CAST(from_time AS DATE) AS day, level, count(DISTINCT from_time) AS periods, count(*) AS elements
FROM ({CURRENT_INDEXES_SQL})
WHERE sensor_id IS NOT NULL AND from_time IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_AQI_EXCEEDANCE_HOURS_SQL = f"""
SELECT coalesce(s.site, 'other') AS site, CAST(i.from_time AS DATE) AS day,
       count(DISTINCT date_trunc('hour', i.from_time)) AS reported_hours,
       count(DISTINCT date_trunc('hour', i.from_time)) FILTER (i.level IN ('HIGH', 'VERY_HIGH')) AS high_hours
FROM ({CURRENT_INDEXES_SQL}) i LEFT JOIN sites s ON CAST(i.sensor_id AS BIGINT) = s.sensor_id
WHERE i.sensor_id IS NOT NULL AND i.from_time IS NOT NULL AND i.level IS NOT NULL GROUP BY 1, 2
"""

_CLEAN = "sensor_id IS NOT NULL AND from_time IS NOT NULL AND metric IS NOT NULL AND value IS NOT NULL AND isfinite(value)"

BACKFILL_FROM_HISTORY_SQL = f"""
WITH u AS (
  SELECT sensor_id, from_time, metric, until_time, value, 1 AS pref FROM ({FLATTEN_READINGS_SQL}) WHERE {_CLEAN}
  UNION ALL
  SELECT sensor_id, from_time, metric, until_time, value, 0 FROM ({HISTORY_READINGS_SQL}) WHERE {_CLEAN}),
w AS (SELECT *, max(pref) OVER (PARTITION BY sensor_id, from_time, metric) AS best FROM u)
SELECT sensor_id, from_time, metric, max(until_time) AS until_time, max(value) AS value,
       CASE WHEN max(pref) = 1 THEN 'current' ELSE 'history' END AS source
FROM w WHERE pref = best GROUP BY 1, 2, 3
"""

FORECAST_VS_ACTUAL_SQL = f"""
WITH f AS (SELECT DISTINCT sensor_id, issued_time, from_time, metric, value AS forecast FROM ({FORECAST_READINGS_SQL})
           WHERE {_CLEAN} AND issued_time IS NOT NULL),
a AS (SELECT sensor_id, metric, from_time, avg(CAST(value AS DOUBLE)) AS actual FROM (
        SELECT DISTINCT sensor_id, metric, from_time, value FROM ({HISTORY_READINGS_SQL}) WHERE {_CLEAN})
      GROUP BY 1, 2, 3)
SELECT f.sensor_id, f.issued_time, f.from_time, f.metric, f.forecast, a.actual,
       (epoch(f.from_time) - epoch(f.issued_time)) / 3600.0 AS lead_hours, CAST(f.forecast AS DOUBLE) - a.actual AS error
FROM f JOIN a USING (sensor_id, metric, from_time)
"""

FORECAST_SKILL_SQL = f"""
WITH a AS (SELECT sensor_id, metric, from_time, avg(CAST(value AS DOUBLE)) AS baseline FROM (
             SELECT DISTINCT sensor_id, metric, from_time, value FROM ({HISTORY_READINGS_SQL}) WHERE {_CLEAN})
           GROUP BY 1, 2, 3),
r AS (SELECT s.metric, CAST(floor(s.lead_hours) AS INTEGER) AS lead_hour, s.error, s.actual, a.baseline
      FROM ({FORECAST_VS_ACTUAL_SQL}) s JOIN a ON a.sensor_id = s.sensor_id AND a.metric = s.metric
       AND a.from_time = date_trunc('hour', s.issued_time) - INTERVAL 1 HOUR),
g AS (SELECT metric, lead_hour, count(*) AS forecasts, avg(error) AS bias, avg(abs(error)) AS mae,
             avg(abs(baseline - actual)) AS baseline_mae FROM r GROUP BY 1, 2)
SELECT *, CASE WHEN baseline_mae <> 0 THEN 1 - mae / baseline_mae END AS skill FROM g
"""
