"""Statistics jobs over clean readings of the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import quality as Q
from aerolake.operators import stats as St
from aerolake.plans.common import clean, messages, readings, table
from aerolake.plans.readings import CLEAN_READINGS_SQL, READINGS_SQL


def hourly_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum per sensor and metric."""
    return St.hourly_sensor_stats(clean(spark, folder))


def daily_site_stats(spark: SparkSession, folder: str, catch_all: str = "other") -> DataFrame:
    """Daily statistics per site and metric, with reporting sensors."""
    return St.daily_site_stats(clean(spark, folder), table(spark, folder, "sites"), catch_all)


def diurnal_site_profile(spark: SparkSession, folder: str, catch_all: str = "other") -> DataFrame:
    """Mean per site, metric and hour of day over the whole span."""
    return St.diurnal_site_profile(clean(spark, folder), table(spark, folder, "sites"), catch_all)


def sensor_hour_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The six standard metrics side by side per sensor and period."""
    return St.sensor_hour_wide(clean(spark, folder))


def rolling_24h_means(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour particulate means per sensor at each measured time."""
    return St.rolling_24h_means(clean(spark, folder))


def daily_limit_exceedances(spark: SparkSession, folder: str, limits=None) -> DataFrame:
    """Sensor-days whose mean particulate level exceeds its 24-hour limit."""
    return St.daily_limit_exceedances(clean(spark, folder), limits or St.DAILY_LIMITS)


def weekly_site_trend(spark: SparkSession, folder: str, catch_all: str = "other") -> DataFrame:
    """Week-over-week change of each metric per site."""
    return St.weekly_site_trend(clean(spark, folder), table(spark, folder, "sites"), catch_all)


def pressure_tendency(spark: SparkSession, folder: str) -> DataFrame:
    """Three-hour pressure tendency per sensor and hour."""
    return St.pressure_tendency(clean(spark, folder))


def sensor_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of every metric of every sensor."""
    return St.latest_values(readings(spark, folder, keep=("timestamp", "partition", "offset")))


def top_sensors_by_messages(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` sensors sending most messages, with their share."""
    return St.top_sensors_by_messages(Q.keyed_messages(messages(spark, folder)), k)


def sensor_metric_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which standard metrics each sensor reports, since when and until when."""
    return St.sensor_metric_coverage(clean(spark, folder))


def sensor_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hour poll slots with a clean reading per sensor and day."""
    return St.sensor_uptime_daily(clean(spark, folder))


def site_pair_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of hourly PM2.5 means between pairs of sites."""
    return St.site_pair_correlation(clean(spark, folder), table(spark, folder, "sites"))


def pm_humidity_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, correlation of PM2.5 with humidity in the same period."""
    return St.pm_humidity_correlation(sensor_hour_wide(spark, folder))


def spike_outliers(spark: SparkSession, folder: str, threshold: float = 4.0) -> DataFrame:
    """Readings with a z-score above ``threshold`` for their sensor and metric."""
    return St.spike_outliers(clean(spark, folder), threshold)


def stuck_values(spark: SparkSession, folder: str, min_points: int = 6) -> DataFrame:
    """Runs of repeated values per sensor and metric."""
    return St.stuck_values(clean(spark, folder), min_points)


def sensor_gaps(spark: SparkSession, folder: str, min_gap_hours: float = 2.0) -> DataFrame:
    """Periods without readings between consecutive measured periods."""
    return St.sensor_gaps(clean(spark, folder), min_gap_hours)


def sensor_sessions(spark: SparkSession, folder: str, timeout_seconds: int = 7200) -> DataFrame:
    """Activity sessions per sensor on the broker clock."""
    return St.sensor_sessions(Q.keyed_messages(messages(spark, folder)), timeout_seconds)


def approx_daily_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily PM2.5 percentiles per site."""
    return St.approx_daily_percentiles(clean(spark, folder), table(spark, folder, "sites"))


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting sensors per day and metric."""
    return St.approx_distinct_sensors(clean(spark, folder))


def _over_clean(body: str) -> str:
    return f"WITH c AS ({CLEAN_READINGS_SQL}),\nl AS (SELECT c.*, coalesce(s.site, 'other') AS site FROM c " \
           f"LEFT JOIN sites s ON CAST(c.sensor_id AS BIGINT) = s.sensor_id)\n{body}"


SENSOR_METRIC_COVERAGE_SQL = f"""
WITH m AS (SELECT sensor_id, upper(metric) AS metric, count(*) AS readings, min(from_time) AS since,
                  max(from_time) AS until FROM ({CLEAN_READINGS_SQL})
           WHERE upper(metric) IN ('PM1', 'PM25', 'PM10', 'PRESSURE', 'HUMIDITY', 'TEMPERATURE') GROUP BY 1, 2)
SELECT m.*, s.sensor_since, s.sensor_until
FROM m JOIN (SELECT sensor_id, min(since) AS sensor_since, max(until) AS sensor_until FROM m GROUP BY 1) s USING (sensor_id)
"""

# Reference SQL (DuckDB) of the statistics over clean readings.
HOURLY_SENSOR_STATS_SQL = _over_clean("""
SELECT sensor_id, metric, date_trunc('hour', from_time) AS hour, count(*) AS readings,
       avg(CAST(value AS DOUBLE)) AS mean, min(value) AS min_value, max(value) AS max_value
FROM c GROUP BY 1, 2, 3
""")

DAILY_SITE_STATS_SQL = _over_clean("""
SELECT site, metric, CAST(from_time AS DATE) AS day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       avg(CAST(value AS DOUBLE)) AS mean, min(value) AS min_value, max(value) AS max_value
FROM l GROUP BY 1, 2, 3
""")

DIURNAL_SITE_PROFILE_SQL = _over_clean("""
SELECT site, metric, CAST(hour(from_time) AS INTEGER) AS hour_of_day, count(*) AS readings,
       avg(CAST(value AS DOUBLE)) AS mean
FROM l GROUP BY 1, 2, 3
""")

SENSOR_HOUR_WIDE_SQL = _over_clean("""
SELECT sensor_id, from_time,
  avg(CASE WHEN metric = 'PM1' THEN CAST(value AS DOUBLE) END) AS pm1,
  avg(CASE WHEN metric = 'PM25' THEN CAST(value AS DOUBLE) END) AS pm25,
  avg(CASE WHEN metric = 'PM10' THEN CAST(value AS DOUBLE) END) AS pm10,
  avg(CASE WHEN metric = 'PRESSURE' THEN CAST(value AS DOUBLE) END) AS pressure,
  avg(CASE WHEN metric = 'HUMIDITY' THEN CAST(value AS DOUBLE) END) AS humidity,
  avg(CASE WHEN metric = 'TEMPERATURE' THEN CAST(value AS DOUBLE) END) AS temperature
FROM c WHERE metric IN ('PM1', 'PM25', 'PM10', 'PRESSURE', 'HUMIDITY', 'TEMPERATURE')
GROUP BY 1, 2
""")

ROLLING_24H_MEANS_SQL = _over_clean("""
SELECT t.sensor_id, t.metric, t.from_time, count(*) AS readings_24h, avg(CAST(c.value AS DOUBLE)) AS mean_24h
FROM (SELECT DISTINCT sensor_id, metric, from_time FROM c WHERE metric IN ('PM25', 'PM10')) t
JOIN c ON c.sensor_id = t.sensor_id AND c.metric = t.metric
  AND c.from_time > t.from_time - INTERVAL 24 HOUR AND c.from_time <= t.from_time
GROUP BY 1, 2, 3
""")

DAILY_LIMIT_EXCEEDANCES_SQL = _over_clean("""
SELECT * FROM (
  SELECT sensor_id, metric, CAST(from_time AS DATE) AS day, count(*) AS readings, avg(CAST(value AS DOUBLE)) AS mean,
         CASE metric WHEN 'PM25' THEN 25.0 WHEN 'PM10' THEN 50.0 END AS "limit"
  FROM c WHERE metric IN ('PM25', 'PM10') GROUP BY 1, 2, 3
) WHERE mean > "limit"
""")

WEEKLY_SITE_TREND_SQL = _over_clean("""
, w AS (SELECT site, metric, CAST(date_trunc('week', from_time) AS DATE) AS week, avg(CAST(value AS DOUBLE)) AS mean
        FROM l GROUP BY 1, 2, 3)
SELECT a.site, a.metric, a.week, a.mean, b.mean AS previous_mean, a.mean - b.mean AS change
FROM w a LEFT JOIN w b ON a.site = b.site AND a.metric = b.metric AND b.week = a.week - INTERVAL 7 DAY
""")

PRESSURE_TENDENCY_SQL = _over_clean("""
, h AS (SELECT sensor_id, date_trunc('hour', from_time) AS hour, avg(CAST(value AS DOUBLE)) AS pressure
        FROM c WHERE metric = 'PRESSURE' GROUP BY 1, 2)
SELECT a.sensor_id, a.hour, a.pressure, a.pressure - b.pressure AS tendency_3h
FROM h a LEFT JOIN h b ON a.sensor_id = b.sensor_id AND b.hour = a.hour - INTERVAL 3 HOUR
""")

SENSOR_UPTIME_DAILY_SQL = _over_clean("""
, s AS (SELECT sensor_id, make_timestamp(CAST(floor(epoch(until_time) / 1800) AS BIGINT) * 1800000000) AS slot
        FROM c WHERE until_time IS NOT NULL)
SELECT sensor_id, CAST(slot AS DATE) AS day, CAST(count(DISTINCT slot) AS INTEGER) AS slots,
       count(DISTINCT slot) / 48.0 AS uptime
FROM s GROUP BY 1, 2
""")

SPIKE_OUTLIERS_SQL = _over_clean("""
, st AS (SELECT sensor_id, metric, avg(CAST(value AS DOUBLE)) AS mean, stddev_pop(CAST(value AS DOUBLE)) AS stddev
         FROM c GROUP BY 1, 2)
SELECT * FROM (
  SELECT c.sensor_id, c.from_time, c.until_time, c.metric, c.value, st.mean, st.stddev,
         (CAST(c.value AS DOUBLE) - st.mean) / st.stddev AS z
  FROM c JOIN st USING (sensor_id, metric) WHERE st.stddev > 0
) WHERE abs(z) > 4
""")

SENSOR_GAPS_SQL = _over_clean("""
, t AS (SELECT DISTINCT sensor_id, from_time FROM c),
p AS (SELECT sensor_id, lag(from_time) OVER (PARTITION BY sensor_id ORDER BY from_time) AS gap_start,
             from_time AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 3600.0 AS gap_hours
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 7200
""")

STUCK_VALUES_SQL = _over_clean("""
, s AS (SELECT sensor_id, metric, from_time, max(value) AS value FROM c GROUP BY 1, 2, 3),
f AS (SELECT *, CASE WHEN lag(value) OVER (PARTITION BY sensor_id, metric ORDER BY from_time) = value
                     THEN 0 ELSE 1 END AS st FROM s),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id, metric ORDER BY from_time) AS grp FROM f)
SELECT sensor_id, metric, min(from_time) AS run_start, max(from_time) AS run_end,
       CAST(count(*) AS INTEGER) AS points, max(value) AS value
FROM g GROUP BY sensor_id, metric, grp HAVING count(*) >= 6
""")

APPROX_DISTINCT_SENSORS_SQL = _over_clean("""
SELECT CAST(from_time AS DATE) AS day, metric, count(DISTINCT sensor_id) AS sensors, count(*) AS readings
FROM c GROUP BY 1, 2
""")

PM_HUMIDITY_CORRELATION_SQL = f"""
WITH w AS ({SENSOR_HOUR_WIDE_SQL}), p AS (SELECT * FROM w WHERE pm25 IS NOT NULL AND humidity IS NOT NULL)
SELECT sensor_id, count(*) AS pairs,
       CASE WHEN var_pop(pm25) > 0 AND var_pop(humidity) > 0 THEN corr(pm25, humidity) END AS r
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

SITE_PAIR_CORRELATION_SQL = _over_clean("""
, h AS (SELECT site, date_trunc('hour', from_time) AS hour, avg(CAST(value AS DOUBLE)) AS mean
        FROM l WHERE metric = 'PM25' GROUP BY 1, 2)
SELECT a.site AS site_a, b.site AS site_b, count(*) AS hours,
       CASE WHEN var_pop(a.mean) > 0 AND var_pop(b.mean) > 0 THEN corr(a.mean, b.mean) END AS r
FROM h a JOIN h b ON a.hour = b.hour AND a.site < b.site
GROUP BY 1, 2 HAVING count(*) >= 2
""")

SENSOR_LATEST_VALUES_SQL = f"""
WITH r AS (SELECT * FROM ({READINGS_SQL}) WHERE sensor_id IS NOT NULL AND from_time IS NOT NULL
           AND metric IS NOT NULL AND value IS NOT NULL AND isfinite(value))
SELECT sensor_id, metric, from_time, until_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, metric
                               ORDER BY from_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC,
                                        value DESC, until_time DESC) AS rn
  FROM r) WHERE rn = 1
"""

_KEYED_SQL = r"""
SELECT CASE WHEN regexp_matches(decode(key), '^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$')
            THEN TRY_CAST(regexp_extract(decode(key), '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS sensor_id,
       "timestamp"
FROM sensor_messages
"""

TOP_SENSORS_BY_MESSAGES_SQL = f"""
WITH k AS ({_KEYED_SQL}), n AS (SELECT count(*) AS total FROM k),
g AS (SELECT sensor_id, count(*) AS messages FROM k WHERE sensor_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, sensor_id) AS INTEGER) AS rank, sensor_id, messages,
       messages / (SELECT total FROM n) AS share
FROM g ORDER BY messages DESC, sensor_id LIMIT 20
"""

SENSOR_SESSIONS_SQL = f"""
WITH k AS (SELECT sensor_id, "timestamp", count(*) AS n FROM ({_KEYED_SQL}) WHERE sensor_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, CASE WHEN lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") IS NULL
                       OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp"))
                          > 7200000000 THEN 1 ELSE 0 END AS st FROM k),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS grp FROM f)
SELECT sensor_id, min("timestamp") AS session_start, max("timestamp") AS session_end, sum(n) AS messages
FROM g GROUP BY sensor_id, grp
"""
