"""Site comparison reports and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import sites as S
from aerolake.plans.common import readings, table
from aerolake.plans.readings import FLATTEN_READINGS_SQL
from aerolake.plans.streams import register_archive_table


def compare(spark: SparkSession, folder: str, metric: str = "PM25", start: str = S.DAY_START,
            end: str = S.DAY_END, report_sites=S.REPORT_SITES, catch_all: str = S.CATCH_ALL,
            bucket_seconds: int = 60, floor: bool = False) -> DataFrame:
    """Compare ``metric`` across sites over ``(start, end)``; complete buckets only."""
    return S.compare_sites(readings(spark, folder), table(spark, folder, "sites"), metric, start, end,
                           report_sites, catch_all, bucket_seconds, floor)


def compare_from_archive(spark: SparkSession, dataset: str, sites_folder: str, metric: str = "PM25",
                         start: str = S.DAY_START, end: str = S.DAY_END, **kw) -> DataFrame:
    """The comparison over a day-partitioned readings dataset (see ``compact_archive_by_day``).

    Only the partitions of the period are read.
    """
    readings_by_day = spark.read.parquet(dataset)
    return S.compare_sites(readings_by_day, table(spark, sites_folder, "sites"), metric, start, end, **kw)


def archive_site_reports(spark: SparkSession, folder: str, table_name: str | None = None,
                         metrics=("PM1", "PM25", "PRESSURE", "TEMPERATURE", "HUMIDITY")) -> DataFrame:
    """The site comparisons of all reported metrics for every archived day.

    Reads the registered archive table ``table_name`` and the sites, and never
    the topic.  Without a name, the topic in ``folder`` is archived and
    registered first.
    """
    archived = spark.table(table_name) if table_name else register_archive_table(spark, folder)
    return S.daily_reports(archived, table(spark, folder, "sites"), metrics)


def compare_pm25(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """PM2.5 (no unit given) by site, per minute, over one day."""
    return compare(spark, folder, "PM25", **kw)


def compare_pm1(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """PM1 (no unit given) by site, per minute, over one day."""
    return compare(spark, folder, "PM1", **kw)


def compare_pressure(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Pressure (hPa) by site, per minute, over one day."""
    return compare(spark, folder, "PRESSURE", **kw)


def compare_temperature(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Temperature (degrees C) by site, per minute, over one day."""
    return compare(spark, folder, "TEMPERATURE", **kw)


def compare_humidity(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Humidity (percent) by site, per minute, over one day."""
    return compare(spark, folder, "HUMIDITY", **kw)


def compare_pm10(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """PM10 (no unit given) by site, per minute, over one day."""
    return compare(spark, folder, "PM10", **kw)


def compare_sites_daily(spark: SparkSession, folder: str, metric: str = "PM25", start: str = S.SPAN_START,
                        end: str = S.SPAN_END, **kw) -> DataFrame:
    """The comparison for sparse data: times floored to days over the whole span."""
    return compare(spark, folder, metric, start, end, bucket_seconds=86400, floor=True, **kw)


def pivot_sites(spark: SparkSession, folder: str, metric: str = "PM25", start: str = S.DAY_START,
                end: str = S.DAY_END, bucket_seconds: int = 60, catch_all: str = S.CATCH_ALL) -> DataFrame:
    """Mean per bucket and observed site, before dropping incomplete buckets."""
    return S.pivot_sites(readings(spark, folder), table(spark, folder, "sites"), metric, start, end,
                         catch_all, bucket_seconds)


def incomplete_buckets(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Buckets the comparison drops, with the sites missing from each."""
    return S.incomplete_buckets(pivot_sites(spark, folder, **kw))


def site_matrix_wide(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """The report matrix with one column per observed site, complete rows only."""
    return S.site_matrix_wide(pivot_sites(spark, folder, **kw))


def label_sites(spark: SparkSession, folder: str, catch_all: str | None = None) -> DataFrame:
    """Every reading with its report site."""
    return S.label_sites(readings(spark, folder), table(spark, folder, "sites"), catch_all)


def ordered_series(spark: SparkSession, folder: str, metric: str = "PM25", start: str = S.DAY_START,
                   end: str = S.DAY_END, catch_all: str = S.CATCH_ALL) -> DataFrame:
    """The raw series of one metric in a period, with sites, by start time."""
    return S.ordered_series(readings(spark, folder), table(spark, folder, "sites"), metric, start, end, catch_all)


def report_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Axis labels of the PM2.5 report's buckets."""
    return S.report_time_labels(compare_pm25(spark, folder))


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def site_comparison_sql(metric: str, start: str = S.DAY_START, end: str = S.DAY_END,
                        report_sites=S.REPORT_SITES, catch_all: str = S.CATCH_ALL, floor_to_day: bool = False) -> str:
    """Reference SQL (DuckDB) of a site comparison over the landed topic."""
    bucket = ("date_trunc('day', from_time)" if floor_to_day
              else "make_timestamp(CAST(round_even(epoch(from_time) / 60, 0) AS BIGINT) * 60000000)")
    layout = list(dict.fromkeys([*report_sites, catch_all]))
    return f"""
WITH r AS (
  SELECT * FROM ({FLATTEN_READINGS_SQL})
  WHERE metric = '{metric}' AND value IS NOT NULL AND isfinite(value)
    AND from_time > TIMESTAMP '{start}' AND from_time < TIMESTAMP '{end}'
), l AS (
  SELECT r.*, CASE WHEN s.site IN ({_sql_list(report_sites)}) THEN s.site ELSE '{catch_all}' END AS site
  FROM r LEFT JOIN sites s ON CAST(r.sensor_id AS BIGINT) = s.sensor_id
), b AS (
  SELECT {bucket} AS bucket, site, CAST(round_even(CAST(value AS DOUBLE), 2) AS DECIMAL(18,2)) AS v FROM l
), m AS (
  SELECT bucket, site, CAST(sum(v) AS DOUBLE) / count(v) AS value FROM b GROUP BY bucket, site
), c AS (
  SELECT bucket FROM m GROUP BY bucket HAVING count(DISTINCT site) = {len(layout)}
)
SELECT m.bucket, m.site, m.value FROM m JOIN c USING (bucket) ORDER BY bucket, site
"""


def site_pivot_sql(metric: str = "PM25", start: str = S.DAY_START, end: str = S.DAY_END,
                   catch_all: str = S.CATCH_ALL) -> str:
    """Reference SQL (DuckDB) of the long-form site matrix, incomplete buckets kept."""
    return f"""
WITH r AS (
  SELECT * FROM ({FLATTEN_READINGS_SQL})
  WHERE metric = '{metric}' AND value IS NOT NULL AND isfinite(value)
    AND from_time > TIMESTAMP '{start}' AND from_time < TIMESTAMP '{end}'
), l AS (
  SELECT r.*, coalesce(s.site, '{catch_all}') AS site
  FROM r LEFT JOIN sites s ON CAST(r.sensor_id AS BIGINT) = s.sensor_id
)
SELECT make_timestamp(CAST(round_even(epoch(from_time) / 60, 0) AS BIGINT) * 60000000) AS bucket, site,
       CAST(sum(CAST(round_even(CAST(value AS DOUBLE), 2) AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS value
FROM l GROUP BY 1, 2
"""


# Reference SQL (DuckDB) of the five one-day comparisons and the daily form.
COMPARE_PM25_SQL = site_comparison_sql("PM25")
COMPARE_PM1_SQL = site_comparison_sql("PM1")
COMPARE_PRESSURE_SQL = site_comparison_sql("PRESSURE")
COMPARE_TEMPERATURE_SQL = site_comparison_sql("TEMPERATURE")
COMPARE_HUMIDITY_SQL = site_comparison_sql("HUMIDITY")
COMPARE_PM10_SQL = site_comparison_sql("PM10")
COMPARE_SITES_DAILY_SQL = site_comparison_sql("PM25", S.SPAN_START, S.SPAN_END, floor_to_day=True)
PIVOT_SITES_SQL = site_pivot_sql()

# Reference SQL (DuckDB): every reading with its site as stored (no catch-all).
LABEL_SITES_SQL = f"""
SELECT r.sensor_id, r.from_time, r.until_time, r.metric, r.value, s.site
FROM ({FLATTEN_READINGS_SQL}) r LEFT JOIN sites s ON CAST(r.sensor_id AS BIGINT) = s.sensor_id
"""

# Reference SQL (DuckDB): the day's PM2.5 series with sites, by start time.
ORDERED_SERIES_SQL = f"""
SELECT r.from_time, CAST(r.value AS DOUBLE) AS value, coalesce(s.site, 'other') AS site
FROM ({FLATTEN_READINGS_SQL}) r LEFT JOIN sites s ON CAST(r.sensor_id AS BIGINT) = s.sensor_id
WHERE r.metric = 'PM25' AND r.from_time > TIMESTAMP '{S.DAY_START}' AND r.from_time < TIMESTAMP '{S.DAY_END}'
ORDER BY r.from_time
"""

# Reference SQL (DuckDB): the PM2.5 report's buckets with their minute labels.
REPORT_TIME_LABELS_SQL = f"""
SELECT DISTINCT bucket, strftime(bucket, '%Y-%m-%d %H:%M') AS label FROM ({COMPARE_PM25_SQL}) ORDER BY bucket
"""

# Reference SQL (DuckDB): buckets of the long-form matrix that lack an observed site.
INCOMPLETE_BUCKETS_SQL = f"""
WITH m AS ({PIVOT_SITES_SQL}),
s AS (SELECT list_sort(list(DISTINCT site)) AS all_sites FROM m),
b AS (SELECT bucket, list(DISTINCT site) AS present FROM m GROUP BY bucket)
SELECT bucket, CAST(len(present) AS INTEGER) AS present_sites,
       list_sort(list_filter(all_sites, lambda x: NOT list_contains(present, x))) AS missing_sites
FROM b CROSS JOIN s WHERE len(present) < len(all_sites)
"""

# Reference SQL (DuckDB): the comparisons of the five reported metrics for every day with readings.
ARCHIVE_SITE_REPORTS_SQL = f"""
WITH r AS (
  SELECT *, CAST(from_time AS DATE) AS day FROM ({FLATTEN_READINGS_SQL})
  WHERE metric IN ('PM1', 'PM25', 'PRESSURE', 'TEMPERATURE', 'HUMIDITY') AND value IS NOT NULL AND isfinite(value)
    AND from_time <> date_trunc('day', from_time)
), m AS (
  SELECT r.day, r.metric, make_timestamp(CAST(round_even(epoch(from_time) / 60, 0) AS BIGINT) * 60000000) AS bucket,
         CASE WHEN s.site IN ({_sql_list(S.REPORT_SITES)}) THEN s.site ELSE '{S.CATCH_ALL}' END AS site,
         CAST(sum(CAST(round_even(CAST(value AS DOUBLE), 2) AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS value
  FROM r LEFT JOIN sites s ON CAST(r.sensor_id AS BIGINT) = s.sensor_id GROUP BY ALL
)
SELECT * FROM m QUALIFY count(*) OVER (PARTITION BY day, metric, bucket) = {len(S.REPORT_SITES) + 1}
ORDER BY day, metric, bucket, site
"""
