"""Jobs over the recorded poll requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import polling as P
from aerolake.plans.common import table


def poll_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily request outcomes per sensor."""
    return P.poll_error_summary(table(spark, folder, "api_responses"))


def poll_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate latency percentiles per status class."""
    return P.poll_latency_quantiles(table(spark, folder, "api_responses"))


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that cannot yield a measurement, with their reason."""
    return P.response_quarantine(table(spark, folder, "api_responses"))


RESPONSES_SQL = """
SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc FROM api_responses
"""
OK_SQL = "coalesce(http_status = 200 AND json_type(doc) = 'OBJECT', false)"

# Reference SQL (DuckDB) of the polling jobs.
POLL_ERROR_SUMMARY_SQL = f"""
SELECT sensor_id, CAST(requested_at AS DATE) AS day, count(*) AS requests,
       count(*) FILTER ({OK_SQL}) AS ok, count(*) FILTER (http_status = 200 AND NOT {OK_SQL}) AS bad_body,
       count(*) FILTER (http_status IS NOT NULL AND http_status <> 200) AS http_error,
       count(*) FILTER (http_status IS NULL) AS transport_error, avg(elapsed_ms) AS mean_elapsed_ms
FROM ({RESPONSES_SQL}) GROUP BY 1, 2
"""

RESPONSE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT response_id, sensor_id, CASE
    WHEN http_status IS NULL THEN 'transport_error'
    WHEN http_status <> 200 THEN 'http_error'
    WHEN NOT {OK_SQL} THEN 'not_json'
    WHEN json_type(doc -> 'current') IS DISTINCT FROM 'OBJECT' THEN 'no_current'
    WHEN json_type(doc -> 'current' -> 'values') IS DISTINCT FROM 'ARRAY'
         OR json_array_length(doc -> 'current' -> 'values') = 0 THEN 'no_values'
  END AS reason
  FROM ({RESPONSES_SQL}))
WHERE reason IS NOT NULL
"""
