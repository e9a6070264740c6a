"""The readings table job: flatten every landed message and store the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.readings import canonical_readings as canonical
from aerolake.operators.readings import flatten_readings as flatten
from aerolake.plans.common import messages
from aerolake.session import run_folder
from aerolake.sources.messages import key_value


def write_readings(readings: DataFrame, path: str) -> None:
    """Store readings as a Parquet table at ``path``."""
    readings.write.mode("errorifexists").parquet(path)


def flatten_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Flatten the landed topic into readings, write them as a table, return the table.

    Only the fixed ``(key, value)`` columns are read.  ``output`` defaults to
    a new folder under the session's checkpoint folder.
    """
    path = output or run_folder(spark, "readings")
    write_readings(flatten(key_value(messages(spark, folder))), path)
    return spark.read.parquet(path)


def canonical_readings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned readings (true UTC times, uniform metric names, one row per identity) as a table; return it."""
    path = output or run_folder(spark, "canonical")
    write_readings(canonical(messages(spark, folder)), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the readings of the landed topic, one row per
# element of current.values; the other reports' reference SQL builds on it.
# Besides the reading columns it keeps each message's broker position.
READINGS_SQL = r"""
WITH src AS (
  SELECT decode(key) AS k, CASE WHEN value IS NOT NULL THEN decode(value) END AS body,
         "partition", "offset", "timestamp"
  FROM sensor_messages
), docs AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                 THEN body::JSON END AS doc
  FROM src
), cur AS (
  SELECT *, CASE WHEN json_type(doc -> 'current') = 'OBJECT' THEN doc -> 'current' END AS c FROM docs
), elems AS (
  SELECT k, "partition", "offset", "timestamp", c ->> 'fromDateTime' AS f, c ->> 'tillDateTime' AS u,
         unnest(CASE WHEN json_type(c -> 'values') = 'ARRAY' THEN (c -> 'values')::JSON[] END) AS e
  FROM cur WHERE c IS NOT NULL
)
SELECT
  CASE WHEN regexp_matches(k, '^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$')
       THEN TRY_CAST(regexp_extract(k, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END AS sensor_id,
  CASE WHEN strpos(f, 'T') > 0 THEN try_strptime(split_part(f, 'T', 1) || ' ' || left(substr(f, strpos(f, 'T') + 1), 8),
                                                 '%Y-%m-%d %H:%M:%S') END AS from_time,
  CASE WHEN strpos(u, 'T') > 0 THEN try_strptime(split_part(u, 'T', 1) || ' ' || left(substr(u, strpos(u, 'T') + 1), 8),
                                                 '%Y-%m-%d %H:%M:%S') END AS until_time,
  e ->> 'name' AS metric,
  TRY_CAST(e ->> 'value' AS FLOAT) AS value,
  "partition", "offset", "timestamp"
FROM elems
"""

# The readings columns only.
FLATTEN_READINGS_SQL = f"""
SELECT sensor_id, from_time, until_time, metric, value FROM ({READINGS_SQL})
"""

# Distinct readings with identity and a finite value: the input of the statistics.
CLEAN_READINGS_SQL = f"""
SELECT DISTINCT sensor_id, from_time, until_time, metric, value FROM ({READINGS_SQL})
WHERE sensor_id IS NOT NULL AND from_time IS NOT NULL AND metric IS NOT NULL
  AND value IS NOT NULL AND isfinite(value)
"""

# Reference SQL (DuckDB) pieces shared by the other jobs' reference SQL: the
# sensor-id rule on a text column, the wall-clock rule on an ISO text, and
# messages with their parsed document.
def sensor_id_sql(text: str) -> str:
    return (rf"CASE WHEN regexp_matches({text}, '^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$') "
            rf"THEN TRY_CAST(regexp_extract({text}, '^\s*([+-]?[0-9]+)', 1) AS INTEGER) END")


def wall_clock_sql(iso: str) -> str:
    return (f"CASE WHEN strpos({iso}, 'T') > 0 THEN try_strptime(split_part({iso}, 'T', 1) || ' ' || "
            f"left(substr({iso}, strpos({iso}, 'T') + 1), 8), '%Y-%m-%d %H:%M:%S') END")


DOCUMENTS_SQL = """
SELECT *, CASE WHEN json_type(doc -> 'current') = 'OBJECT' THEN doc -> 'current' END AS cur FROM (
  SELECT key, value, "partition", "offset", "timestamp", decode(key) AS k,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS doc
  FROM sensor_messages)
"""


def zoned_time_sql(text: str) -> str:
    zoned = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$")
    minutes = f"CAST(substr({text}, -5, 2) AS INTEGER) * 60 + CAST(right({text}, 2) AS INTEGER)"
    return (f"CASE WHEN regexp_matches({text}, '{zoned}') THEN "
            f"try_strptime(replace(left({text}, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') - to_minutes("
            f"CASE WHEN regexp_matches({text}, '[+]..:..$') THEN {minutes} "
            f"WHEN regexp_matches({text}, ':...*-..:..$') THEN -({minutes}) ELSE 0 END) END")


CANONICAL_READINGS_SQL = f"""
WITH elems AS (
  SELECT k, "partition", "offset", "timestamp", cur ->> 'fromDateTime' AS f, cur ->> 'tillDateTime' AS u,
         unnest(CASE WHEN json_type(cur -> 'values') = 'ARRAY' THEN (cur -> 'values')::JSON[] END) AS e
  FROM ({DOCUMENTS_SQL}) WHERE cur IS NOT NULL
), cleaned AS (
  SELECT {sensor_id_sql("k")} AS sensor_id, {zoned_time_sql("f")} AS from_time, {zoned_time_sql("u")} AS until_time,
         upper(trim(e ->> 'name')) AS metric, TRY_CAST(e ->> 'value' AS FLOAT) AS value, "partition", "offset", "timestamp"
  FROM elems
)
SELECT sensor_id, from_time, metric, until_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, from_time, metric
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, value DESC) AS place
  FROM cleaned WHERE sensor_id IS NOT NULL AND from_time IS NOT NULL AND metric <> '' AND isfinite(value))
WHERE place = 1
"""
