"""Ingest jobs: polling installations, publishing their responses, and landing the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import polling as P
from aerolake.plans import polling as _polling
from aerolake.plans.common import table
from aerolake.plans.readings import FLATTEN_READINGS_SQL
from aerolake.schemas import MESSAGES
from aerolake.session import prepare, run_folder
from aerolake.sources import transport
from aerolake.sources.messages import read_kafka, read_landed, stream_table
from aerolake.sources.parts import read_parts
from aerolake.sources.tables import table_path
from aerolake.streaming import ingest as streams
from aerolake.streaming.ingest import PollTables
from aerolake.streaming.sinks import finish, read_archive


def publish_round(outcomes: DataFrame, servers: str | None = None, path: str | None = None,
                  mode: str = "append") -> None:
    """Publish the good responses of a poll round; failures stay as error rows."""
    transport.publish_messages(outcomes.where(F.col("ok")), servers=servers, path=path, mode=mode)


def poll_and_publish(spark: SparkSession, folder: str, servers: str | None = None,
                     topic_path: str | None = None) -> DataFrame:
    """One poll round replayed from recorded responses: publish good ones, return all outcomes.

    ``api_responses`` stands in for the transport; each request row is used
    once.  The outcomes are written once and read back, so the published
    messages and the returned rows come from the same evaluation.
    """
    prepare(spark)
    root = run_folder(spark, "poll")
    outcomes = P.poll_and_publish(table(spark, folder, "installations"), table(spark, folder, "api_responses"))
    outcomes.write.parquet(f"{root}/outcomes")
    stored = spark.read.parquet(f"{root}/outcomes")
    publish_round(stored, servers=servers, path=topic_path or f"{root}/topic")
    return stored


def stream_poll_round(spark: SparkSession, folder: str, root: str | None = None, servers: str | None = None) -> DataFrame:
    """Poll the active installations in every recorded 30-minute round; return one outcome per round and sensor.

    ``api_responses`` stands in for the API, both as the clock and as the
    answers.  Good responses are published to the topic once, failures stay as
    error rows.  Give the same ``root`` again to go on where a run stopped.
    """
    prepare(spark)
    tables = PollTables(root or run_folder(spark, "rounds"), servers)
    _poll(spark, folder, tables)
    return read_parts(spark, tables.outcomes, streams.OUTCOMES)


def poll_to_archive(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Poll all recorded rounds, publish the good responses, and archive the topic's readings; return the archive.

    Two streams with tables of their own, joined by the topic.  Either can stop
    anywhere: run again with the same ``root``, both go on from what is there.
    """
    prepare(spark)
    tables = PollTables(root or run_folder(spark, "ingest"))
    _poll(spark, folder, tables)
    archive = f"{tables.root}/archive"
    finish(streams.archive_published(spark, tables, archive, f"{tables.root}/archive-checkpoint"))
    return read_archive(spark, archive)


def _poll(spark: SparkSession, folder: str, tables: PollTables) -> None:
    responses = table(spark, folder, "api_responses")
    requests = stream_table(spark, table_path(folder, "api_responses"), responses.schema)
    finish(streams.poll_recorded_rounds(table(spark, folder, "installations"), requests, responses, tables,
                                        f"{tables.root}/poll-checkpoint"))
    tables.publish(spark)


def land_topic_stream(spark: SparkSession, folder: str, root: str | None = None, servers: str | None = None) -> DataFrame:
    """Land the topic as a raw message table with every record once; return the table.

    Reads the landed copy in ``folder``, or with ``servers`` the broker's topic
    from its earliest offset.  Give the same ``root`` again to add what is new.
    """
    prepare(spark)
    root = root or run_folder(spark, "landed")
    topic = read_kafka(spark, servers) if servers else read_landed(spark, table_path(folder, "sensor_messages"), streaming=True)
    finish(streams.land_topic(topic, f"{root}/messages", f"{root}/offsets", f"{root}/checkpoint"))
    return read_parts(spark, f"{root}/messages", MESSAGES).select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


# Reference SQL (DuckDB) of one poll round over the recorded responses.
_ERROR_SQL = f"""
       CASE WHEN {_polling.OK_SQL} THEN NULL
            WHEN r.http_status IS NULL THEN 'transport error: ' || coalesce(r.error, 'no response')
            WHEN r.http_status <> 200 THEN 'http status ' || CAST(r.http_status AS VARCHAR)
            ELSE 'response body is not a JSON object' END AS error
"""
_OUTCOME_SQL = f"""
       r.sensor_id, r.response_id, {_polling.OK_SQL} AS ok,
       CASE WHEN {_polling.OK_SQL} THEN encode(CAST(r.sensor_id AS VARCHAR)) END AS key,
       CASE WHEN {_polling.OK_SQL} THEN encode(r.body) END AS value, {_ERROR_SQL}
"""
POLL_AND_PUBLISH_SQL = f"""
SELECT response_id, sensor_id, ok, key, value, error FROM (
  SELECT {_OUTCOME_SQL} FROM ({_polling.RESPONSES_SQL}) r JOIN installations i ON i.sensor_id = r.sensor_id AND i.active)
"""

# Reference SQL (DuckDB) of all recorded rounds: each sensor's earliest request in every half hour.
STREAM_POLL_ROUND_SQL = f"""
WITH placed AS (
  SELECT r.*, time_bucket(INTERVAL 30 MINUTE, r.requested_at) AS round
  FROM ({_polling.RESPONSES_SQL}) r JOIN installations i ON i.sensor_id = r.sensor_id AND i.active
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, round ORDER BY requested_at, response_id) AS place FROM placed
)
SELECT r.round, {_OUTCOME_SQL} FROM ranked r WHERE place = 1
"""

# Reference SQL (DuckDB): the readings of what those rounds publish.
POLL_TO_ARCHIVE_SQL = FLATTEN_READINGS_SQL.replace("sensor_messages", f"""(
  SELECT key, value, 0 AS "partition", 0 AS "offset", TIMESTAMP '2021-01-01' AS "timestamp"
  FROM ({STREAM_POLL_ROUND_SQL}) WHERE ok)""")

# Reference SQL (DuckDB): each record of the topic once.
LAND_TOPIC_STREAM_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", "timestampType" FROM sensor_messages
"""
