"""Ingest streams that add every poll round and every topic record once.

What a job has done is read from its own tables, not only from the checkpoint:
restarts, replayed batches and whole new runs over the same input add nothing
that is there already.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.functions import floor_time
from aerolake.operators.offsets import RANGES_SCHEMA, offset_ranges, unknown_records
from aerolake.operators.polling import ROUND_SECONDS, encode_messages, recorded_answers
from aerolake.sources import transport
from aerolake.sources.messages import TOPIC
from aerolake.sources.parts import add_derived_parts, add_part, part_names, read_parts, stream_parts
from aerolake.streaming import sinks
from aerolake.streaming.jobs import archive_readings

OUTCOMES = "round timestamp, sensor_id long, response_id long, ok boolean, key binary, value binary, error string"
ROUNDS = "round timestamp"
PUBLISHED = "key binary, value binary, topic string"


@dataclass(frozen=True)
class PollTables:
    """The tables of one polling job, as folders under ``root``.

    ``outcomes`` has a row for every polled sensor and round, ``rounds`` lists
    the finished rounds, and ``topic`` has the published messages.  With
    ``servers`` given, messages go to that broker, and ``topic`` only records
    which outcomes were sent.
    """

    root: str
    servers: str | None = None

    @property
    def outcomes(self) -> str:
        return f"{self.root.rstrip('/')}/outcomes"

    @property
    def rounds(self) -> str:
        return f"{self.root.rstrip('/')}/rounds"

    @property
    def topic(self) -> str:
        return f"{self.root.rstrip('/')}/topic"

    def publish(self, spark: SparkSession) -> None:
        """Publish what was polled and isn't published yet, and list its rounds as finished.

        A topic kept as files gets every message exactly once.  A broker gets it
        again if the job stops between sending a part and recording that.
        """
        add_derived_parts(spark, self.outcomes, OUTCOMES, self.rounds, lambda rows: rows.select("round").distinct())
        if self.servers:
            for name in sorted(part_names(spark, self.outcomes) - part_names(spark, self.topic)):
                good = read_parts(spark, self.outcomes, OUTCOMES, {name}).where("ok")
                transport.publish_messages(good, servers=self.servers)
                add_part(good.select("key").limit(0), self.topic, name)
            return
        add_derived_parts(spark, self.outcomes, OUTCOMES, self.topic, lambda rows: rows.where("ok").select(
            "key", "value", F.lit(TOPIC).alias("topic")), {"compression": "gzip"})


def run_rounds(rounds: DataFrame, ask: Callable[[DataFrame], DataFrame], tables: PollTables, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Poll once for every new ``round`` of a stream, store the outcomes and publish the good ones.

    ``ask`` turns new rounds into response rows with their ``round``.  Rounds
    that are finished are not asked for again.
    """
    def poll(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        tables.publish(spark)
        new = batch.select("round").distinct().join(read_parts(spark, tables.rounds, ROUNDS), "round", "left_anti")
        if not new.isEmpty():
            add_part(encode_messages(ask(new), keep=("round",)), tables.outcomes, f"polled-{uuid.uuid4().hex}")
            tables.publish(spark)

    return sinks.write_batches(rounds, poll, checkpoint, trigger)


def poll_recorded_rounds(installations: DataFrame, requests: DataFrame, responses: DataFrame, tables: PollTables,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Repeat the rounds of a recorded period, with ``responses`` as the transport.

    ``requests`` is the same table as a stream; its times say which rounds there were.
    """
    rounds = requests.select(floor_time(F.col("requested_at"), ROUND_SECONDS).alias("round"))
    return run_rounds(rounds, lambda new: recorded_answers(installations, responses, new), tables, checkpoint, trigger)


def poll_live_rounds(spark: SparkSession, installations: DataFrame, fetch: Callable[[int], dict], tables: PollTables,
                     checkpoint: str, every: int = ROUND_SECONDS, concurrency: int = 8) -> StreamingQuery:
    """Poll every active installation through ``fetch`` in rounds of ``every`` seconds, as long as the stream runs.

    Rounds start at multiples of ``every`` since the epoch.  A response's id
    joins the round's number and the sensor's id (below 2^32).
    """
    active = installations.where("active").select("sensor_id")

    def ask(new: DataFrame) -> DataFrame:
        start = new.first()["round"]
        number = F.floor(F.unix_seconds("round") / every) * F.lit(1 << 32)
        return (transport.fetch_measurements(active, fetch, concurrency).withColumn("round", F.lit(start))
                .withColumn("response_id", number + F.col("sensor_id")))

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    rounds = ticks.select(floor_time(F.current_timestamp(), every).alias("round"))
    return run_rounds(rounds, ask, tables, checkpoint, {"processingTime": f"{every} seconds"})


def archive_published(spark: SparkSession, tables: PollTables, archive: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append the readings of everything published to a JSON Lines archive, each message once."""
    return archive_readings(stream_parts(spark, tables.topic, PUBLISHED), archive, checkpoint, trigger)


def land_topic(messages: DataFrame, table: str, index: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add the records of a topic to a raw message table, each once and unchanged.

    ``index`` holds the landed ranges of offsets.  Copies, replays and new runs
    from the earliest offset find their records there and add nothing.
    """
    def note(spark: SparkSession) -> None:
        add_derived_parts(spark, table, schemas.MESSAGES, index, offset_ranges)

    def land(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        note(spark)
        known = read_parts(spark, index, RANGES_SCHEMA)
        add_part(unknown_records(batch.select(schemas.MESSAGES.names), known), table, f"landed-{uuid.uuid4().hex}")
        note(spark)

    return sinks.write_batches(messages, land, checkpoint, trigger)
