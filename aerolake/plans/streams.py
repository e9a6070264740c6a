"""Streaming jobs run to completion over the landed topic, returning what they wrote.

Each job reads ``sensor_messages`` as a stream, runs with an
``availableNow`` trigger into a fresh folder under the session's checkpoint
folder, and returns its sink's content read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.plans.common import table
from aerolake.schemas import READINGS
from aerolake.session import prepare, run_folder
from aerolake.sources.messages import read_landed
from aerolake.sources.tables import table_path
from aerolake.streaming import jobs, sinks


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic of ``folder`` read as a stream from its earliest position."""
    prepare(spark)
    return read_landed(spark, table_path(folder, "sensor_messages"), streaming=True,
                       max_files_per_trigger=max_files_per_trigger)


def console_readings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Print every micro-batch of readings; return the union of what was printed."""
    root = run_folder(spark, "console")
    sinks.finish(jobs.console_readings_kept(message_stream(spark, folder), f"{root}/printed", f"{root}/checkpoint"))
    return sinks.read_batch_log(spark, f"{root}/printed", READINGS).drop("batch_id")


def archive_readings_stream(spark: SparkSession, folder: str, archive: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Append readings to a JSON Lines archive; return the archive read back."""
    root = run_folder(spark, "archive")
    archive = archive or f"{root}/archive"
    sinks.finish(jobs.archive_readings(message_stream(spark, folder), archive, checkpoint or f"{root}/checkpoint"))
    return sinks.read_archive(spark, archive)


def live_readings_table(spark: SparkSession, folder: str, name: str = "live_readings") -> DataFrame:
    """Keep all readings in the in-memory table ``name``; return that table."""
    root = run_folder(spark, "live")
    sinks.finish(jobs.live_readings(message_stream(spark, folder), name, f"{root}/checkpoint"))
    return spark.table(name)


def register_archive_table(spark: SparkSession, folder: str, database: str = "aerolake",
                           table_name: str = "archived_readings", archive: str | None = None) -> DataFrame:
    """Archive the topic, then declare a typed table over the archive folder."""
    root = run_folder(spark, "registered")
    archive = archive or f"{root}/archive"
    sinks.finish(jobs.archive_readings(message_stream(spark, folder), archive, f"{root}/checkpoint"))
    return sinks.register_archive(spark, database, table_name, archive, database_location=f"{root}/database")


def compact_archive_by_day(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rewrite the archive as Parquet partitioned by day; return the dataset read back."""
    root = run_folder(spark, "compact")
    archive = f"{root}/archive"
    sinks.finish(jobs.archive_readings(message_stream(spark, folder), archive, f"{root}/checkpoint"))
    out = output or f"{root}/by_day"
    compact_by_day(sinks.read_archive(spark, archive), out)
    return spark.read.schema(T.StructType([*READINGS, T.StructField("day", T.DateType())])).parquet(out)


def compact_by_day(readings: DataFrame, output: str) -> None:
    """Write readings as Parquet partitioned by the date of ``from_time``; a rerun replaces it.

    Range partitioning on (day, sensor, time) gives each task a contiguous
    slice: a day is written by few tasks, a very busy day is split over
    several, and rows sorted by sensor and time give tight Parquet min/max
    statistics for filter pushdown.
    """
    order = ["day", "sensor_id", "from_time"]
    (readings.withColumn("day", F.to_date("from_time"))
     .repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("day").parquet(output))


def stream_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-sensor metric statistics maintained by a stateful stream."""
    root = run_folder(spark, "hourly")
    sinks.finish(jobs.hourly_means(message_stream(spark, folder), f"{root}/table", f"{root}/checkpoint"))
    return jobs.read_hourly_means(spark, f"{root}/table")


def stream_dedupe_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of each distinct message once, with repeats suppressed in the stream."""
    root = run_folder(spark, "dedupe")
    sinks.finish(jobs.deduplicated_readings(message_stream(spark, folder), f"{root}/readings", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/readings")


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The latest reading per sensor and metric, merged micro-batch by micro-batch."""
    root = run_folder(spark, "latest")
    sinks.finish(jobs.latest_state(message_stream(spark, folder), f"{root}/table", f"{root}/checkpoint"))
    return jobs.read_latest_state(spark, f"{root}/table")


def stream_watermarked_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly windows on period time, emitted once the watermark passes them."""
    root = run_folder(spark, "windows")
    sinks.finish(jobs.watermarked_windows(message_stream(spark, folder), f"{root}/windows", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/windows")


def stream_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """The PM2.5 site comparison kept up to date by a stream, read as a finished report."""
    root = run_folder(spark, "report")
    sinks.finish(jobs.site_report(message_stream(spark, folder), table(spark, folder, "sites"),
                          f"{root}/table", f"{root}/checkpoint"))
    return jobs.read_site_report(spark, f"{root}/table")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the topic into clean readings and quarantined messages; return the quarantine."""
    root = run_folder(spark, "quarantine")
    sinks.finish(jobs.quarantine_split(message_stream(spark, folder), f"{root}/readings", f"{root}/quarantine",
                               f"{root}/checkpoint"))
    return sinks.read_batch_log(spark, f"{root}/quarantine", jobs.QUARANTINE_LOG).drop("batch_id")


def upsert_latest_readings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the topic's readings, micro-batch by micro-batch, into a table keyed by identity.

    Returns the merged table: one row per sensor, start time and metric,
    from the newest message that brought it.
    """
    root = run_folder(spark, "upsert")
    sinks.finish(jobs.upsert_readings(message_stream(spark, folder, max_files_per_trigger), f"{root}/table",
                              f"{root}/checkpoint"))
    return jobs.read_upserted(spark, f"{root}/table")
