"""The streaming jobs: each starts one checkpointed query and returns it.

Inputs are streaming DataFrames of the topic (``key``, ``value`` and the
broker columns); outputs go to folders given as arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators import sites as S
from aerolake.operators.history import IDENTITY
from aerolake.operators.quality import checked_periods
from aerolake.operators.readings import explode_values, flatten_readings, is_clean
from aerolake.sources.merged import merge_rows, read_merged
from aerolake.streaming import sinks


def console_readings(messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Flatten the topic and print every micro-batch to the console."""
    return sinks.write_console(flatten_readings(messages), checkpoint, trigger)


def print_and_keep(capture: str):
    """A ``foreachBatch`` function that prints every row of a batch and keeps a copy."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.foreachPartition(sinks.print_rows)
            batch.write.mode("overwrite").parquet(sinks.batch_folder(capture, batch_id))
        finally:
            batch.unpersist()

    return run


def console_readings_kept(messages: DataFrame, capture: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Print every micro-batch of readings and keep what was printed under ``capture``."""
    return sinks.write_batches(flatten_readings(messages), print_and_keep(capture), checkpoint, trigger)


def archive_readings(messages: DataFrame, archive: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the topic's readings to a JSON Lines archive folder."""
    return sinks.write_archive(flatten_readings(messages), archive, checkpoint, trigger)


def live_readings(messages: DataFrame, name: str, checkpoint: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep all readings seen so far in the memory table ``name``."""
    return sinks.write_memory(flatten_readings(messages), name, checkpoint, trigger)


def hourly_means(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain hourly count and mean per sensor and metric, late messages included.

    A stateful aggregation in update mode: each batch merges the changed
    hours' new totals into the table, which is kept by day.  Counts only grow,
    so of two totals for an hour, that over more readings is the newer.
    """
    rows = flatten_readings(messages).where(is_clean())
    agg = rows.groupBy("sensor_id", "metric", F.date_trunc("hour", "from_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("value").cast("double")).alias("total")
    )
    return sinks.write_batches(agg, merger(table, HOURLY_TABLE, HOURLY_KEYS, ["readings"], day_of("hour")), checkpoint, trigger,
                               output_mode="update")


def merger(table: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str], range_of: Column):
    """A ``foreachBatch`` function that merges every micro-batch into a table with one row for each key."""
    def merge(batch: DataFrame, _: int) -> None:
        merge_rows(batch, table, schema, keys, order, range_of)

    return merge


def day_of(time: str) -> Column:
    return F.date_format(time, "yyyy-MM-dd")


HOURLY_KEYS = ("sensor_id", "metric", "hour")
HOURLY_TABLE = T.StructType([
    T.StructField("sensor_id", T.IntegerType()), T.StructField("metric", T.StringType()),
    T.StructField("hour", T.TimestampType()), T.StructField("readings", T.LongType()),
    T.StructField("total", T.DoubleType()),
])
LATEST_TABLE = T.StructType([
    T.StructField("sensor_id", T.IntegerType()), T.StructField("metric", T.StringType()),
    T.StructField("from_time", T.TimestampType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.FloatType()), T.StructField("until_time", T.TimestampType()),
])
UPSERT_TABLE = T.StructType([
    T.StructField("sensor_id", T.IntegerType()), T.StructField("from_time", T.TimestampType()),
    T.StructField("metric", T.StringType()), T.StructField("until_time", T.TimestampType()),
    T.StructField("value", T.FloatType()), T.StructField("version", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
])
QUARANTINE_LOG = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()), T.StructField("reason", T.StringType()),
])


def report_table_schema(sites_count: int) -> T.StructType:
    fields = [T.StructField("bucket", T.TimestampType())]
    for i in range(sites_count):
        fields += [T.StructField(f"t{i}", T.DoubleType()), T.StructField(f"n{i}", T.LongType())]
    return T.StructType(fields)


def read_hourly_means(spark, table: str) -> DataFrame:
    return read_merged(spark, table, HOURLY_TABLE).select(*HOURLY_KEYS, "readings", (F.col("total") / F.col("readings")).alias("mean"))


def message_id(key, value):
    """A SHA-256 identity of a message's exact key and value bytes (nulls distinct from empty)."""
    return F.sha2(F.to_json(F.struct(F.base64(key).alias("k"), F.base64(value).alias("v"))), 256)


def deduplicated_readings(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Drop repeated messages (equal key and value bytes), then append their readings.

    The seen-message ids live in the checkpointed state, so repeats are
    suppressed across batches and restarts.
    """
    unique = messages.withColumn("_msg", message_id(F.col("key"), F.col("value"))).dropDuplicates(["_msg"])
    return sinks.write_parquet(flatten_readings(unique), path, checkpoint, trigger)


LATEST_ORDER = ("from_time", "timestamp", "partition", "offset", "value")
# Sensors report at about the same times, so most batches touch all ranges of the latest readings.
LATEST_RANGES = 16


def latest_state(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch's latest reading per sensor and metric into a state table.

    The table holds one row per sensor and metric, whatever the order of the
    batches, and replays change nothing.
    """
    rows = flatten_readings(messages, keep=("timestamp", "partition", "offset")).where(is_clean())
    sensors = F.pmod(F.hash("sensor_id"), F.lit(LATEST_RANGES)).cast("string")
    return sinks.write_batches(rows, merger(table, LATEST_TABLE, ["sensor_id", "metric"], LATEST_ORDER, sensors), checkpoint, trigger)


def read_latest_state(spark, table: str) -> DataFrame:
    return read_merged(spark, table, LATEST_TABLE).select("sensor_id", "metric", "from_time", "until_time", "value")


def watermarked_windows(messages: DataFrame, path: str, checkpoint: str, delay: str = "2 hours",
                        window: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Hourly windows on period time with a watermark; each window is emitted once.

    Rows whose period is older than the watermark when they arrive are dropped.
    """
    rows = flatten_readings(messages).where(is_clean()).withWatermark("from_time", delay)
    agg = rows.groupBy(F.window("from_time", window).alias("w"), "sensor_id", "metric").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(F.col("value").cast("double")).alias("mean")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "sensor_id", "metric", "readings", "mean")
    return sinks.write_parquet(agg, path, checkpoint, trigger)


def site_report(messages: DataFrame, sites, table: str, checkpoint: str, metric: str = "PM25",
                start: str = S.DAY_START, end: str = S.DAY_END, report_sites: Sequence[str] = S.REPORT_SITES,
                catch_all: str = S.CATCH_ALL, trigger: dict | None = None) -> StreamingQuery:
    """Keep the site comparison's per-bucket sums up to date as messages arrive."""
    picked = S.report_readings(flatten_readings(messages), metric, start, end)
    labelled = S.report_labels(S.label_sites(picked, sites), report_sites, catch_all)
    wide = S.wide_sums(S.bucket_values(labelled), S.report_layout(report_sites, catch_all))
    schema = report_table_schema(len(S.report_layout(report_sites, catch_all)))
    counts = [name for name in schema.names if name.startswith("n")]
    return sinks.write_batches(wide, merger(table, schema, ["bucket"], counts, day_of("bucket")), checkpoint, trigger, output_mode="update")


def read_site_report(spark, table: str, report_sites: Sequence[str] = S.REPORT_SITES,
                     catch_all: str = S.CATCH_ALL) -> DataFrame:
    """The finished report from the stream's table: complete buckets, ordered."""
    layout = S.report_layout(report_sites, catch_all)
    return S.complete_rows(read_merged(spark, table, report_table_schema(len(layout))), layout).orderBy("bucket", "site")


def quarantine_split(messages: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Send clean messages' readings to one sink and bad messages, with reasons, to another.

    Each body is parsed once, and only its current period is kept while both sinks are written.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad = batch.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "reason")
            bad.write.mode("overwrite").parquet(sinks.batch_folder(quarantine_path, batch_id))
            good = explode_values(batch.where(F.col("reason").isNull()))
            good.write.mode("overwrite").parquet(sinks.batch_folder(readings_path, batch_id))
        finally:
            batch.unpersist()

    return sinks.write_batches(checked_periods(messages), split, checkpoint, trigger)


def upsert_readings(messages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of positioned readings into a table keyed by identity.

    The newest message wins, whatever the order of the batches.  The table is
    kept by day, so a batch rewrites only the days it has news for.
    """
    rows = (flatten_readings(messages, keep=("timestamp", "partition", "offset")).withColumnRenamed("timestamp", "version")
            .dropna(subset=IDENTITY))
    order = ["version", "partition", "offset", "value"]
    return sinks.write_batches(rows, merger(table, UPSERT_TABLE, IDENTITY, order, day_of("from_time")), checkpoint, trigger)


def read_upserted(spark, table: str) -> DataFrame:
    """The merged readings table: one row per sensor, start time and metric."""
    return read_merged(spark, table, UPSERT_TABLE).select("sensor_id", "from_time", "metric", "until_time", "value", "version")
