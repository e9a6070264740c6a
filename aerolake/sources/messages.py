"""The message topic: read from Kafka, or from a landed (Parquet) copy.

Consumers only rely on the two-column ``(key, value)`` binary frame, plus the
broker metadata columns (topic, partition, offset, timestamp) where a job
needs them.  Kafka needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolake import schemas

TOPIC = "sensor"


def read_kafka(spark: SparkSession, servers: str, topic: str = TOPIC, streaming: bool = True,
               options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset.

    Pass ``maxOffsetsPerTrigger`` in ``options`` to bound micro-batch size.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_landed(spark: SparkSession, path: str, streaming: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed copy of the topic stored as Parquet.

    ``path`` is a Parquet file or a folder of Parquet files.  As a stream, the
    fixed message schema is applied and each new file is read once.
    """
    if not streaming:
        return spread(spark.read.schema(schemas.MESSAGES).parquet(path))
    return stream_table(spark, path, schemas.MESSAGES, max_files_per_trigger)


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file, or a folder of them, as a stream that reads each file once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the input has fewer splits than cores.

    Parsing documents is the costly step; a landed copy held in a few
    unsplittable files would otherwise be parsed by a few tasks.  Inputs that
    already have enough splits are returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def key_value(messages: DataFrame) -> DataFrame:
    """The two-column message frame every parser consumes."""
    return messages.select("key", "value")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lies."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()
