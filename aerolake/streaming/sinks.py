"""Stream sinks: console, memory, JSON archive, Parquet and per-batch tables.

``foreachBatch`` sinks write micro-batch ``n`` to its own ``batch_id=n``
folder with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.session import run_folder

ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def run_stream(rows: DataFrame, fmt: str, checkpoint: str, trigger: dict | None = None,
               options: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start a checkpointed stream into sink format ``fmt``.

    ``trigger`` takes DataStreamWriter.trigger arguments, such as
    ``{"processingTime": "30 minutes"}``; by default the stream processes all
    available input and stops.  A restart on the same checkpoint resumes
    after the last committed batch.
    """
    writer = rows.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return _trigger(writer, trigger).start()


def print_rows(rows: Iterator[Row]) -> None:
    """Print rows to the console of the task that holds them, one per line."""
    for row in rows:
        print(*row, sep="\t", flush=True)


def write_console(readings: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print every row of every micro-batch.

    The tasks print their own rows, so on a cluster they are in the executors'
    output and none passes through the driver.
    """
    return write_batches(readings, lambda batch, _: batch.foreachPartition(print_rows), checkpoint, trigger)


def write_memory(readings: DataFrame, name: str, checkpoint: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep all rows seen so far in the table ``name``, cached in the executors' memory.

    The rows are stored beside the checkpoint, batch by batch, so none passes
    through the driver, what doesn't fit in memory is read from there, and a
    restart on the same checkpoint goes on with the same table.
    """
    spark, schema = readings.sparkSession, readings.schema
    checkpoint = (checkpoint or run_folder(spark, "live")).rstrip("/")
    write = batch_log_writer(f"{checkpoint}-rows")

    def show() -> None:
        read_batch_log(spark, f"{checkpoint}-rows", schema).drop("batch_id").createOrReplaceTempView(name)
        # Spark takes the folder with a new batch for the same table and would keep the old rows.
        spark.catalog.uncacheTable(name)
        spark.catalog.cacheTable(name)

    def append(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        show()

    show()
    return write_batches(readings, append, checkpoint, trigger)


def write_archive(readings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append each micro-batch to ``path`` as JSON Lines, times as ``yyyy-MM-dd HH:mm:ss``.

    The file sink's log and the checkpoint make restarts exactly-once.
    """
    writer = (readings.writeStream.format("json").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("timestampFormat", ARCHIVE_TIME_FORMAT))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def write_parquet(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch to ``path`` as Parquet (exactly-once file sink)."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def write_batches(rows: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch and its id to ``fn``."""
    writer = rows.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def finish(query: StreamingQuery) -> None:
    """Wait until a stream has ended, and raise its failure if it had one."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` to ``path/batch_id=n`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def read_batch_log(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of a per-batch log, with their ``batch_id``.

    A stream that saw no input wrote no batch; with ``schema`` given, its
    log then reads as an empty table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))


def read_archive(spark: SparkSession, table_or_path: str, schema=schemas.READINGS) -> DataFrame:
    """Typed readings of an archive: a registered table name, or a JSON Lines folder.

    ``schema`` may follow another layout, such as the older archiver's
    text columns.
    """
    if "/" not in table_or_path and ":" not in table_or_path and spark.catalog.tableExists(table_or_path):
        return spark.table(table_or_path)
    return spark.read.schema(schema).option("timestampFormat", ARCHIVE_TIME_FORMAT).json(table_or_path)


# Column layout of archives written by this package.
READINGS_COLUMNS_DDL = "sensor_id INT, from_time TIMESTAMP, until_time TIMESTAMP, metric STRING, value FLOAT"
# Column layout of archives written with the older names, id and value kept as text.
LEGACY_COLUMNS_DDL = "key STRING, fromTime TIMESTAMP, untilTime TIMESTAMP, name STRING, value STRING"


def register_archive(spark: SparkSession, database: str, table: str, path: str,
                     database_location: str | None = None, columns: str = READINGS_COLUMNS_DDL) -> DataFrame:
    """Declare a typed table over a JSON archive folder; files are not moved.

    ``columns`` is the table's column list (DDL); the default is the readings
    layout.  Creates the database when absent; a table that
    exists is pointed at ``path``.  New
    files in the folder become visible after the table is refreshed.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) "
        f"USING json OPTIONS (timestampFormat '{ARCHIVE_TIME_FORMAT}') LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE `{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")
