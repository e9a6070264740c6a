"""Tables that grow part by part, each part all or nothing and at most once.

A part is written beside the table and then renamed into it, so readers and
streams over the folder see it whole or not at all, and a part that is there is
never written again.  A job that is repeated after a failure looks which parts
exist and goes on from there, whatever became of its checkpoint.  The file
system must rename folders atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _place(spark: SparkSession, path: str):
    """A path and its file system, whatever store it is in."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def part_names(spark: SparkSession, table: str) -> set[str]:
    """The names of a table's parts; none if there is no table yet."""
    place, files = _place(spark, table)
    if not files.exists(place):
        return set()
    return {status.getPath().getName() for status in files.listStatus(place) if status.isDirectory()}


def add_part(rows: DataFrame, table: str, name: str, options: dict | None = None) -> bool:
    """Write ``rows`` as part ``name`` of a Parquet table; nothing happens if it has that part.

    Returns whether the part was added.  Of two writers of one part, one wins.
    """
    spark = rows.sparkSession
    target, files = _place(spark, f"{table.rstrip('/')}/{name}")
    if files.exists(target):
        return False
    staged = f"{table.rstrip('/')}-staged/{name}-{uuid.uuid4().hex}"
    rows.write.options(**(options or {})).parquet(staged)
    files.mkdirs(target.getParent())
    # Renaming onto an existing folder would move the part into it.
    return not files.exists(target) and bool(files.rename(_place(spark, staged)[0], target))


def read_parts(spark: SparkSession, table: str, schema: T.StructType | str, names: set[str] | None = None) -> DataFrame:
    """The rows of all parts, or of those in ``names``; an empty table if there are none."""
    chosen = part_names(spark, table) if names is None else names
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table.rstrip('/')}/{name}" for name in sorted(chosen)))


def stream_parts(spark: SparkSession, table: str, schema: T.StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a stream that gives every part once, those added later included."""
    place, files = _place(spark, table)
    files.mkdirs(place)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table)


def add_derived_parts(spark: SparkSession, source: str, schema: T.StructType | str, derived: str,
                      derive: Callable[[DataFrame], DataFrame], options: dict | None = None) -> None:
    """Give ``derived`` a part, made by ``derive``, for every part of ``source`` that it doesn't have yet.

    Called before and after a part is added, it also makes up for a job that
    stopped between the two tables.
    """
    for name in sorted(part_names(spark, source) - part_names(spark, derived)):
        add_part(derive(read_parts(spark, source, schema, {name})), derived, name, options)
