"""Tables that hold one current row for each key and take in batches of newer rows.

Rows lie in ranges.  A batch rewrites the ranges in which it changes a row and
leaves the others alone, so a reader finds every key once and merges nothing.
A new version of the table is a small list that names the current folder of
each range.  It appears in one step, after its data: readers see a batch whole
or not at all, and a job that stops midway leaves the table as it was.

One writer at a time is assumed, as a stream is.  Folders that a newer version
replaced stay for readers that have begun; ``replaced_folders`` names them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sources.parts import add_part, part_names, read_parts

VERSION = "range string, folder string"


def current_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder that holds each range's current rows, by range."""
    versions = part_names(spark, f"{table}/versions")
    if not versions:
        return {}
    return {r["range"]: r["folder"] for r in read_parts(spark, f"{table}/versions", VERSION, {max(versions)}).collect()}


def replaced_folders(spark: SparkSession, table: str) -> set[str]:
    """Folders of earlier versions that no current range lies in; they may be removed once nobody reads them."""
    every = {r["folder"] for r in read_parts(spark, f"{table}/versions", VERSION).select("folder").distinct().collect()}
    return every - set(current_folders(spark, table).values())


def _read(spark: SparkSession, table: str, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table}/data/{folder}" for folder in sorted(folders)))


def read_merged(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's current rows, one for each key; none if nothing was merged yet."""
    return _read(spark, table, list(current_folders(spark, table).values()), schema)


def merge_rows(rows: DataFrame, table: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str],
               range_of: Column) -> int:
    """Merge ``rows`` into the table and return how many ranges changed.

    For every key the row greatest in ``order``, then in the other columns,
    stays (nulls are lowest), so batches may come in any order, and a batch
    that comes again changes nothing.  ``range_of`` gives a key's range as text;
    it may use only key columns.  Choose it so that a batch touches few ranges.
    """
    spark = rows.sparkSession
    payload = [*order, *(c for c in schema.names if c not in keys and c not in order)]

    def newest(candidates: DataFrame) -> DataFrame:
        best = F.max(F.struct(*payload, "known")).alias("best")
        return candidates.groupBy(*keys).agg(best).select(*keys, "best.*")

    batch = newest(rows.select(*schema.names).to(schema).withColumn("known", F.lit(False))).withColumn("range", range_of).persist()
    merged = None
    try:
        before = current_folders(spark, table)
        touched = [r["range"] for r in batch.select("range").distinct().collect()]
        held = _read(spark, table, [before[name] for name in touched if name in before], schema)
        # Equal rows differ in "known" only: the stored one is the greater and wins.
        merged = newest(held.withColumn("known", F.lit(True)).unionByName(batch.drop("range")))
        merged = merged.withColumn("range", range_of).persist()
        changed = [r["range"] for r in merged.where(~F.col("known")).select("range").distinct().collect()]
        if not changed:
            return 0
        name = uuid.uuid4().hex
        (merged.where(F.col("range").isin(changed)).select(*schema.names, "range").hint("rebalance", "range")
         .write.partitionBy("range").parquet(f"{table}/data/{name}"))
    finally:
        batch.unpersist()
        if merged is not None:
            merged.unpersist()
    after = before | {r: f"{name}/range={r}" for r in changed}
    number = max(map(int, part_names(spark, f"{table}/versions")), default=0) + 1
    if not add_part(spark.createDataFrame(sorted(after.items()), VERSION).coalesce(1), f"{table}/versions", f"{number:012d}"):
        raise RuntimeError(f"another writer changed {table}")
    return len(changed)
