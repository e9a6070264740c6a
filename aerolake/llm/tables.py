"""Steps that several operators share: stored intermediate tables and range buckets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import run_folder

FILTER_BITS = 1 << 27
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and read it back.

    Later steps read the files, so a lost executor never makes Spark repeat
    the work behind them, and several readers share one computation.  The
    write's own shuffle files are of no more use then and are removed.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def in_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Within this context, Python functions get rows in batches of about ``size`` bytes, however long the texts are."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES)
        else:
            spark.conf.set(BATCH_BYTES, before)


def range_bounds(df: DataFrame, column: str, rows_per_bucket: int, max_buckets: int = 10_000) -> list:
    """Values of ``column`` that cut the table into ranges of about equal row counts.

    The list has at most ``max_buckets`` values, whatever the table's size;
    every bound is a value that occurs, the first one being the minimum.
    """
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return []
    buckets = max(1, min(max_buckets, -(-n // rows_per_bucket)))
    shares = [i / buckets for i in range(buckets)]
    cuts = df.agg(F.percentile_approx(column, shares, 100 * buckets).alias("cuts"), F.min(column).alias("low")).first()
    return sorted({cuts["low"], *cuts["cuts"]})


def with_range_bucket(df: DataFrame, column: str, bounds: list, name: str) -> DataFrame:
    """Add the index of the range that holds ``column``; null values get -1."""
    if len(bounds) < 2:
        return df.withColumn(name, F.when(F.col(column).isNull(), -1).otherwise(0))
    splits = sorted({float("-inf"), *map(float, bounds[1:]), float("inf")})
    value = f"{name}_value"
    placed = Bucketizer(splits=splits, inputCol=value, outputCol=name, handleInvalid="keep").transform(
        df.withColumn(value, F.col(column).cast("double")))
    return placed.withColumn(name, F.when(F.col(column).isNull(), -1).otherwise(F.col(name).cast("int"))).drop(value)


def key_filters(keys: DataFrame, **conditions: str) -> dict[str, np.ndarray]:
    """For each named condition, a filter of the 64-bit ``key`` values that meet it.

    A filter is a bitmap of fixed size, whatever the table, so it may be sent
    to every task.  It may pass other keys as well, more of them the fuller it
    is: it saves work ahead of an exact step and never decides a result.
    """
    bit = F.expr(f"shiftleft(1L, CAST(pmod(key, {FILTER_BITS}) % 64 AS INT))")
    words = (keys.select(F.shiftright(F.pmod("key", F.lit(FILTER_BITS)), 6).alias("word"),
                         *(F.when(F.expr(condition), bit).otherwise(0).alias(name) for name, condition in conditions.items()))
             .groupBy("word").agg(*(F.bit_or(name).alias(name) for name in conditions)).toArrow())
    filters = {}
    for name in conditions:
        filters[name] = np.zeros(FILTER_BITS // 64, np.int64)
        filters[name][words["word"].to_numpy()] = words[name].to_numpy()
    return filters


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` a filter passes."""
    slot = keys % FILTER_BITS
    return (bits[slot >> 6] >> (slot & 63)) & 1 == 1
