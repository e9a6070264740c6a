"""Ordered scans over large groups, split into chunks so no group lands in one task.

Gaps, runs and sessions need each row's predecessor in time order within a
group (a sensor, a sensor and metric, a topic partition).  A plain window
partitioned by the group would send a hot sensor -- possibly a third of all
rows -- to a single task.  Here each group is cut into chunks of its ordering
column (days of a timestamp, ranges of an offset); windows run per chunk,
and the chunk boundaries are stitched through a small per-chunk summary whose
size depends on the time span, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def day_chunk(ts: Column) -> Column:
    """Chunk a timestamp-ordered group by UTC day."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400))


def range_chunk(x: Column, size: int = 1_000_000) -> Column:
    """Chunk an integer-ordered group into ranges of ``size``."""
    return F.floor(x / F.lit(size))


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``cols``: the predecessor's values.

    ``order`` must be unique within a group and ``chunk`` must be a
    non-decreasing function of it.  The first row of a group gets nulls.
    """
    keys = list(keys)
    carried = [order, *cols]
    chunked = df.withColumn(_CHUNK, chunk)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    inner = chunked.withColumn("_rn", F.row_number().over(w))
    for c in carried:
        inner = inner.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = F.max(F.struct(*[F.col(c) for c in carried])).alias("_last")
    # Aggregated from the window output, which is already partitioned by
    # group and chunk, so the summary needs no shuffle of its own.
    summary = inner.groupBy(*keys, _CHUNK).agg(last)
    ws = Window.partitionBy(*keys).orderBy(_CHUNK)
    summary = summary.select(*keys, _CHUNK, F.lag("_last").over(ws).alias("_prev_last"))
    joined = inner.join(summary, [*keys, _CHUNK], "left")
    for c in carried:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    return joined.drop(_CHUNK, "_rn", "_prev_last", *[f"_lag_{c}" for c in carried])


def with_run_start(df: DataFrame, keys: Sequence[str], order: str, is_start: str, chunk: Column,
                   out: str = "run_start") -> DataFrame:
    """Add ``out``: the ``order`` value of the latest row at or before this one
    whose ``is_start`` flag is true, i.e. the start of the run it belongs to."""
    keys = list(keys)
    chunked = df.withColumn(_CHUNK, chunk)
    start_value = F.when(F.col(is_start), F.col(order))
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = chunked.withColumn("_in_chunk", F.max(start_value).over(w))
    # Aggregated from the window output, so both sides of the join read one shuffle and the rows are made once.
    summary = inner.groupBy(*keys, _CHUNK).agg(F.max("_in_chunk").alias("_chunk_start"))
    ws = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, _CHUNK, F.max("_chunk_start").over(ws).alias("_carry"))
    joined = inner.join(summary, [*keys, _CHUNK], "left")
    return joined.withColumn(out, F.coalesce(F.col("_in_chunk"), F.col("_carry"))).drop(
        _CHUNK, "_in_chunk", "_carry"
    )


def with_runs(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], breaks, chunk: Column,
              out: str = "run_start") -> DataFrame:
    """Add ``out``: the ``order`` value of the first row of the row's run.

    A row starts a new run when it is a group's first row or when
    ``breaks(prev, cur)`` is true, where both are structs of ``order`` and
    ``cols`` for the previous and the current row.  One chunked pass: inside
    a chunk the predecessor comes from ``lag``; for a chunk's first row it
    comes from the previous chunk's last row in a per-chunk summary, which
    is aggregated from the already partitioned window output and also carries
    the latest run start into later chunks.  ``order`` must be unique within
    a group.
    """
    keys = list(keys)
    fields = [order, *cols]
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    row = F.struct(*[F.col(c) for c in fields])
    inner = df.withColumn(_CHUNK, chunk).withColumn("_row", row).withColumn("_rn", F.row_number().over(w))
    inner = inner.withColumn(
        "_inner_start", F.when((F.col("_rn") > 1) & breaks(F.lag("_row").over(w), F.col("_row")), F.col(order))
    ).withColumn("_in_chunk", F.max("_inner_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = inner.groupBy(*keys, _CHUNK).agg(
        F.min("_row").alias("_first"), F.max("_row").alias("_last"), F.max("_inner_start").alias("_inner_max")
    )
    ws = Window.partitionBy(*keys).orderBy(_CHUNK)
    before = F.lag("_last").over(ws)
    first_start = F.when(before.isNull() | breaks(before, F.col("_first")), F.col("_first")[order])
    summary = summary.withColumn("_first_start", first_start)
    latest = F.coalesce(F.col("_inner_max"), F.col("_first_start"))
    summary = summary.select(
        *keys, _CHUNK, "_first_start", F.max(latest).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    joined = inner.join(summary, [*keys, _CHUNK])
    run = F.coalesce(F.col("_in_chunk"), F.col("_first_start"), F.col("_carry"))
    return joined.withColumn(out, run).drop(
        _CHUNK, "_row", "_rn", "_inner_start", "_in_chunk", "_first_start", "_carry"
    )


def with_value_runs(df: DataFrame, keys: Sequence[str], order: str, value: str, chunk: Column,
                    out: str = "run_start") -> DataFrame:
    """Runs of equal ``value``: a row starts a run when its value differs from its predecessor's."""
    return with_runs(df, keys, order, [value], lambda prev, cur: prev[value] != cur[value], chunk, out)


def with_gap_runs(df: DataFrame, keys: Sequence[str], order: str, gap: Column, chunk: Column,
                  out: str = "run_start", step=None) -> DataFrame:
    """Sessions: a row starts a run when it follows its predecessor by more than ``gap``.

    ``step(prev, cur)`` gives the distance between two ``order`` values; by
    default the difference in microseconds of two timestamps.
    """
    step = step or (lambda a, b: F.unix_micros(b) - F.unix_micros(a))
    return with_runs(df, keys, order, [], lambda prev, cur: step(prev[order], cur[order]) > gap, chunk, out)
