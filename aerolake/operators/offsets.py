"""Which records of a topic are known, kept as ranges of offsets.

Offsets are grouped in blocks, so a busy partition is spread over many keys
and each of them holds a bounded number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD = ["topic", "partition", "offset"]
BLOCK = 1 << 20
_KEYS = ["topic", "partition", "block"]
RANGES_SCHEMA = "topic string, partition int, block long, first long, last long"
# Joins sorted ranges that overlap or touch.
_MERGED = """aggregate(array_sort(ranges), CAST(array() AS array<struct<first: long, last: long>>), (done, next) ->
    IF(size(done) > 0 AND done[size(done) - 1].last + 1 >= next.first,
       concat(slice(done, 1, size(done) - 1), array(named_struct('first', done[size(done) - 1].first,
                                                                 'last', greatest(done[size(done) - 1].last, next.last)))),
       concat(done, array(next))))"""


def _block():
    return F.expr(f"offset div {BLOCK}").alias("block")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The unbroken ranges of offsets in ``records``, which hold no record twice."""
    placed = records.select(*RECORD, _block())
    run = F.col("offset") - F.row_number().over(Window.partitionBy(*_KEYS).orderBy("offset"))
    return (placed.withColumn("run", run).groupBy(*_KEYS, "run")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("run"))


def unknown_records(records: DataFrame, known: DataFrame) -> DataFrame:
    """The records outside all ``known`` ranges, each once."""
    ranges = known.groupBy(*_KEYS).agg(F.collect_list(F.struct("first", "last")).alias("ranges")).select(
        *_KEYS, F.expr(_MERGED).alias("ranges"))
    placed = records.dropDuplicates(RECORD).withColumn("block", _block())
    inside = F.exists("ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    return placed.join(ranges, _KEYS, "left").where(~F.coalesce(inside, F.lit(False))).select(records.columns)
