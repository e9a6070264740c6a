"""Tables with one row for each key: merging in any order, replays, and ranges that stay untouched."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.sources.merged import current_folders, merge_rows, read_merged, replaced_folders

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("version", T.IntegerType()),
                       T.StructField("value", T.StringType())])
BATCHES = [
    [(1, 1, "a"), (2, 1, "b"), (11, 1, "c"), (2, 1, "b")],
    [(1, 3, "d"), (1, 2, "e"), (12, 1, None)],
    [(2, 0, "old"), (12, 1, "f"), (21, None, "g")],
]
NEWEST = [(1, 3, "d"), (2, 1, "b"), (11, 1, "c"), (12, 1, "f"), (21, None, "g")]


def merge(spark, table, rows):
    tens = F.floor(F.col("id") / 10).cast("string")
    return merge_rows(spark.createDataFrame(rows, SCHEMA), table, SCHEMA, ["id"], ["version"], tens)


def rows_of(spark, table):
    return sorted(map(tuple, read_merged(spark, table, SCHEMA).collect()))


def test_any_order_of_batches_gives_the_newest_rows(spark, scratch):
    for order in itertools.permutations(range(3)):
        table = os.path.join(scratch, "-".join(map(str, order)))
        assert rows_of(spark, table) == []
        for i in order:
            merge(spark, table, BATCHES[i])
        assert rows_of(spark, table) == NEWEST


def test_replays_and_stale_rows_write_nothing(spark, scratch):
    assert [merge(spark, scratch, batch) for batch in BATCHES] == [2, 2, 2]
    before = current_folders(spark, scratch)
    assert [merge(spark, scratch, batch) for batch in [*BATCHES, []]] == [0, 0, 0, 0]
    assert current_folders(spark, scratch) == before


def test_only_ranges_with_news_are_rewritten(spark, scratch):
    merge(spark, scratch, BATCHES[0])
    first = current_folders(spark, scratch)
    assert merge(spark, scratch, [(1, 1, "a"), (11, 2, "new")]) == 1
    second = current_folders(spark, scratch)
    assert second["0"] == first["0"] and second["1"] != first["1"]
    assert replaced_folders(spark, scratch) == {first["1"]}


def test_data_of_a_stopped_merge_is_not_read(spark, scratch):
    merge(spark, scratch, BATCHES[0])
    held = rows_of(spark, scratch)
    spark.createDataFrame([(1, 9, "half")], SCHEMA).write.parquet(f"{scratch}/data/stopped/range=0")
    assert rows_of(spark, scratch) == held
