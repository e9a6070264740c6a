"""Turn a raw document table into a training corpus, stage by stage.

Toxic documents go, then near duplicates, passages that repeat earlier text,
and documents that hold benchmark items; the rest is mixed to the sources'
target weights.  Each stage reads what the one before it has written.

All stages take null and repeated ids, null and empty texts, empty tables and
further columns; what each of them does with odd rows is said where it is
defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.decontaminate import drop_leaks
from aerolake.llm.mixing import apply_mix
from aerolake.llm.repeats import trim_repeats
from aerolake.llm.simhash import keep_one_per_group
from aerolake.llm.tables import stored
from aerolake.llm.toxicity import drop_toxic
from aerolake.sources.tables import read_table


# Texts go to Python so many at a time: long ones would otherwise fill an executor that runs several tasks.
TEXTS_AT_A_TIME = 500


def in_small_batches(spark: SparkSession) -> SparkSession:
    """Bound what the session hands to Python at once; this stays in force, as stages are written later."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)
    return spark


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the weakly supervised classifier calls toxic."""
    return drop_toxic(in_small_batches(spark), docs, folder)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return keep_one_per_group(in_small_batches(spark), docs, folder)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes and more that an earlier document, or the same one, already has."""
    return trim_repeats(in_small_batches(spark), docs, folder)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(in_small_batches(spark), docs, folder)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents, and how often each is read, by the sources' target weights."""
    return apply_mix(in_small_batches(spark), docs, folder)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; returns the mixed corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
