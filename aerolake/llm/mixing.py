"""Mixing sources to target weights by weighted sampling without replacement.

Each source has a budget of words.  Whole passes (epochs) over a source come
first; the rest of the budget is filled with documents in the order of
Efraimidis-Spirakis keys, so a document's chance to be among them rises with
its quality weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.tables import WORD, stored
from aerolake.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 42


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_epochs`` times its own size.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code point order, null last, weigh ``weights``, repeated.  What a capped
    source can't hold is shared among the others by weight.  With sources
    sorted by the share at which they fill up, those capped form a prefix, so
    running sums over the (short) list of sources settle all targets at once.
    Adds ``target``; the targets sum to the total size.
    """
    listed = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    filled = (listed.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    # The level of the first source that isn't capped holds for it and all later ones.
    levelled = filled.withColumn("level", level).withColumn(
        "shared", F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "rank", "level"))).over(everything))
    return levelled.select("source", "source_size", F.when(
        F.col("shared").isNull() | (F.col("full_at") <= F.col("shared.level")), F.col("cap"))
        .otherwise(F.col("weight") * F.col("shared.level")).alias("target"))


def quality_weight(text: Column) -> Column:
    """A document's weight in (0, 1]: the share of plain words among its words, at least 0.05."""
    words = F.regexp_count(text, F.lit(WORD))
    plain = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?+(?![^\x20\x09-\x0D])"))
    return F.greatest(F.lit(0.05), F.coalesce(plain / F.nullif(words, F.lit(0)), F.lit(0.05)))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
        slices: int = 1024) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns ``key``, ``size`` (its words), ``source_size``, ``target`` (its
    source's, in words), ``copies`` and ``taken`` (words the mix takes from
    it, repeats counted).  A source whose target is ``e`` times its size plus a
    rest gives all its documents ``e`` times, and then documents in key order
    until the rest is filled; the last one is taken if at least half of it
    fits.  Keys come from a hash of ``key`` and ``seed``, so reruns agree.

    The order within a source is cut into ``slices`` ranges of the key.
    Running totals over ranges, then within each range, replace one sort of
    the whole source.  Null and empty texts have size 0 and are never taken;
    a null source is a source of its own.
    """
    chance = (F.xxhash64(F.lit(seed), key).cast("double") / 2.0**64 + 0.5)
    drawn = F.pow(F.greatest(F.least(chance, F.lit(1 - 1e-12)), F.lit(1e-12)), 1 / quality_weight(F.col(text)))
    sized = stored(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"), drawn.alias("drawn"))
        .withColumn("slice", F.floor((1 - F.col("drawn")) * slices)), "mix")

    per_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    targets = source_targets(per_slice.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_epochs)
    plan = (starts.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
            .select(F.col("s.source").alias("of"), F.col("slice").alias("at"), "before", "source_size", "target"))

    within = Window.partitionBy("source", "slice").orderBy(F.desc("drawn"), "key")
    placed = (sized.join(plan, F.expr("source <=> of AND slice = at"))
              .withColumn("upto", F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    more = ((F.col("upto") - F.col("size") / 2 <= rest) & (F.col("size") > 0) & (rest > 0)).cast("long")
    copies = F.when(F.col("size") > 0, F.least(epochs + more, F.lit(max_epochs))).otherwise(0)
    return (placed.withColumn("copies", copies.cast("long"))
            .select(F.col("key").alias(key), "size", F.col("source_size").cast("long").alias("source_size"), "target",
                    "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources of the ``documents`` table by weights 5, 2, 1 with at most three epochs."""
    return mix(read_table(spark, folder, "documents"))


def apply_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus: every chosen document with its number of ``copies`` in the mix and the words ``taken``.

    Ids may be null or repeated; equal rows are chosen together.  Documents
    without words are never chosen.  Columns of ``docs`` that are called like an
    added one are replaced.
    """
    kept = docs.drop("copies", "taken")
    row = F.xxhash64(*(kept[c] for c in ("doc_id", "source", "text")))
    chosen = mix(docs.select(row.alias("row"), "source", "text"), "row").where("copies > 0")
    chosen = chosen.groupBy("row").agg(F.max("copies").alias("copies"), F.max("taken").alias("taken"))
    return kept.join(chosen, row == chosen["row"]).select(*(kept[f"`{c}`"] for c in kept.columns), "copies", "taken")
