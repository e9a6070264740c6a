"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash in a fixed fraction of the hash range, by
default half of it.  Its size
follows the document's, so the share of common hashes tells how much of one
text is in another even when their lengths differ greatly, and the sketch of
several texts together is the union of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.tables import range_bounds, with_range_bucket
from aerolake.sources.tables import read_table

SHINGLE_WORDS = 5
FRACTION = 0.5


def with_sketch(df: DataFrame, text: str, name: str, shingle_words: int = SHINGLE_WORDS,
                fraction: float = FRACTION) -> DataFrame:
    """Add the sorted sketch of a text column: its distinct shingle hashes in the lowest ``fraction`` of the range.

    A text shorter than a shingle is one shingle, and a text with words keeps
    at least its lowest hash, so only texts without words have empty sketches.
    """
    words, hashes = f"{name}_words", f"{name}_hashes"
    hashed = (df.withColumn(words, F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
              .withColumn(words, F.transform(words, lambda w: F.xxhash64(w)))
              .withColumn(hashes, F.transform(
                  F.slice(words, 1, F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))),
                  lambda _, i: F.xxhash64(F.slice(words, i + 1, shingle_words)))))
    highest = int(fraction * 2**64) - 2**63 - 1
    low = F.filter(hashes, lambda h: h <= highest)
    least = F.when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(F.slice(hashes, 1, 1))
    return (hashed.withColumn(name, F.array_sort(F.array_distinct(F.concat(low, least))))
            .drop(words, hashes))


def as_text(sketch: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Common hashes as a share of all hashes of both sketches; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def containment(a: Column, b: Column) -> Column:
    """Share of the first sketch's hashes that the second has; 1 if the first is empty."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def with_next(docs: DataFrame, key: str, columns: list[str], rows_per_bucket: int = 2000) -> DataFrame:
    """Add ``next_<column>`` from the row with the next higher ``key``; after the last comes the first.

    Rows are dealt into ranges of the key, and each range also gets the first
    row of the following one, so no task sees the whole table.  Rows of equal
    key are ordered by ``columns``.  Rows without a key follow one another, and
    the last of them has no next row.
    """
    bounds = range_bounds(docs, key, rows_per_bucket)
    placed = with_range_bucket(docs, key, bounds, "range").withColumn("borrowed", F.lit(False))
    # Ranges are cut by keys as doubles, which can't tell very large ids apart, so each range's first key is looked up.
    lows = {r["range"]: r["low"] for r in placed.where("range >= 0").groupBy("range").agg(F.min(key).alias("low")).collect()}
    if lows:
        firsts = placed.where(F.col(key).isin(list(lows.values()))).withColumn("borrowed", F.lit(True))
        before = dict(zip(sorted(lows), [max(lows), *sorted(lows)]))
        gaps = {r: b for r, b in before.items() if b != r - 1}
        wrapped = F.col("range") - 1
        for each, previous in gaps.items():
            wrapped = F.when(F.col("range") == each, previous).otherwise(wrapped)
        placed = placed.unionByName(firsts.withColumn("range", wrapped.cast("int")))
    order = Window.partitionBy("range").orderBy("borrowed", key, *columns)
    ahead = placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return ahead.where(~F.col("borrowed")).drop("range", "borrowed")


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", fraction: float = FRACTION) -> DataFrame:
    """Fingerprint every text and an edited version of it, to see how likeness falls with edits.

    The edited text has its last quarter of code points replaced by as many
    from the start of the next document.  Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, the
    resemblance of the text's sketch to the edited text's (``near_edited``)
    and to the next document's (``near_next``), and the share of the
    text that the edited one contains (``kept_share``).  A null text is empty.
    Sketches hold ``fraction`` of the shingle hashes; with 1 all shares are exact.
    """
    plain = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    # Sketches are larger than their texts, so only texts are shuffled.
    paired = with_next(plain, "key", ["body"])
    quarter = F.floor(F.length("body") / 4).cast("int")
    edited = F.concat(F.substring("body", F.lit(1), F.length("body") - quarter),
                      F.substring(F.coalesce("next_body", F.lit("")), F.lit(1), quarter))
    sketched = paired.withColumn("edited", edited)
    for column, name in (("body", "sketch"), ("edited", "edited_sketch"), ("next_body", "next_sketch")):
        sketched = with_sketch(sketched, column, name, fraction=fraction)
    return sketched.select(
        F.col("key").alias(key), F.length("body").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        F.when(F.col("next_body").isNull(), 0.0).otherwise(resemblance(F.col("sketch"), F.col("next_sketch"))).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_share"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch every text of the ``documents`` table, its edited version, and their likeness."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
