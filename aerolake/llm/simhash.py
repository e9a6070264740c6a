"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 * r`` bits have a fingerprint
halfway between them, at most ``r`` bits from each.  So every fingerprint is
filed under all variants within ``r`` bits, and near ones meet under a shared
variant without comparing all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.tables import stored
from aerolake.sources.tables import read_table

BITS = 64
SEED = 42
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero without words.

    A-Z are lower-cased and words are joined by one space.  A text shorter
    than a shingle is one shingle.  A bit is set if more than half of the
    shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, BLOCK):
        part = words[at:min(at + BLOCK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text: str = "text", shingle_words: int = 3, name: str = "simhash") -> DataFrame:
    """Add a text column's SimHash as a signed 64-bit integer; null counts as empty."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(name, hashed(F.col(text)))


def near_pairs(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``simhash``) that differ in at most ``max_bits`` bits.

    ``max_bits`` must be even.  Fingerprints that share a variant differ in at
    most ``max_bits`` bits from each other, so it is enough to link each one
    to the smallest under that variant: this joins the same fingerprints as
    all pairs would.  A variant gathers at most as many fingerprints as a ball
    of half the distance holds (65 for two bits).  Returns ``a`` and ``b``
    once per link, each checked against the distance.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both halves of the distance are equal")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in flips))
    filed = (fingerprints.select("simhash").distinct()
             .select("simhash", F.explode(masks).alias("flip"))
             .select(F.col("simhash").bitwiseXOR(F.col("flip")).alias("variant"), "simhash"))
    met = (filed.groupBy("variant").agg(F.collect_list("simhash").alias("members")).where(F.size("members") > 1)
           .select(F.array_min("members").alias("a"), F.explode("members").alias("b")))
    return met.where("a <> b").distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small bit distances.

    Returns ``key``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest key that can be reached over links of at
    most ``max_bits`` differing bits, the document itself included.  Equal
    fingerprints are always in one group; null and empty texts have
    fingerprint zero and group like any other.  Null keys never name a group
    unless all its keys are null.
    """
    hashed = stored(with_simhash(docs.select(key, text), text, shingle_words).drop(text), "simhash")
    firsts = hashed.groupBy("simhash").agg(F.min(key).alias("first"))
    linked = connected_components(near_pairs(firsts, max_bits))
    placed = stored(firsts.join(linked, F.col("simhash") == F.col("node"), "left")
                    .select("simhash", "first", F.coalesce("component", "simhash").alias("component")), "simhash-groups")
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(names, "component").select("simhash", "component_id")
    return hashed.join(groups, "simhash").select(
        key, F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    Repeated rows become one row.  A document without an id stays only if no
    document with an id is in its group.  All columns of ``docs`` are kept.
    """
    row = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"),
                   F.xxhash64(*(docs[f"`{c}`"] for c in docs.columns)).alias("content"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), "text"), "row")
    kept = stored(groups.where("row = component_id").groupBy("row").count(), "kept")
    chosen = docs.join(kept, row == kept["row"], "left_semi")
    return chosen if kept.where("count > 1").isEmpty() else chosen.dropDuplicates()
