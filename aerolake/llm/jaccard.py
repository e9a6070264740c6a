"""Documents linked by the Jaccard similarity of their word shingles, by set-relation skipping.

The join is exact.  Equal sets are joined as one.  Most sets have too many
shingles that no other set has and are settled by a count.  The others are
filed under their rarest shingles; the sets under one shingle are cut into
bands and blocks by size, and blocks too far apart never meet.  Within a block
one set's overlaps are worked out in full, and those of all sets much like it
follow from them: what they share inside it, plus the few shingles beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.katz import hash_words, slices
from aerolake.llm.tables import stored
from aerolake.sources.tables import broadcast_if_small, read_table

WORDS = 4
PERCENT = 85
# How much of a set must also be found among other sets' first shingles, in percent, before it is looked at further.
EVIDENCE = 10
# Size of a block of sets: its shingles, and as much again for every set as SET_COST of them.
BLOCK = 1 << 20
SET_COST = 256
# Sets at least this like a pivot, in percent, are settled along with it.
CIRCLE = 65
ROWS = 1024


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of hashed words; fewer words are one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(h)].view(np.uint64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((h ^ (h >> np.uint64(32))).view(np.int64))


def shingle_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS) -> DataFrame:
    """Every document's ``shingles`` as sorted 64-bit hashes, their number ``n`` and a ``digest`` that equal sets share.

    A-Z count as lower case.  Null and empty texts have no shingle and a null digest.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            encoded = [(t or "").encode() for t in part["text"]]
            starts, hashes = hash_words(np.frombuffer(b"\n".join([*encoded, b""]), np.uint8))
            ends = np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded]))
            yield pd.DataFrame({"key": part["key"], "shingles": [
                shingle_hashes(w, words) for w in np.split(hashes, ends[:-1])]})

    kind = docs.schema[key].dataType.simpleString()
    sets = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(hashed, f"key {kind}, shingles array<long>")
    return sets.select("key", F.size("shingles").alias("n"), F.when(F.size("shingles") > 0, F.xxhash64("shingles")).alias("digest"),
                       "shingles")


def least_overlap(n: str, percent: int) -> str:
    """SQL for the fewest shingles that a set of ``n`` shares with any set it is linked to."""
    return f"(({n}) * {percent} + 99) div 100"


def with_possible_partners(sets: DataFrame, percent: int) -> DataFrame:
    """The distinct sets that may be linked to another one: ``digest``, ``n`` and ``shingles``.

    Two linked sets share some of their first shingles in hash order: at least
    one, and one more for every ``EVIDENCE`` percent of their size if as many
    more are looked at.  A set of which too many first shingles occur in no
    other set can't have a partner.
    """
    need = least_overlap("n", percent)
    evidence = f"1 + ({{}}) * {EVIDENCE} div 100"
    looked_at = f"CAST(n - {need} + {evidence.format('n')} AS INT)"
    owners = (sets.where("n > 0").select("digest", F.explode(F.expr(f"slice(shingles, 1, {looked_at})")).alias("shingle"))
              .groupBy("shingle").agg(F.min("digest").alias("digest"), F.max("digest").alias("other")))
    lonely = owners.where("digest = other").groupBy("digest").agg(F.count("*").alias("lonely"))
    promising = (sets.where("n > 0").groupBy("digest").agg(F.max("n").alias("n")).join(lonely, "digest", "left")
                 .where(f"{looked_at} - coalesce(lonely, 0) >= {evidence.format(need)}").select("digest"))
    return (sets.join(broadcast_if_small(stored(promising, "promising-sets")), "digest")
            .groupBy("digest").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles")))


def meeting_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Which sets must be compared: all ``digest`` of one ``leader``, ``band``, ``i`` and ``j``.

    Linked sets share one of their rarest shingles.  The smallest digest under
    a shingle leads its list, and lists with one leader are read as one.  A
    list is cut into bands of sizes, each as wide as a doubling and reaching
    up to the largest possible partners of its own sets; a crowded band is cut
    into blocks, which meet in pairs.
    """
    need = least_overlap("n", percent)
    single = sets.select("digest", "n", F.explode("shingles").alias("shingle"))
    shared = single.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    ranked = single.join(shared, "shingle").groupBy("digest", "n").agg(
        F.array_sort(F.collect_list(F.struct("found", "shingle"))).alias("rarest"))
    # Shingles of no other set come first in this order and take up their share of the list.
    listed = stored(ranked.select("digest", "n", F.explode(F.expr(
        f"slice(rarest, 1, CAST(greatest(0, size(rarest) - {need} + 1) AS INT))")).alias("of")).select("digest", "n", "of.shingle"),
        "rarest-shingles")
    leaders = listed.groupBy("shingle").agg(F.min("digest").alias("leader"), F.count("*").alias("sets")).where("sets > 1")
    power = "shiftleft(1L, length(bin(n)) - 1)"
    bands = F.expr(f"IF(n * {percent} < {power} * 100, array({power}, {power} div 2), array({power}))")
    placed = (listed.join(leaders, "shingle").select("leader", "digest", "n").distinct()
              .select("leader", F.explode(bands).alias("band"), "digest", "n"))
    crowds = placed.groupBy("leader", "band").agg(
        F.count("*").alias("sets"), F.ceil(F.sum(F.col("n") + SET_COST) / BLOCK).cast("int").alias("blocks")).where("sets > 1")
    return (placed.join(crowds, ["leader", "band"]).withColumn("own", F.expr("CAST(pmod(digest, blocks) AS INT)"))
            .withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), b -> b <> own OR blocks = 1)")))
            .select("leader", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "digest"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of hashes, the first set of the list that it reaches over links.

    Takes one set after the other as pivot.  By the triangle inequality all
    partners of a set in the pivot's circle lie in a circle wider by the
    linking distance, so each circle is settled by itself and left out later.
    """
    n = np.array([len(s) for s in sets])
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(column, kind="stable")
    lists, begins = owner[order], np.searchsorted(column[order], np.arange(len(tokens) + 1))
    columns = np.split(column, np.cumsum(n)[:-1])
    group, open_ = np.arange(len(sets)), np.ones(len(sets), bool)

    def holders(wanted: np.ndarray) -> np.ndarray:
        """The sets that hold the wanted columns, repeated for each of them."""
        sizes = begins[wanted + 1] - begins[wanted]
        return lists[np.repeat(begins[wanted] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]

    def similar(overlap: np.ndarray, a: np.ndarray | int, b: np.ndarray, least: int) -> np.ndarray:
        return 100 * overlap >= least * (a + b - overlap)

    def unite(members: np.ndarray) -> None:
        met = np.unique(group[members])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]

    for pivot in range(len(sets)):
        if not open_[pivot]:
            continue
        overlap = np.bincount(holders(columns[pivot]), minlength=len(sets))
        wide = np.flatnonzero(open_ & similar(overlap, n[pivot], n, CIRCLE + percent - 100))
        linked = similar(overlap[wide], n[pivot], n[wide], percent)
        unite(wide[linked])
        inside = np.zeros(len(tokens), bool)
        inside[columns[pivot]] = True
        place = np.full(len(sets), -1)
        place[wide] = np.arange(len(wide))
        rest = np.flatnonzero(~linked)
        if len(rest):
            held = np.zeros((len(wide), n[pivot]), np.float32)
            for at, member in enumerate(wide):
                own = columns[member]
                held[at, np.searchsorted(columns[pivot], own[inside[own]])] = 1
        for first in range(0, len(rest), ROWS):
            rows = rest[first:first + ROWS]
            for at, common in zip(rows, held[rows] @ held.T):
                own = columns[wide[at]]
                beside = place[holders(own[~inside[own]])]
                common = common.astype(np.int64) + np.bincount(beside[beside >= 0], minlength=len(wide))
                unite(wide[similar(common, n[wide[at]], n[wide], percent)])
        open_[wide[similar(overlap[wide], n[pivot], n[wide], CIRCLE)]] = False
    return group


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` between digests that connect the same sets as all pairs of enough similarity would."""
    possible = stored(with_possible_partners(sets, percent), "possible-partners")

    def link(block: pd.DataFrame) -> pd.DataFrame:
        digests = block["digest"].to_numpy()
        first = digests[link_sets(list(block["shingles"]), percent)]
        return pd.DataFrame({"a": digests, "b": first})[digests != first]

    return (meeting_blocks(possible, percent).join(possible.select("digest", "shingles"), "digest")
            .groupBy("leader", "band", "i", "j").applyInPandas(link, "a long, b long"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """Group documents over links of at least ``percent`` percent Jaccard similarity of their ``words``-word shingles.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    can be reached, the document itself included; one row per row of ``docs``.
    ``percent`` is from 51 to 100.  Equal sets are linked.  Null and empty texts
    have no shingle and are linked with nothing.  Null keys never name a group
    unless all its keys are null.  Other columns are ignored.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be from 51 to 100")
    sets = stored(shingle_sets(docs, key, text, words), "shingle-sets")
    firsts = sets.where("n > 0").groupBy("digest").agg(F.min("key").alias("first"))
    groups = connected_components(linked_sets(sets, percent))
    placed = stored(firsts.join(groups, F.col("digest") == F.col("node"), "left")
                    .select("digest", "first", F.coalesce("component", "digest").alias("component")), "set-groups")
    names = placed.groupBy("component").agg(F.min("first").alias("name"))
    named = placed.join(names, "component").select(F.col("digest").alias("set"), "name")
    return sets.join(named, F.col("digest") == F.col("set"), "left").select(
        F.col("key").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("key")).alias("component_id"))


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` table: four-word shingles, Jaccard similarity of 0.85 and more."""
    return similar_documents(read_table(spark, folder, "documents"))
