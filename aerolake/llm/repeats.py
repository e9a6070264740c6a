"""Removing passages that repeat earlier text, by longest-previous-factor arrays.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier, in
the same or in a preceding document.  One suffix array of the whole corpus
would not fit anywhere, so strings are first brought together by content:
each string belongs to its anchor, the ``GRAM`` bytes in it with the lowest
hash, and equal strings have equal anchors.  Suffix order and previous smaller
positions then settle each anchor's strings exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.tables import key_filters, passes, stored
from aerolake.sources.tables import read_table

LENGTH = 100
GRAM = 32
SPAN = LENGTH - GRAM + 1
# Bytes hashed at a time, few enough for a processor's cache, and bytes of pieces compared at a time.
SCANNED = 1 << 18
BUFFER = 1 << 21
POSITION_BITS = 24
# Pieces of one anchor that are compared at a time; most of them are equal and need little room.
CROWDED = 2 * BUFFER // (LENGTH + SPAN)
PIECES = "anchor long, doc long, start long, piece binary"
RANGES = "doc long, start long, end long"
ADDED = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]


def gram_hashes(data: bytes) -> np.ndarray:
    """Hashes of the ``GRAM`` bytes from each position on, from the 8-byte words they consist of."""
    words = np.empty(len(data) - 7, np.uint64)
    for i in range(8):
        words[i::8] = np.frombuffer(data, np.uint64, (len(data) - i) // 8, i)
    h = np.zeros(len(data) - GRAM + 1, np.uint64)
    for i in range(0, GRAM, 8):
        h += words[i:i + len(h)] * np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0x632BE59BD9B4E019 & (1 << 64) - 1)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same anchor, over texts laid end to end.

    Returns each run's anchor hash, text number, first string's offset in the
    text, and number of strings.  A run is never longer than ``SPAN``, so equal
    strings are never in one run.  Strings don't cross texts.
    """
    data = b"".join(texts)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none
    hashes = gram_hashes(data)
    places = np.arange(len(hashes), dtype=np.uint64)
    lowest = (hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | places
    width = 1
    while width * 2 <= SPAN:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < SPAN:
        lowest = np.minimum(lowest[:width - SPAN], lowest[SPAN - width:])
    at = (lowest & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    text_of = np.repeat(np.arange(len(texts)), lengths)[:len(at)]
    valid = np.arange(len(at)) + LENGTH <= (begins + lengths)[text_of]
    new = np.r_[True, (at[1:] != at[:-1]) | (text_of[1:] != text_of[:-1]) | (valid[1:] != valid[:-1])]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(at)])
    keep = valid[first]
    first, count = first[keep], count[keep]
    return hashes[at[first]].view(np.int64), text_of[first], first - begins[text_of[first]], count


def buffers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Deal documents into lists of at most about ``SCANNED`` bytes; longer ones in slices that overlap by a string."""
    docs, offsets, texts, size = [], [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["text"]):
            data = text.encode()
            for at in range(0, max(1, len(data) - LENGTH + 1), SCANNED):
                docs.append(doc)
                offsets.append(at)
                texts.append(data[at:at + SCANNED + LENGTH - 1])
                size += len(texts[-1])
                if size >= SCANNED:
                    yield docs, offsets, texts
                    docs, offsets, texts, size = [], [], [], 0
    if texts:
        yield docs, offsets, texts


def repeated_anchors(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two filters over anchors: those that occur more than once, and those more than ``CROWDED`` times."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, texts in buffers(batches):
            yield pd.DataFrame({"key": anchored_runs(texts)[0]})

    counts = docs.mapInPandas(anchors, "key long").groupBy("key").count().where("count > 1")
    filters = key_filters(counts, repeated="true", crowded=f"count > {CROWDED}")
    return filters["repeated"], filters["crowded"]


def previous_matches(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of ``starts`` has a longest previous factor of at least ``LENGTH``.

    Suffixes are ranked by their first 8, 16, 32, 64 and then ``LENGTH`` bytes.
    In suffix order, equal prefixes stand side by side in text order, so the
    previous smaller position of a suffix matches it that far exactly if it
    stands right before it with the same rank.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    rank = sum(padded[i:len(text) + i].astype(np.uint64) << np.uint64(56 - 8 * i) for i in range(8))
    rank = np.unique(rank, return_inverse=True)[1]
    for length in (8, 16, 32):
        pairs = rank[:-length] * len(text) + rank[length:]
        rank = np.unique(pairs, return_inverse=True)[1]
    full = rank[starts] * len(text) + rank[starts + LENGTH - 64]
    order = np.argsort(full, kind="stable")
    matched = np.zeros(len(starts), bool)
    matched[order[1:]] = full[order[1:]] == full[order[:-1]]
    return matched


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of strings that occur earlier, for all pieces of some anchors, sorted by anchor and place.

    A piece is a run of strings.  One that is equal to an earlier piece goes
    whole; different pieces of one anchor are compared by their suffixes.
    """
    found, distinct, seen, of_anchor = [], [], {}, {}
    for anchor, doc, start, piece in zip(rows["anchor"].tolist(), rows["doc"].tolist(), rows["start"].tolist(), rows["piece"]):
        first = seen.setdefault(piece, (doc, start))
        if first != (doc, start):
            found.append((doc, start, start + len(piece) - LENGTH + 1))
        elif len(distinct) == 0 or distinct[-1][1:3] != (doc, start):
            distinct.append((anchor, doc, start, piece))
            of_anchor[anchor] = of_anchor.get(anchor, 0) + 1
    mixed = [d for d in distinct if of_anchor[d[0]] > 1]
    if mixed:
        lengths = np.array([len(d[3]) for d in mixed])
        begins = np.cumsum(lengths) - lengths
        counts = lengths - LENGTH + 1
        piece_of = np.repeat(np.arange(len(mixed)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        text = np.frombuffer(b"".join(d[3] for d in mixed), np.uint8)
        hit = np.flatnonzero(previous_matches(text, begins[piece_of] + offset))
        if len(hit):
            new = np.r_[True, (np.diff(hit) > 1) | (np.diff(piece_of[hit]) > 0)]
            last = np.r_[np.flatnonzero(new)[1:] - 1, len(hit) - 1]
            for a, b in zip(hit[new].tolist(), hit[last].tolist()):
                _, doc, start, _ = mixed[piece_of[a]]
                found.append((doc, start + int(offset[a]), start + int(offset[b]) + 1))
    return pd.DataFrame(found, columns=["doc", "start", "end"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of string starts (``doc``, ``start``, ``end``) whose ``LENGTH`` bytes also start earlier.

    Anchors with up to ``CROWDED`` occurrences are settled together in one
    task each.  The strings of busier ones are grouped by content instead,
    which combines before the shuffle, so no passage is too common.
    """
    context = docs.sparkSession.sparkContext
    repeated, crowded = map(context.broadcast, repeated_anchors(docs))

    def runs(batches: Iterator[pd.DataFrame], busy: bool) -> Iterator[tuple]:
        for ids, offsets, texts in buffers(batches):
            anchors, text, start, count = anchored_runs(texts)
            chosen = np.flatnonzero(passes(repeated.value, anchors) & (passes(crowded.value, anchors) == busy))
            for anchor, t, s, n in zip(*(x[chosen].tolist() for x in (anchors, text, start, count))):
                yield anchor, ids[t], offsets[t] + s, texts[t][s:s + n + LENGTH - 1]

    def in_frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
        block = []
        for row in rows:
            block.append(row)
            if len(block) == 20_000:
                yield pd.DataFrame(block, columns=columns)
                block = []
        yield pd.DataFrame(block, columns=columns)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from in_frames(runs(batches, False), ["anchor", "doc", "start", "piece"])

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def each() -> Iterator[tuple]:
            for anchor, doc, start, piece in runs(batches, True):
                for i in range(len(piece) - LENGTH + 1):
                    yield anchor, xxhash.xxh64_intdigest(piece[i:i + LENGTH]) - (1 << 63), doc, start + i
        yield from in_frames(each(), ["anchor", "content", "doc", "start"])

    def settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["piece"].map(len).sum()
            if size >= BUFFER:
                rows = pd.concat(held, ignore_index=True)
                cut = int(rows["anchor"].searchsorted(rows["anchor"].iloc[-1]))
                if cut:
                    yield settle(rows.iloc[:cut])
                held, size = [rows.iloc[cut:]], 0
        if held:
            yield settle(pd.concat(held, ignore_index=True))

    quiet = (docs.mapInPandas(pieces, PIECES).repartition("anchor").sortWithinPartitions("anchor", "doc", "start")
             .mapInPandas(settled, RANGES))
    if not crowded.value.any():
        return quiet
    busy = docs.mapInPandas(strings, "anchor long, content long, doc long, start long")
    firsts = (busy.groupBy("anchor", "content").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    later = busy.join(firsts, ["anchor", "content"]).where(F.struct("doc", "start") != F.col("first"))
    return quiet.unionByName(later.select("doc", "start", (F.col("start") + 1).alias("end")))


def cut(text: str, ranges: list | None) -> tuple[int, int, int, bytes]:
    """A text's size in bytes, the bytes and spans removed, and what is left."""
    data = text.encode()
    if ranges is None or len(ranges) == 0:
        return len(data), 0, 0, data
    kept, removed, spans, at = [], 0, 0, 0
    open_start, open_end = None, None
    for start, end in [*sorted((r["start"], r["end"] + LENGTH - 1) for r in ranges), (len(data) + 1, len(data) + 1)]:
        if open_end is not None and start <= open_end:
            open_end = max(open_end, end)
            continue
        if open_end is not None:
            kept.append(data[at:open_start])
            removed, spans, at = removed + open_end - open_start, spans + 1, open_end
        open_start, open_end = start, end
    return len(data), removed, spans, b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut everything that repeats earlier text out of every document.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining bytes, and ``kept`` (their text; parts of
    a character that was cut through are left out).  Documents are ordered by
    ``key``, an integer; the first copy always stays.  Null texts are empty.
    Rows of equal key are taken for the same document.  Documents without a
    key keep their text and don't count as earlier text.  Columns of ``docs``
    that are called like an added one are replaced.
    """
    read = docs.where(F.length(text) > 0).where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    ranges = stored(repeated_ranges(read), "repeats")
    by_doc = (ranges.groupBy(F.col("doc").alias("repeats_in"))
              .agg(F.collect_list(F.struct("start", "end")).alias("repeats")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    def trimmed(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [cut(t or "", r) for t, r in zip(texts, repeats)]
        return pd.DataFrame([(n, removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"))
                             for n, removed, spans, kept in rows],
                            columns=ADDED)

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(by_doc, F.col("row")[key] == F.col("repeats_in"), "left")
    return joined.withColumn("trimmed", trimmed(F.col("row")[text], F.col("repeats"))).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ADDED), "trimmed.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats earlier text, for every document of the ``documents`` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).drop("text", "kept")


def trim_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages out of the documents; those with nothing left of their text go.

    Documents without an id stay as they are, and so do null and empty texts.
    All columns of ``docs`` are kept, ``n_chars`` as the new length.
    """
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    trimmed = remove_repeats(rows).where("n_removed < n_bytes OR n_bytes = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return trimmed.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
