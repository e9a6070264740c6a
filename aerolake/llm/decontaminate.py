"""Benchmark decontamination: find training passages that hold test items.

The test items are indexed by word.  Every passage of every document is a
BM25 query against that index; block-max WAND skips items that can't reach the
threshold.  What it retrieves is verified word by word, question and answer
each on its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
MIN_SCORE = 0.7
ITEMS_PER_INDEX = 20_000
# Everything in ASCII that isn't a letter or a digit separates words.
SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
HITS = "doc_id {key}, item_id {item}, score double, question_overlap double, answer_overlap double, first_word long"


def words_of(text: str) -> list[bytes]:
    """The words of a text in lower case, as UTF-8."""
    return text.lower().encode().translate(SEPARATORS).split()


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and of its answer: its last sentence, unless it has only one."""
    sentences = [s for s in map(words_of, re.split(r"(?<=[.?!])\s+|\n+", text)) if s]
    if len(sentences) < 2:
        return (sentences or [[]])[0], []
    return [w for s in sentences[:-1] for w in s], sentences[-1]


def overlap(wanted: list[bytes], there: bytes) -> float:
    """Share of the word shingles of ``wanted`` that the passage has; ``there`` is its words, each between spaces."""
    if not wanted:
        return 1.0
    size = min(SHINGLE_WORDS, len(wanted))
    found = [b" %b " % b" ".join(wanted[i:i + size]) in there for i in range(len(wanted) - size + 1)]
    return sum(found) / len(found)


@dataclass
class ItemIndex:
    """An inverted index of test items.

    An item's score is its BM25 score for a passage as a share of its score
    for its own text, so one threshold suits long and short items.
    """

    items: list[tuple]
    parts: list[tuple[list[bytes], list[bytes]]] = field(init=False)
    terms: dict[bytes, int] = field(init=False, default_factory=dict)
    postings: list[tuple[list[int], list[float]]] = field(init=False, default_factory=list)
    # The highest gain of each term, overall and by block of items; the latter lie end to end, term after term.
    best: np.ndarray = field(init=False)
    cap_start: np.ndarray = field(init=False)
    cap_count: np.ndarray = field(init=False)
    cap_block: np.ndarray = field(init=False)
    cap_gain: np.ndarray = field(init=False)
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        self.parts = [split_item(text) for _, text in self.items]
        counts = [Counter(q + a) for q, a in self.parts]
        lengths = [sum(c.values()) for c in counts]
        self.longest = max(lengths, default=0)
        mean = max(1.0, sum(lengths) / max(1, len(lengths)))
        holding = Counter(t for c in counts for t in c)
        rarity = {t: float(np.log1p((len(counts) - n + 0.5) / (n + 0.5))) for t, n in holding.items()}
        blocks: list[dict[int, float]] = []
        for i, (c, length) in enumerate(zip(counts, lengths)):
            gains = {t: rarity[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for t, n in c.items()}
            whole = sum(gains.values())
            for t, gain in gains.items():
                at = self.terms.setdefault(t, len(self.terms))
                if at == len(self.postings):
                    self.postings.append(([], []))
                    blocks.append({})
                self.postings[at][0].append(i)
                self.postings[at][1].append(gain / whole)
                block = blocks[at]
                block[i // BLOCK_ITEMS] = max(block.get(i // BLOCK_ITEMS, 0.0), gain / whole)
        self.best = np.array([max(gains) for _, gains in self.postings] + [0.0])
        self.cap_count = np.array([len(b) for b in blocks], np.int64)
        self.cap_start = np.cumsum(self.cap_count) - self.cap_count
        self.cap_block = np.array([block for b in blocks for block in b], np.int64)
        self.cap_gain = np.array([gain for b in blocks for gain in b.values()])

    def live_blocks(self, query: list[int], threshold: float) -> list[int]:
        """Blocks of items that the block maxima of the distinct terms ``query`` let reach ``threshold``."""
        counts = self.cap_count[query]
        ends = counts.cumsum()
        caps = np.repeat(self.cap_start[query] - ends + counts, counts) + np.arange(ends[-1])
        bounds = np.bincount(self.cap_block[caps], self.cap_gain[caps])
        return np.flatnonzero(bounds >= threshold - 1e-9).tolist()

    def search(self, query: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for the distinct terms ``query``, by block-max WAND."""
        blocks = self.live_blocks(query, threshold)
        found, cursors = [], self._advance([[0, 0, t] for t in query], blocks[0] * BLOCK_ITEMS) if blocks else []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for item, _, t in cursors:
                bound += self.best[t]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return found
            block = bisect_left(blocks, pivot // BLOCK_ITEMS)
            if block == len(blocks):
                return found
            if blocks[block] > pivot // BLOCK_ITEMS:
                target = blocks[block] * BLOCK_ITEMS
            elif cursors[0][0] == pivot:
                score = sum(self.postings[t][1][at] for item, at, t in cursors if item == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            cursors = self._advance(cursors, target)
        return found

    def _advance(self, cursors: list[list[int]], target: int) -> list[list[int]]:
        """Move each term's cursor to its first item from ``target`` on; exhausted terms go."""
        moved = []
        for _, at, t in cursors:
            ids = self.postings[t][0]
            at = bisect_left(ids, target, at)
            if at < len(ids):
                moved.append([ids[at], at, t])
        return moved

    def hits(self, text: str) -> Iterator[tuple]:
        """Verified items in a text: item, score, overlap of question and answer, first word of the passage.

        Passages are twice as long as the longest item and start every such
        length, so each occurrence lies within one of them.
        """
        words = words_of(text)
        step = max(1, self.longest)
        known = np.fromiter(map(self.terms.get, words, [-1] * len(words)), np.int64, len(words))
        reach = np.concatenate(([0.0], np.cumsum(self.best[known])))
        starts = np.arange(0, max(1, len(words) - step), step)
        ends = np.minimum(starts + 2 * step, len(words))
        best: dict[int, tuple] = {}
        for start, end in zip(*(x[reach[ends] - reach[starts] >= MIN_SCORE - 1e-9].tolist() for x in (starts, ends))):
            query = list(set(known[start:end].tolist()) - {-1})
            there = None
            for item, score in self.search(query, MIN_SCORE):
                there = there or b" %b " % b" ".join(words[start:end])
                question, answer = (overlap(part, there) for part in self.parts[item])
                if min(question, answer) >= MIN_OVERLAP and score > best.get(item, (0, 0.0))[1]:
                    best[item] = (self.items[item][0], score, question, answer, start)
        yield from best.values()


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Every test item found in every document, with its best passage.

    Returns ``doc_id``, ``item_id``, ``score`` (0 to 1), ``question_overlap``,
    ``answer_overlap`` (shares of five-word shingles, both at least 0.8) and
    ``first_word``, the passage's position.  Case and punctuation don't count.

    The index goes to all tasks, so it holds at most ``ITEMS_PER_INDEX`` items;
    a larger benchmark is split into several indexes, and each of them sees
    all documents.  Null and empty texts match nothing, items without words
    are never found, and repeated items are found each under its own id.
    """
    spark = docs.sparkSession
    named = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("body")).where(F.length(F.trim("body")) > 0)
    shards = max(1, -(-named.count() // ITEMS_PER_INDEX))
    read = docs.select(F.col(key).alias("key"), F.col(text).alias("body")).where(F.length("body") > 0)
    schema = HITS.format(key=read.schema["key"].dataType.simpleString(), item=named.schema["item"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")]
    found = None
    for shard in range(shards):
        rows = named.where(F.pmod(F.xxhash64("item", "body"), F.lit(shards)) == shard).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))

        def match(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(k, *hit) for k, body in zip(batch["key"], batch["body"])
                                    for hit in index.value.hits(body)], columns=names)

        hits = read.mapInPandas(match, schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop every document that holds a benchmark item.

    Documents are told apart by their texts, so ids may be null or repeated.
    Null and empty texts stay, and all columns of ``docs`` are kept.
    """
    content = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    leaks = find_leaks(docs.select(content.alias("content"), "text"), read_table(spark, folder, "benchmark"), "content")
    found = leaks.select(F.col("doc_id").alias("content")).distinct()
    return docs.join(found, content == found["content"], "left_anti")
