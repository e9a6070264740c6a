"""Aligning the tokens of two tokenizers over the same text.

Where tokens of both end at the same byte, the text is cut into groups.  A
stretch of text gives a fragment: the tokens up to its first common end, which
may have begun earlier, whole groups, and the tokens after its last common
end.  Joining neighbouring fragments is associative, so very long texts are cut
into ranges that different tasks align, and a tree of joins puts them together.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.katz import slices
from aerolake.llm.tables import stored
from aerolake.sources.tables import broadcast_if_small, read_table

# Rank file of the byte-level vocabulary, how it splits text first, and model file of the piece vocabulary.
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "piece_bpe_32k.model"
# Characters of a text's range, and how many fragments a task joins at a time.
RANGE = 1 << 16
FAN = 16
# No token of either vocabulary reaches over the end of a word that a space follows.
WORD_END = re.compile(r"(?<=\S)(?= +[^ ])")
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"
FRAGMENT = ("sound boolean, met boolean, first_a array<long>, first_b array<long>, last_a array<long>, last_b array<long>, "
            "n_a long, n_b long, n_groups long, groups string, links array<long>")


class Vocabulary:
    """The bytes of each token id, and the id written with each of the separators."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.written = {mark: np.array([f"{i}{mark}" for i in range(len(self.sizes))], object) for mark in ",|;"}


@cache
def tokenizers(folder: str) -> tuple:
    """Both vocabularies with their encoders, loaded once in each Python process."""
    with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    piece_bytes = {i: bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i in range(pieces.get_piece_size()) for p in [pieces.id_to_piece(i)]}
    return (Vocabulary({rank: token for token, rank in ranks.items()}), encoding.encode_ordinary,
            Vocabulary(piece_bytes), lambda text: pieces.encode(text[1:]))


@dataclass
class Fragment:
    """A stretch's tokens: up to the first common end, whole groups, and after the last common end.

    Without a common end (not ``met``) all tokens are in the first part.
    ``groups`` are written as ``a1,a2|b1;`` and ``links`` hold the two ids that
    end each of them.  ``sound`` says whether both tokenizers give the text's
    own bytes back.
    """

    sound: bool
    met: bool
    first_a: np.ndarray
    first_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: np.ndarray

    def __add__(self, other: Fragment) -> Fragment:
        def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.concatenate([a, b])

        totals = self.sound and other.sound, self.met or other.met
        n = self.n_a + other.n_a, self.n_b + other.n_b
        if not self.met:
            return Fragment(*totals, joined(self.first_a, other.first_a), joined(self.first_b, other.first_b), other.last_a,
                            other.last_b, *n, other.n_groups, other.groups, other.links)
        a, b = joined(self.last_a, other.first_a), joined(self.last_b, other.first_b)
        if not other.met:
            return Fragment(*totals, self.first_a, self.first_b, a, b, *n, self.n_groups, self.groups, self.links)
        return Fragment(*totals, self.first_a, self.first_b, other.last_a, other.last_b, *n,
                        self.n_groups + 1 + other.n_groups, self.groups + group(a, b) + other.groups,
                        np.concatenate([self.links, link(a[-1:], b[-1:]), other.links]))

    def whole(self) -> dict:
        """The alignment of a text of which this is the only fragment; all zero if it isn't sound or has no token."""
        if not (self.sound and self.met):
            return {"n_a": 0, "n_b": 0, "n_groups": 0, "groups": "", "links": [], "times": []}
        links, times = np.unique(np.concatenate([link(self.first_a[-1:], self.first_b[-1:]), self.links]), return_counts=True)
        return {"n_a": self.n_a, "n_b": self.n_b, "n_groups": self.n_groups + 1,
                "groups": (group(self.first_a, self.first_b) + self.groups)[:-1], "links": links, "times": times}


def group(a: np.ndarray, b: np.ndarray) -> str:
    return f"{','.join(map(str, a))}|{','.join(map(str, b))};"


def link(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of ids."""
    return np.asarray(a, np.int64) << 32 | np.asarray(b, np.int64)


def fragment(text: str, skip: int, take: int, folder: str) -> Fragment:
    """Align the tokens that end in the ``take`` characters after the first ``skip`` ones.

    ``text`` begins with a space and is tokenized whole; what surrounds the
    range completes the words at its borders.
    """
    vocabulary_a, encode_a, vocabulary_b, encode_b = tokenizers(folder)
    data = text.encode()
    ids, ends = [], []
    low = len(text[:skip].encode())
    high = low + len(text[skip:skip + take].encode())
    none = np.zeros(0, np.int64)
    for vocabulary, encode in ((vocabulary_a, encode_a), (vocabulary_b, encode_b)):
        tokens = encode(text)
        if b"".join(map(vocabulary.tokens.__getitem__, tokens)) != data:
            return Fragment(False, False, none, none, none, none, 0, 0, 0, "", none)
        tokens = np.array(tokens, np.int64)
        end = vocabulary.sizes[tokens].cumsum()
        own = slice(*np.searchsorted(end, [low, high], "right"))
        ids.append(tokens[own])
        ends.append(end[own])
    (a, b), (a_ends, b_ends) = ids, ends
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(common):
        return Fragment(True, False, a, b, none, none, len(a), len(b), 0, "", none)
    a_first, a_last = np.searchsorted(a_ends, common[[0, -1]]) + 1
    b_first, b_last = np.searchsorted(b_ends, common[[0, -1]]) + 1
    inner_a, inner_b = a[a_first:a_last], b[b_first:b_last]
    of_a, of_b = (np.searchsorted(common, e) for e in (a_ends[a_first:a_last], b_ends[b_first:b_last]))
    closing_a, closing_b = (np.diff(of, append=-1) != 0 for of in (of_a, of_b))
    written = np.empty(len(inner_a) + len(inner_b), object)
    written[np.arange(len(inner_a)) + np.searchsorted(of_b, of_a)] = np.where(
        closing_a, vocabulary_a.written["|"][inner_a], vocabulary_a.written[","][inner_a])
    written[np.arange(len(inner_b)) + np.searchsorted(of_a, of_b, "right")] = np.where(
        closing_b, vocabulary_b.written[";"][inner_b], vocabulary_b.written[","][inner_b])
    return Fragment(True, True, a[:a_first], b[:b_first], a[a_last:], b[b_last:], len(a), len(b), len(common) - 1,
                    "".join(written), link(inner_a[closing_a], inner_b[closing_b]))


def ranges(text: str, size: int = RANGE) -> Iterator[tuple[str, int, int]]:
    """Cut a text (with its leading space) every ``size`` characters, as arguments of ``fragment``.

    Each range comes with the rest of the words at its borders.  A word longer
    than ``size`` isn't cut, so no text is tokenized more than three times.
    """
    borders = np.array([0, *(m.start() for m in WORD_END.finditer(text)), len(text)])
    cuts = [0]
    for cut in range(size, len(text), size):
        after = np.searchsorted(borders, cut)
        if borders[after] - borders[after - 1] <= size:
            cuts.append(cut)
    for low, high in pairwise([*cuts, len(text)]):
        begin = int(borders[np.searchsorted(borders, low, "right") - 1])
        yield text[begin:int(borders[np.searchsorted(borders, high)])], low - begin, high - low


def aligned_long_texts(texts: DataFrame, folder: str) -> DataFrame:
    """Align distinct long texts (``digest``, ``text``) range by range; returns ``digest`` and the ``ALIGNED`` columns."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"]):
                parts = list(ranges(f" {text}"))
                yield pd.DataFrame(parts, columns=["text", "skip", "take"]).assign(digest=digest, part=range(len(parts)))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame([vars(fragment(row.text, row.skip, row.take, folder))]).assign(digest=row.digest, part=row.part)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        joined = reduce(Fragment.__add__, (Fragment(**r) for r in rows.drop(columns=["digest", "part", "level"]).to_dict("records")))
        return pd.DataFrame([vars(joined)]).assign(digest=rows["digest"].iloc[0], part=rows["part"].iloc[0] // FAN)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                digest = row.pop("digest")
                row.pop("part")
                yield pd.DataFrame([Fragment(**row).whole()]).assign(digest=digest)

    columns = f"digest string, part long, {FRAGMENT}"
    parts = texts.mapInPandas(cut, "digest string, part long, text string, skip long, take long").repartition("digest", "part")
    fragments = stored(parts.mapInPandas(align, columns), "fragments")
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        fragments = fragments.withColumn("level", F.expr(f"part div {FAN}")).groupBy("digest", "level").applyInPandas(join, columns)
        most //= FAN
    return fragments.mapInPandas(finish, f"digest string, {ALIGNED}")


def align_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a piece vocabulary over every text, with a space put before it.

    Returns ``key``, the numbers of tokens ``n_a`` and ``n_b`` and of groups,
    the ``groups`` (``a1,a2|b1;a3|b2,b3`` in token ids), and the distinct
    ``links`` with their ``times``: the two ids that end a group together.
    ``folder`` holds the vocabulary files and defaults to the environment
    variable TOKENIZER_DIR.

    Null and empty texts, and those that a tokenizer doesn't give back byte for
    byte, have no tokens: zeros and empty values.  Repeated rows and null keys
    are kept; other columns are ignored.
    """
    place = folder or os.environ["TOKENIZER_DIR"]
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > RANGE

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            found = [fragment(f" {t}" if t else "", 0, len(t) + 1, place).whole() for t in part["text"]]
            yield pd.DataFrame(found).assign(key=part["key"].to_numpy())

    short = rows.where(~is_long).mapInPandas(align, f"key {kind}, {ALIGNED}")
    long = rows.where(is_long).select("key", F.sha2("text", 256).alias("digest"), "text")
    found = aligned_long_texts(long.dropDuplicates(["digest"]).select("digest", "text"), place)
    return short.unionByName(long.select("key", "digest").join(found, "digest").drop("digest")).withColumnRenamed("key", key)


def link_report(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Judge every text's links by how often both ids are linked in the whole corpus.

    Returns ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose count is the highest that their piece id has with any byte-level
    id, ties included), ``count_sum`` (the links' counts added up) and the
    SHA-256 of the groups, empty without tokens.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(align_texts(docs, key, text, folder).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), "n_a", "n_b", "n_groups",
        digest.alias("groups_sha256"), "links", "times"), "aligned-texts")
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select(
        "row", F.col("l.links").alias("link"), F.col("l.times").alias("times"))
    counts = stored(links.groupBy("link").agg(F.sum("times").alias("found")), "link-counts")
    piece = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(piece.alias("piece")).agg(F.max("found").alias("highest"))
    judged = counts.join(highest, piece == F.col("piece")).select("link", "found", (F.col("found") == F.col("highest")).alias("best"))
    sums = links.join(broadcast_if_small(stored(judged, "judged-links")), "link").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("found")).alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")), "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Alignments of the ``documents`` table."""
    return link_report(read_table(spark, folder, "documents"))
