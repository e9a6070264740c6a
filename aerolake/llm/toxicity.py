"""Toxicity by weak supervision: many noisy voters, one label model, one linear classifier.

Voters are terms: words of a lexicon and character patterns inside words, both
mined from a labelled sample.  Terms that always occur together are one voter.  A generative label model estimates
from the votes how reliable each voter is and which voters repeat each other.
Its posterior labels, not the given ones, train the classifier that scores
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.tables import stored
from aerolake.sources.tables import read_table

PATTERN_CHARS = 5
MAX_LABELLED = 20_000
MIN_PRECISION = 0.95
MIN_EVIDENCE = 10.0
# Voters of one class that correlate more than this repeat each other.
REPEATS = 0.5
LETTERS = re.compile(r"[^\W\d_]+")
EDGE = "|"


def terms_of(text: str) -> set[str]:
    """The text's distinct words, marked at both ends, and their inner character patterns."""
    words = set(LETTERS.findall(text.lower()))
    n = PATTERN_CHARS
    return {f"{EDGE}{w}{EDGE}" for w in words} | {w[i:i + n] for w in words for i in range(len(w) - n + 1)}


def mine_voters(sample: DataFrame) -> list[list[str]]:
    """The terms of every voter for toxic texts in a labelled ``sample`` (``text``, ``label``).

    ``MIN_PRECISION`` of the texts with a term must be toxic, and its
    log-likelihood gain over the overall share of toxic texts be at least
    ``MIN_EVIDENCE``, more than chance gives the best of thousands of terms.
    Terms of the same texts, such as a word and the patterns in it, share a voter.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, label in zip(batch["text"], batch["label"]):
                mark = crc32(text.encode())
                for term in terms_of(text):
                    count = counts.setdefault(term, [0, 0, 0])
                    count[label] += 1
                    count[2] += mark
            yield pd.DataFrame([(t, *c) for t, c in counts.items()], columns=["term", "clean", "toxic", "texts"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = F.col("toxic") * F.log(precision * ((toxic + clean) / max(1, toxic)))
    found = (sample.mapInPandas(counted, "term string, clean long, toxic long, texts long").groupBy("term")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
             .where((precision >= MIN_PRECISION) & (evidence >= MIN_EVIDENCE))
             .groupBy("clean", "toxic", "texts").agg(F.sort_array(F.collect_list("term")).alias("terms")))
    return sorted(r["terms"] for r in found.collect())


class Votes:
    """Finds which voters have a term in a text, in one pass over it."""

    def __init__(self, voters: list[list[str]]) -> None:
        self.voters = voters
        self.finder = ahocorasick.Automaton()
        for i, terms in enumerate(voters):
            for term in terms:
                bare = term.strip(EDGE)
                self.finder.add_word(bare, (*self.finder.get(bare, ()), (i, len(bare) if term[0] == EDGE else 0)))
        if voters:
            self.finder.make_automaton()

    def __call__(self, text: str | None) -> set[int]:
        found: set[int] = set()
        if not self.voters or not text:
            return found
        text = text.lower()
        for end, terms in self.finder.iter(text):
            for i, word_length in terms:
                if i not in found and (not word_length or self._is_word(text, end, word_length)):
                    found.add(i)
        return found

    @staticmethod
    def _is_word(text: str, end: int, length: int) -> bool:
        return not (text[end + 1:end + 2].isalpha() or text[max(0, end - length):end - length + 1].isalpha())


def label_model(votes: np.ndarray, copies: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of ``votes`` (0 or 1 for each voter).

    A latent-class model, fitted by expectation maximisation: each voter has a
    rate of votes in either class, and each class a share of texts without any
    vote.  A voter that is silent abstains, as most only know one language.
    Voters that agree beyond what the classes explain are correlated; in
    each text, a vote's evidence is shared with the votes that repeat it.
    ``copies`` says how many texts have a row's votes.
    """
    voted = votes.any(1)
    toxic = np.where(voted, 0.9, 0.02)
    for _ in range(rounds):
        weight = np.stack([copies * (1 - toxic), copies * toxic])
        mass = weight.sum(1, keepdims=True)
        rate = (weight @ votes + 0.01) / (mass + 0.02)
        spread = sum(((votes - r).T * w) @ (votes - r) for r, w in zip(rate, weight)) / copies.sum()
        scale = np.sqrt(np.outer(spread.diagonal(), spread.diagonal())) + 1e-12
        correlation = spread / scale
        repeats = (votes @ np.where(correlation > REPEATS, correlation, 0)).clip(1)
        silent = (weight @ ~voted + 0.01) / (mass[:, 0] + 0.02)
        evidence = np.where(voted, (votes * np.log(rate[1] / rate[0]) / repeats).sum(1), np.log(silent[1] / silent[0]))
        prior = np.log((mass[1, 0] + 1) / (mass[0, 0] + 1))
        toxic = 1 / (1 + np.exp(-np.clip(evidence + prior, -30, 30)))
    return toxic


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[list[list[str]], np.ndarray, float]:
    """Learn the voters, their weights and the intercept from ``docs`` (``doc_id``, ``text``) and ``labels``.

    At most about ``max_labelled`` labelled texts are used, chosen by a hash
    of their id.  Null labels are left out.  Without any toxic label there are
    no voters, and the intercept alone gives a low score.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    share = min(1.0, max_labelled / max(1, known.count()))
    chosen = known.where(F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5 <= share)
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").where("text IS NOT NULL").select("text", "label"),
                    "toxicity-sample")
    voters = mine_voters(sample)
    if not voters:
        return [], np.zeros(0), -3.0
    finder = Votes(voters)

    @F.pandas_udf("array<int>")
    def votes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(finder(t)))

    seen = sample.groupBy(votes("text").alias("votes")).count().collect()
    matrix = np.zeros((len(seen), len(voters)))
    for row, r in zip(matrix, seen):
        row[r["votes"]] = 1
    copies = np.array([r["count"] for r in seen], float)
    toxic = label_model(matrix, copies)
    soft = [(row.tolist(), label, float(n * p)) for row, n, t in zip(matrix, copies, toxic)
            for label, p in ((1.0, t), (0.0, 1 - t))]
    rows = docs.sparkSession.createDataFrame(soft, "votes array<double>, label double, weight double")
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(
        rows.select(array_to_vector("votes").alias("features"), "label", "weight"))
    return voters, model.coefficients.toArray(), model.intercept


def score(text: Column, model: tuple[list[list[str]], np.ndarray, float]) -> Column:
    """Probability that a text is toxic; null and empty texts get the score of a text without any term."""
    voters, weights, intercept = model
    finder = Votes(voters)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: 1 / (1 + np.exp(-(intercept + sum(weights[i] for i in finder(t))))), na_action=None)

    return scored(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every text, learning only from labels outside the held-out fold.

    Returns ``doc_id``, ``held_out`` (the CRC-32 of the id as text leaves no
    remainder by ``folds``), ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).
    """
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    model = train(docs, labels.where(fold != 0))
    return (docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table, learnt from the ``labels`` table."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier calls toxic."""
    model = train(docs, read_table(spark, folder, "labels"))
    return docs.where(score(F.col("text"), model) < 0.5)
