"""The Jaccard join against brute force, on made-up texts that include odd ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aerolake.llm import jaccard

SCHEMA = "doc_id long, text string, digest string, n int"


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def brute_force(sets: list, percent: int) -> list[int]:
    """The smallest place in the list that each set reaches over links."""
    first = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    return first


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    """A copy of a text with some words replaced."""
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgß", k=rng.randint(2, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=12))
    made: list[str | None] = []
    for size in (5, 12, 60, 150, 150, 900):
        base = rng.choices(words, k=size)
        made += [edited(rng, base, rng.randrange(7)) for _ in range(35)]
    made += [f"{' '.join(rng.choices(words, k=rng.randint(1, 90)))} {passage}" for _ in range(60)]
    made += [None, "", " \n ", None, "one", "ONE", "one two", "one two", made[40], made[40].upper(), "x " * 5000]
    rng.shuffle(made)
    return made


@pytest.mark.parametrize("block", [jaccard.BLOCK, 6000])
def test_groups_equal_brute_force(spark, texts, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    docs = spark.createDataFrame([(3 * i + 1, t, "extra", 5) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = {r["doc_id"]: r for r in jaccard.similar_documents(docs).collect()}
    sets = [shingles(t) for t in texts]
    assert {i: r["n_shingles"] for i, r in rows.items()} == {3 * i + 1: len(s) for i, s in enumerate(sets)}
    assert {i: r["component_id"] for i, r in rows.items()} == {
        3 * i + 1: 3 * first + 1 for i, first in enumerate(brute_force(sets, 85))}


@pytest.mark.parametrize("percent", [55, 85, 100])
def test_blocks_link_what_brute_force_links(texts, percent):
    sets = [s for s in map(shingles, texts) if s]
    hashed = [np.sort(np.array([hash(shingle) for shingle in s])) for s in sets]
    assert jaccard.link_sets(hashed, percent).tolist() == brute_force(sets, percent)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "f"), (4, None)]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(7, 2, 7), (7, 2, 7), (None, 2, 7), (None, 1, None), (4, 0, 4)], key=str)
    assert jaccard.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
