"""The run finder against brute force, on made-up texts that include odd ones."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from aerolake.llm import runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """All runs by following every period through the whole text."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def periodic(rng: random.Random, letters: int) -> list[int]:
    """Random words between stretches that repeat a unit, some of them with a fault."""
    words: list[int] = []
    for _ in range(rng.randint(1, 6)):
        unit = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 40]))]
        words += (unit * rng.randint(1, 30))[:rng.randint(1, 200)]
        words += [rng.randrange(letters) for _ in range(rng.randint(0, 30))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.randrange(letters)
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(150):
        words = periodic(rng, letters)
        assert runs.find_runs(np.array(words)) == brute_force(words)


def test_transform_is_exact():
    rows = np.random.default_rng(1).integers(0, runs.PRIME, (3, 64)).astype(np.uint64)
    assert (runs.transform_back(runs.transform(rows)) == rows).all()


def test_documents(spark):
    rng = random.Random(3)
    texts = [" \n".join(f"w{w}" for w in periodic(rng, 4)) for _ in range(40)]
    texts += [None, "", " \t ", "one", "a " * 70_000, "  " * 30, "a b " * 12, "a b " * 11 + "a b"]
    texts += texts[:3]
    docs = spark.createDataFrame(
        [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b " * 12, 2)], "id long, body string, runs int").repartition(3)
    got = {r["id"]: r for r in runs.run_report(docs, "id", "body").collect()}
    assert got[None]["runs_sha256"] == hashlib.sha256(b"0,24,2\n").hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = [(0, 70_000, 1)] if len(words) == 70_000 else brute_force(words)
        gone = {w for start, length, period in expected for w in range(start + period, start + length)}
        row = got[i]
        assert row["n_runs"] == len(expected)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in expected).encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(b" ".join(w for at, w in enumerate(words) if at not in gone)).hexdigest()
        best = min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (best[1] and 1000 * best[1] // best[2])


def test_empty_table(spark):
    assert runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
