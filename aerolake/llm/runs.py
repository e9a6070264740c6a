"""Periodic runs of words in documents, found by block convolution.

A run repeats a unit of words at least three times over.  At every dyadic
scale the text is cut into blocks; one convolution for each block gives its
summed squared differences from all places in the window after it, in exact
modular arithmetic.  Where they vanish the block occurs again, and the
distance is a candidate period that is followed in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.katz import slices

# A run has at least so many words and so many of its periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# 15 * 2**27 + 1 is prime, and its powers of ROOT run through all remainders: transforms of up to 2**27 words.
PRIME = 15 * 2**27 + 1
ROOT = 31
ELEMENTS = 1 << 20
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


@cache
def roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a ``2 * half``-th root of one."""
    step = pow(ROOT, (PRIME - 1) // (2 * half) * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, its results in bit-reversed order."""
    count, half = len(rows), rows.shape[1] // 2
    while half:
        a, b = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) * roots(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, -1)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    (count, size), half = rows.shape, 1
    while half < size:
        a, b = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        b = b * roots(half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def vanishing_differences(words: np.ndarray, starts: np.ndarray, length: int, first: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances at which a block's summed squared differences are zero modulo ``PRIME``.

    Covers the blocks of ``length`` words at ``starts`` and ``shifts`` distances
    from ``first`` on.  ``words`` are numbers below ``PRIME``, with room for the
    last window.  A true occurrence is never missed; a false one is possible
    when a sum is a multiple of the prime, so callers compare the words.
    """
    size = 1 << (length + shifts - 2).bit_length()
    at, distance = [], []
    for begin in range(0, len(starts), max(1, ELEMENTS // size)):
        part = starts[begin:begin + max(1, ELEMENTS // size)]
        block = words[part[:, None] + np.arange(length)]
        window = words[part[:, None] + first + np.arange(length + shifts - 1)]
        turned, padded = np.zeros((len(part), size), np.uint64), np.zeros((len(part), size), np.uint64)
        turned[:, -np.arange(length) % size] = block
        padded[:, :window.shape[1]] = window
        products = transform_back(transform(turned) * transform(padded) % PRIME)[:, :shifts]
        squares = np.concatenate([np.zeros((len(part), 1), np.uint64), (window * window % PRIME).cumsum(1)], axis=1)
        both = (block * block % PRIME).sum(1)[:, None] + squares[:, length:] - squares[:, :shifts]
        row, shift = np.nonzero(both % PRIME == 2 * products % PRIME)
        at.append(part[row])
        distance.append(first + shift)
    return np.concatenate(at), np.concatenate(distance)


def equal_stretch(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays of one length share."""
    done, step = 0, 64
    while done < len(a):
        unequal = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(unequal):
            return done + int(unequal[0])
        done, step = done + step, 2 * step
    return len(a)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as (start, length, period), by start and period.

    A run has the smallest period of its words and can't be extended on
    either side.  A block of 8 words is inside every run with a period up to
    15, together with its next occurrence, and a block of ``2**k`` words
    inside every run with a period from ``2**k`` on; so no run is missed.
    """
    total = len(words)
    order = np.argsort(words, kind="stable")
    following = np.full(total, total)
    same = words[order[1:]] == words[order[:-1]]
    following[order[:-1][same]] = np.diff(order)[same]
    covered = np.zeros(total, np.int64)
    found: dict[tuple[int, int], int] = {}
    length, first, shifts = 8, 1, 15
    while LEAST_PERIODS * first <= total:
        last, fresh = first + shifts - 1, []
        starts = np.arange(0, total - length - first + 1, length)
        # A block with a word that the window lacks can't occur there; one deep inside a shorter period's run has nothing new.
        recurring = np.maximum.reduceat(following, starts)[:len(starts)] if len(starts) else starts
        if len(starts):
            recurring[-1] = following[starts[-1]:starts[-1] + length].max()
        starts = starts[(recurring <= last) & (covered[starts] < starts + length + last)]
        if len(starts):
            room = np.zeros(length + last, np.uint64)
            at, distance = vanishing_differences(np.concatenate([words.astype(np.uint64), room]), starts, length, first, shifts)
            new = (at + distance + length <= total) & (covered[at] < at + distance + length)
            at, distance = at[new], distance[new]
            reached, of = 0, 0
            for i in np.lexsort((at, distance)):
                start, period = int(at[i]), int(distance[i])
                if period == of and start < reached:
                    continue
                end = start + equal_stretch(words[start:total - period], words[start + period:])
                if end < start + length:
                    continue
                of, reached = period, end
                start -= equal_stretch(words[:start][::-1], words[period:start + period][::-1])
                end += period
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period) and (start, end) not in found:
                    found[start, end] = period
                    fresh.append((start, end))
        for start, end in fresh:
            covered[start:end] = np.maximum(covered[start:end], end)
        length, first, shifts = 2 * length, 2 * length, 2 * length
    return sorted((start, end - start, period) for (start, end), period in found.items())


def runs_of_texts(texts: list[str | None]) -> tuple[list[list[dict]], list[str]]:
    """Each text's runs, and its words joined by one space without the repeats."""
    split = [(t or "").encode().split() for t in texts]
    numbers: dict[bytes | int, int] = {}
    # A number of its own after every text keeps runs inside it.
    coded = np.array([numbers.setdefault(w, len(numbers)) for i, words in enumerate(split) for w in (*words, i)], np.int64)
    begins = np.concatenate([[0], np.cumsum([len(words) + 1 for words in split])])
    runs: list[list[dict]] = [[] for _ in texts]
    dropped = np.zeros(len(coded), bool)
    for start, length, period in find_runs(coded):
        text = int(np.searchsorted(begins, start, "right")) - 1
        runs[text].append({"start": start - int(begins[text]), "length": length, "period": period})
        dropped[start + period:start + length] = True
    collapsed = []
    for words, begin, own in zip(split, begins, runs):
        kept = [w for w, gone in zip(words, dropped[begin:begin + len(words)]) if not gone] if own else words
        collapsed.append(b" ".join(kept).decode())
    return runs, collapsed


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every text's periodic runs and collapse them.

    Returns ``key``, ``runs`` (word number of the start, length and period, by
    start and period) and ``collapsed``: the text's words joined by one space,
    without those that a run contains after its first period.  Words are
    compared as they are written.  Null and empty texts have no run and an
    empty ``collapsed``; repeated rows and null keys are kept, and other
    columns are ignored.  Each text is handled whole, without a shuffle.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            runs, collapsed = runs_of_texts(list(part["text"]))
            yield pd.DataFrame({"key": part["key"], "runs": runs, "collapsed": collapsed})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(found, f"key {kind}, {FOUND}").withColumnRenamed("key", key)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of runs, its most often repeated one, and digests of all runs and of what is left.

    The most often repeated run has the greatest length for its period; among
    equals the first one counts.  Without a run its four columns are null.
    """
    strongest = F.expr(
        "aggregate(slice(runs, 2, size(runs)), runs[0], "
        "(best, run) -> IF(run.length * best.period > best.length * run.period, run, best))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = periodic_runs(docs, key, text)
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, strongest).alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(key, "n_runs", "best.start", "best.length", "best.period",
             F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
