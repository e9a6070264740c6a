"""A Katz backoff language model over word pairs, trained and evaluated as Spark jobs.

Counts are discounted by Good-Turing estimates.  What the pairs seen after a
word give up goes to all other words in proportion to their own probability,
so the probabilities after every word sum to one.  Pairs seen once keep their
discounted count like all others.

The tables of word and pair counts are partitioned by key.  Both follow a
steep frequency curve, so a bounded list of the most frequent entries goes to
all tasks and settles most tokens on the spot; only the rest is joined.  The
lists save work and never decide a score.

There are nearly as many different pairs as tokens.  They travel in buckets,
each row holding many pairs as packed numbers, which takes a fraction of the
space of a row for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.tables import in_batches_of, stored
from aerolake.session import checkpoint_root
from aerolake.sources.tables import read_table

DISCOUNTED = 5
WORD_BITS = 22
FREQUENT_WORDS = 1 << WORD_BITS
FREQUENT_PAIRS = 1 << 20
CHARACTERS = 1 << 20
# What Spark hands to Python at once; a longer text comes alone.
BATCH_BYTES = 1 << 23
# Packed words and pairs that a task looks up at once.
LOOKED_UP_BYTES = 1 << 20
CEILING = 1 << 20
# Text bytes for each bucket of pairs, and the count from which a word's pairs are spread over all buckets.
BUCKET_BYTES = 1 << 23
SPREAD = 1 << 14
SMOOTHING = 0.1
# Keys share one number line, so one join on one number looks everything up:
# words are negative, pairs of words follow from zero.
END = -(1 << 63)
BLOCK = 1 << 17
# A random number for each byte of a word, the same for both cases; zero for white space.
BYTES = np.array([0 if b in b" \t\n\v\f\r" else xxhash.xxh64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some UTF-8 text start, and their hashes (negative 64-bit numbers), A-Z counting as lower case.

    The text must end with white space.  It is hashed in blocks that fit a
    processor's cache, each cut where a word begins.
    """
    gap = BYTES[data] == 0
    starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    ends = np.flatnonzero(gap & np.r_[False, ~gap[:-1]])
    if not len(starts):
        return starts, np.zeros(0, np.int64)
    powers = np.full((ends - starts).max() + 1, 0x9E3779B97F4A7C15, np.uint64).cumprod()
    hashes, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK)))
        begin, end = starts[first], ends[last - 1]
        own = starts[first:last] - begin
        within = np.arange(end - begin) - np.repeat(own, np.diff(np.r_[own, end - begin]))
        hashes.append(np.add.reduceat(BYTES[data[begin:end]] * powers[np.minimum(within, len(powers) - 1)], own))
        first = last
    mixed = np.concatenate(hashes)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return starts, (mixed ^ (mixed >> np.uint64(32))).view(np.int64) | END


def tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens, each text closed by an end.

    Returns the sorted hashes of the distinct tokens, each token's
    place among them, and where each text ends.
    """
    encoded = [(t or "").encode() for t in texts]
    closed = np.cumsum([len(e) + 1 for e in encoded])
    starts, words = hash_words(np.frombuffer(b"\n".join([*encoded, b""]), np.uint8))
    sizes = np.searchsorted(starts, closed)
    distinct, numbers = np.unique(np.insert(words, sizes, END), return_inverse=True)
    return distinct, numbers, sizes + np.arange(1, len(sizes) + 1)


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of about ``CHARACTERS`` characters of text; a longer text is in one with at most as much besides."""
    for batch in batches:
        for _, part in batch.groupby(np.cumsum([len(t or "") for t in batch["text"]], dtype=np.int64) // CHARACTERS):
            yield part


@dataclass
class Discounts:
    """Good-Turing discount factors for counts up to ``DISCOUNTED``; higher counts lose as much as that one.

    Where the counts of counts are too irregular for the estimate, every count
    loses one half instead.
    """

    factors: np.ndarray

    @classmethod
    def estimate(cls, seen: list[int]) -> Discounts:
        """From the numbers of entries seen once, twice, ... ``DISCOUNTED`` + 1 times."""
        k, n = DISCOUNTED, np.array([0, *seen], float)
        r = np.arange(1, k + 1)
        with np.errstate(all="ignore"):
            common = (k + 1) * n[k + 1] / n[1]
            factors = ((r + 1) * n[r + 1] / (n[r] * r) - common) / (1 - common)
        good = np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()
        return cls(factors if good else (r - 0.5) / r)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        counts = np.asarray(counts, float)
        small = counts[..., None].clip(1, DISCOUNTED).astype(int)[..., 0] - 1
        lost = DISCOUNTED * (1 - self.factors[-1])
        return np.where(counts <= DISCOUNTED, counts * self.factors[small], counts - lost)


@dataclass
class Lookup:
    """A bounded sorted list of keys with their values."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Each key's place in the list, or -1."""
        if not len(self.keys):
            return np.full(len(wanted), -1)
        at = np.searchsorted(self.keys, wanted).clip(max=len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def names(self, wanted: np.ndarray) -> np.ndarray:
        """Each key's place in the list, or the key itself, which must be negative."""
        at = self.find(wanted)
        return np.where(at >= 0, at, wanted)


def lowest_listed(by_count: DataFrame, limit: int) -> int:
    """The lowest count from which on at most ``limit`` entries remain; ``by_count`` has the number of entries for each ``n``."""
    levels = (by_count.groupBy(F.least("n", F.lit(CEILING)).alias("n")).agg(F.sum("entries").alias("entries"))
              .orderBy(F.desc("n")).toPandas())
    fitting = levels[levels["entries"].cumsum() <= limit]
    return int(fitting["n"].min()) if len(fitting) else CEILING + 1


def listing(table: DataFrame) -> Lookup:
    """All entries of a small table of keys with one value each."""
    rows = table.toArrow()
    keys = rows[0].to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    return Lookup(keys, rows[1].to_numpy()[order])


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, the lowest bytes of all first, then the next ones.

    Sorted numbers compress well so, and high bytes that are zero in all are
    left out.  The first byte tells how many bytes a number has.
    """
    width = max(1, -(-int(numbers.view(np.uint64).max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def packed_sizes(parts: Iterable[bytes]) -> list[int]:
    """How many numbers each packed part has."""
    return [(len(part) - 1) // part[0] for part in parts]


def unpacked(parts: Iterable[bytes], kind: type = np.int64) -> np.ndarray:
    """The numbers of all packed parts."""
    ends = np.cumsum(packed_sizes(parts), dtype=np.int64)
    numbers = np.zeros((ends[-1] if len(ends) else 0, 8), np.uint8)
    for part, end in zip(parts, ends):
        columns = np.frombuffer(part, np.uint8, offset=1).reshape(part[0], -1)
        numbers[end - columns.shape[1]:end, :part[0]] = columns.T
    return numbers.view(kind).ravel()


def by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """A row for each bucket, with its share of every column packed."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    return pd.DataFrame({"bucket": found.astype(np.int32)} | {
        name: [packed(part) for part in np.split(values[order], starts[1:])] if len(found) else []
        for name, values in columns.items()})


def take(values: np.ndarray, places: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The values at ``places``; ``otherwise`` where a place is negative."""
    found = np.array(np.broadcast_to(otherwise, len(places)), float)
    listed = places >= 0
    found[listed] = values[places[listed]]
    return found


def preceding(numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The token before each one, all as places among the distinct tokens.

    A text's first token follows an end, whose hash is the lowest.
    """
    before = np.r_[0, numbers[:-1]]
    before[ends[:-1]] = 0
    return before


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number from zero for each pair of words.

    A word is its place in the list of frequent words or, if it isn't listed,
    its hash.  Pairs of listed words have numbers of their own, all others are
    hashed above those.
    """
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) + second.view(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    hashed = mixed.view(np.int64) & ((1 << 62) - 1) | 1 << 2 * WORD_BITS
    return np.where((first >= 0) & (second >= 0), first << WORD_BITS | second, hashed)


def with_unlisted(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Join ``table`` to the rows whose word in ``column`` isn't listed; the others get nulls.

    Listed words may have very many rows each, unlisted ones have few.
    """
    joined = rows.where(F.col(column) < 0).join(table, column)
    return rows.where(F.col(column) >= 0).unionByName(joined, allowMissingColumns=True)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a Katz model of the texts that meet ``training``.

    Returns ``key``, ``n_tokens`` (words, A-Z lower-cased, and one end),
    ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed single words) and ``score``
    (log10 probability by the model).  Null and empty texts consist of their
    end.  Rows of equal key are scored together as one text.

    The scores are worked out at once and kept in the checkpoint folder, so
    that executors need not hold the model's lists any longer.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with in_batches_of(spark, BATCH_BYTES), ExitStack() as lists:
        return katz_scores(docs, training, key, text, lists).checkpoint()


def katz_scores(docs: DataFrame, training: Column, key: str, text: str, lists: ExitStack) -> DataFrame:
    """The scores of ``score_texts``, which can be read until ``lists`` is closed."""
    spark = docs.sparkSession

    def sent(value: Lookup | np.ndarray) -> Broadcast:
        broadcast = spark.sparkContext.broadcast(value)
        lists.callback(broadcast.destroy)
        return broadcast

    read = docs.select(F.col(key).cast("string").alias("doc"), F.col(text).alias("text"))
    learnt = docs.where(training).select(F.col(text).alias("text"))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            hashes, numbers, _ = tokens(batch["text"])
            yield pd.DataFrame({"key": hashes, "n": np.bincount(numbers, minlength=len(hashes))})

    words = stored(learnt.mapInPandas(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    total, distinct, *seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                                       *(F.count_if(F.col("n") == r) for r in range(1, DISCOUNTED + 2))).first()
    word_discount = Discounts.estimate(seen)
    lowest = lowest_listed(words.groupBy("n").agg(F.count("*").alias("entries")), FREQUENT_WORDS)
    common = listing(words.where(F.col("n") >= lowest).select("key", "n"))
    # Tasks read the lists from the broadcasts; the driver keeps no copy of its own.
    word_keys, backoff = sent(common.keys), np.zeros(len(common.keys))
    word_counts = sent(common.values.astype(np.min_scalar_type(common.values.max(initial=0))))
    del common
    size_of_texts = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = min(1 + size_of_texts // BUCKET_BYTES, 1 << 16)

    def bucket_of(keys: np.ndarray) -> np.ndarray:
        """The pairs that a listed word opens share a bucket, unless they are very many."""
        first = keys >> WORD_BITS
        opened = np.where((first >= 0) & (first < 1 << WORD_BITS), first, -1)
        shared = np.where(take(word_counts.value, opened, SPREAD) < SPREAD, first, keys)
        mixed = shared.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16)

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            hashes, numbers, ends = tokens(batch["text"])
            found, n = np.unique(preceding(numbers, ends) * len(hashes) + numbers, return_counts=True)
            named = Lookup(word_keys.value, word_counts.value).names(hashes)
            first, second = named[found // len(hashes)], named[found % len(hashes)]
            yield by_bucket(bucket_of(pair_keys(first, second)), first=first, second=second, n=n)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        """All pairs of a bucket with their counts, sorted by key."""
        first, second, n = (unpacked(rows[c]) for c in ("first", "second", "n"))
        keys = pair_keys(first, second)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        one = order[starts]
        return pd.DataFrame({"first": [packed(first[one])], "second": [packed(second[one])],
                             "n": [packed(np.add.reduceat(n[order], starts))]})

    pairs = stored(learnt.mapInPandas(count_pairs, "bucket int, first binary, second binary, n binary").groupBy("bucket")
                   .applyInPandas(add_up, "first binary, second binary, n binary"), "pairs")

    def unpacked_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row in zip(batch["first"], batch["second"], batch["n"]):
                yield tuple(unpacked([column]) for column in row)

    def pair_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch["n"]:
                found, entries = np.unique(unpacked([part]), return_counts=True)
                yield pd.DataFrame({"n": found, "entries": entries})

    by_count = stored(pairs.select("n").mapInPandas(pair_levels, "n long, entries long").groupBy("n")
                      .agg(F.sum("entries").alias("entries")), "levels")
    levels = {r["n"]: r["entries"] for r in by_count.where(F.col("n") <= DISCOUNTED + 1).collect()}
    pair_discount = Discounts.estimate([levels.get(r, 0) for r in range(1, DISCOUNTED + 2)])

    # What discounting takes from all words is the probability of an unknown one.
    size = max(1, total)
    kept = sum(float(word_discount(np.array(r["n"])) * r["count"]) for r in
               words.groupBy("n").count().collect())
    unknown = np.log10((size - kept) / size) if total else 0.0

    def word_scores(counts: np.ndarray) -> np.ndarray:
        return np.log10(word_discount(counts) / size)

    def parts(first: np.ndarray, second: np.ndarray, n: np.ndarray, second_n: np.ndarray | float = 0) -> pd.DataFrame:
        """What the pairs after each word take of its probability, and what their second words have by themselves."""
        counts = take(word_counts.value, second, second_n)
        return pd.DataFrame({"first": first, "n": n, "pairs": pair_discount(n),
                             "words": 10 ** word_scores(counts)}).groupby("first", as_index=False).sum()

    def listed_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first, second, n in unpacked_pairs(batches):
            known = second >= 0
            yield parts(first[known], second[known], n[known])

    def unlisted_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield parts(*(batch[c].to_numpy() for c in ("first", "second", "n", "second_n")))

    def unlisted_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first, second, n in unpacked_pairs(batches):
            open_pairs = (first < 0) | (second < 0)
            yield pd.DataFrame({"first": first[open_pairs], "second": second[open_pairs], "n": n[open_pairs]})

    # Every token is followed by one, so the pairs that a word opens are as many as the word itself.
    rare = words.where(F.col("n") < lowest).select(F.col("key").alias("second"), F.col("n").alias("second_n"))
    rarer = stored(pairs.mapInPandas(unlisted_pairs, "first long, second long, n long"), "rarer")
    columns = "first long, n long, pairs double, words double"
    openers = stored(pairs.mapInPandas(listed_parts, columns)
                     .unionByName(rarer.where(F.col("second") < 0).join(rare, "second").mapInPandas(unlisted_parts, columns))
                     .groupBy("first")
                     .agg(F.sum("n").alias("first_n"),
                          F.log10((1 - F.sum("pairs") / F.sum("n")) / (1 - F.sum("words"))).alias("backoff")), "openers")
    for part in openers.where(F.col("first") >= 0).select("first", "backoff").toArrow().to_batches():
        backoff[part["first"].to_numpy()] = part["backoff"].to_numpy(zero_copy_only=False)
    weights = sent(backoff)
    del backoff

    def pair_gains(first: np.ndarray, second: np.ndarray, n: np.ndarray, first_n: np.ndarray | float = 0,
                   first_backoff: np.ndarray | float = 0, second_n: np.ndarray | float = 0) -> np.ndarray:
        """How much more than backoff a seen pair scores; the last three are for words that aren't listed."""
        counts = word_counts.value
        return (np.log10(pair_discount(n) / take(counts, first, first_n)) - take(weights.value, first, first_backoff)
                - word_scores(take(counts, second, second_n)))

    lowest_pair = lowest_listed(by_count, FREQUENT_PAIRS)

    def frequent_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for first, second, n in unpacked_pairs(batches):
            top = (first >= 0) & (second >= 0) & (n >= lowest_pair)
            first, second, n = first[top], second[top], n[top]
            yield pd.DataFrame({"key": pair_keys(first, second), "gain": pair_gains(first, second, n)})

    frequent = sent(listing(pairs.mapInPandas(frequent_pairs, "key long, gain double")))

    def evaluate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each slice, a row with the sums of its texts, and one for each bucket where words or pairs are still to be looked up."""
        known_words, known_pairs = Lookup(word_keys.value, word_counts.value), frequent.value
        for number, batch in enumerate(slices(batches)):
            hashes, numbers, ends = tokens(batch["text"])
            begins = np.r_[0, ends[:-1]]
            text_of = np.repeat(np.arange(len(ends)), ends - begins)
            # Everything that depends on a word alone is worked out once for each distinct word.  A text's words, its
            # end included, each open one pair and close one, so a word's backoff weight is added along with its own score.
            places = known_words.find(hashes)
            counts = take(known_words.values, places, 1)
            base = np.where(places >= 0, np.log10(counts + SMOOTHING), 0)[numbers]
            score = np.where(places >= 0, word_scores(counts) + take(weights.value, places, 0), 0)[numbers]
            place = places[numbers]
            named = np.where(places >= 0, places, hashes)
            keys = pair_keys(named[preceding(numbers, ends)], named[numbers])
            at = known_pairs.find(keys)
            score += take(known_pairs.values, at, 0)
            open_pairs = np.flatnonzero(at < 0)
            rare = np.flatnonzero(place < 0)
            wanted = np.r_[hashes[numbers[rare]], keys[open_pairs]]
            task = TaskContext.get().partitionId()
            sums = by_bucket(np.full(len(ends), (task + number) % buckets), text=np.arange(len(ends)), n=ends - begins,
                             known=np.add.reduceat((place >= 0).astype(np.int64), begins),
                             base=np.add.reduceat(base, begins), score=np.add.reduceat(score, begins))
            sums["docs"] = [batch["doc"].tolist()]
            rows = pd.concat([sums, by_bucket(bucket_of(wanted), text=text_of[np.r_[rare, open_pairs]], key=wanted)])
            rows["slice"] = task << 32 | number
            yield rows[["slice", "bucket", "docs", "text", "key", "n", "known", "base", "score"]].replace({np.nan: None})

    found = read.mapInPandas(evaluate, "slice long, bucket int, docs array<string>, text binary, key binary, "
                                       "n binary, known binary, base binary, score binary")

    def priced_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, n = batch["first"].to_numpy(), batch["first_n"].to_numpy()
            yield by_bucket(bucket_of(keys), at=keys, gain=word_scores(n) + batch["backoff"].to_numpy(), count=n)

    def priced_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second, n = (batch[c].to_numpy() for c in ("first", "second", "n"))
            unlisted = (batch[c].to_numpy(float) for c in ("first_n", "backoff", "second_n"))
            keys = pair_keys(first, second)
            yield by_bucket(bucket_of(keys), at=keys, gain=pair_gains(first, second, n, *unlisted), count=n)

    def listed_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pairs of listed words have their gains worked out where they are found, as counts take less space."""
        for first, second, n in unpacked_pairs(batches):
            left = (first >= 0) & (second >= 0) & (n < lowest_pair)
            keys = pair_keys(first[left], second[left])
            yield by_bucket(bucket_of(keys), at=keys, gain=np.zeros(len(keys)), count=n[left])

    columns = "bucket int, at binary, gain binary, count binary"
    unlisted = with_unlisted(with_unlisted(rarer, "second", rare), "first", openers)
    table = (openers.where(F.col("first") < 0).mapInPandas(priced_words, columns)
             .unionByName(unlisted.mapInPandas(priced_pairs, columns)).unionByName(pairs.mapInPandas(listed_pairs, columns)))

    def look_up(wanted: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        """For each slice, what the words and pairs of one bucket add to its texts; the sums of texts pass unchanged."""
        at, gains, counts = unpacked(known["at"]), unpacked(known["gain"], float), unpacked(known["count"])
        order = np.argsort(at)
        at, gains, counts = at[order], gains[order], counts[order]
        settled_rows, open_rows = [wanted[wanted["docs"].notna()]], wanted[wanted["docs"].isna()]
        for _, rows in open_rows.groupby(open_rows["key"].map(len).cumsum() // LOOKED_UP_BYTES):
            settled_rows.append(look_up_rows(rows, Lookup(at, counts), gains))
        return pd.concat(settled_rows)[["slice", "docs", "text", "n", "known", "base", "score"]]

    def look_up_rows(rows: pd.DataFrame, known: Lookup, gains: np.ndarray) -> pd.DataFrame:
        keys = unpacked(rows["key"])
        text = np.repeat(np.arange(len(rows)), packed_sizes(rows["key"])) << 32 | unpacked(rows["text"])
        places, is_word = known.find(keys), keys < 0
        count, score = take(known.values, places, 0), take(gains, places, np.where(is_word, unknown, 0))
        priced = np.flatnonzero((places >= 0) & ~is_word & (keys < 1 << 2 * WORD_BITS))
        score[priced] = pair_gains(keys[priced] >> WORD_BITS, keys[priced] & ((1 << WORD_BITS) - 1), count[priced])

        matter = np.flatnonzero(is_word | (places >= 0))
        matter = matter[np.argsort(text[matter], kind="stable")]
        starts = np.flatnonzero(np.diff(text[matter], prepend=-1))
        known_word, base = is_word & (places >= 0), np.where(is_word, np.log10(count + SMOOTHING), 0)
        texts = text[matter[starts]]
        added = by_bucket(texts >> 32, text=texts & ((1 << 32) - 1), n=np.zeros(len(texts), np.int64),
                          **{name: np.add.reduceat(values[matter], starts) for name, values in
                             (("known", known_word.astype(np.int64)), ("base", base), ("score", score))})
        added["slice"], added["docs"] = rows["slice"].to_numpy()[added["bucket"]], None
        return added

    def add_slice(rows: pd.DataFrame) -> pd.DataFrame:
        text = unpacked(rows["text"])
        sums = {c: np.bincount(text, unpacked(rows[c], kind)) for c, kind in
                (("n", np.int64), ("known", np.int64), ("base", float), ("score", float))}
        return pd.DataFrame({"doc": rows["docs"].dropna().iloc[0], **sums}).astype({"n": np.int64, "known": np.int64})

    settled = (found.groupBy("bucket").cogroup(table.groupBy("bucket"))
               .applyInPandas(look_up, "slice long, docs array<string>, text binary, n binary, known binary, base binary, score binary")
               .groupBy("slice").applyInPandas(add_slice, "doc string, n long, known long, base double, score double"))
    shift = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return (settled.groupBy("doc").agg(F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
                                       F.sum("base").alias("base"), F.sum("score").alias("score"))
            .select(F.col("doc").cast(docs.schema[key].dataType).alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * shift).alias("base_score"), "score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table by a model of nine tenths of it; a hash of the id picks the tenth held out."""
    docs = read_table(spark, folder, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10))
    scored = score_texts(docs, fold != 0)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
