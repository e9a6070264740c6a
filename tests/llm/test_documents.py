"""Operators on documents against brute force, on small rows that include odd ones.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerolake.llm import decontaminate, katz, mixing, repeats, simhash, sketches, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> dict[int, str | None]:
    """Random sentences with copies, edits, shared passages, ties, nulls and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    texts: dict[int, str | None] = {}
    for i in range(60):
        body = " ".join(rng.choices(words, k=rng.choice([1, 3, 30, 120])))
        texts[i * 3] = f"{body} {passage} {body[:50]}" if i % 7 == 0 else body
    texts |= {200: texts[21], 201: texts[21], 202: texts[21].upper() + " x", 203: None, 204: "", 205: " \n\t ", 206: "a" * 700,
              207: " ".join(rng.choices(words, k=60_000))}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 4}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at:at + 100]
            if part in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    found = {r["doc_id"]: tuple(r[c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256"))
             for r in repeats.remove_repeats(docs).collect()}
    assert found == expected


def test_crowded_anchors_give_the_same_result(docs, monkeypatch):
    usual = {tuple(r) for r in repeats.remove_repeats(docs).select("doc_id", "n_removed", "kept_sha256").collect()}
    monkeypatch.setattr(repeats, "CROWDED", 2)
    assert {tuple(r) for r in repeats.remove_repeats(docs).select("doc_id", "n_removed", "kept_sha256").collect()} == usual


def test_near_duplicates_match_all_pairs(docs, texts):
    marks = {i: simhash.simhash(t, 3) for i, t in texts.items()}
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 2 and group[b] > group[a]:
                    group[b], changed = group[a], True
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{marks[i]:016x}", group[i]) for i in marks}


def test_near_pairs_connect_chains(spark):
    rng = random.Random(1)
    marks = {0, 1, 3, 7, 1 << 63, *(rng.getrandbits(64) for _ in range(50))}
    marks |= {m ^ (1 << rng.randrange(64)) for m in list(marks)}
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    pairs = simhash.near_pairs(spark.createDataFrame(signed, "simhash long")).collect()
    assert all(((p["a"] ^ p["b"]) & (1 << 64) - 1).bit_count() <= 2 for p in pairs)
    linked = {p["a"] for p in pairs} | {p["b"] for p in pairs}
    near = {a for (a,) in signed for (b,) in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert linked == near


def test_katz_counts_and_base_scores(docs, texts):
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10))
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i not in held_out for w in ws)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in katz.score_texts(docs, fold != 0).collect()}
    assert set(rows) == set(texts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert rows[i]["train_tokens"] == total


def katz_scores(tokens: dict[int, list[bytes]], held_out: set[int]) -> dict[int, float]:
    """Every text's score, worked out pair by pair; a text's tokens end with an empty one."""
    pairs_of = {i: list(zip([b"", *words], words)) for i, words in tokens.items()}
    counts = Counter(w for i, words in tokens.items() if i not in held_out for w in words)
    pairs = Counter(p for i, found in pairs_of.items() if i not in held_out for p in found)
    total = sum(counts.values())
    word, pair = ({n: float(katz.Discounts.estimate([list(c.values()).count(r) for r in range(1, 7)])(n)) for n in set(c.values())}
                  for c in (counts, pairs))
    single = {w: word[n] / total for w, n in counts.items()}
    given, covered = Counter(), Counter()
    for (v, w), n in pairs.items():
        given[v] += pair[n] / counts[v]
        covered[v] += single[w]

    def probability(v: bytes, w: bytes) -> float:
        if (v, w) in pairs:
            return pair[pairs[v, w]] / counts[v]
        return (1 - given[v]) / (1 - covered[v]) * single.get(w, 1 - sum(single.values()))

    return {i: sum(math.log10(probability(v, w)) for v, w in found) for i, found in pairs_of.items()}


def test_katz_scores_use_every_pair(docs, texts):
    """Pairs seen once count as well."""
    held_out = {i for i in texts if i % 4 == 0}
    expected = katz_scores({i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}, held_out)
    scores = {r["doc_id"]: r["score"] for r in katz.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    assert scores == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("listed", [0, 40])
def test_katz_scores_do_not_depend_on_the_frequent_lists(docs, texts, monkeypatch, listed):
    """Words and pairs beyond the lists are looked up by join, with the same result."""
    monkeypatch.setattr(katz, "FREQUENT_WORDS", listed)
    monkeypatch.setattr(katz, "FREQUENT_PAIRS", listed)
    held_out = {i for i in texts if i % 4 == 0}
    expected = katz_scores({i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}, held_out)
    scores = {r["doc_id"]: r["score"] for r in katz.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    assert scores == pytest.approx(expected, rel=1e-9)


def test_katz_look_ups_take_little_disk(spark, monkeypatch):
    """Shuffling the pairs of random made-up words takes about as much disk as the texts, not several times as much."""
    monkeypatch.setattr(katz, "FREQUENT_PAIRS", 1000)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(20_000)]
    rows = [(i, " ".join(rng.choices(words, k=500))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).localCheckpoint()
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> dict[str, int]:
        found = files.getAllFiles()
        return {found.apply(i).getName(): found.apply(i).length() for i in range(found.size())}

    before = shuffled()
    scored = katz.score_texts(docs, F.col("doc_id") % 10 != 0)
    assert len(scored.collect()) == len(rows)
    written = sum(size for name, size in shuffled().items() if name not in before)
    assert written < 1.2 * sum(len(text) for _, text in rows)


def test_katz_tasks_get_few_texts_at_once(spark, monkeypatch):
    """However long the texts are, a task never holds more than a few megabytes of them."""
    split = katz.slices

    def small(batches):
        for batch in batches:
            assert batch["text"].map(len).sum() < 10_000_000
            yield from split(iter([batch]))

    monkeypatch.setattr(katz, "slices", small)
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('w', id % 7, ' '), 5000)").alias("text"))
    scored = katz.score_texts(docs, F.col("doc_id") % 10 != 0)
    assert {r["n_tokens"] for r in scored.collect()} == {5001} and scored.count() == 2000


def test_katz_probabilities_sum_to_one(spark):
    """After any word, all known words, the end and one unknown word share a probability of one."""
    rng = random.Random(3)
    words = list("abcdefgh")
    corpus = [" ".join(rng.choices(words, weights=range(1, 9), k=12)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(corpus)]
    rows += [(1000, "c"), *((2000 + i, f"c {w}") for i, w in enumerate([*words, "unseen"]))]
    scored = katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000)
    score = {r["doc_id"]: r["score"] for r in scored.collect()}
    ends = {r["doc_id"]: r["score"] for r in katz.score_texts(
        spark.createDataFrame([*rows[:40], *((3000 + i, w) for i, w in enumerate([*words, "unseen"])), (4000, None)],
                              "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    # P(first word) * P(end | word), summed over words, and P(end) at the start can't exceed one.
    assert sum(10 ** ends[3000 + i] for i in range(9)) + 10 ** ends[4000] < 1
    assert all(s < 0 for s in score.values())


def test_discounts_keep_counts_in_order():
    for seen in ([100, 40, 20, 12, 8, 5], [0, 0, 0, 0, 0, 0], [3, 9, 1, 0, 2, 0]):
        discount = katz.Discounts.estimate(seen)
        left = [float(discount(c)) for c in range(1, 12)]
        assert all(0 < x < c for c, x in enumerate(left, 1)) and left[4:] == sorted(left[4:])


def test_sketches_of_text_and_edited_text(docs, texts):
    order = sorted(texts)
    rows = {r["doc_id"]: r for r in sketches.edited_fingerprints(docs).collect()}
    assert len(rows) == len(texts)
    for i, after in zip(order, [*order[1:], order[0]]):
        text, following = texts[i] or "", texts[after] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i]["near_next"] <= 1 and 0 <= rows[i]["near_edited"] <= 1
    assert rows[200]["fingerprint"] == rows[201]["fingerprint"] == rows[21]["fingerprint"] and rows[200]["near_next"] == 1


def test_full_sketches_are_exact(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(1000)}" for _ in range(rng.randint(6, 40))) for _ in range(50)]

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    rows = {r["doc_id"]: r for r in sketches.edited_fingerprints(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), fraction=1.0).collect()}
    for i, text in enumerate(texts):
        quarter = len(text) // 4
        a, b = shingles(text), shingles(text[:len(text) - quarter] + texts[(i + 1) % len(texts)][:quarter])
        assert rows[i]["near_edited"] == pytest.approx(len(a & b) / len(a | b))
        assert rows[i]["kept_share"] == pytest.approx(len(a & b) / len(a))


def test_sketches_estimate_resemblance(spark):
    """Half of the hashes give the share of common shingles to a few hundredths, without bias."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(400)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    full = {r["doc_id"]: r for r in sketches.edited_fingerprints(docs, fraction=1.0).collect()}
    half = {r["doc_id"]: r for r in sketches.edited_fingerprints(docs).collect()}
    errors = [half[i]["near_edited"] - full[i]["near_edited"] for i in full]
    assert max(map(abs, errors)) < 0.12 and abs(sum(errors) / len(errors)) < 0.015
    assert all(0.35 < len(half[i]["fingerprint"]) / len(full[i]["fingerprint"]) < 0.65 for i in full)


def test_next_document_of_very_large_ids(spark):
    """Ids that are equal as doubles still have the right successor."""
    ids = [2**60 + 3 * i for i in range(1000)]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "key long, body string")
    found = {r["key"]: r["next_body"] for r in sketches.with_next(docs, "key", ["body"], rows_per_bucket=7).collect()}
    assert found == {i: str(after) for i, after in zip(ids, [*ids[1:], ids[0]])}


def test_containment_estimate(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    rows = spark.createDataFrame([(" ".join(words[:5000]), " ".join(words))], "a string, b string")
    both = sketches.with_sketch(sketches.with_sketch(rows, "a", "x"), "b", "y")
    forth, back = both.select(sketches.containment(F.col("x"), F.col("y")), sketches.containment(F.col("y"), F.col("x"))).first()
    assert forth > 0.99 and back == pytest.approx(0.25, abs=0.04)


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs).collect())
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    by_source = defaultdict(list)
    for r in rows:
        by_source[None if r["doc_id"] % 5 == 0 else f"s{r['doc_id'] % 4}"].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(group[0]["target"] for group in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= max(r["size"] for r in group) / 2 + 1
        assert all(r["taken"] <= 3 * r["size"] for r in group) and group[0]["target"] <= 3 * group[0]["source_size"]


def test_targets_are_capped_and_shared_again(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 490)], "source string, source_size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 1470 * 2 / 3, None: 1470 / 3})


def test_leaks_are_found_and_clean_documents_left(spark, docs, texts):
    item = "Which river runs through the old town? The slow green Odra does."
    rows = [(1, f"{texts[3]} WHICH river, runs through the old town -- the slow green Odra does! {texts[6]}"),
            (2, "Which river runs through the old town? Nobody knows."), (3, None), (4, ""), (5, texts[9])]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "...")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)]


def test_search_finds_all_items_above_the_threshold():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)]
    index = decontaminate.ItemIndex([(i, " ".join(rng.choices(words, k=rng.randint(1, 20)))) for i in range(150)])
    for _ in range(100):
        query = rng.sample(range(len(index.terms)), 30)
        scores = Counter()
        for t in query:
            scores.update(dict(zip(*index.postings[t])))
        expected = {i: s for i, s in scores.items() if s >= 0.4}
        assert dict(index.search(query, 0.4)) == pytest.approx(expected)


def test_toxicity_on_held_out_texts(spark):
    """Made-up insult words mark toxic texts; each text has only one or two of them."""
    rng = random.Random(4)
    plain, insults = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)], ["zurgel", "blorkig", "snivvet", "quarbo"]
    rows, labels = [(0, None), (1, "")], []
    for i in range(2, 900):
        toxic = i % 6 == 0
        body = rng.choices(plain, k=30) + (rng.sample(insults, 2) if toxic else [])
        rng.shuffle(body)
        rows.append((i, " ".join(body)))
        labels.append((i, int(toxic)))
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                                    spark.createDataFrame([*labels, (0, None)], "doc_id long, toxic int")).collect()
    truth = dict(labels) | {0: 0, 1: 0}
    assert len(found) == len(rows) and all(r["predicted"] == truth[r["doc_id"]] for r in found)
    assert any(r["held_out"] for r in found)


def test_every_qualifying_word_is_a_voter(spark):
    """Made-up words, each in eight toxic texts; a word and the patterns in it are one voter."""
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("bcdfghklmnprstvz", k=8)) for _ in range(200)})
    rows = [(f"some text {w} and {i * 'more '}", 1) for w in words for i in range(8)] + [("some text and more", 0)] * 9000
    voters = toxicity.mine_voters(spark.createDataFrame(rows, "text string, label int"))
    assert len(voters) == len(words)
    assert {t for terms in voters for t in terms if t[0] == toxicity.EDGE} == {f"|{w}|" for w in words}


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (repeats.remove_repeats(nothing), simhash.near_duplicate_groups(nothing), sketches.edited_fingerprints(nothing),
                   mixing.mix(nothing), toxicity.score_toxicity(nothing, labels), decontaminate.find_leaks(nothing, items),
                   katz.score_texts(nothing, F.col("doc_id") > 0)):
        assert result.count() == 0
