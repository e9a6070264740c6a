"""Token alignment against both tokenizers run on whole texts; texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from aerolake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeghinorstßé0'.-漢", k=rng.randint(1, 12))) for _ in range(300)]
    gaps = [" "] * 12 + ["  ", "\n", " \n ", "\t", " ", "  "]
    made = ["".join(w + rng.choice(gaps) for w in rng.choices(words, k=rng.randint(1, 80))) for _ in range(60)]
    long = "".join(w + rng.choice(gaps) for w in rng.choices(words, k=30_000))
    return made + [None, "", " ", "   ", "a", "I'll they're", "<s> <|endoftext|> </s>", "ﬁ ①", "a ▁b", "\x00\x1c x",
                   long, long, "n" * 70_000 + " end", long[:70_000] + " ▁"]


@pytest.fixture(scope="module")
def expected(texts):
    """Each text's groups as lists of ids, from whole texts and a walk over byte offsets."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    result = []
    for text in texts:
        groups: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
        if text and "▁" not in text:
            ends = []
            for ids, sizes in ((e := a.encode(f" {text}", add_special_tokens=False)).ids, [len(t) for t in e.tokens]), (
                    (ids := b.encode(text)), [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids]):
                at = 0
                ends.append([(at := at + size, i) for i, size in zip(ids, sizes)])
            common = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
            for side in (0, 1):
                group = iter(common)
                now = next(group)
                for end, i in ends[side]:
                    while end > now:
                        now = next(group)
                    groups[now][side].append(i)
        result.append([groups[e] for e in sorted(groups)])
    return result


def written(groups: list) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_texts_align_as_a_whole(spark, texts, expected):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string").repartition(3)
    rows = {r["doc_id"]: r for r in alignment.align_texts(docs).collect()}
    assert len(rows) == len(texts)
    for i, groups in enumerate(expected):
        assert rows[i]["groups"] == written(groups)
        assert (rows[i]["n_a"], rows[i]["n_b"], rows[i]["n_groups"]) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))

    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest: dict = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for row in alignment.link_report(docs).collect():
        groups = expected[row["doc_id"]]
        found = [counts[a[-1], b[-1]] for a, b in groups]
        assert (row["n_links"], row["count_sum"]) == (len(groups), sum(found))
        assert row["n_best"] == sum(n == highest[b[-1]] for n, (_, b) in zip(found, groups))
        assert row["groups_sha256"] == (hashlib.sha256(written(groups).encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("size", [40, 97, 1000])
def test_fragments_join_in_any_order(texts, expected, size):
    rng = random.Random(size)
    for text, groups in zip(texts, expected):
        if text and len(text) < 10_000:
            parts = [alignment.fragment(*r, FOLDER) for r in alignment.ranges(f" {text}", size)]
            assert reduce(alignment.Fragment.__add__, parts).whole()["groups"] == written(groups)
            while len(parts) > 1:
                at = rng.randrange(len(parts) - 1)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            assert parts[0].whole()["groups"] == written(groups)


def test_empty_table_and_null_keys(spark):
    assert alignment.link_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = alignment.link_report(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")).collect()
    assert [tuple(r)[:7] for r in rows] == [(None, 2, 2, 2, 2, 2, 4)] * 2
