"""The corpus pipeline's stages on odd rows; all texts and labels are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
# Names that the stages use for columns of their own.
CLASHING = ["repeats", "kept", "copies", "row", "trimmed", "component_id", "count"]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]


@pytest.fixture(scope="module")
def folder(spark, words, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(words[:40]))], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    labels = [(i, 1, int(i >= 100)) for i in range(60, 140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


@pytest.fixture(scope="module")
def docs(spark, words):
    rng = random.Random(4)

    def text(n=60):
        return " ".join(rng.choices(words[100:], k=n))

    clean, repeated, unnamed, passage = text(), text(), text(), text(30)
    rows = {
        "clean": [(1, clean)], "copy": [(2, clean)], "repeated": [(3, repeated)] * 3,
        "unnamed": [(None, unnamed)] * 2, "unnamed copy": [(None, clean)], "null": [(4, None)], "empty": [(5, "")],
        "leak": [(6, f"{text()} {' '.join(words[:40])} {text()}")], "unnamed leak": [(None, f"{text()} {' '.join(words[:40])}")],
        "passage": [(7, f"{text()} {passage} {text()}"), (8, f"{text()} {passage} {text()}")],
        "labelled": [(i, text() + (" vilestword" if i >= 100 else "")) for i in range(60, 140)],
    }
    made = [(i, t, "en", "s", len(t or ""), *["x"] * len(CLASHING)) for group in rows.values() for i, t in group]
    return spark.createDataFrame(made, COLUMNS + "".join(f", `{c}` string" for c in CLASHING)).repartition(3).cache()


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, docs, folder):
    kept = corpus_pipeline.toxicity(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [i for i in ids(docs) if i is None or i < 100]


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    # Null and empty texts are alike; of two equal rows without an id one stays, beside the unnamed leak.
    assert ids(kept) == [1, 3, 4, 6, 7, 8, *range(60, 140), None, None]


def test_repeated_passages_are_cut(spark, docs, folder):
    kept = corpus_pipeline.repeated_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    before, after = ({r["doc_id"]: r for r in df.where("doc_id IS NOT NULL").collect()} for df in (docs, kept))
    assert 2 not in after and after[1]["text"] == before[1]["text"]
    assert after[7]["text"] == before[7]["text"] and len(before[8]["text"]) - len(after[8]["text"]) >= 100
    assert all(r["n_chars"] == len(r["text"] or "") or r["text"] is None for r in after.values())
    assert ids(kept).count(None) == ids(docs).count(None) and after[4]["text"] is None and after[5]["text"] == ""


def test_documents_with_benchmark_items_go(spark, docs, folder):
    kept = corpus_pipeline.benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    expected = ids(docs)
    expected.remove(6)
    expected.remove(None)
    assert ids(kept) == expected


def test_mix_has_every_row_once(spark, docs, folder):
    mixed = corpus_pipeline.source_mix(spark, docs, folder)
    assert mixed.columns == [c for c in docs.columns if c != "copies"] + ["copies", "taken"]
    # One source is taken whole; texts without words are never taken.
    assert ids(mixed) == [i for i in ids(docs) if i not in (4, 5)]
    assert {r["copies"] for r in mixed.collect()} == {1}


def test_empty_tables(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages_in_order(spark, docs, folder, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert ids(corpus_pipeline.run(spark, str(tmp_path))) == [1, 3, 7, 8, *range(60, 100), None]
