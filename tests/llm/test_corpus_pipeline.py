"""Each stage of the pipeline on a small table with odd rows. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "score string, doc_id long, removed string, text string, lang string, rejected int, others string, lang_pred double"


def words(seed, letters, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = [(i, "Question: " + words(5000 + i, "abcde", 30)) for i in range(3)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(spark, texts):
    return spark.createDataFrame([(f"s{i}", i, f"r{i}", text, lang, 5, "o", 0.5) for i, text, lang in texts], SCHEMA)


def run(spark, name, docs, folder):
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name != "packing":
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert all(r.score == f"s{r.doc_id}" and r.removed == f"r{r.doc_id}" and r.lang_pred == 0.5 for r in out.collect())
    return out


def test_language_stage_keeps_taught_languages_only(spark, folder):
    taught = [(i, words(i, "abcdef" if i % 2 else "uvwxyz"), "one" if i % 2 else "two") for i in range(300)]
    odd = [(1000, None, "one"), (1001, "", "two"), (1002, "12 ?!", None), (1003, words(9, "ghijkl"), None), (1004, words(10, "abcdef"), None), (None, words(11, "uvwxyz"), None)]
    kept = {r.doc_id for r in run(spark, "language", rows(spark, taught + odd), folder).collect()}
    assert not kept & {1000, 1001, 1002, 1003} and {1004, None} <= kept and len(kept & set(range(300))) >= 297
    assert run(spark, "language", rows(spark, taught).limit(0), folder).count() == 0


def test_near_copies_repeats_and_leaks(spark, folder):
    leak = "Question: " + words(5001, "abcde", 30)
    text = words(1, "abcdef")
    texts = [(1, text, "en"), (2, text + " end", "en"), (3, None, None), (4, "", "en"), (None, text, "en"), (5, words(2, "abcdef") + "\n" + leak, "en"),
             (6, words(3, "abcdef"), "en"), (6, words(3, "abcdef"), "en")]
    ids = lambda name, docs: sorted((r.doc_id for r in run(spark, name, docs, folder).collect()), key=str)
    assert ids("near copies", rows(spark, texts)) == [1, 3, 4, 5, 6, 6, None]
    assert ids("benchmark leaks", rows(spark, texts)) == [1, 2, 3, 4, 6, 6, None]
    repeated = [(1, text, "en"), (2, words(7, "abcdef") + "\n" + text, "en"), (3, text, "en"), (4, None, "en"), (5, "", "en"), (None, text, "en")]
    out = {r.doc_id: r.text for r in run(spark, "repeated passages", rows(spark, repeated), folder).collect()}
    assert out == {1: text, 2: words(7, "abcdef") + "\n", 4: None, 5: "", None: text}
    with_length = rows(spark, repeated).selectExpr("*", "length(text) n_chars")
    assert {r.doc_id: r.n_chars for r in run(spark, "repeated passages", with_length, folder).collect()}[2] == len(out[2])
    for name in ("near copies", "repeated passages", "benchmark leaks", "packing"):
        assert run(spark, name, rows(spark, texts).limit(0), folder).count() == 0
    assert run(spark, "packing", rows(spark, texts), folder).select("doc_id").distinct().count() == 7
