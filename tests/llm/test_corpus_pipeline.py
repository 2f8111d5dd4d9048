"""The stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from freshet.llm import language_id

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(d, t, lang, "web", len(t or "")) for d, t, lang in rows], SCHEMA)


def prose(seed, n=60):
    mixer = random.Random(seed)
    return " ".join("".join(mixer.choice("abcdefgh") for _ in range(mixer.randint(3, 7))) for _ in range(n))


def test_only_documents_without_letters_have_no_language(spark):
    rows = [(1, "the thing", "en"), (None, "the other thing", None), (3, "123 ...", "en"), (4, None, "en"), (5, "", None), (5, "das Ding", "de")]
    kept = corpus_pipeline.known_language(spark, table(spark, rows), "").collect()
    assert sorted((r.text, r.lang) for r in kept) == [("das Ding", "de"), ("the other thing", "en"), ("the thing", "en")]
    unlabelled = [(d, t, None) for d, t, _ in rows]
    assert corpus_pipeline.known_language(spark, table(spark, unlabelled), "").count() == 3


def test_leaks_go_whatever_their_id(spark, tmp_path):
    item = prose(1, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, [(None, f"{prose(2)} {item} {prose(3)}", "en"), (2, item, "en"), (3, prose(4), "en")])
    kept = corpus_pipeline.without_benchmark_items(spark, docs, str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [3] and kept.columns == docs.columns


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:3]])
def test_stages_take_empty_tables_and_null_ids(spark, stage):
    docs = table(spark, [(None, prose(5), "en"), (1, prose(6), "en"), (2, None, None)])
    assert {r.text for r in stage(spark, docs, "").collect()} >= {prose(5), prose(6)}
    none = stage(spark, docs.where("false"), "")
    assert none.count() == 0 and none.columns == docs.columns


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = prose(7, 400)
    whole = language_id._counted([text, "", "a", text[:90]])
    monkeypatch.setattr(language_id, "PIECE", 50)
    for a, b in zip(whole, language_id._counted([text, "", "a", text[:90]])):
        assert a.tolist() == b.tolist()


def test_one_of_each_group_of_near_copies_stays(spark):
    rows = [(4, prose(8), "en"), (2, prose(8), "en"), (2, prose(8), "en"), (None, prose(9), "en"), (None, prose(9), "en"), (7, prose(10), "en")]
    kept = corpus_pipeline.without_near_copies(spark, table(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("2", prose(8)), ("None", prose(9)), ("7", prose(10))])
