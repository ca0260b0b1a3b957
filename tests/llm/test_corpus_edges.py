"""Texts without letters, labels or unclashing column names. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from wardwatch.llm import language, toxicity
from wardwatch.llm.text import prepare


def test_number_signs_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ①② 7_", "", "é", "3½x", "日")] == [False, False, True, True, True]


def test_without_labels_no_text_is_toxic():
    model = toxicity.fit_words([], [])
    assert (toxicity.score_texts([b"some words", None], model) < 0.5).all()


def test_near_duplicate_stage_keeps_columns_of_any_name(spark, tmp_path):
    prepare(spark)
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "a", "b", 1), (2, text, "a", "b", 1), (2, text, "a", "b", 1), (3, None, "a", "b", 1), (4, "other words", "a", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_md5 string, id string, count int")
    kept = corpus_pipeline.deduplicated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    named = docs.withColumnRenamed("text_md5", "mark").withColumnRenamed("id", "leak_id")
    clean = corpus_pipeline.decontaminated(spark, named, str(tmp_path))
    assert clean.columns == named.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4]
