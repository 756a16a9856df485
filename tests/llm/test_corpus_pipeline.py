"""The stages that turn raw documents into training text, on small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_texts_with_a_letter_stay_when_no_document_has_a_language(spark, scratch):
    texts = ["the and of", "ж", "12 34 !?", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_documents_that_share_an_id_are_told_apart(spark, scratch):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(7, one), (7, two), (7, two), (3, two + " end"), (5, three), (9, three), (None, one), (None, one)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text) for r in kept.collect())
    assert found == [(0, one), (0, one), (3, two + " end"), (5, three), (7, one)]
