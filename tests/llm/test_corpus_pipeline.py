"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

import hashlib

import corpus_pipeline


def test_rows_are_judged_one_by_one(spark, tmp_dir):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("sea", "wind", "rain"))
    docs = spark.createDataFrame(
        [(1, one, "a"), (1, one, "a"), (None, two, "a"), (2, three, "a"), (2, "too short", "a")],
        "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    good = corpus_pipeline.keep_good(spark, docs, tmp_dir)
    assert sorted(r.text for r in good.collect()) == sorted([one, one, two, three])
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, good, tmp_dir)
    assert sorted(r.text for r in single.collect()) == sorted([one, two, three])
    mixed = corpus_pipeline.mix_sources(spark, docs, tmp_dir)
    assert mixed.columns == docs.columns and mixed.count() == docs.count()


def test_whole_run_on_tables_with_numbers_of_their_own(spark, tmp_dir):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("sea", "wind", "rain", "tide")]
    rows = [(i, text, "a", len(text), 0, 0) for i, text in enumerate([*texts, texts[0], "too short"])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, row_id int, row_number int"
                          ).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, tmp_dir).collect()
    assert sorted((r.doc_id, r.decoded_sha256) for r in found) == [
        (i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)]
