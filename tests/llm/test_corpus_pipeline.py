"""The corpus pipeline on made-up tables with columns whose names its operators use too."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, batch string, toxicity string, n_words int, spans string, `of` int, dropped_lines int"
NOTICE = "this long notice stands at the end of every page of the site"


def _folder(spark, documents, benchmark, labels) -> str:
    folder = tempfile.mkdtemp(prefix="run-pipeline-")
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_kept_text_and_columns_reach_the_batches(spark):
    words = lambda start, n: " ".join(f"w{i * 7919 % 1000}x{start}" for i in range(n))
    passage = words(5, 40)
    texts = {1: words(1, 30), 2: words(2, 30) + "\n" + NOTICE, 3: words(3, 30) + "\n" + NOTICE, 4: words(4, 30) + "\n" + NOTICE,
             5: passage, 6: words(1, 30), 7: None, 8: ""}
    rows = [(i, t, f"b{i}", "mine", i, "s", 1, 2) for i, t in texts.items()] + [(4, texts[4], "b4", "mine", 4, "s", 1, 2)]
    found = corpus_pipeline.run(spark, _folder(spark, rows, [(1, passage)], [])).collect()
    assert len(found) == 7  # the repeated row stays
    kept = {r.doc_id: r.text or "" for r in found}
    assert kept == {1: texts[1], 2: words(2, 30), 3: words(3, 30), 4: texts[4], 7: "", 8: ""}
    assert all((r.batch, r.toxicity, r.n_words, r.spans, r["of"], r.dropped_lines) == (f"b{r.doc_id}", "mine", r.doc_id, "s", 1, 2) for r in found)
    assert {*found[0].asDict()} >= {"length", "padded_length", "_batch"}


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [], [])).count() == 0
