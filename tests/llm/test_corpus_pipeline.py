"""The stages of the pipeline one after another on a small corpus, and on one with odd rows."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import corpus_pipeline
from skyledger.llm import decontamination, entities, quality_classifier, simhash


def test_each_stage_does_its_work(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    trees = quality_classifier.train(docs, spark.read.parquet(os.path.join(small_dir, "labels.parquet")))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage(spark, results[-1] if results else docs, small_dir).checkpoint())
    good, single, clean, private, packed = results
    assert all(r.columns == docs.columns for r in results[:-1])
    assert quality_classifier.scores(good, trees).where("score < 0.3").count() == 0
    groups = simhash.near_duplicates(good).select("component_id").distinct().count()
    assert single.count() == groups < good.count() < docs.count()
    benchmark = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet"))
    assert decontamination.contamination(clean, benchmark).where("size(items) > 0").count() == 0
    before = {r["doc_id"]: r["text"] for r in clean.collect()}
    for row in private.collect():
        assert row["n_chars"] == len(row["text"])
        for m in entities.mentions(before[row["doc_id"]]):
            assert before[row["doc_id"]][m.start : m.end] not in row["text"]
    assert {r["doc_id"] for r in packed.collect()} == set(before)


def test_odd_rows_pass(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_a_few_documents_of_every_odd_kind_and_none(spark):
    # Made-up texts of random letters; the columns after n_chars have names that stages could use themselves.
    dice = random.Random(5)
    first, second, passage = (" ".join("".join(dice.choices("abcdefghij", k=6)) for _ in range(n)) for n in (80, 60_000, 30))
    values = [(1, first), (1, first), (2, None), (3, ""), (4, first), (5, f"{first[:200]} {passage}"), (6, second), (None, "no id")]
    rows = [(k, text, "en", "made", len(text or ""), 7, "x", 0.5, "y", [1]) for k, text in values]
    schema = ("doc_id bigint, text string, lang string, source string, n_chars int, text_hash int, Drawn_Again string, "
              "score double, component_id string, ids array<int>")
    for documents, expected in ((rows, {1: 2, 2: 1, 6: 1, None: 1}), ([], {})):
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.createDataFrame(documents, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
        packed = corpus_pipeline.run(spark, folder).collect()
        assert Counter(r["doc_id"] for r in packed if r["start"] == 0) == expected
        assert {r["doc_tokens"] for r in packed if r["doc_id"] == 2} <= {1}
