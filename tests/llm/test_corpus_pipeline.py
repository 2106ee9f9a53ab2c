"""The whole preparation of a small document table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    first, left = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.staged(stage(spark, docs, small_dir), "test-stage")
        left.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == first.dtypes
    assert left[0] > left[1] > left[2] >= left[3] == left[4] > 0


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string"


def test_rows_that_share_or_lack_ids(spark):
    """Made-up rows, one with a made-up secret."""
    long = lambda word: " ".join(f"{word}{k}" for k in range(80))
    rows = [(1, long("a")), (2, long("a")), (3, long("b")), (3, long("c")), (3, long("c")), (None, long("a")), (None, None)]
    docs = spark.createDataFrame([(d, t, "en", "s", len(t or ""), "own") for d, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in kept.collect()) == [(0, "-"), (0, "a"), (1, "a"), (3, "b"), (3, "c")]
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.dtypes == docs.dtypes and {r.removed for r in cut.collect()} == {"own"}
    secret = 'password = "Zq8vR2mK9tLw4XbN"'
    hidden = spark.createDataFrame([(None, f"set {secret} here", "en", "s", 1, "own"), (None, "plain words", "en", "s", 1, "own")], SCHEMA)
    texts = {r.text for r in corpus_pipeline.redact(spark, hidden, "").collect()}
    assert "plain words" in texts and not any("Zq8vR2mK9tLw4XbN" in t for t in texts)


def test_empty_table(spark, small_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        if name != "quality classifier":
            assert stage(spark, docs, small_dir).collect() == []
