"""Quality scores on held-out documents, in texts made up for the test."""

from __future__ import annotations

import random
import zlib

from pipecast.llm.document_quality import classify_documents, good_documents

SCHEMA = "doc_id long, text string, score string, quality int"


def text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(rng.randrange(30, 300))]
    kind = 3 if good else rng.randrange(3)
    if kind == 0:
        return " ".join(w + rng.choice(["###", "$$$"]) for w in words)
    if kind == 1:
        return " ".join(w.upper() + "!!" for w in words)
    if kind == 2:
        return " ".join([words[0]] * len(words))
    return " ".join(words).capitalize() + "."


def test_held_out_documents(spark):
    rng = random.Random(8)
    truth = {k: int(rng.random() < 0.7) for k in range(600)}
    docs = spark.createDataFrame([(k, text(rng, bool(q)), "s", None) for k, q in truth.items()], SCHEMA)
    labels = spark.createDataFrame([(k, q) for k, q in truth.items()], "doc_id long, quality int")
    rows = classify_documents(docs, labels).collect()
    assert len(rows) == 600 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r.predicted == truth[r.doc_id] for r in rows if r.held_out]
    assert len(held) > 100 and sum(held) / len(held) > 0.97
    # Held-out labels have no influence.
    turned = labels.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 4 = 2, 1 - quality, quality) as quality")
    again = {r.doc_id: r.score for r in classify_documents(docs, turned).collect()}
    assert all(abs(again[r.doc_id] - r.score) < 1e-9 for r in rows)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.predicted}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "", 0), (1, None, "", 0), (None, "a b", "", 0), (2, "", "", 0)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    assert len(classify_documents(docs, labels).collect()) == 4
    assert classify_documents(docs.limit(0), labels.limit(0)).collect() == []
