"""Ranked search against scoring every made-up document for every item."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pipecast.llm import sliced_search

DOCUMENTS = "doc_id long, text string, item_id int, score string, row int"
ITEMS = "item_id long, text string, doc_id int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(documents, items, wanted):
    docs = [(doc_id, Counter(found)) for doc_id, text, *_ in documents if (found := terms(text))]
    n_docs, n_words = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
    out = []
    for item_id, text in {(i, t) for i, t, _ in items}:
        scores = []
        for doc_id, c in docs:
            m = 25 + 75 * c.total() * n_docs // n_words
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        out += [(item_id, k, doc_id if known else None, -score) for k, (score, known, doc_id) in enumerate(sorted(scores)[:wanted], 1)]
    return out


def test_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(sliced_search, "HELD", 5_000)
    rng = random.Random(3)
    words = ["The", "the", "été", "a1b", "日本", *("".join(rng.choices("abcde", k=rng.randrange(1, 7))) for _ in range(300))]
    text = lambda most: " ".join(rng.choices(words, [len(words) / (k + 1) for k in range(len(words))], k=rng.choice([0, 1, 9, most])))
    documents = [(k, text(60), 1, "s", 2) for k in range(700)]
    documents += [(None, text(60), None, None, None), (5, None, 1, "s", 2), (900, "the " * 3_000 + text(3_000), 1, "s", 2)]
    documents += [documents[0]] * 30 + [(2_000 + k, documents[1][1], 1, "s", 2) for k in range(40)]
    items = [(k, text(40), 0) for k in range(30)] + [(100, None, 0), (101, "nowhere-found", 0), (102, documents[1][1], 0), (102, documents[1][1], 0)]
    tables = spark.createDataFrame(documents, DOCUMENTS), spark.createDataFrame(items, ITEMS)
    key = lambda row: tuple((v is not None, v or 0) for v in row)
    for options in ({}, {"wanted": 3, "probes": 1, "together": 8}):
        monkeypatch.setattr(sliced_search, "SENT_PAIRS", 10**6 if not options else 0)
        got = sliced_search.search(*tables, **options)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(expected(documents, items, options.get("wanted", 10)), key=key)


def test_empty(spark):
    documents, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a b", 0)], ITEMS)
    assert sliced_search.search(documents, items).collect() == []
    assert sliced_search.search(spark.createDataFrame([(1, "a b", 0, "", 0)], DOCUMENTS), items.limit(0)).collect() == []
