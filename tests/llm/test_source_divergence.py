"""Differences between sources against a plain count, on made-up documents."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np

from pipecast.llm.perfect_hash import PerfectHash, hashes
from pipecast.llm.source_divergence import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_perfect_hash():
    for n in (0, 1, 2, 63, 5_000):
        terms = [b"t%d" % k for k in range(n)]
        perfect = PerfectHash.of(terms)
        numbers = perfect.numbers(terms, hashes(terms))
        assert sorted(numbers) == list(range(n))
        assert [perfect.terms[int(k)].as_py() for k in numbers] == terms
        others = [b"other%d" % k for k in range(500)]
        assert (perfect.numbers(others, hashes(others)) == -1).all()


def test_equal_hashes(monkeypatch):
    monkeypatch.setattr("pipecast.llm.perfect_hash.hashes", lambda terms: np.array([len(t) for t in terms], np.uint64))
    terms = [b"ab", b"cd", b"efg"]
    numbers = PerfectHash.of(terms).numbers([*terms, b"xy"], np.array([2, 2, 3, 2], np.uint64))
    assert sorted(numbers[:3]) == [0, 1, 2] and numbers[3] == -1


def expected(rows, least, top):
    texts = defaultdict(list)
    for _, text, lang, source, *_ in rows:
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    out = set()
    for lang in {key[0] for key in texts}:
        found = Counter(t for (own, _), docs in texts.items() if own == lang for d in docs for t in set(d))
        kept = sorted(t for t, n in found.items() if n >= least)
        count = {s: Counter(t for d in docs for t in d) for (own, s), docs in texts.items() if own == lang}
        whole = sum(count.values(), Counter())
        total = lambda c: sum(c[t] for t in kept)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (total(c) + 5 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in count.items()}, share(whole)
        for s in p:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in p if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if count[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, s, part, item, -value, k) for k, (value, item) in enumerate(ordered, 1)}
    return out


def test_against_plain_count(spark):
    rng = random.Random(5)
    words = ["The", "the", "été", "Été", "a1b", "don't", "x", "日本", *(rng.choice("abcde") * rng.randrange(1, 5) for _ in range(60))]
    rows = [
        (k, " ".join(rng.choices(words, k=rng.randrange(0, 40))), rng.choice(["en", "en", "en", "fr", None]), rng.choice(["a", "a", "b", "c", "é", None]), "t", 1)
        for k in range(300)
    ]
    rows += [(1, None, "en", "silent", None, None), (2, "once", "zz", "a", "t", 1), (2, "once", "zz", "b", "t", 1), *[rows[0]] * 30]
    table = spark.createDataFrame(rows, SCHEMA)
    for least, top, options in ((5, 4, {}), (2, 50, {"shard_terms": 3, "pass_bytes": 300})):
        got = divergence(table, least, top, **options)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        got = [tuple(r) for r in got.collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, least, top)


def test_long_text(spark, monkeypatch):
    text = "one two " * 200_000
    table = spark.createDataFrame([(1, text, "en", "a", "", 0), (2, "two two", "en", "b", "", 0)], SCHEMA)
    # 200,000 of each word in a, and two of the second one in b.
    assert {(r.source, r.item) for r in divergence(table, 1).filter("part = 'term'").collect()} == {("a", "one"), ("b", "two")}


def test_empty(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).collect() == []
