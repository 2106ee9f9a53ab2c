"""Highest inner products against a plain loop."""

from __future__ import annotations

import math
import random

from pipecast.llm.exact_topk import highest_inner_products, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def slow(rows, k):
    whole = {}
    for i, v, _ in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            v = [math.floor(256 * x) for x in v]
            whole[i] = min(whole.get(i, v), v)
    out = set()
    for q in (i for i in whole if i % 3 == 0):
        limited = lambda score: max(-(2**61), min(2**61, score))
        scores = sorted((-limited(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def found(spark, rows, k=5, **sizes):
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    got = highest_inner_products(vectors, vectors.filter("id % 3 = 0"), k, **sizes).collect()
    return [(r.query_id, r["rank"], r.vec_id, r.score) for r in got]


def test_matches_plain_loop(spark):
    rng = random.Random(3)
    grid = [x / 64 for x in range(-64, 65)]
    rows = [(i, [rng.choice(grid) for _ in range(6)], None) for i in range(60)]
    rows += [(100 + i, rows[3][1], None) for i in range(40)]
    rows += [(300, [float("nan")] * 6, None), (303, None, None), (306, [None, 1.0], None), (309, [1.0, 2.0], None), (312, [], None)]
    rows += [rows[0], (None, [1.0] * 6, None), (315, [3000.5] * 6, None)]
    for sizes in ({}, {"slab_rows": 13, "block_rows": 9}):
        got = found(spark, rows, **sizes)
        assert len(got) == len(set(got)) and set(got) == slow(rows, 5)


def test_very_large_components(spark):
    rows = [(i, [x, 1.0], None) for i, x in enumerate([2.0**40, -(2.0**40), 3e4, 0.5, 1e6, 2.0**30])]
    got = found(spark, rows)
    assert set(got) == slow(rows, 5) and (0, 5, 1, -(2**61)) in got


def test_few_and_no_vectors(spark):
    assert found(spark, []) == []
    assert found(spark, [(3, [1.0], None)]) == []
    assert sorted(found(spark, [(3, [1.0], None), (4, [1.0], None), (5, [-1.0], None)])) == [(3, 1, 4, 65536), (3, 2, 5, -65536)]
