"""Client history: the prefix-sum band average against a brute-force loop,
with a hot client, values on the band edges, nulls and repeated keys."""

from __future__ import annotations

import random

import pytest

from pipecast.operators.history import band_lead_time_sums, history_snapshot


def test_band_sums_match_brute_force(spark):
    rnd = random.Random(5)
    clients = ["hot"] * 300 + [f"c{i}" for i in range(40)]
    hist = []
    for i in range(900):
        c = rnd.choice(clients)
        amount = rnd.choice([None, 0.0, -5.0, 1000.0, 1500.0, 500.0, rnd.uniform(1, 400000)])
        lt = rnd.choice([None, 0.0, 4.0, 6.5, float(rnd.randint(1, 30))])
        hist.append((c, amount, lt))
    queries = []
    for i in range(250):
        c = rnd.choice(clients + ["nobody"])
        amount = rnd.choice([1000.0, 3000.0, 1000.0 / 1.5, rnd.uniform(1, 400000)])
        queries.append((1, i, c, amount))
    snap = spark.createDataFrame(hist, "client_name string, amount double, lead_time double")
    q = spark.createDataFrame(queries, "file_id long, row_idx long, client_name string, amount double")
    got = {(r["file_id"], r["row_idx"]): (r["band_sum"], r["band_count"]) for r in band_lead_time_sums(q, snap).collect()}
    for f, i, c, a in queries:
        rows = [lt for hc, ha, lt in hist if hc == c and lt is not None and ha is not None and 0.5 * a <= ha <= 1.5 * a]
        s, n = got.get((f, i), (0.0, 0))
        assert n == len(rows), (c, a)
        assert s == pytest.approx(sum(rows), abs=1e-6)


def test_snapshot_keeps_latest_version_per_key(spark):
    rows = [
        ("a", "p", "2024-01-01", "ICT", 1.0, 5.0, "NET 30", 0.5, 0.0, None, 0, 1),
        ("a", "p", "2024-01-01", "ICT", 2.0, 6.0, "NET 30", 0.5, 0.0, None, 1, 0),
        ("a", "p", "2024-01-01", "ICT", 2.0, 6.0, "NET 30", 0.5, 0.0, None, 1, 0),
        ("a", "p", "2024-01-01", "ICT", 9.0, 9.0, "NET 30", 0.5, 0.0, None, 0, 99),
        ("a", "p", "", "FCT", 3.0, None, None, None, None, None, 0, 5),
    ]
    schema = ("client_name string, project_name string, close_date string, bu string, amount double, lead_time double, "
              "payment_terms string, probability double, paid_in_advance double, created_at timestamp_ntz, "
              "load_seq long, load_row long")
    snap = {(r["close_date"]): r["amount"] for r in history_snapshot(spark.createDataFrame(rows, schema)).collect()}
    assert snap == {"2024-01-01": 2.0, "": 3.0}


def test_band_of_zero_lead_times_is_exactly_zero(spark):
    history = [("a", 10.0 + i, (i % 7) / 3) for i in range(60)] + [("a", 5000.0, 0.0), ("a", 5100.0, 0.0)]
    snap = spark.createDataFrame(history, "client_name string, amount double, lead_time double")
    query = spark.createDataFrame([(1, 1, "a", 5050.0)], "file_id long, row_idx long, client_name string, amount double")
    assert [(r["band_sum"], r["band_count"]) for r in band_lead_time_sums(query, snap).collect()] == [(0.0, 2)]
