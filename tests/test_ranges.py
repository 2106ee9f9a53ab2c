"""Ranges of monthly billing against all outcomes of a few made-up opportunities."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pyarrow as pa
import pytest

from pipecast.operators.ranges import _drawn_totals, billing_ranges

SCHEMA = "file_id long, row_idx long, month_start date, amount double, probability double"
MAY, JUNE = dt.date(2026, 5, 1), dt.date(2026, 6, 1)


def test_ranges_hold_for_all_outcomes(spark):
    lines = [(k, 100.0 * (k + 1) ** 2, (0.1, 0.25, 0.5, 0.6)[k % 4]) for k in range(10)]
    # Each bills 30 % and 20 % in May, and every other one the rest in June.
    events = [(1, k, MAY, a * share, p) for k, a, p in lines for share in (0.3, 0.2)]
    events += [(1, k, JUNE, a * 0.5, p) for k, a, p in lines if k % 2]
    rows = {r.month_start: r for r in billing_ranges(spark.createDataFrame(events, SCHEMA)).collect()}
    for month, taking_part in ((MAY, lines), (JUNE, lines[1::2])):
        row = rows.pop(month)
        assert row.expected == pytest.approx(sum(a * 0.5 * p for _, a, p in taking_part))
        assert row.p10 <= row.p50 <= row.p90
        outcomes = []
        for won in product((0, 1), repeat=len(taking_part)):
            chance = 1.0
            for w, (_, _, p) in zip(won, taking_part):
                chance *= p if w else 1 - p
            outcomes.append((sum(a * 0.5 for w, (_, a, _) in zip(won, taking_part) if w), chance))
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert sum(c for total, c in outcomes if total < value - 1e-6) <= q + 0.02
            assert sum(c for total, c in outcomes if total <= value + 1e-6) >= q - 0.02
    assert not rows


def test_no_events(spark):
    assert billing_ranges(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_outcome_for_all_months_of_an_opportunity():
    """An opportunity comes as one row with all it bills, so it is drawn once."""
    bills = [{"month_start": MAY, "amount": 10.0}, {"month_start": JUNE, "amount": 20.0}, {"month_start": JUNE, "amount": 5.0}]
    batch = pa.RecordBatch.from_pylist([{"bills": bills, "probability": 0.5, "seed": 7}])
    may, june = (b.column("total").to_numpy() for b in _drawn_totals(100)(iter([batch])))
    assert 0 < may.sum() < 1000 and (june == 2.5 * may).all()
