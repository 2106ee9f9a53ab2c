"""The backlog outlook against a plain loop over all months, on made-up series."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pipecast.plans.backlog_outlook import backlog_outlook, outlook
from tests.small_company import write_folder

AS_OF = dt.datetime(2025, 11, 25)
month = lambda back: dt.date(2025 + (10 - back) // 12, (10 - back) % 12 + 1, 1)


def level(values, back):
    """Smoothed mean of the months more than ``back`` months before, zeros for months without rows."""
    oldest = max((k for k in values if k > back), default=None)
    if oldest is None:
        return 0.0
    weights = {k: 0.9 ** (k - back - 1) for k in range(back + 1, oldest + 1)}
    return sum(w * values.get(k, 0.0) for k, w in weights.items()) / sum(weights.values())


def test_against_plain_loop(spark):
    rng = random.Random(1)
    series = {
        ("SAPI", "ICT"): {k: rng.uniform(50, 150) for k in range(-12, 40)},
        ("SAPI", "N/A"): {k: rng.uniform(0, 9) for k in (-3, 0, 2, 9, 17, 30)},
        ("LLC", "FCT"): {k: 5.0 for k in (1, 4)},
        ("LLC", "REP"): {-2: 5.0, 0: 1.0},
    }
    rows = [(c, b, month(k), v) for (c, b), values in series.items() for k, v in values.items()]
    got = outlook(spark.createDataFrame(rows, "company string, bu string, month_start date, amount double"), AS_OF).collect()
    # The last series has no past to learn from.
    assert {(r.company, r.bu, r.month_start) for r in got} == {(*s, month(-k)) for s in list(series)[:3] for k in range(12)} and len(got) == 36
    for r in got:
        values = series[r.company, r.bu]
        back = next(k for k in range(0, -12, -1) if month(k) == r.month_start)
        assert (r.expected, r.planned) == pytest.approx((level(values, 0), values.get(back, 0.0)))
        real = [values.get(k, 0.0) for k in range(1, 13)]
        assert r.model_error == pytest.approx(sum(abs(x - level(values, 12)) for x in real) / 12)
        assert r.last_year_error == pytest.approx(sum(abs(x - values.get(k + 12, 0.0)) for k, x in enumerate(real, 1)) / 12)


def test_better_than_last_year_around_a_steady_level(spark):
    rng = random.Random(2)
    rows = [("SAPI", f"BU{s}", month(k), rng.gauss(100, 20)) for s in range(20) for k in range(1, 35)]
    got = outlook(spark.createDataFrame(rows, "company string, bu string, month_start date, amount double"), AS_OF)
    errors = got.select("bu", "model_error", "last_year_error").distinct().collect()
    assert len(errors) == 20 and sum(r.model_error for r in errors) < sum(r.last_year_error for r in errors)


def test_planned_months_of_a_company(spark, tmp_path):
    rows = backlog_outlook(spark, write_folder(spark, str(tmp_path)), dt.datetime(2026, 1, 10)).collect()
    planned = {(r.company, r.month_start): r.planned for r in rows if r.planned}
    assert planned == {("SAPI", dt.date(2026, 3, 1)): 600.0, ("LLC", dt.date(2026, 1, 1)): 30.0}
    assert {(r.company, round(r.expected, 6)) for r in rows} == {("SAPI", 400.0), ("LLC", 70.0)}
