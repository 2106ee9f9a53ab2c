"""Billing events of hand-built opportunities against values worked out by hand
(rules at their defaults; names are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pipecast.operators.events import EventParams, explode_events
from pipecast.operators import forecast_tables as ft
from pipecast.plans import forecast
from pipecast.rules import DEFAULT_RULES, FINANCIERA

SCHEMA = (
    "file_id long, row_idx long, opportunity_name string, bu string, company string, amount double, "
    "probability double, close_date timestamp_ntz, lead_time double, lead_time_original double, "
    "paid_in_advance double, gross_margin double, invoice_date timestamp_ntz, sat_date timestamp_ntz"
)
D = dt.datetime


def opps(spark):
    rows = [
        (1, 12, "Orchid Rig", "ICT", "LLC", 48000.0, 0.25, D(2026, 2, 10), 10.0, 10.0, None, 18000.0, D(2026, 4, 22), None),
        (1, 17, "Tern Bench", "FCT", "SAPI", 90000.0, 0.25, D(2026, 1, 15), 12.0, 12.0, None, None, None, None),
        (1, 29, "Wren Visit", "REP", "SAPI", 5200.0, 0.25, D(2026, 1, 20), 5.0, 5.0, 5200.0, None, None, None),
        (1, 44, "Kelp Frame", "ICT", "LLC", 60000.0, 0.5, D(2026, 1, 12), 6.0, 6.0, 24000.0, None, None, None),
        (2, 3, "Half Week", "IAT", "LLC", 1000.0, 0.6, D(2025, 12, 1), 4.5, 4.5, 300.0, None, None, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_contable_events(spark):
    got = {
        (r["row_idx"], r["stage"]): (r["event_date"], round(r["amount"], 6), round(r["amount_adjusted"], 6))
        for r in explode_events(opps(spark)).collect()
    }
    assert got[(12, "Final")] == (D(2026, 4, 22), 48000.0, 4800.0)
    assert got[(17, "INICIO")][0] == D(2026, 1, 15)
    assert got[(17, "DR")][0] == D(2026, 2, 14)
    assert got[(17, "FAT")][0] == D(2026, 5, 9)
    assert got[(17, "SAT")] == (D(2026, 6, 8), 9000.0, 900.0)
    assert got[(29, "INICIO")] == (D(2026, 1, 20), 5200.0, 520.0)
    assert (29, "SAT") not in got
    assert got[(44, "INICIO")] == (D(2026, 1, 12), 24000.0, 4800.0)
    assert got[(44, "SAT")][0] == D(2026, 2, 23)
    assert got[(44, "SAT")][1] == pytest.approx(36000.0)
    # advance with a multi-stage unit: remainder split 3/7, 3/7, 1/7; factor 0.60 at p = 0.6
    r = 700.0
    assert got[(3, "DR")][1] == pytest.approx(3 * r / 7)
    assert got[(3, "SAT")][1] == pytest.approx(r / 7)
    assert got[(3, "SAT")][2] == pytest.approx(r / 7 * 0.6 * 0.6)
    # fractional weeks keep the hours: 4.5 weeks = 31.5 days
    assert got[(3, "FAT")][0] == D(2025, 12, 31) + dt.timedelta(days=31, hours=12)
    assert len(got) == 1 + 4 + 1 + 2 + 4


def test_financial_events(spark):
    got = {r["row_idx"]: r["event_date"] for r in explode_events(opps(spark), FINANCIERA).collect()}
    assert got[12] == D(2026, 2, 10) + dt.timedelta(weeks=10)
    assert got[17] == D(2026, 1, 15) + dt.timedelta(days=60, weeks=12)


def test_zero_stage_share_drops_whole_opportunity(spark):
    params = EventParams.of(DEFAULT_RULES)
    zero_fat = EventParams(**{**params.__dict__, "fat_pct": F.lit(0.0)})
    got = {r["row_idx"] for r in explode_events(opps(spark), params=zero_fat).collect()}
    assert 17 not in got and 12 in got


def test_cost_of_sale_uses_first_event_and_latest_month(spark):
    ev = explode_events(opps(spark))
    cost = {r["opportunity_name"]: r for r in ft.cost_of_sale_table(ev).collect()}
    rig = cost["Orchid Rig"]
    assert rig["gm_adjusted"] == pytest.approx(1800.0)
    assert rig["cost_of_sale"] == pytest.approx(3000.0)
    assert rig["cost_month"] == dt.date(2026, 4, 1)
    assert cost["Tern Bench"]["cost_month"] == dt.date(2026, 6, 1)


def test_first_event_of_a_month_counts_each_opportunity_once(spark, small_dir):
    events = explode_events(forecast.valid(spark, small_dir), first_in_month=True)
    counts = events.groupBy("month_start").agg(
        F.count(F.when(F.col("first_in_month"), 1)).alias("marked"), F.countDistinct("file_id", "row_idx").alias("different"), F.count(F.lit(1)).alias("events")
    ).collect()
    assert all(r.marked == r.different for r in counts) and any(r.events > r.different for r in counts)
