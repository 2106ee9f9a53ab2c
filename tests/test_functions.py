"""Row-level functions on small hand-built rows (names and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pipecast.functions.dates import parse_lenient, roll_past_month
from pipecast.functions.numbers import plain_decimal, round_half_up
from pipecast.operators.standardize import clean_bu, client_from_name, company_from_region


def test_lenient_dates_and_roll_forward(spark):
    texts = ["05/05/2025", "16/09/2025", "18/09/2025", "25/10/2025", "20/12/2024", "", None, "invalid",
             "31/02/2026", "2025-02-27", "12/31/2024", "2025-03-04 02:23:11", " 7/1/2026 ", "5/1/25", "2025-01-01 10:00:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    as_of = dt.datetime(2025, 9, 18)
    got = [r[0] for r in df.select(roll_past_month(parse_lenient("t"), as_of)).collect()]
    end = dt.datetime(2025, 9, 30)
    assert got == [
        end, dt.datetime(2025, 9, 16), dt.datetime(2025, 9, 18), dt.datetime(2025, 10, 25), end,
        None, None, None, None, end, end, end, dt.datetime(2026, 1, 7), None, None,
    ]


def test_client_from_name(spark):
    names = [
        "Acme Tooling - Line 2 Tester",
        "Line 2 Tester para acme s.a. de c.v.",
        "Rack Upgrade Project",
        "Single",
        "OPP-005000123 Line 4 Rack",
        None,
        "   ",
        "Burn-in Rack 9 proyecto",
        "o'brien-smith works para o'brien-smith 3rd plant",
    ]
    df = spark.createDataFrame([(n,) for n in names], "opportunity_name string")
    got = [r[0] for r in df.select(client_from_name("opportunity_name")).collect()]
    assert got == [
        "Acme Tooling", "Acme S.A. De C.V.", "Rack Upgrade", "Single", "OPP-005000123 Line", "Unknown Client",
        "Unknown Client", "Burn-in Rack 9", "O'Brien-Smith 3Rd Plant",
    ]


def test_bu_region_and_numbers(spark):
    df = spark.createDataFrame(
        [(" FCT ", "us-texas", "1,200.5", 2.675), ("IAT  ↑", "MX Bajio", " 34.5 ", 1.005),
         ("REP ", None, "1d", None), ("Fct", "Canada", "NaN", 0.125)],
        "bu string, region string, num string, x double",
    )
    rows = df.select(clean_bu("bu"), company_from_region("region"), plain_decimal("num"), round_half_up("x", 2)).collect()
    assert [tuple(r) for r in rows] == [
        ("FCT", "LLC", None, 2.68), ("IAT", "SAPI", 34.5, 1.01), ("REP", "Sin Clasificar", None, None),
        ("Fct", "Sin Clasificar", None, 0.13),
    ]


def test_first_warnings(spark):
    from pipecast.operators.validity import first_warnings

    codes = spark.createDataFrame(
        [(1, 5, ["missing_bu"], False), (1, 2, [], True), (2, 1, ["bad_bu", "negative_pia"], False), (1, 9, ["x"], False)],
        "file_id long, row_idx long, errors array<string>, is_valid boolean",
    )
    got = sorted(tuple(r) for r in first_warnings(codes).collect())
    assert got == [(1, 1, 5, "missing_bu", 1), (1, 2, 9, "x", 1), (2, 1, 1, "bad_bu, negative_pia", 2)]
    assert sorted(r["row_idx"] for r in first_warnings(codes, 1).collect()) == [1, 5]
