"""Completion of lines from the client history, with figures worked out by hand."""

from __future__ import annotations

from pipecast.operators.history import complete_lines
from tests.compare import shuffled_rows

LINES = ("file_id long, row_idx long, client_name string, amount double, lead_time double, lead_time_original double, "
         "payment_terms string")
HISTORY = "client_name string, close_date string, amount double, lead_time double, payment_terms string"


def history(spark):
    return spark.createDataFrame([
        ("a", "1/1/2025", 100.0, 10.0, "NET 60"), ("a", "2/1/2025", 120.0, 20.0, "NET 60"),
        ("a", "3/1/2025", 9000.0, 60.0, "NET 45"), (None, "3/1/2025", 100.0, 50.0, "NET 90"),
    ], HISTORY)


def test_gaps_are_filled_and_other_values_stay(spark):
    twice = (1, 2, "a", 100.0, None, None, "")
    lines = [
        (1, 1, "a", 100.0, 5.0, 5.0, "NET 15"), twice, twice, (1, 3, "a", 0.0, None, None, "NET 15"), (1, 4, None, 100.0, None, None, None),
        (1, 5, "a", None, None, None, None), (1, 6, "b", 100.0, 7.0, 7.0, None), (1, 7, None, None, 7.0, 7.0, "NET 15"),
    ]
    done = complete_lines(spark.createDataFrame(lines, LINES), history(spark))
    got = sorted((r.row_idx, r.lead_time, r.lead_time_source, r.payment_terms, r.payment_terms_source) for r in done.collect())
    assert got == [
        (1, 5.0, "original", "NET 15", "original"),
        (2, 15.0, "historical", "NET 60", "historical"),
        (2, 15.0, "historical", "NET 60", "historical"),
        (3, 30.0, "historical", "NET 15", "original"),
        (4, 6.0, "estimated", "NET 30", "default"),
        (5, 8.0, "estimated", "NET 60", "historical"),
        (6, 7.0, "original", "NET 30", "default"),
        (7, 7.0, "original", "NET 15", "original"),
    ]


def test_lines_without_gaps_are_not_shuffled(spark, joins_of_large_tables):
    lines = [(1, k, "a", 100.0, 5.0, 5.0, "NET 15") for k in range(500)] + [(1, 500, "a", 100.0, None, None, None)]
    assert shuffled_rows(complete_lines(spark.createDataFrame(lines, LINES), history(spark))) < 100
