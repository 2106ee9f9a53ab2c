"""The consolidated report's use of the low-probability table."""

from __future__ import annotations

import datetime as dt

from pipecast.operators.reports import tagged_low_probability
from pipecast.plans import reports
from pipecast.rules import CONTABLE, DEFAULT_AS_OF, DEFAULT_RULES
from tests.compare import counting_rows
from tests.small_company import write_folder


def test_each_project_has_its_cost_once(spark):
    first, second = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    low = spark.createDataFrame([
        ("P", "ICT", first, "SAPI", 10.0, 30.0, 7.0, second), ("P", "ICT", second, "SAPI", 20.0, 30.0, 7.0, second),
        ("Q", "FCT", None, "LLC", 5.0, 5.0, 2.0, None), ("R", None, first, None, 1.0, 1.0, None, first),
    ], "opportunity_name string, bu string, month_start date, company string, amount double, row_total double, cost_of_sale double, cost_month date")
    got = sorted(map(tuple, tagged_low_probability(low).collect()), key=str)
    assert got == sorted([
        ("forecast_low", "ICT", "SAPI", first, 10.0), ("forecast_low", "ICT", "SAPI", second, 20.0), ("cost_low", "ICT", "SAPI", second, 7.0),
        ("forecast_low", "FCT", "LLC", None, 5.0), ("cost_low", "FCT", "LLC", None, 2.0),
        ("forecast_low", None, None, first, 1.0), ("cost_low", None, None, first, None),
    ], key=str)


def test_low_probability_table_is_computed_once(spark, tmp_path):
    folder = write_folder(spark, str(tmp_path))
    table, cost, low = reports._forecast_parts(spark, folder, CONTABLE, DEFAULT_AS_OF, DEFAULT_RULES)
    expected = sorted(map(tuple, reports.report(spark, folder).collect()))
    counted, computed = counting_rows(low)
    got = reports._report_of((table, cost, counted), reports._backlog_parts(spark, folder, CONTABLE))
    assert sorted(map(tuple, got.collect())) == expected
    assert computed.value == low.count() > 0
