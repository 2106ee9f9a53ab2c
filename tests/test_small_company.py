"""Queries on a small made-up company, against figures worked out by hand."""

from __future__ import annotations

import csv
import dataclasses
import datetime as dt
import glob

import pytest

from pipecast.plans import backlog, forecast, history, reports
from pipecast.rules import DEFAULT_RULES
from pipecast.sinks import exports
from tests.small_company import HISTORY, write_folder

DEC, JAN, FEB, MAR = dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)
RIG, RETROFIT, LINE = ("Ardel - Rig", "ICT"), ("Brisk - Retrofit", "REP"), ("Corvo - Line", "FCT")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("company")))


EXPECTED = {
    forecast.row_validation_warnings: [
        *((1, k, [], True) for k in (1, 2, 3, 4)),
        (1, 5, ["missing_name", "missing_lead_time", "missing_payment_terms", "bad_bu", "amount_not_positive", "bad_close_date"], False),
    ],
    forecast.dataset_validation_rollup: [(5, 4, 0.8, 6, "ok")],
    # Weighted margins are 40 of 200 and 90 of 300.
    forecast.low_probability_forecast: [
        (*RIG, JAN, "SAPI", 200.0, 200.0, 160.0, JAN),
        (*LINE, DEC, "SAPI", 180.0, 300.0, 210.0, FEB), (*LINE, JAN, "SAPI", 90.0, 300.0, 210.0, FEB), (*LINE, FEB, "SAPI", 30.0, 300.0, 210.0, FEB),
    ],
    forecast.cost_of_sale_table: [
        (*RIG, "SAPI", 200.0, 40.0, 160.0, JAN), (*RETROFIT, "LLC", 720.0, 180.0, 540.0, FEB), (*LINE, "SAPI", 300.0, 90.0, 210.0, FEB),
    ],
    forecast.event_details: [
        (1, 1, *RIG, "SAPI", "N/A", "Final", "02/01/2026", "January 2026", 1000.0, 200.0, 0.5, "4.0 sem"),
        (1, 2, *RETROFIT, "LLC", "N/A", "Final", "07/02/2026", "February 2026", 2000.0, 720.0, 0.6, "4.0 sem"),
        (1, 3, *LINE, "SAPI", "N/A", "INICIO", "01/12/2025", "December 2025", 900.0, 90.0, 0.25, "4.0 sem"),
        (1, 3, *LINE, "SAPI", "N/A", "DR", "31/12/2025", "December 2025", 900.0, 90.0, 0.25, "4.0 sem"),
        (1, 3, *LINE, "SAPI", "N/A", "FAT", "28/01/2026", "January 2026", 900.0, 90.0, 0.25, "4.0 sem"),
        (1, 3, *LINE, "SAPI", "N/A", "SAT", "27/02/2026", "February 2026", 300.0, 30.0, 0.25, "4.0 sem"),
    ],
    forecast.filter_options: [
        *(("company", v, k) for k, v in enumerate(("LLC", "SAPI"), 1)), *(("bu", v, k) for k, v in enumerate(("FCT", "ICT", "REP"), 1)),
        *(("stage", v, k) for k, v in enumerate(("DR", "FAT", "Final", "INICIO", "SAT"), 1)),
        *(("month_label", v, k) for k, v in enumerate(("December 2025", "January 2026", "February 2026"), 1)),
    ],
    forecast.first_months_forecast: [(DEC, "December 2025", 180.0), (JAN, "January 2026", 290.0), (FEB, "February 2026", 750.0), (None, "TOTAL", 1220.0)],
    forecast.bu_analysis: [("REP", 720.0, 72000 / 1220, 1, 1), ("FCT", 300.0, 30000 / 1220, 1, 4), ("ICT", 200.0, 20000 / 1220, 1, 1)],
    forecast.company_analysis: [("LLC", 720.0, 72000 / 1220, 1), ("SAPI", 500.0, 50000 / 1220, 2)],
    forecast.cost_analysis: [
        (None, 1220.0, 310.0, 910.0, 31000 / 1220), ("ICT", 200.0, 40.0, 160.0, 20.0), ("REP", 720.0, 180.0, 540.0, 25.0), ("FCT", 300.0, 90.0, 210.0, 30.0),
    ],
    forecast.project_search: [(*RETROFIT, "LLC", 720.0)],
    forecast.bu_concentration: [("REP", 720 / 1220, False)],
    # Months of one value have no range: the value is halfway.
    forecast.nonzero_min_max_scaling: [
        (*LINE, DEC, 180.0, 0.5), (*LINE, JAN, 90.0, 0.0), (*RIG, JAN, 200.0, 1.0), (*LINE, FEB, 30.0, 0.0), (*RETROFIT, FEB, 720.0, 1.0),
    ],
    backlog.sapi_backlog_billing_financial: [("P-1", MAR, 1000.0, "ICT", "MX", "Abierto", "Ardel", 1000.0, "40%", 250.0)],
    backlog.backlog_cost_last_month: [("SAPI", "P-1", "ICT", MAR, 250.0), ("LLC", "Q-1", "FCT", JAN, 20.0)],
    backlog.backlog_distributions: [
        *((s, "bu", "ICT", 1000.0) for s in ("SAPI", "TOTAL")), *((s, "bu", "FCT", 100.0) for s in ("LLC", "TOTAL")),
        *((s, "status", "Abierto", 2.0) for s in ("SAPI", "TOTAL")), *((s, "status", "Pending", 2.0) for s in ("LLC", "TOTAL")),
        ("SAPI", "month", "December 2025", 400.0), ("LLC", "month", "December 2025", 70.0), ("TOTAL", "month", "December 2025", 470.0),
        *((s, "month", "January 2026", 30.0) for s in ("LLC", "TOTAL")), *((s, "month", "March 2026", 600.0) for s in ("SAPI", "TOTAL")),
    ],
    reports.category_totals: [
        row for scope, company, kind, source, month, value in [
            ("FCT", "SAPI", "Forecast", "Pipeline", DEC, 180.0), ("REP", "LLC", "Forecast", "Pipeline", FEB, 720.0), ("REP", "LLC", "Costo", "Pipeline", FEB, 540.0),
            ("ICT", "SAPI", "Costo", "Pipeline", JAN, 160.0), ("FCT", "SAPI", "Costo", "Pipeline", FEB, 210.0), ("FCT", "SAPI", "Forecast", "Pipeline", FEB, 30.0),
            ("ICT", "SAPI", "Forecast", "KPIs", DEC, 400.0), ("ICT", "SAPI", "Forecast", "KPIs", MAR, 600.0), ("ICT", "SAPI", "Costo", "KPIs", MAR, 250.0),
            ("FCT", "LLC", "Forecast", "KPIs", DEC, 70.0), ("FCT", "LLC", "Forecast", "KPIs", JAN, 30.0), ("FCT", "LLC", "Costo", "KPIs", JAN, 20.0),
        ] for row in ((scope, kind, source, company, month, value), ("ALL", kind, source, company, month, value))
    ] + [("ICT", "Forecast", "Pipeline", "SAPI", JAN, 200.0), ("FCT", "Forecast", "Pipeline", "SAPI", JAN, 90.0), ("ALL", "Forecast", "Pipeline", "SAPI", JAN, 290.0)],
    reports.company_totals: [
        ("ALL", "SAPI", 500.0, 370.0), ("ALL", "LLC", 720.0, 540.0), ("FCT", "SAPI", 300.0, 210.0), ("ICT", "SAPI", 200.0, 160.0), ("REP", "LLC", 720.0, 540.0),
    ],
    reports.bu_group_subtotals: [
        ("TESTING", None, DEC, 180.0), ("TESTING", None, JAN, 290.0), ("TESTING", None, FEB, 30.0), ("REP & TRN", None, FEB, 720.0),
        ("TESTING", "FCT", DEC, 180.0), ("TESTING", "FCT", JAN, 90.0), ("TESTING", "FCT", FEB, 30.0), ("TESTING", "ICT", JAN, 200.0),
    ],
    reports.bu_project_rollup: [
        (0, None, None, DEC, 180.0), (0, None, None, JAN, 290.0), (0, None, None, FEB, 750.0),
        *((level, bu, name, month, value) for name, bu, month, value in [
            (*LINE, DEC, 180.0), (*LINE, JAN, 90.0), (*LINE, FEB, 30.0), (*RIG, JAN, 200.0), (*RETROFIT, FEB, 720.0)]
          for level, name in ((1, None), (2, name))),
    ],
    reports.monthly_totals: [(DEC, 180.0, 0.0), (JAN, 290.0, 160.0), (FEB, 750.0, 750.0), (None, 1220.0, 910.0)],
}


def same(got, expected):
    key = lambda row: tuple((v is None, str(v)) for v in row)
    rounded = lambda rows: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows), key=key)
    assert rounded(got) == rounded(expected)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_figures(spark, folder, query):
    same(query(spark, folder).collect(), EXPECTED[query])


def test_other_rules(spark, folder):
    """Twice the usual factor, and only probabilities below 0.4 are low."""
    rules = dataclasses.replace(DEFAULT_RULES, factor_default=0.8, low_probability_threshold=0.4)
    costs = [(*RIG, "SAPI", 400.0, 80.0, 320.0, JAN), (*RETROFIT, "LLC", 720.0, 180.0, 540.0, FEB), (*LINE, "SAPI", 600.0, 180.0, 420.0, FEB)]
    same(forecast.cost_of_sale_table(spark, folder, rules=rules).collect(), costs)
    low = forecast.low_probability_forecast(spark, folder, rules=rules).collect()
    same(low, [(*LINE, month, "SAPI", value, 600.0, 420.0, FEB) for month, value in ((DEC, 360.0), (JAN, 180.0), (FEB, 60.0))])


def test_consolidated_report_and_its_sheet(spark, folder, tmp_path):
    rules = dataclasses.replace(DEFAULT_RULES, factor_default=0.8, low_probability_threshold=0.4)
    rows = reports.consolidated_report(spark, folder, rules=rules, out_dir=str(tmp_path)).where("value <> 0 and scope in ('TODAS', 'TESTING')")
    values = [
        ("kpi_billing", "SAPI", DEC, 400.0), ("kpi_billing", "SAPI", MAR, 600.0), ("kpi_billing", "LLC", DEC, 70.0), ("kpi_billing", "LLC", JAN, 30.0),
        ("kpi_cost", "SAPI", MAR, 250.0), ("kpi_cost", "LLC", JAN, 20.0),
        ("forecast_main", "SAPI", DEC, 360.0), ("forecast_main", "SAPI", JAN, 580.0), ("forecast_main", "SAPI", FEB, 60.0),
        ("forecast_low", "SAPI", DEC, 360.0), ("forecast_low", "SAPI", JAN, 180.0), ("forecast_low", "SAPI", FEB, 60.0),
        ("cost_main", "SAPI", JAN, 320.0), ("cost_main", "SAPI", FEB, 420.0), ("cost_low", "SAPI", FEB, 420.0),
    ]
    retrofit = [("TODAS", "forecast_main", "LLC", FEB, 720.0), ("TODAS", "cost_main", "LLC", FEB, 540.0)]
    same(rows.collect(), [(scope, *v) for scope in ("TODAS", "TESTING") for v in values] + retrofit)
    sheet = read_csv(f"{tmp_path}/sheet")
    assert len(sheet) == 84 and list(sheet[0])[3:] == ["2025-12", "2026-01", "2026-02", "2026-03"]
    assert [float(v) for v in list(sheet[0].values())[3:]] == [400.0, 0.0, 0.0, 600.0]


def read_csv(path):
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_exports_of_another_date(spark, folder, tmp_path):
    """In March 2026 all close dates lie in past months and move to the end of March."""
    date = {"as_of": dt.datetime(2026, 3, 10)}
    bu = exports.forecast_export(spark, folder, out_dir=f"{tmp_path}/book", **date)
    same(bu.collect(), [("REP", 720.0, 59.0), ("FCT", 300.0, 24.6), ("ICT", 200.0, 16.4)])
    months = {r["month_label"]: float(r["total_adjusted"]) for r in read_csv(f"{tmp_path}/book/Distribucion_Mensual")}
    # 31 March and 30 April for the first stages of the line, 28 April for the invoices, 28 May and 27 June for the rest.
    assert months == {"March 2026": 90.0, "April 2026": 1010.0, "May 2026": 90.0, "June 2026": 30.0}
    assert len(read_csv(f"{tmp_path}/book/Detalles_Eventos")) == 6 and len(read_csv(f"{tmp_path}/book/Forecast")) == 6
    (summary,) = read_csv(f"{tmp_path}/book/Resumen_Ejecutivo")
    assert float(summary["total_adjusted"]) == 1220.0 and summary["first_date"] == "31/03/2026"
    assert {r["bu"]: r["share_pct"] for r in read_csv(f"{tmp_path}/book/Distribucion_BU")} == {"REP": "59.0", "FCT": "24.6", "ICT": "16.4"}

    exports.forecast_csv_export(spark, folder, out_dir=f"{tmp_path}/csv", **date)
    table = {(r["opportunity_name"], r["month_label"]): float(r["amount"]) for r in read_csv(f"{tmp_path}/csv/forecast")}
    assert table["Ardel - Rig", "April 2026"] == 200.0 and len(table) == 6
    exports.filtered_table_export(spark, folder, company="SAPI", month_label="April 2026", out_dir=f"{tmp_path}/some", **date)
    assert sorted(r["stage"] for r in read_csv(f"{tmp_path}/some/events")) == ["DR", "Final"]
    sheet = exports.consolidated_report_export(spark, folder, out_dir=f"{tmp_path}/report", **date)
    assert sheet.count() == 84 and "2026-06" in sheet.columns
    assert len(read_csv(f"{tmp_path}/report/sheet")) == 84


def test_lead_time_quantiles(spark, tmp_path):
    rows = [("Ardel", f"P{k}", "ICT", 1000.0, "2025-01-01", float(k), "NET 30", 0.5, 0.0, dt.datetime(2025, 1, 1), 1, k) for k in range(1, 102)]
    spark.createDataFrame(rows, HISTORY).write.parquet(f"{tmp_path}/client_history.parquet")
    (got,) = history.lead_time_quantiles_approx(spark, str(tmp_path)).collect()
    quartiles = [v for name, v in got.asDict().items() if isinstance(v, float) and name not in ("band_low", "band_high")]
    assert got.bu == "ICT" and quartiles[-3:] == pytest.approx([26.0, 51.0, 76.0], abs=2)
