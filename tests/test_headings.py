"""Sheets under English, Spanish and incomplete headings; all lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from pipecast.operators.backlog_sheets import backlog_sheet_rows
from pipecast.operators.sheets import OPTIONAL_COLUMNS, REQUIRED_COLUMNS, column_map
from pipecast.operators.sheet_fields import field_positions, located_headers, located_lines
from pipecast.plans.sheets import funnel_sheets_forecast, sheet_ingest_report

GRID = "file_id long, sheet string, row_idx long, cells array<string>"
ENGLISH = ["Probability (%) ↑", "BU", "Account Name", "Opportunity Name", "Amount", "Close Date", "Lead Time", "PIA %", "Calculated PIA", "Payment Terms", "Region"]
SPANISH = ["Probabilidad", "Unidad Negocio", "Cliente", "Nombre Proyecto", "Monto", "Fecha Cierre", "Tiempo Entrega", "PIA %", "Calculated PIA", "Terminos Pago", "Region"]


def sheet(file_id, headings, rows, at=2):
    return [(file_id, "s", 0, ["made-up report"]), (file_id, "s", at, headings), *((file_id, "s", at + 1 + k, r) for k, r in enumerate(rows))]


def grid():
    line = lambda p, bu, name, amount: [p, bu, "Zeltran", f"Zeltran - {name}", amount, "10/01/2026", "5", "0.2", "0", "NET 30", "MX"]
    total = ["Total", None, None, None, "999", None, None, None, None, None, None]
    return [
        *sheet(1, ENGLISH, [line("0.5", "ICT", "A", "1000"), line(None, None, "B", "500"), ["", "Subtotal"] + [None] * 9]),
        *sheet(2, SPANISH, [line("0.6", "REP", "C", "2000"), ["", None, "Sum"] + [None] * 8, line(None, None, "D", "100"), total, line("0.9", "ICT", "E", "7")]),
        *sheet(3, [*SPANISH[:6], "PIA %"], [line("0.5", "ICT", "F", "1000")]),
        (4, "s", 0, ["nothing here"]),
    ]


def folder_of(spark, tmp_path, rows=None):
    spark.createDataFrame(rows or grid(), GRID).write.parquet(f"{tmp_path}/funnel_cells.parquet")
    history = ("client_name string, project_name string, close_date string, bu string, amount double, lead_time double, payment_terms string, "
               "probability double, paid_in_advance double, created_at timestamp_ntz, load_seq long, load_row long")
    spark.createDataFrame([], history).write.parquet(f"{tmp_path}/client_history.parquet")
    return str(tmp_path)


def test_report_names_header_lines_and_missing_fields(spark, tmp_path):
    got = {r.file_id: r for r in sheet_ingest_report(spark, folder_of(spark, tmp_path)).collect()}
    assert [(got[k].header_method, got[k].header_row, got[k].n_lines, got[k].pia_unit) for k in (1, 2, 4)] == [
        ("primary", 2, 2, "amount"), ("fallback", 2, 2, "amount"), ("none", None, 0, None)]
    assert got[1].missing_columns == [] == got[2].missing_columns
    assert got[3].missing_columns == ["Lead Time", "Payment Terms", "Calculated PIA"]
    assert len(got[4].missing_columns) == 8


def test_probability_and_unit_come_from_above(spark):
    cells = spark.createDataFrame(grid(), GRID)
    lines = located_lines(cells, field_positions(located_headers(cells))).where("file_id = 2").orderBy("row_idx").collect()
    assert [(r.opportunity_name, r.probability, r.bu, r.region) for r in lines] == [
        ("Zeltran - C", "0.6", "REP", "MX"), ("Zeltran - D", "0.6", "REP", "MX")]


def test_forecast_of_both_languages(spark, tmp_path):
    out = f"{tmp_path}/out"
    rows = funnel_sheets_forecast(spark, folder_of(spark, tmp_path), out_dir=out).collect()
    # One invoice each, five weeks after 10 January: amount * probability * factor.
    got = {(r.company, r.bu, r.month_start): (r.total_adjusted, r.n_lines) for r in rows}
    february = dt.date(2026, 2, 1)
    assert got == {
        ("SAPI", "ICT", february): (pytest.approx(1500 * 0.5 * 0.4), 2),
        ("SAPI", "REP", february): (pytest.approx(2100 * 0.6 * 0.6), 2),
    }
    assert {r.file_id for r in spark.read.parquet(f"{out}/set_aside").collect()} == {3, 4}


def test_forecast_of_sheets_joined_as_large_tables(spark, tmp_path, joins_of_large_tables):
    many = [(file_id + 4 * k, *row) for k in range(10) for file_id, *row in grid()]
    rows = funnel_sheets_forecast(spark, folder_of(spark, tmp_path, many), out_dir=f"{tmp_path}/out").collect()
    assert sorted((r.bu, r.n_lines) for r in rows) == [("ICT", 20), ("REP", 20)]


def test_report_of_sheets_joined_as_large_tables(spark, tmp_path, joins_of_large_tables):
    many = [(file_id + 4 * k, *row) for k in range(10) for file_id, *row in grid()]
    rows = sheet_ingest_report(spark, folder_of(spark, tmp_path, many)).collect()
    assert len(rows) == 40 and {r.n_lines for r in rows if r.file_id % 4 in (1, 2)} == {2}


def test_backlog_headings_in_any_order(spark):
    grids = spark.createDataFrame([
        (1, "Billing", 0, ["Main BU2", "% Facturación", "Total de  PO", "Probable fecha ↑", "Main BU", "Registro de proyecto", "STATUS"]),
        (1, "Billing", 1, ["x", "0.5", " 10 ", "1/2/2026", "ICT", "P-1", None]),
        (1, "Billing", 2, [None, None]),
        (2, "Data Base", 2, ["Estimated Invoice Date", "Invoice Date", "Project", "Invoice Amount (USD)", "Invoice Status", "BU"]),
        (2, "Data Base", 1, ["title"]),
        (2, "Data Base", 3, ["a", "b", "Q-1", "7", "Pending", "FCT"]),
    ], GRID)
    rows = sorted(backlog_sheet_rows(grids).collect())
    assert [tuple(r) for r in rows] == [
        ("LLC", 2, 3, "Q-1", "Pending", "7", None, "b", "FCT", None, None, None),
        ("SAPI", 1, 1, "P-1", None, " 10 ", "0.5", "1/2/2026", "ICT", None, None, None),
    ]


def test_every_accepted_heading_is_found(spark):
    """Each accepted text by itself, as written, in capitals and with an arrow."""
    accepted = [(column, text) for column, texts in REQUIRED_COLUMNS + OPTIONAL_COLUMNS for text in (column, *texts)]
    shown = [(column, show(text)) for column, text in accepted for show in (str, str.upper, " {}  ▼".format)]
    headers = spark.createDataFrame([(k, "s", [text]) for k, (_, text) in enumerate(shown)], "file_id long, sheet string, header_cells array<string>")
    found = {(r.file_id, r.column) for r in column_map(headers).where("source_index = 0").collect()}
    assert [text for k, (column, text) in enumerate(shown) if (k, column) not in found] == []


def test_share_of_advance_is_no_advance(spark):
    headers = spark.createDataFrame([(1, "s", ["PIA %"]), (2, "s", ["PIA%", "PIA"])], "file_id long, sheet string, header_cells array<string>")
    advance = column_map(headers).where("column = 'Paid in Advance'").collect()
    assert {r.file_id: r.source_index for r in advance} == {1: None, 2: 1}
