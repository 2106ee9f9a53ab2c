"""The small made-up company, written as raw sheets, gives the figures of its tables."""

from __future__ import annotations

import csv
import io
import math

import pytest

from pipecast.plans import backlog, forecast, reports
from tests.small_company import TABLES, write_folder

FUNNEL = ["Probability (%) ↑", "BU", "Account Name", "Opportunity Name", "Amount", "Gross Margin", "Close Date", "Lead Time", "Calculated PIA", "Payment Terms", "Region"]
# In another order than in the tables, with other columns between them.
SAPI = ["% Facturación", "Remarks", "Registro de proyecto", "STATUS", "Location", "Main BU", "Customer", "Total de PO", "Probable fecha", "Costo de venta"]
LLC = ["Invoice Date", "Project", "Invoice Amount", "Invoice Status", "BU", "Customer", "Location", "Quoted Cost"]


def dump(rows):
    out = io.StringIO()
    csv.writer(out).writerows([["", *range(len(rows[0]))], *([k, *row] for k, row in enumerate(rows))])
    return out.getvalue()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    tables = write_folder(spark, str(tmp_path_factory.mktemp("tables")))
    sheets = str(tmp_path_factory.mktemp("sheets"))
    lines = [
        [str(p), bu, "Account", name, str(amount), str(margin), close, str(lead), "0", terms, region]
        for _, _, _, name, bu, amount, margin, p, close, lead, _, _, terms, _, region, *_ in TABLES["pipeline_rows"][1] if name
    ]
    # Two lines in a grid, the others in a dump of another workbook.
    grid = [["report"], FUNNEL, *lines[:2]]
    cells = [(1, "YTD Pipeline", k, row) for k, row in enumerate(grid)]
    spark.createDataFrame(cells, "file_id long, sheet string, row_idx long, cells array<string>").write.parquet(f"{sheets}/funnel_cells.parquet")
    sapi = [[share, "x", name, status, place, bu, customer, po, date, cost] for _, _, name, status, place, bu, customer, po, share, date, cost in TABLES["sapi_backlog"][1]]
    llc = [[f"{d.month}/{d.day}/{d.year}", name, amount, status, bu, customer, place, cost] for _, _, name, status, amount, d, bu, customer, place, cost in TABLES["llc_backlog"][1]]
    dumps = [
        (11, "YTD Pipeline", dump([FUNNEL, *lines[2:]])), (12, "Billing", dump([SAPI, *sapi])), (13, "Data Base", dump([["t"] * 8, ["t"] * 8, LLC, *llc])),
        (14, "Billing", dump([SAPI[:8], *(row[:8] for row in sapi)])), (15, "YTD Pipeline", dump([FUNNEL[:8], *(row[:8] for row in lines)])),
    ]
    spark.createDataFrame(dumps, "file_id long, sheet string, content string").write.parquet(f"{sheets}/sheet_dumps.parquet")
    spark.read.parquet(f"{tables}/client_history.parquet").write.parquet(f"{sheets}/client_history.parquet")
    return tables, sheets


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("billing_type", ["Contable", "Financiera"])
def test_backlog_billing(spark, folders, tmp_path, billing_type):
    tables, sheets = folders
    got = backlog.backlog_sheets_billing(spark, sheets, billing_type, out_dir=str(tmp_path))
    assert rows(got) == rows(backlog.combined(spark, tables, billing_type)) != []
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/undated_sheets").collect()] == [("SAPI", 14, "Billing")]


def test_whole_report(spark, folders, tmp_path):
    tables, sheets = folders
    got = reports.consolidated_report_from_sheets(spark, sheets, out_dir=str(tmp_path))
    assert rows(got) == rows(reports.consolidated_report(spark, tables))
    assert spark.read.parquet(f"{tmp_path}/cost_of_sale_table").count() == 3
    (aside,) = spark.read.parquet(f"{tmp_path}/set_aside").collect()
    assert aside.file_id == 15 and aside.missing_columns == ["Payment Terms", "Calculated PIA"]


def test_no_usable_sheets(spark, folders, tmp_path):
    for table in ("funnel_cells", "sheet_dumps", "client_history"):
        spark.read.parquet(f"{folders[1]}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert reports.consolidated_report_from_sheets(spark, str(tmp_path)).collect() == []


def test_column_totals(spark, folders):
    got = {(r.table_name, r.column_name): tuple(r)[3:] for r in forecast.column_totals(spark, folders[0]).collect()}
    assert got["pipeline_rows", "amount"] == (6499.0, 1299.8, 5, 0) and got["pipeline_rows", "lead_time"] == (16.0, 4.0, 4, 0)
    assert got["sapi_backlog", "total_po"] == (3800.0, 950.0, 4, 0) and got["llc_backlog", "quoted_cost"] == (60.0, 20.0, 3, 0)
    odd = [(1, 1, t) for t in ("1,200", "34%", " 5 ", "-.5", "TBD", "", None, "1e3")]
    from pipecast.operators.quality import column_totals

    (row,) = column_totals(spark.createDataFrame(odd, "file_id long, row_idx long, x string"), ["x"]).collect()
    assert tuple(row) == (1, "x", 4.5, 2.25, 2, 4)
    (none,) = column_totals(spark.createDataFrame([(1, math.nan)], "file_id long, y double"), ["y"]).collect()
    assert tuple(none) == (1, "y", 0.0, None, 0, 0)
