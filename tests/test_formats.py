"""Display functions, totals and the CSV grid source on small built inputs
(names made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pipecast.functions.formats import compact_amount, currency_text, month_from_label, percent_text, spanish_month
from pipecast.operators import sheets as sh
from pipecast.operators.totals import column_totals, fuzzy_select, lenient_totals, with_total_row
from pipecast.sources.sheet_csv import read_sheet_csv, records


def test_display_functions(spark):
    df = spark.createDataFrame([(1234.5, 0.25, "2026-03", "March 2026"), (None, 25.0, "2026-13", "Mar 26"),
                                (1_250_000.0, None, "x", "Total")], "a double, p double, ym string, label string")
    rows = df.select(currency_text("a"), percent_text("p"), compact_amount("a"), spanish_month("ym"),
                     month_from_label("label")).collect()
    assert [tuple(r) for r in rows] == [
        ("$1,234.50", "25.0%", "$1.2K", "Marzo 2026", dt.date(2026, 3, 1)),
        ("$0.00", "25.0%", "$0", "2026-13", dt.date(2026, 3, 1)),
        ("$1,250,000.00", "0.0%", "$1.3M", "x", dt.date(2099, 12, 31)),
    ]


def test_totals(spark):
    df = spark.createDataFrame([("a", 1.0, 0.0, "5"), ("b", 2.0, 0.0, "x")], "name string, v double, z double, t string")
    assert {r["column"]: r["total"] for r in column_totals(df).collect()} == {"v": 3.0}
    assert lenient_totals(df, ["t", "missing"]).first().asDict() == {"t": 5.0, "missing": 0.0}
    assert with_total_row(df, "name").collect()[-1]["v"] == 3.0
    assert fuzzy_select(df, ["NAME", "value v"]).columns == ["NAME", "value v"]


def test_csv_grid_source(spark):
    folder = tempfile.mkdtemp(prefix="grid-")
    header = ",Probability (%)  ↑,BU  ↑,,Account Name,Opportunity Name,Amount,Close Date,Lead Time,Calculated PIA,Payment Terms"
    lines = ["0,,Funnel Report,,,,,,,,,"] + [f"{i},,,,,,,,,,," for i in range(1, 11)] + [
        "11," + header,
        "12,,0.25,ICT,,Norvel Labs,Bench A,1000,5/11/2025,8,0,NET 30",
        '13,,,,,Kestrin Inc,"Bench B, phase 2",2000,6/11/2025,,0,',
    ]
    with open(os.path.join(folder, "sheet.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    cells = read_sheet_csv(spark, folder)
    lines_df = sh.sheet_lines(cells, sh.primary_headers(cells))
    got = [(r["opportunity_name"], r["probability"], r["bu"]) for r in lines_df.orderBy("row_idx").collect()]
    assert got == [("Bench A", "0.25", "ICT"), ("Bench B, phase 2", "0.25", "ICT")]


def test_csv_dumps_keep_every_cell():
    wide = ",".join(f"c{i}" for i in range(30))
    content = f'\ufeff,0,1\r\n3,{wide}\r\n4,"a ""b"", c\n d", x ,"",\r\nnote,5\r\n'
    assert list(records(content)) == [(3, wide.split(",")), (4, ['a "b", c\n d', " x ", None, None])]
    assert list(records("")) == []
