"""Raw sheet grids built in the test (company and project names are made up)."""

from __future__ import annotations

from pipecast.operators import sheets as sh

HEADER = [None, "Probability (%)  ↑", "BU  ↑", None, "Account Name", "Opportunity Name", "Amount", "Close Date",
          "Lead Time", "Calculated PIA", "Payment Terms"]


def grid(rows, file_id=1, sheet="YTD Pipeline"):
    return [(file_id, sheet, i, cells) for i, cells in enumerate(rows)]


def sample_rows(pia_values):
    title = [[None, "Funnel Report"] + [None] * 9] + [[None] * 11 for _ in range(10)]
    data = [
        [None, "0.25", "ICT", None, "Norvel Labs", "Bench A", "1000", "5/11/2025", "8", pia_values[0], "NET 30"],
        [None, None, None, None, "Kestrin Inc", "Bench B", "2000", "6/11/2025", None, pia_values[1], None],
        [None, None, "Subtotal", None, None, None, "3000", None, None, None, None],
        [None, None, "Avg", None, None, None, "1500", None, None, None, None],
        [None, "0.5", "FCT", None, "12345", "Digits only account", "10", None, None, None, None],
        [None, None, "FCT", None, "Orlan Works", "Bench C", "3000", "1/12/2025", "6", pia_values[2], "NET 45"],
        [None, "Total", None, None, None, None, "6000", None, None, None, None],
        [None] * 11,
    ]
    return title + [HEADER] + data


def test_header_lines_and_fill(spark):
    cells = spark.createDataFrame(grid(sample_rows(["0", "0.15", "0"])), "file_id long, sheet string, row_idx long, cells array<string>")
    headers = sh.primary_headers(cells).collect()
    assert headers[0]["header_row"] == 11
    assert headers[0]["header_cells"][:3] == ["Column_0", "Probability (%)", "BU"]
    lines = sh.sheet_lines(cells, sh.primary_headers(cells)).orderBy("row_idx").collect()
    assert [r["opportunity_name"] for r in lines] == ["Bench A", "Bench B", "Bench C"]
    # the '0.5' row is dropped (account of digits only), so the fill runs over kept rows only
    assert [(r["probability"], r["bu"]) for r in lines] == [("0.25", "ICT"), ("0.25", "ICT"), ("0.25", "FCT")]


def test_pia_units(spark):
    frames = []
    for fid, values in ((1, ["15", "0", "20"]), (2, ["0.15", "0", "0.2"]), (3, ["15000", "0", "15000"])):
        frames += grid(sample_rows(values), file_id=fid)
    cells = spark.createDataFrame(frames, "file_id long, sheet string, row_idx long, cells array<string>")
    units = {r["file_id"]: r["unit"] for r in sh.pia_units(sh.sheet_lines(cells, sh.primary_headers(cells))).collect()}
    assert units == {1: "percent", 2: "fraction", 3: "amount"}


def test_fallback_scoring_finds_alias_header(spark):
    rows = [[None, "Reporte"] + [None] * 9, [None] * 11,
            [None, "Probabilidad", "Unidad Negocio", None, "Cliente", "Nombre Proyecto", "Monto", "Fecha Cierre",
             "Tiempo Entrega", "Anticipo", "Terminos Pago"],
            [None, "0.5", "ICT", None, "Norvel Labs", "Bench A", "1000", "5/11/2025", "8", "0", "NET 30"]]
    cells = spark.createDataFrame(grid(rows), "file_id long, sheet string, row_idx long, cells array<string>")
    best = sh.header_scores(cells).collect()[0]
    assert best["header_row"] == 2 and best["n_matched"] == 8
    mapping = {r["column"]: r["source_index"] for r in sh.column_map(sh.header_scores(cells)).collect()}
    assert mapping["Opportunity Name"] == 5 and mapping["BU"] == 2 and mapping["Paid in Advance"] == 9
    assert mapping["Account Name"] == 4


def test_column_map_uses_each_source_column_once(spark):
    # 'Total' matches Amount by alias, and 'Monto Total' by substring; 'Fecha' matches Close Date
    header = [None, "Probabilidad", "BU", "Nombre Proyecto", "Monto", "Monto Total", "Fecha Cierre", "Fecha",
              "Plazo", "Anticipo", "Terminos Pago"]
    headers = spark.createDataFrame([(1, "s", header)], "file_id long, sheet string, header_cells array<string>")
    m = {r["column"]: r["source_index"] for r in sh.column_map(headers).collect()}
    assert m["Amount"] == 4 and m["Close Date"] == 6
    used = [v for v in m.values() if v is not None]
    assert len(used) == len(set(used))


def test_column_map_takes_the_advance_not_its_share(spark):
    names = ["Opportunity Name", "Amount", "PIA %", "Calculated PIA", "Terms", "Payment Terms (days)"]
    headers = spark.createDataFrame([(1, "s", names)], "file_id long, sheet string, header_cells array<string>")
    chosen = {r["column"]: r["source_name"] for r in sh.column_map(headers).collect()}
    assert chosen["Paid in Advance"] == "Calculated PIA"


def test_column_map_goes_on_until_no_cell_is_left(spark):
    wanted = tuple((name, ("shared", *(f"own {k}" for k in range(i)))) for i, name in enumerate(["w0", "w1", "w2", "w3", "w4", "w5"]))
    names = ["shared", "own 0", "own 1", "own 2", "own 3", "own 4"]
    headers = spark.createDataFrame([(1, "s", names)], "file_id long, sheet string, header_cells array<string>")
    chosen = {r["column"]: r["source_name"] for r in sh.column_map(headers, wanted).collect()}
    assert chosen == dict(zip(["w0", "w1", "w2", "w3", "w4", "w5"], names))
