"""Raw funnel sheet grids: header detection, column harmonisation and lines.

A grid is one row per sheet row: (file_id, sheet, row_idx, cells ARRAY<STRING>).
Per-sheet facts (header row, column positions, PIA unit) are aggregates with
one row per sheet; they are joined back to the cell rows on (file_id, sheet).
The only window, the forward fill of probability and BU, is partitioned by
sheet: a sheet holds at most the spreadsheet row limit (1,048,576 rows), so no
window partition grows with the size of a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.functions.numbers import plain_decimal
from pipecast.rules import HEADER_ARROWS
from pipecast.session import materialize

SHEET = ("file_id", "sheet")
# The primary rule looks for its header among the first rows of a sheet.
HEADER_SEARCH_ROWS = 20
_SEP = "\u0001"

# Columns a funnel sheet must provide, with the header texts accepted for each
# (compared after normalisation: lower case, punctuation dropped, spaces squashed).
REQUIRED_COLUMNS = (
    ("Opportunity Name", ("opportunity name", "opportunity_name", "project name", "project_name",
                          "nombre oportunidad", "nombre proyecto", "oportunidad", "proyecto")),
    ("BU", ("bu", "business unit", "business_unit", "unidad negocio", "unidad_negocio")),
    ("Amount", ("amount", "monto", "valor", "value", "total", "importe", "precio", "price")),
    ("Close Date", ("close date", "close_date", "fecha cierre", "fecha_cierre", "closing date", "closing_date",
                    "fecha", "date")),
    ("Lead Time", ("lead time", "lead_time", "leadtime", "tiempo entrega", "tiempo_entrega", "delivery time",
                   "delivery_time", "plazo", "semanas")),
    ("Payment Terms", ("payment terms", "payment_terms", "terminos pago", "terminos_pago", "condiciones pago",
                       "condiciones_pago", "terms", "terminos")),
    ("Probability (%)", ("probability", "probabilidad", "prob", "probability (%)", "probability%",
                         "probability (%) ↑", "probability (%)↑", "prob %", "prob%")),
    ("Paid in Advance", ("paid in advance", "paid_in_advance", "pia", "calculated pia", "calculated_pia",
                         "pago adelantado", "pago_adelantado", "anticipo", "advance payment", "advance_payment",
                         "prepago", "prepayment")),
)
# Optional columns harmonised the same way when present.
OPTIONAL_COLUMNS = (
    ("Account Name", ("account name", "account_name", "client name", "client_name", "customer name",
                      "customer_name", "nombre cliente", "cliente", "customer")),
    ("Region", ("region", "región", "area", "country", "pais", "país", "location", "ubicación", "ubicacion",
                "zona", "zone", "territorio", "territory")),
    ("Gross Margin", ("gross margin", "gross_margin", "margen bruto", "margen_bruto", "margen", "margin", "gm")),
)

# Texts marking subtotal and total rows of a grouped report.
SUMMARY_WORDS = r"(?i)subtotal|sum|avg|count|total|average"


def _norm_sql(x: str) -> str:
    """Comparison form of a header text: lower case, trimmed, punctuation dropped, spaces squashed.

    'PIA %' is a share and must not pass for 'PIA', the advance itself."""
    t = f"regexp_replace(lower({x}), r'(?U)\\bpia\\s*%', 'pia share')"
    t = f"regexp_replace({t}, r'(?U)[^\\w\\s]', '')"
    t = f"regexp_replace({t}, r'(?U)\\s+', ' ')"
    return f"trim({t})"


def normalize_header_text(c: str) -> Column:
    return F.expr(_norm_sql(f"`{c}`"))


def _python_norm(text: str) -> str:
    import re

    t = re.sub(r"[^\w\s]", "", text.lower().strip())
    return re.sub(r"\s+", " ", t).strip()


def clean_header_cells(cells: str = "cells") -> Column:
    """Header cells without arrow glyphs, white space squashed and trimmed; a
    null cell at 0-based position i is named 'Column_i'."""
    arrows = "".join("\\" + ch for ch in HEADER_ARROWS)
    return F.expr(
        f"transform({cells}, (c, i) -> coalesce("
        f"regexp_replace(regexp_replace(regexp_replace(c, '[{arrows}]', ''), r'(?U)\\s+', ' '), r'(?U)^\\s+|\\s+$', ''),"
        f" concat('Column_', cast(i as string))))"
    )


def primary_headers(cells: DataFrame) -> DataFrame:
    """Per sheet the first of its first rows holding 'Probability' and 'Account
    Name' or 'Opportunity' (case-sensitive substrings, in any cells), with the
    cleaned header cells; header_row null when there is none.

    The cells of the first rows only are read; the list of sheets needs the keys alone.
    """
    joined = F.concat_ws(_SEP, "cells")
    is_header = joined.contains("Probability") & (joined.contains("Account Name") | joined.contains("Opportunity"))
    top = cells.where((F.col("row_idx") >= 0) & (F.col("row_idx") < HEADER_SEARCH_ROWS) & is_header)
    first = top.groupBy(*SHEET).agg(F.min(F.struct("row_idx", "cells")).alias("_h"))
    per_sheet = cells.select(*SHEET).distinct().join(first, list(SHEET), "left")
    return per_sheet.select(
        *SHEET,
        F.col("_h.row_idx").alias("header_row"),
        F.when(F.col("_h").isNotNull(), clean_header_cells("_h.cells")).alias("header_cells"),
    )


def heading_position(header: str, predicate_sql: str) -> Column:
    """0-based index of the first header cell satisfying the predicate on x, else null."""
    pos = F.expr(f"array_position(transform(`{header}`, x -> coalesce({predicate_sql}, false)), true)")
    return F.when(pos > 0, pos - 1)


def heading_named(header: str, name: str) -> Column:
    return heading_position(header, f"x = '{name}'")


# Further fields of a line, by the exact heading that sheets with them use.
EXTRA_FIELDS = (("invoice_date", "Invoice Date"), ("sat_date", "SAT Date"), ("region", "Region"), ("gross_margin", "Gross Margin"))


def sheet_lines(cells: DataFrame, headers: DataFrame, extra: tuple = ()) -> DataFrame:
    """Opportunity lines of sheets with a primary header: summary, empty and
    account-less rows dropped, probability and BU forward-filled per sheet.
    ``extra`` lists more fields to carry, each with its exact heading."""
    h = headers.where(F.col("header_row").isNotNull()).select(
        *SHEET,
        "header_row",
        heading_position("header_cells", "upper(x) like '%BU%'").alias("_bu"),
        heading_position("header_cells", "x like '%Account%'").alias("_acc"),
        heading_position("header_cells", "x like '%Probability%'").alias("_prob"),
        heading_named("header_cells", "Probability (%)").alias("_p_out"),
        heading_named("header_cells", "BU").alias("_bu_out"),
        heading_named("header_cells", "Account Name").alias("_acc_out"),
        heading_named("header_cells", "Opportunity Name").alias("_name"),
        heading_named("header_cells", "Amount").alias("_amount"),
        heading_named("header_cells", "Close Date").alias("_close"),
        heading_named("header_cells", "Lead Time").alias("_lead"),
        heading_named("header_cells", "Payment Terms").alias("_terms"),
        F.coalesce(heading_named("header_cells", "Calculated PIA"), heading_named("header_cells", "Paid in Advance")).alias("_pia"),
        *[heading_named("header_cells", heading).alias(f"_{field}") for field, heading in extra],
    )
    rows = cells.join(h, list(SHEET), "inner").where(F.col("row_idx") > F.col("header_row"))

    def cell(pos: str) -> Column:
        return F.get(F.col("cells"), F.col(pos))

    summary = F.coalesce(cell("_bu").rlike(SUMMARY_WORDS), F.lit(False)) | F.coalesce(
        F.get(F.col("cells"), 0).rlike(SUMMARY_WORDS), F.lit(False)
    )
    account = cell("_acc")
    all_null = F.size(F.array_compact(F.col("cells"))) == 0
    kept = rows.where(~summary & account.isNotNull() & ~account.rlike(r"^\d+$") & ~all_null)
    order = Window.partitionBy(*SHEET).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    prob_ff = F.last(cell("_prob"), ignorenulls=True).over(order)
    bu_ff = F.last(cell("_bu"), ignorenulls=True).over(order)
    # the output columns named 'Probability (%)' and 'BU' carry the filled values
    # when they are the columns the fill ran on
    prob_out = F.when(F.col("_p_out") == F.col("_prob"), prob_ff).otherwise(cell("_p_out"))
    bu_out = F.when(F.col("_bu_out") == F.col("_bu"), bu_ff).otherwise(cell("_bu_out"))
    return kept.select(
        *SHEET,
        "row_idx",
        prob_out.alias("probability"),
        bu_out.alias("bu"),
        cell("_acc_out").alias("account_name"),
        cell("_name").alias("opportunity_name"),
        cell("_amount").alias("amount"),
        cell("_close").alias("close_date"),
        cell("_lead").alias("lead_time"),
        cell("_terms").alias("payment_terms"),
        cell("_pia").alias("pia"),
        *[cell(f"_{field}").alias(field) for field, _ in extra],
    )


def pia_units(lines: DataFrame, sample: int = 10) -> DataFrame:
    """Per sheet, whether PIA cells hold amounts, fractions or percents of the
    amount, judged on the first ``sample`` numeric PIA cells in row order."""
    numeric = lines.select(*SHEET, "row_idx", plain_decimal("pia").alias("v"))
    w = Window.partitionBy(*SHEET).orderBy("row_idx")
    first_n = numeric.where(F.col("v").isNotNull()).withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= sample)
    stats = first_n.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("n_values"), F.max("v").alias("pia_max10"))
    sheets = lines.select(*SHEET).distinct()
    m = F.col("pia_max10")
    return sheets.join(stats, list(SHEET), "left").select(
        *SHEET,
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        "pia_max10",
        F.when((m > 0) & (m <= 1), "fraction").when((m > 1) & (m <= 100), "percent").otherwise("amount").alias("unit"),
    )


def pia_as_amount(pia: Column, amount: Column, unit: Column) -> Column:
    return F.when(unit == "fraction", pia * amount).when(unit == "percent", pia / 100 * amount).otherwise(pia)


# ------------------------------------------------------------------ fallback scoring and mapping

def _column_specs(columns) -> Column:
    """Literal array of (column, its normalised name, its normalised aliases)."""
    return F.array(*[
        F.struct(
            F.lit(name).alias("column"),
            F.lit(_python_norm(name)).alias("norm"),
            F.array(*[F.lit(_python_norm(a)) for a in aliases]).alias("aliases"),
            F.lit(i).alias("column_order"),
        )
        for i, (name, aliases) in enumerate(columns)
    ])


def header_candidates(header_cells: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Every (header cell, wanted column) pair that matches, with its tier:
    0 exact, 1 alias (with the alias rank), 2 substring either way (both
    longer than 3 characters). header_cells: (file_id, sheet, [row_idx,] idx, name).
    The wanted columns are a fixed literal array exploded per cell."""
    keys = [c for c in header_cells.columns if c not in ("idx", "name")]
    cells = header_cells.select(*keys, "idx", "name", normalize_header_text("name").alias("n"))
    pairs = cells.select(*keys, "idx", "name", "n", F.explode(_column_specs(columns)).alias("s"))
    n, req = F.col("n"), F.col("s.norm")
    alias_rank = F.array_position(F.col("s.aliases"), n)
    tier = (
        F.when(n == req, 0)
        .when(alias_rank > 0, 1)
        .when((F.length(req) > 3) & (F.length(n) > 3) & ((F.instr(n, req) > 0) | (F.instr(req, n) > 0)), 2)
    )
    return pairs.select(
        *keys, "idx", "name", F.col("s.column").alias("column"), F.col("s.column_order").alias("column_order"),
        tier.alias("tier"), F.when(n == req, 0).otherwise(alias_rank).alias("alias_rank"),
    ).where(F.col("tier").isNotNull())


def explode_header(df: DataFrame, cells: str, keys) -> DataFrame:
    return df.select(*keys, F.posexplode(cells).alias("idx", "name"))


def header_scores(cells: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Score rows 0-19 of each sheet as a header: matched required columns / 8,
    +0.1 with 5-20 non-empty cells, -0.2 x share of empty cells, clamped to
    [0, 1]. Keeps per sheet the first row scoring at least 0.8, else the best
    row (earliest on ties)."""
    first_rows = cells.where((F.col("row_idx") >= 0) & (F.col("row_idx") < HEADER_SEARCH_ROWS))
    if sheets is not None:
        first_rows = first_rows.join(sheets, list(SHEET), "left_semi")
    exploded = explode_header(first_rows, "cells", [*SHEET, "row_idx"])
    matched = (
        header_candidates(exploded.where(F.col("name").isNotNull()))
        .groupBy(*SHEET, "row_idx")
        .agg(F.countDistinct("column").alias("n_matched"))
    )
    shape = first_rows.select(
        *SHEET, "row_idx", "cells",
        F.size("cells").alias("n_cells"),
        F.size(F.filter("cells", lambda c: c.isNotNull() & (F.trim(c) != ""))).alias("n_filled"),
    )
    scored = shape.join(matched, [*SHEET, "row_idx"], "left").select(
        *SHEET, "row_idx", "cells", F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0),
            F.coalesce("n_matched", F.lit(0)) / F.lit(float(len(REQUIRED_COLUMNS)))
            + F.when((F.col("n_filled") >= 5) & (F.col("n_filled") <= 20), 0.1).otherwise(0.0)
            - F.when(F.col("n_cells") > 0, (F.col("n_cells") - F.col("n_filled")) / F.col("n_cells") * 0.2).otherwise(0.0)
        )).alias("score"),
    )
    # first row reaching 0.8, else the best score with the earliest row
    best = scored.groupBy(*SHEET).agg(
        F.min(F.when(F.col("score") >= 0.8, F.struct("row_idx", "score", "n_matched", "cells"))).alias("_hit"),
        F.max(F.struct("score", (-F.col("row_idx")).alias("neg_row"), "n_matched", "cells")).alias("_best"),
    )
    chosen = best.select(
        *SHEET,
        F.coalesce(F.col("_hit.row_idx"), -F.col("_best.neg_row")).alias("header_row"),
        F.coalesce(F.col("_hit.score"), F.col("_best.score")).alias("score"),
        F.coalesce(F.col("_hit.n_matched"), F.col("_best.n_matched")).alias("n_matched"),
        F.coalesce(F.col("_hit.cells"), F.col("_best.cells")).alias("_cells"),
    )
    return chosen.select(*SHEET, "header_row", "score", "n_matched", clean_header_cells("_cells").alias("header_cells"))


def column_map(headers: DataFrame, columns=REQUIRED_COLUMNS + OPTIONAL_COLUMNS) -> DataFrame:
    """Per sheet and wanted column the source column chosen: best tier, then
    alias rank, then leftmost; a wanted column without candidates gets tier
    null (missing). A source column serves one wanted column: when two want
    the same one, the better match (tier, alias rank, then column order)
    keeps it and the other takes its best remaining candidate, until no wanted
    column has one left. headers: (file_id, sheet, header_cells).

    Everything is per sheet: a few dozen candidate rows each.
    """
    exploded = explode_header(headers, "header_cells", list(SHEET))
    # the candidates are read by every round: compute them once
    cands = materialize(header_candidates(exploded, columns).select(
        *SHEET, "column", "column_order", "idx", "name", "tier", "alias_rank"
    ))
    rank = F.struct("tier", "alias_rank", "idx", "name")
    fixed = None
    while True:
        open_cands = cands if fixed is None else (
            cands.join(fixed.select(*SHEET, "column"), [*SHEET, "column"], "left_anti")
            .join(fixed.select(*SHEET, "idx"), [*SHEET, "idx"], "left_anti")
        )
        best = open_cands.groupBy(*SHEET, "column", "column_order").agg(F.min(rank).alias("_b")).select(
            *SHEET, "column", "column_order", "_b.*"
        )
        # among wanted columns choosing the same source column, the best match keeps it
        claim = best.groupBy(*SHEET, "idx").agg(
            F.min(F.struct("tier", "alias_rank", "column_order", "column")).alias("_w")
        ).select(*SHEET, "idx", F.col("_w.column").alias("column"))
        won = materialize(best.join(claim, [*SHEET, "idx", "column"], "inner"))
        if fixed is not None and won.isEmpty():
            break
        fixed = won if fixed is None else fixed.unionByName(won)
    wanted = headers.select(*SHEET, F.explode(_column_specs(columns)).alias("s")).select(
        *SHEET, F.col("s.column").alias("column"), F.col("s.column_order").alias("column_order")
    )
    required = {name for name, _ in REQUIRED_COLUMNS}
    return wanted.join(fixed.drop("column_order"), [*SHEET, "column"], "left").select(
        *SHEET, "column", "column_order",
        F.col("column").isin(*required).alias("required"),
        F.col("idx").alias("source_index"),
        F.col("name").alias("source_name"),
        F.col("tier").alias("match_tier"),
    )
