"""Sheet-ingestion queries: raw funnel grids to opportunity lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipecast.functions.numbers import plain_decimal
from pipecast.operators import admission as adm
from pipecast.operators import events as ev
from pipecast.operators import history as hist
from pipecast.operators import sheet_fields as sf
from pipecast.operators import sheets as sh
from pipecast.operators import standardize as std
from pipecast.operators import validity as val
from pipecast.operators.backlog_sheets import backlog_sheet_rows
from pipecast.plans.output import run_dir, write_table
from pipecast.rules import CONTABLE, DEFAULT_AS_OF, DEFAULT_RULES, Rules
from pipecast.session import materialize
from pipecast.sources import tables as src
from pipecast.sources.sheet_csv import grids_of_dumps


def funnel_grids(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_table(spark, folder, "funnel_cells")


def funnel_sheet_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header row and cleaned header cells of every sheet (null when none is found)."""
    return sh.primary_headers(funnel_grids(spark, folder))


def funnel_sheet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunity lines of the sheets with a recognised header."""
    cells = funnel_grids(spark, folder)
    return sh.sheet_lines(cells, sh.primary_headers(cells))


def funnel_pia_units(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet: does the PIA column hold amounts, fractions or percents?"""
    return sh.pia_units(funnel_sheet_lines(spark, folder))


def funnel_sheet_header_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback header detection for sheets without a primary header: the best
    scoring of their first rows (score from matched required columns, column
    count and emptiness)."""
    cells = funnel_grids(spark, folder)
    missing = sh.primary_headers(cells).where(F.col("header_row").isNull()).select(*sh.SHEET)
    return sh.header_scores(cells, missing)


def _all_headers(cells: DataFrame) -> DataFrame:
    """Primary header where found, else the fallback; tagged with the method."""
    primary = sh.primary_headers(cells)
    found = primary.where(F.col("header_row").isNotNull()).select(
        *sh.SHEET, "header_row", "header_cells", F.lit("primary").alias("method"), F.lit(None).cast("double").alias("score")
    )
    missing = primary.where(F.col("header_row").isNull()).select(*sh.SHEET)
    fallback = sh.header_scores(cells, missing).select(
        *sh.SHEET, "header_row", "header_cells", F.lit("fallback").alias("method"), "score"
    )
    return found.unionByName(fallback)


def funnel_sheet_column_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet and wanted column, the source column chosen (exact, alias or
    substring match) or a missing mark for required columns without one."""
    headers = materialize(_all_headers(funnel_grids(spark, folder)))
    return sh.column_map(headers.select(*sh.SHEET, "header_cells")).join(
        headers.select(*sh.SHEET, "header_row", "method"), list(sh.SHEET)
    )


# harmonised line columns and the wanted column each comes from
_HARMONISED = (
    ("opportunity_name", "Opportunity Name"), ("account_name", "Account Name"), ("bu", "BU"),
    ("amount", "Amount"), ("close_date", "Close Date"), ("lead_time", "Lead Time"),
    ("payment_terms", "Payment Terms"), ("probability", "Probability (%)"), ("pia", "Paid in Advance"),
    ("region", "Region"), ("gross_margin", "Gross Margin"),
)


def harmonised_lines(cells: DataFrame, headers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Lines of every sheet with a header, columns taken by the column map:
    rows from the first TOTAL row on cut, summary and empty rows dropped,
    probability and BU forward-filled."""
    positions = mapping.groupBy(*sh.SHEET).agg(
        *[F.max(F.when(F.col("column") == wanted, F.col("source_index"))).alias(f"_{name}") for name, wanted in _HARMONISED]
    )
    rows = (
        cells.join(headers.select(*sh.SHEET, "header_row"), list(sh.SHEET))
        .where(F.col("row_idx") > F.col("header_row"))
        .join(positions, list(sh.SHEET))
    )

    def cell(name):
        return F.get(F.col("cells"), F.col(f"_{name}"))

    first = F.get(F.col("cells"), 0)
    # rows from the first 'TOTAL' in the probability column on are the report's footer
    is_total = F.coalesce(F.upper(F.trim(cell("probability"))) == "TOTAL", F.lit(False))
    footer = rows.where(is_total).groupBy(*sh.SHEET).agg(F.min("row_idx").alias("_total_row"))
    rows = rows.join(footer, list(sh.SHEET), "left").where(
        F.col("_total_row").isNull() | (F.col("row_idx") < F.col("_total_row"))
    )
    summary = F.coalesce(cell("bu").rlike(sh.SUMMARY_WORDS), F.lit(False)) | F.coalesce(
        first.rlike(sh.SUMMARY_WORDS), F.lit(False))
    all_null = F.size(F.array_compact(F.col("cells"))) == 0
    kept = rows.where(~summary & ~all_null & cell("opportunity_name").isNotNull())

    order = Window.partitionBy(*sh.SHEET).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    out = [F.col(c) for c in (*sh.SHEET, "row_idx")]
    for name, _ in _HARMONISED:
        if name in ("probability", "bu"):
            out.append(F.last(cell(name), ignorenulls=True).over(order).alias(name))
        else:
            out.append(cell(name).alias(name))
    return kept.select(*out)


def funnel_sheet_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole sheet-ingestion job over admitted sheet workbooks.

    Writes a per-file parsing report (header row and method, lines, missing
    required columns, PIA unit) and a quarantine of unusable files (not
    admitted, no header, required columns missing); returns the harmonised
    lines of the usable sheets, PIA converted to an amount.
    """
    out = run_dir(spark, "funnel_sheet_ingest", out_dir)
    files = adm.upload_admission(src.upload_files(spark, folder)).where(F.col("kind") == "pipeline_sheet")
    cells = funnel_grids(spark, folder)
    admitted_cells = cells.join(files.where("admitted").select("file_id"), "file_id", "left_semi")
    # one row per sheet (and per sheet and wanted column): small, and read by every later step
    headers = materialize(_all_headers(admitted_cells))
    mapping = materialize(sh.column_map(headers.select(*sh.SHEET, "header_cells")))
    missing = mapping.where(F.col("required") & F.col("match_tier").isNull()).groupBy(*sh.SHEET).agg(
        F.sort_array(F.collect_set("column")).alias("missing_required")
    )
    usable = headers.join(missing, list(sh.SHEET), "left_anti")
    lines = harmonised_lines(admitted_cells, usable, mapping.join(usable.select(*sh.SHEET), list(sh.SHEET)))
    units = sh.pia_units(lines)
    typed = lines.join(units.select(*sh.SHEET, "unit"), list(sh.SHEET), "left").withColumn(
        "paid_in_advance", sh.pia_as_amount(plain_decimal("pia"), plain_decimal("amount"), F.col("unit"))
    ).drop("pia")
    written = write_table(typed, f"{out}/lines")
    counts = written.groupBy(*sh.SHEET).agg(F.count(F.lit(1)).alias("n_lines"))
    report = (
        headers.join(missing, list(sh.SHEET), "left")
        .join(counts, list(sh.SHEET), "left")
        .join(units.select(*sh.SHEET, "unit", "pia_max10"), list(sh.SHEET), "left")
        .select(*sh.SHEET, "header_row", "method", "score",
                F.coalesce("missing_required", F.array().cast("array<string>")).alias("missing_required"),
                F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), F.col("unit").alias("pia_unit"))
    )
    write_table(report, f"{out}/report")
    sheets_of_file = cells.select("file_id").distinct()
    quarantine = (
        files.where(~F.col("admitted")).select("file_id", F.col("reason"))
        .unionByName(missing.select("file_id", F.lit("missing_required_columns").alias("reason")))
        .unionByName(
            files.where("admitted").select("file_id")
            .join(sheets_of_file, "file_id", "left_anti")
            .select("file_id", F.lit("no_rows").alias("reason"))
        )
    )
    write_table(quarantine.distinct(), f"{out}/quarantine")
    return written


LINE_KEY = ("file_id", "sheet", "row_idx")
EXPORT_COLUMNS = (*LINE_KEY, "account_name", "opportunity_name", "bu", "amount", "gross_margin", "probability", "close_date",
                  "lead_time", "invoice_date", "sat_date", "payment_terms", "paid_in_advance", "region")


def as_export_lines(lines: DataFrame) -> DataFrame:
    """Sheet lines shaped like flat export lines: numbers read from plain decimal
    text, PIA converted to an amount, missing fields null."""
    units = sh.pia_units(lines).select(*sh.SHEET, "unit")
    amount = plain_decimal("amount")
    absent = {c: F.lit(None).cast("string") for c in ("invoice_date", "sat_date", "region", "gross_margin") if c not in lines.columns}
    return lines.join(units, list(sh.SHEET), "left").withColumns(absent).withColumns({
        "amount": amount,
        "gross_margin": plain_decimal("gross_margin"),
        "probability": plain_decimal("probability"),
        "lead_time": plain_decimal("lead_time"),
        "paid_in_advance": sh.pia_as_amount(plain_decimal("pia"), amount, F.col("unit")),
    }).select(*EXPORT_COLUMNS)


def events_of_lines(spark: SparkSession, folder: str, lines: DataFrame, as_of: dt.datetime, billing_type: str,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billing events of lines from several sheets."""
    # the cleaned lines feed the band sums and the lines themselves: compute them once
    standardized = materialize(std.standardize_lines(lines, as_of, rules, extra=("sheet",)))
    snapshot = hist.history_snapshot(src.client_history(spark, folder))
    done = hist.complete_lines(standardized, snapshot, rules, LINE_KEY)
    return ev.explode_events(val.valid_opportunities(done, ("sheet",)), billing_type, ev.EventParams.of(rules), keep=("sheet",))


def _monthly(events: DataFrame, *group: str) -> DataFrame:
    return events.groupBy(*group, "month_start").agg(
        F.sum("amount_adjusted").alias("total_adjusted"), F.countDistinct(*LINE_KEY).cast("long").alias("n_lines")
    )


def funnel_all_sources_forecast(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                billing_type: str = CONTABLE) -> DataFrame:
    """Monthly weighted forecast per company from sheet grids and flat exports together."""
    exports = src.funnel_lines(spark, folder).select(F.lit("").alias("sheet"), "*").select(*EXPORT_COLUMNS)
    lines = exports.unionByName(as_export_lines(funnel_sheet_lines(spark, folder)))
    return _monthly(events_of_lines(spark, folder, lines, as_of, billing_type), "company")


def _report_of(positions: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy(*sh.SHEET).agg(F.count(F.lit(1)).alias("n_lines"))
    units = sh.pia_units(lines).select(*sh.SHEET, F.col("unit").alias("pia_unit"))
    return positions.join(counts, list(sh.SHEET), "left").join(units, list(sh.SHEET), "left").select(
        *sh.SHEET, "header_method", "header_row", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        "missing_columns", "pia_unit",
    )


def sheet_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sheet how its header was found, its number of lines, the fields it
    lacks and the unit of its advances."""
    cells = funnel_grids(spark, folder)
    positions = materialize(sf.field_positions(materialize(sf.located_headers(cells))))
    return _report_of(positions, sf.located_lines(cells, positions))


def funnel_sheets_forecast(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                           billing_type: str = CONTABLE, out_dir: str | None = None) -> DataFrame:
    """Monthly weighted forecast per company and BU from the raw sheets alone,
    whatever their headings. Sheets that lack fields are set aside in a table
    that names them."""
    lines = complete_sheet_lines(funnel_grids(spark, folder), run_dir(spark, "funnel_sheets_forecast", out_dir))
    return _monthly(events_of_lines(spark, folder, lines, as_of, billing_type), "company", "bu")


def complete_sheet_lines(cells: DataFrame, out: str) -> DataFrame:
    """Lines of the sheets that have all fields; the others are set aside below ``out``."""
    positions = materialize(sf.field_positions(materialize(sf.located_headers(cells))))
    lacking = F.size("missing_columns") > 0
    write_table(positions.where(lacking).select(*sh.SHEET, "header_method", "missing_columns"), f"{out}/set_aside")
    return as_export_lines(sf.located_lines(cells, positions.where(~lacking)))


def sheet_csv_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet grids of all CSV dumps, in the form of the raw sheet grids."""
    return grids_of_dumps(src.read_table(spark, folder, "sheet_dumps"))


def backlog_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of both companies' raw backlog sheets with the fields of the backlog
    tables, whatever the order and wording of their headings."""
    return backlog_sheet_rows(sheet_csv_grids(spark, folder))
