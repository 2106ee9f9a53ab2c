"""Exports: the forecast workbook parts, the forecast CSV, filtered event
details and the consolidated report sheet. Each export writes under one
output folder; numbers are rounded half up on their decimal value."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.functions.dates import month_label
from pipecast.functions.numbers import round_half_up
from pipecast.operators import analysis as an
from pipecast.operators import forecast_tables as ft
from pipecast.plans import forecast as pf
from pipecast.plans import reports as prp
from pipecast.plans.output import run_dir, write_csv
from pipecast.rules import CONTABLE, DEFAULT_AS_OF, DEFAULT_RULES, Rules
from pipecast.session import materialize

log = logging.getLogger(__name__)


def _rounded(df: DataFrame, digits: int = 2) -> DataFrame:
    """Every DOUBLE column rounded; TIMESTAMP/DATE columns as dd/MM/yyyy text."""
    cols = []
    for name, kind in df.dtypes:
        if kind == "double":
            cols.append(round_half_up(name, digits).alias(name))
        elif kind.startswith("timestamp") or kind == "date":
            cols.append(F.date_format(name, "dd/MM/yyyy").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def forecast_export(spark: SparkSession, folder: str, billing_type: str = CONTABLE, as_of: dt.datetime = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Write the five parts of the forecast workbook under one folder
    (Forecast, Detalles_Eventos, Resumen_Ejecutivo, Distribucion_Mensual,
    Distribucion_BU); return the BU distribution part."""
    out = run_dir(spark, "forecast_export", out_dir)
    events = materialize(pf.events(spark, folder, billing_type, as_of, rules))
    bu = ft.bu_distribution(events).select(
        "bu", round_half_up("total_adjusted", 2).alias("amount"), round_half_up("share_pct", 1).alias("share_pct")
    )
    parts = {
        "Forecast": ft.forecast_table(events),
        "Detalles_Eventos": an.event_details(events),
        "Resumen_Ejecutivo": ft.forecast_summary(events),
        "Distribucion_Mensual": ft.monthly_distribution(events),
    }
    for name, part in parts.items():
        write_csv(_rounded(part), f"{out}/{name}")
    write_csv(bu, f"{out}/Distribucion_BU")
    return bu


def forecast_csv_export(spark: SparkSession, folder: str, billing_type: str = CONTABLE, as_of: dt.datetime = DEFAULT_AS_OF,
                        rules: Rules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Forecast table as CSV with a header, amounts rounded to cents."""
    out = run_dir(spark, "forecast_csv_export", out_dir)
    table = pf.forecast_table(spark, folder, billing_type, as_of, rules)
    rows = table.select(
        "opportunity_name", "bu", "company", "month_start", month_label("month_start").alias("month_label"),
        round_half_up("amount", 2).alias("amount"), round_half_up("row_total", 2).alias("row_total"),
    )
    written = materialize(rows)
    if written.isEmpty():
        log.warning("forecast table is empty: nothing to export")
    write_csv(written, f"{out}/forecast")
    return written


def filtered_table_export(spark: SparkSession, folder: str, company: str = "Todas", bu: str = "Todas",
                          stage: str = "Todas", month_label: str = "Todos", billing_type: str = CONTABLE,
                          as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Event details filtered by company, BU, stage and month ('Todas' / 'Todos'
    mean no filter), written as CSV with a header."""
    out = run_dir(spark, "filtered_table_export", out_dir)
    details = pf.event_details(spark, folder, billing_type, as_of, rules)
    rows = an.filter_details(details, company=company, bu=bu, stage=stage, month_label=month_label)
    write_csv(rows, f"{out}/events")
    return rows


def consolidated_report_export(spark: SparkSession, folder: str, billing_type: str = CONTABLE, as_of: dt.datetime = DEFAULT_AS_OF,
                               rules: Rules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Write the consolidated report in long form and as its 84-row sheet with
    one column per month in calendar order; return the sheet."""
    out = run_dir(spark, "consolidated_report_export", out_dir)
    return prp.write_report(prp.report(spark, folder, billing_type, as_of, rules), out)[1]
