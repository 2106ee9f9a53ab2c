"""Report queries combining the forecast with the billing backlog."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.operators import analysis as an
from pipecast.operators import backlog as bl
from pipecast.operators import backlog_sheets as bs
from pipecast.operators import forecast_tables as ft
from pipecast.operators import reports as rp
from pipecast.plans import backlog as pb
from pipecast.plans import forecast as pf
from pipecast.plans import sheets as ps
from pipecast.plans.output import run_dir, write_csv, write_table
from pipecast.rules import CONTABLE, DEFAULT_AS_OF, DEFAULT_RULES, Rules
from pipecast.session import materialize


def _forecast_parts(spark: SparkSession, folder: str, billing_type: str, as_of: dt.datetime, rules: Rules):
    # the events feed several tables: compute them once
    return _tables_of(materialize(pf.events(spark, folder, billing_type, as_of, rules)), rules)


def _tables_of(events: DataFrame, rules: Rules):
    return ft.forecast_table(events), ft.cost_of_sale_table(events, rules), ft.low_probability_forecast(events, rules)


def _backlog_parts(spark: SparkSession, folder: str, billing_type: str):
    """The backlog's billing, and its cost, which always follows accrual billing."""
    accrual = materialize(pb.combined(spark, folder, CONTABLE))
    billing = accrual if billing_type == CONTABLE else pb.combined(spark, folder, billing_type)
    return billing, bl.cost_last_month(accrual)


def _report_of(tables: tuple[DataFrame, DataFrame, DataFrame], backlog: tuple[DataFrame, DataFrame]) -> DataFrame:
    """7 BU scopes x 6 measures x 2 companies x every month, in long form."""
    (table, cost, low), (kpi, kpi_cost) = tables, backlog
    sources = reduce(DataFrame.unionByName, [
        rp.tagged(kpi, "kpi_billing", "bu", "company", "month_start", "amount"),
        rp.tagged(kpi_cost, "kpi_cost", "bu", "company", "cost_month", "cost"),
        rp.tagged(table, "forecast_main", "bu", "company", "month_start", "amount"),
        rp.tagged(cost, "cost_main", "bu", "company", "cost_month", "cost_of_sale"),
        rp.tagged_low_probability(low),
    ])
    # Months and sums are both taken from the sources: add these up once, to a few rows per month.
    return rp.consolidated_report(materialize(sources.groupBy("measure", "bu", "company", "month_start").agg(F.sum("value").alias("value"))))


def report(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return _report_of(_forecast_parts(spark, folder, billing_type, as_of, rules), _backlog_parts(spark, folder, billing_type))


def write_report(rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write a report's long form and its 84-row sheet below ``out``; return both."""
    rows = write_table(rows, f"{out}/long")
    # one entry per calendar month with data
    months = [r["month_start"] for r in rows.select("month_start").distinct().orderBy("month_start").collect()]
    sheet = rp.report_sheet(rows, months)
    write_csv(sheet.drop("row_order"), f"{out}/sheet")
    return rows, sheet


def consolidated_report(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, out_dir: str | None = None,
) -> DataFrame:
    """The report in long form, written with its sheet of one column per month."""
    return write_report(report(spark, folder, billing_type, as_of, rules), run_dir(spark, "consolidated_report", out_dir))[0]


def consolidated_report_from_sheets(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES, out_dir: str | None = None,
) -> DataFrame:
    """The consolidated report from raw sheets alone.

    Reads the grids of funnel sheets, also those dumped as CSV, and the dumps of both
    companies' backlog sheets. Writes the report in both forms and the tables behind it:
    forecast, cost of sale, event details, summary, distributions and backlog billing, and
    the sheets that lack fields. A feed without usable sheets counts as zero.
    """
    out = run_dir(spark, "consolidated_report_from_sheets", out_dir)
    dumped = materialize(ps.sheet_csv_grids(spark, folder))
    of_funnel = dumped.where(~F.col("sheet").isin(*(sheet for _, sheet, *_ in bs.FEEDS)))
    lines = ps.complete_sheet_lines(ps.funnel_grids(spark, folder).unionByName(of_funnel), out)
    events = materialize(ps.events_of_lines(spark, folder, lines, as_of, billing_type, rules))
    tables = _tables_of(events, rules)
    feeds = bs.as_backlog_tables(materialize(bs.backlog_sheet_rows(dumped)))
    billing = write_table(pb.billing_of(*feeds, billing_type), f"{out}/backlog_billing")
    accrual = billing if billing_type == CONTABLE else pb.billing_of(*feeds, CONTABLE)
    parts = {
        "forecast_table": tables[0], "cost_of_sale_table": tables[1], "event_details": an.event_details(events),
        "forecast_summary": ft.forecast_summary(events), "monthly_distribution": ft.monthly_distribution(events), "bu_distribution": ft.bu_distribution(events),
    }
    for name, part in parts.items():
        write_table(part, f"{out}/{name}")
    return write_report(_report_of(tables, (billing, bl.cost_last_month(accrual))), out)[0]


def category_totals(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    table, cost, _ = _forecast_parts(spark, folder, billing_type, as_of, rules)
    kpi, kpi_cost = _backlog_parts(spark, folder, billing_type)

    def tag(df, category, source, month, value):
        return df.select(
            F.lit(category).alias("category"), F.lit(source).alias("source"), "bu", "company",
            F.col(month).alias("month_start"), F.col(value).alias("value"),
        )

    sources = (
        tag(table, "Forecast", "Pipeline", "month_start", "amount")
        .unionByName(tag(cost, "Costo", "Pipeline", "cost_month", "cost_of_sale"))
        .unionByName(tag(kpi, "Forecast", "KPIs", "month_start", "amount"))
        .unionByName(tag(kpi_cost, "Costo", "KPIs", "cost_month", "cost"))
    )
    return rp.category_totals(sources)


def company_totals(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    table, cost, _ = _forecast_parts(spark, folder, billing_type, as_of, rules)
    return rp.company_totals(table, cost)


def bu_group_subtotals(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return rp.bu_group_subtotals(pf.forecast_table(spark, folder, billing_type, as_of, rules))


def bu_project_rollup(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return rp.bu_project_rollup(pf.forecast_table(spark, folder, billing_type, as_of, rules))


def monthly_totals(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    table, cost, _ = _forecast_parts(spark, folder, billing_type, as_of, rules)
    return rp.monthly_totals(table, cost)
