"""Forecast queries over a folder of raw tables.

Every function takes (spark, folder) plus keyword parameters and returns a
lazy DataFrame; nothing is collected. The chain is

    pipeline_rows -> standardize(as_of) -> complete(history snapshot)
                  -> valid opportunities -> billing events -> tables
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.functions import formats as fmt
from pipecast.functions.dates import ntz_literal
from pipecast.operators import analysis as an
from pipecast.operators import events as ev
from pipecast.operators import forecast_tables as ft
from pipecast.operators import history as hist
from pipecast.operators import known_history as kh
from pipecast.operators import quality as qu
from pipecast.operators import ranges as rg
from pipecast.operators import standardize as std
from pipecast.operators import validity as val
from pipecast.rules import CONTABLE, DEFAULT_AS_OF, DEFAULT_RULES, FINANCIERA, Rules
from pipecast.session import materialize
from pipecast.sources import tables as src

STANDARDIZED_COLUMNS = (
    "file_id", "row_idx", "opportunity_name", "client_name", "account_name", "bu", "amount",
    "gross_margin", "probability", "close_date", "invoice_date", "sat_date", "lead_time",
    "lead_time_original", "payment_terms", "paid_in_advance", "region", "company",
)
COMPLETED_COLUMNS = (
    "file_id", "row_idx", "opportunity_name", "client_name", "account_name", "bu", "amount",
    "gross_margin", "probability", "close_date", "invoice_date", "sat_date", "lead_time",
    "lead_time_original", "lead_time_source", "payment_terms", "payment_terms_source",
    "paid_in_advance", "region", "company",
)


# ---------------------------------------------------------------- building blocks

def snapshot_of(spark: SparkSession, folder: str) -> DataFrame:
    return hist.history_snapshot(src.client_history(spark, folder))


def standardized(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 rules: Rules = DEFAULT_RULES, lines: DataFrame | None = None) -> DataFrame:
    """Standardized lines (with the raw close-date text kept for history keys)."""
    if lines is None:
        lines = src.funnel_lines(spark, folder)
    return std.standardize_lines(lines, as_of, rules)


def completed(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
              lines: DataFrame | None = None, snapshot: DataFrame | None = None) -> DataFrame:
    """Standardized lines completed from the history.

    The standardized lines feed two branches (the band sums of the lines that
    need them, and the lines themselves), so they are computed once and
    checkpointed; otherwise each branch would rescan, de-duplicate and parse
    the raw lines, with the validity filters pushed into the parsing.
    """
    if snapshot is None:
        snapshot = hist.completion_history(src.client_history(spark, folder))
    return hist.complete_lines(materialize(standardized(spark, folder, as_of, rules, lines)), snapshot, rules)


def valid(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
          lines: DataFrame | None = None, snapshot: DataFrame | None = None) -> DataFrame:
    return val.valid_opportunities(completed(spark, folder, as_of, rules, lines, snapshot))


def events_of(opps: DataFrame, billing_type: str = CONTABLE, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Events with their internal stage order (used by the tables)."""
    return ev.explode_events(opps, billing_type, ev.EventParams.of(rules))


def events(spark: SparkSession, folder: str, billing_type: str = CONTABLE, as_of: dt.datetime = DEFAULT_AS_OF,
           rules: Rules = DEFAULT_RULES) -> DataFrame:
    return events_of(valid(spark, folder, as_of, rules), billing_type, rules)


# ---------------------------------------------------------------- queries

def client_name_derivation(spark: SparkSession, folder: str) -> DataFrame:
    """Client of each funnel line, derived from the opportunity name."""
    return std.with_client_name(src.funnel_lines(spark, folder))


def funnel_rows_standardized(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned funnel lines: BU text, lenient dates, past close dates rolled
    forward, minimum lead time, company from region."""
    return standardized(spark, folder, as_of).select(*STANDARDIZED_COLUMNS)


def funnel_rows_completed(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Funnel lines with missing terms and lead times filled from the client history."""
    return completed(spark, folder, as_of).select(*COMPLETED_COLUMNS)


def funnel_rows_completed_as_known(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Funnel lines completed from what the client history held when their file was
    uploaded, for look-backs that know nothing of later loads."""
    uploads = src.upload_files(spark, folder).select("file_id", F.col("uploaded_at").alias("known_at"))
    lines = standardized(spark, folder, None, rules).join(uploads, "file_id")
    done = kh.complete_as_known(lines, src.client_history(spark, folder), rules)
    return done.select(
        "file_id", "row_idx", "client_name", "lead_time", "lead_time_source", "payment_terms", "payment_terms_source", "n_known"
    )


def valid_opportunities(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The forecastable lines."""
    return valid(spark, folder, as_of)


def billing_events(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accrual (Contable) billing events of the valid opportunities."""
    return ev.public_events(events(spark, folder, CONTABLE, as_of))


def billing_events_financial(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One full-amount event at site acceptance per valid opportunity (Financiera)."""
    return ev.public_events(events(spark, folder, FINANCIERA, as_of))


def forecast_summary(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return ft.forecast_summary(events(spark, folder, billing_type, as_of, rules))


def bu_distribution(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return ft.bu_distribution(events(spark, folder, billing_type, as_of, rules))


def monthly_distribution(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return ft.monthly_distribution(events(spark, folder, billing_type, as_of, rules))


def forecast_ranges(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Likely range of each month's billing if every opportunity is won whole or lost."""
    return rg.billing_ranges(events(spark, folder, billing_type, as_of, rules))


def monthly_forecast_display(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The monthly forecast as text for readers: Spanish months, full and compact
    amounts, shares of the total."""
    months = monthly_distribution(spark, folder, billing_type, as_of, rules)
    return months.withColumn("share", ft.share_of_total("total_adjusted") / 100).select(
        "month_start",
        fmt.spanish_month(F.date_format("month_start", "yyyy-MM")).alias("month_text"),
        fmt.currency_text("total_adjusted").alias("total_text"),
        fmt.compact_amount("total_adjusted").alias("compact_text"),
        fmt.percent_text("share").alias("share_text"),
        F.format_number("n_events", 0).alias("events_text"),
    )


def company_distribution(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return ft.company_distribution(events(spark, folder, billing_type, as_of, rules))


def forecast_table(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return ft.forecast_table(events(spark, folder, billing_type, as_of, rules))


def cost_of_sale_table(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return ft.cost_of_sale_table(events(spark, folder, billing_type, as_of, rules), rules)


def low_probability_forecast(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    # the events feed both the forecast and the cost table: compute them once
    return ft.low_probability_forecast(materialize(events(spark, folder, billing_type, as_of, rules)), rules)


def table_kpis(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return ft.table_kpis(forecast_table(spark, folder, billing_type, as_of, rules))


def exclusion_reasons(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return val.exclusion_reasons(completed(spark, folder, as_of))


def row_validation_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return val.validation_codes(src.funnel_lines(spark, folder))


def validation_first_warnings(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """The lines with problems in the order a user meets them, or the first k of each file."""
    return val.first_warnings(row_validation_warnings(spark, folder), k)


def dataset_validation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return val.validation_rollup(row_validation_warnings(spark, folder))


def pia_over_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines whose advance exceeds the amount (one oversized first invoice)."""
    over = valid(spark, folder).where(F.col("paid_in_advance") > F.col("amount"))
    return over.select(
        "file_id", "row_idx", "opportunity_name", "bu", "amount", "paid_in_advance",
        (F.col("paid_in_advance") - F.col("amount")).alias("excess"),
        (F.col("paid_in_advance") / F.col("amount")).alias("ratio"),
    )


def merged_opportunity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Projects built from several lines (same name and BU)."""
    agg = valid(spark, folder).groupBy("opportunity_name", "bu").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("file_id").alias("n_files"),
        F.min(F.struct("file_id", "row_idx", "probability")).getField("probability").alias("first_probability"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
        F.countDistinct("probability").alias("n_distinct_probability"),
        F.sum("amount").alias("total_amount"),
    )
    return agg.where(F.col("n_lines") >= 2).select(
        "opportunity_name", "bu", F.col("n_lines").cast("long"), F.col("n_files").cast("long"),
        "first_probability", "min_probability", "max_probability",
        F.col("n_distinct_probability").cast("long"), "total_amount",
    )


def processing_summary(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One-row report of a load: counts read and kept, exclusions, adjustments,
    completion sources and the close-date range of kept lines."""
    return val.processing_summary(completed(spark, folder, as_of))


# ---------------------------------------------------------------- analysis queries

def top_projects(
    spark: SparkSession, folder: str, n: int = 10, bu: str | None = None, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.top_projects(events(spark, folder, billing_type, as_of, rules), n, bu)


def top_months(
    spark: SparkSession, folder: str, n: int = 5, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.top_months(monthly_distribution(spark, folder, billing_type, as_of, rules), n)


def first_months_forecast(
    spark: SparkSession, folder: str, n: int = 6, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.first_months(monthly_distribution(spark, folder, billing_type, as_of, rules), n)


def bu_analysis(
    spark: SparkSession, folder: str, bu: str | None = None, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.bu_analysis(events(spark, folder, billing_type, as_of, rules), bu)


def company_analysis(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.company_analysis(forecast_table(spark, folder, billing_type, as_of, rules))


def cost_analysis(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.cost_analysis(cost_of_sale_table(spark, folder, billing_type, as_of, rules))


def project_search(
    spark: SparkSession, folder: str, pattern: str = "retrofit", billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast projects whose name matches a regular expression (case ignored)."""
    return an.project_search(events(spark, folder, billing_type, as_of, rules), pattern)


def risk_bands(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.risk_bands(events(spark, folder, billing_type, as_of, rules))


def bu_concentration(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.bu_concentration(bu_distribution(spark, folder, billing_type, as_of, rules))


def cumulative_timeline(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.cumulative_timeline(monthly_distribution(spark, folder, billing_type, as_of, rules))


def nonzero_min_max_scaling(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.nonzero_min_max_scaling(forecast_table(spark, folder, billing_type, as_of, rules))


def event_details(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.event_details(events(spark, folder, billing_type, as_of, rules))


def filter_options(
    spark: SparkSession, folder: str, billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    return an.filter_options(event_details(spark, folder, billing_type, as_of, rules))


def status_bands(spark: SparkSession, folder: str) -> DataFrame:
    return an.status_bands(src.funnel_lines(spark, folder))


def period_comparison(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1), billing_type: str = CONTABLE,
    as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Current forecast (all export files) against the forecast from files
    uploaded before ``cutoff``, in one pass over the events."""
    files = src.upload_files(spark, folder).where(F.col("kind") == "pipeline_export").select("file_id", "uploaded_at")
    lines = src.funnel_lines(spark, folder).join(files.select("file_id"), "file_id", "left_semi")
    evs = events_of(valid(spark, folder, as_of, rules, lines), billing_type, rules)
    tagged = evs.join(files, "file_id", "inner")
    cutoff_lit = ntz_literal(cutoff)
    agg = tagged.agg(
        F.coalesce(F.sum("amount_adjusted"), F.lit(0.0)).alias("cur"),
        F.coalesce(F.sum(F.when(F.col("uploaded_at") < cutoff_lit, F.col("amount_adjusted"))), F.lit(0.0)).alias("prev"),
    )
    return agg.select(*an.period_comparison(F.col("cur"), F.col("prev")))


# ---------------------------------------------------------------- quality queries

def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, null share, type and exact distinct count of the required funnel columns."""
    return qu.required_column_profile(src.funnel_lines(spark, folder))


def probability_mix(spark: SparkSession, folder: str) -> DataFrame:
    return qu.probability_mix(src.funnel_lines(spark, folder))


#: The numeric columns of the tables of loaded files; some hold them as text.
NUMERIC_COLUMNS = {
    "pipeline_rows": ("amount", "gross_margin", "probability", "lead_time", "paid_in_advance"),
    "sapi_backlog": ("total_po", "billing_pct", "cost_of_sale"),
    "llc_backlog": ("invoice_amount", "quoted_cost"),
}


def column_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total and average of every numeric column of each loaded file, with the number of
    cells that could not be read."""
    parts = [
        qu.column_totals(src.read_distinct(spark, folder, table), columns).select(F.lit(table).alias("table_name"), "*")
        for table, columns in NUMERIC_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


PROFILED_TABLES = ("pipeline_rows", "client_history", "sapi_backlog", "llc_backlog", "funnel_cells", "upload_files")


def quality_profile_approx(spark: SparkSession, folder: str, tables=PROFILED_TABLES) -> DataFrame:
    """Rows, nulls and approximate distinct values of every column of every source table."""
    rows = []
    for name in tables:
        rows += qu.approx_profile(name, src.read_table(spark, folder, name))
    # one row per column: a small, bounded result
    return spark.createDataFrame(rows, qu.PROFILE_SCHEMA).coalesce(1)
