"""Forecast tables built from billing events.

Projects are (opportunity_name, bu) groups; lines with the same name and BU
merge, and per-group attributes come from the group's first event in event
order (file_id, row_idx, stage order). "First" and "latest" are aggregates
(min/max over structs) rather than ranking windows; windows only run over
already-aggregated rows (one per project and month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.functions.dates import month_label, months_between_inclusive
from pipecast.operators.events import EventParams, factor
from pipecast.rules import DEFAULT_RULES, UNCLASSIFIED_COMPANY, Rules

PROJECT = ("opportunity_name", "bu")


def event_order(events: DataFrame) -> list[Column]:
    """Order of events; those read from sheets also have the sheet of their line."""
    return [F.col(c) for c in ("file_id", "sheet", "row_idx", "stage_ord") if c in events.columns]


def forecast_summary(events: DataFrame) -> DataFrame:
    agg = events.agg(
        F.coalesce(F.sum("amount_adjusted"), F.lit(0.0)).alias("total_adjusted"),
        F.countDistinct("opportunity_name").alias("n_opportunities"),
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    return agg.select(
        "total_adjusted",
        F.col("n_opportunities").cast("long"),
        F.col("n_events").cast("long"),
        "first_date",
        "last_date",
        F.coalesce(months_between_inclusive("first_date", "last_date"), F.lit(0)).cast("long").alias("duration_months"),
    )


def share_of_total(amount: str) -> Column:
    """100 * amount / total over all rows (a window over already-aggregated rows)."""
    total = F.sum(amount).over(Window.partitionBy())
    return F.when(total != 0, F.lit(100.0) * F.col(amount) / total).otherwise(F.lit(0.0))


def bu_distribution(events: DataFrame) -> DataFrame:
    per_bu = events.groupBy("bu").agg(F.sum("amount_adjusted").alias("total_adjusted"))
    return per_bu.select("bu", "total_adjusted", share_of_total("total_adjusted").alias("share_pct")).orderBy(
        F.desc("total_adjusted"), "bu"
    )


def company_distribution(events: DataFrame) -> DataFrame:
    company = F.coalesce(F.col("company"), F.lit(UNCLASSIFIED_COMPANY)).alias("company")
    per = events.groupBy(company).agg(F.sum("amount_adjusted").alias("total_adjusted"))
    return per.select("company", "total_adjusted", share_of_total("total_adjusted").alias("share_pct")).orderBy(
        F.desc("total_adjusted"), "company"
    )


def monthly_distribution(events: DataFrame) -> DataFrame:
    per = events.groupBy("month_start").agg(
        F.sum("amount_adjusted").alias("total_adjusted"), F.count(F.lit(1)).cast("long").alias("n_events")
    )
    return per.select("month_start", month_label("month_start").alias("month_label"), "total_adjusted", "n_events").orderBy(
        "month_start"
    )


def forecast_table(events: DataFrame) -> DataFrame:
    """Weighted amount per (opportunity_name, bu, month_start) with the group's
    company (of its first event) and the group's total over all months."""
    first = F.min(F.struct(*event_order(events), F.col("company"))).alias("_first")
    per_month = events.groupBy(*PROJECT, "month_start").agg(F.sum("amount_adjusted").alias("amount"), first)
    w = Window.partitionBy(*PROJECT)
    return per_month.select(
        *PROJECT,
        "month_start",
        F.min("_first").over(w).getField("company").alias("company"),
        "amount",
        F.sum("amount").over(w).alias("row_total"),
    )


def cost_of_sale_table(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per project: weighted amount, weighted margin of the first event and the
    cost of sale, placed in the month of the project's latest event."""
    params = EventParams.of(rules)
    first = F.min(F.struct(*event_order(events), "gross_margin", "probability", "company")).alias("_first")
    agg = events.groupBy(*PROJECT).agg(F.sum("amount_adjusted").alias("total_adjusted"), first, F.max("month_start").alias("cost_month"))
    p1 = F.col("_first.probability")
    gm = F.coalesce(F.col("_first.gross_margin"), F.lit(0.0)) * p1 * factor(p1, params)
    return agg.select(
        *PROJECT,
        F.col("_first.company").alias("company"),
        "total_adjusted",
        gm.alias("gm_adjusted"),
        F.when(F.col("total_adjusted") > 0, F.col("total_adjusted") - gm).otherwise(F.lit(0.0)).alias("cost_of_sale"),
        "cost_month",
    )


def low_probability_forecast(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Forecast table of lines below the low-probability threshold, with the cost
    of sale of the same restricted events repeated on each month row."""
    low = events.where(F.col("probability") < F.lit(rules.low_probability_threshold))
    table = forecast_table(low)
    cost = cost_of_sale_table(low, rules).select(*PROJECT, "cost_of_sale", "cost_month")
    return table.join(cost, list(PROJECT), "inner").select(
        *PROJECT, "month_start", "company", "amount", "row_total", "cost_of_sale", "cost_month"
    )


def table_kpis(table: DataFrame) -> DataFrame:
    agg = table.agg(
        F.countDistinct(*PROJECT).alias("n_projects"),
        F.countDistinct("bu").alias("n_bus"),
        F.countDistinct("opportunity_name").alias("n_names"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
    )
    return agg.select(
        F.col("n_projects").cast("long"), F.col("n_bus").cast("long"), F.col("n_names").cast("long"), "total"
    )
