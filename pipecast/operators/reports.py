"""Company-by-business-unit reports over forecast and backlog tables.

Every report is one long union of tagged source rows, an expansion of each
row into the scopes it counts in (a generator over a fixed array, not a join),
and one aggregate. Pivoting to a month-per-column sheet happens only at the
export, with the month list passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


COMPANIES = ("SAPI", "LLC")
# Scopes of the consolidated report, in sheet order, and the units each holds.
REPORT_SCOPES = ("TODAS", "ICT", "FCT", "IAT", "REP", "TESTING", "OTROS")
REPORT_MEASURES = ("kpi_billing", "kpi_cost", "forecast_main", "forecast_low", "cost_main", "cost_low")
# BU groups of the subtotal view; any other unit falls in OTROS.
BU_GROUPS = (("TESTING", ("ICT", "FCT")), ("AUTOMATION", ("IAT",)), ("REP & TRN", ("REP", "TRN")))
TESTING_DETAIL = ("ICT", "FCT")


def tagged(df: DataFrame, measure: str, bu: str, company: str, month: str, value: str) -> DataFrame:
    return df.select(
        F.lit(measure).alias("measure"), F.col(bu).alias("bu"), F.col(company).alias("company"),
        F.col(month).alias("month_start"), F.col(value).alias("value"),
    )


def tagged_low_probability(low: DataFrame) -> DataFrame:
    """Forecast and cost rows of the low-probability table, in one pass over it. It repeats
    a project's cost on each month, and has one row for the month the cost falls in."""
    forecast = F.struct(F.lit("forecast_low").alias("measure"), F.col("amount").alias("value"))
    cost = F.struct(F.lit("cost_low").alias("measure"), F.col("cost_of_sale").alias("value"))
    in_cost_month = F.col("month_start").eqNullSafe(F.col("cost_month"))
    measures = F.when(in_cost_month, F.array(forecast, cost)).otherwise(F.array(forecast))
    return low.select("bu", "company", "month_start", F.inline(measures)).select("measure", "bu", "company", "month_start", "value")


def report_scopes(bu: Column) -> Column:
    """The scopes a row of this BU counts in (overlapping)."""
    return F.array_compact(
        F.array(
            F.lit("TODAS"),
            F.when(bu.isin("ICT", "FCT", "IAT", "REP"), bu),
            F.when(bu.isin("ICT", "FCT"), F.lit("TESTING")),
            F.when(bu.isin("TRN", "SWD"), F.lit("OTROS")),
        )
    )


def consolidated_report(sources: DataFrame) -> DataFrame:
    """scope x measure x company x month, 0 where nothing; sources is the union
    of tagged (measure, bu, company, month_start, value) rows."""
    months = sources.select("month_start").where(F.col("month_start").isNotNull()).distinct()
    cells = F.array(*[
        F.struct(F.lit(s).alias("scope"), F.lit(m).alias("measure"), F.lit(c).alias("company"))
        for s in REPORT_SCOPES for m in REPORT_MEASURES for c in COMPANIES
    ])
    skeleton = months.select("month_start", F.inline(cells))
    sums = (
        sources.where(F.col("company").isin(*COMPANIES))
        .select("measure", "company", "month_start", "value", F.explode(report_scopes(F.col("bu"))).alias("scope"))
        .groupBy("scope", "measure", "company", "month_start")
        .agg(F.sum("value").alias("value"))
    )
    return skeleton.join(sums, ["scope", "measure", "company", "month_start"], "left").select(
        "scope", "measure", "company", "month_start", F.coalesce("value", F.lit(0.0)).alias("value")
    )


def report_sheet(report: DataFrame, months: list) -> DataFrame:
    """The 84-row sheet: one row per (scope, measure, company) in sheet order,
    one column per month (explicit list, calendar order)."""
    order = {(s, m, c): i for i, (s, m, c) in enumerate(
        (s, m, c) for s in REPORT_SCOPES for m in REPORT_MEASURES for c in COMPANIES)}
    rank = F.create_map(*[x for (s, m, c), i in order.items()
                          for x in (F.lit(f"{s}|{m}|{c}"), F.lit(i))])
    keyed = report.withColumn("row_order", rank[F.concat_ws("|", "scope", "measure", "company")])
    labels = [m.strftime("%Y-%m") for m in months]
    wide = (
        keyed.withColumn("month", F.date_format("month_start", "yyyy-MM"))
        .groupBy("row_order", "scope", "measure", "company")
        .pivot("month", labels)
        .agg(F.sum("value"))
    )
    return wide.na.fill(0.0, subset=labels).orderBy("row_order")


def category_totals(sources: DataFrame) -> DataFrame:
    """sources: (category, source, bu, company, month_start, value); totals per
    (bu_scope, category, source, company, month) with bu_scope 'ALL' and each bu."""
    rows = sources.where(F.col("company").isin(*COMPANIES))
    return (
        rows.select("category", "source", "company", "month_start", "value",
                    F.explode(F.array(F.lit("ALL"), F.col("bu"))).alias("bu_scope"))
        .groupBy("bu_scope", "category", "source", "company", "month_start")
        .agg(F.sum("value").alias("value"))
    )


def company_totals(table: DataFrame, cost_table: DataFrame) -> DataFrame:
    def per_scope(df: DataFrame, value: str, name: str) -> DataFrame:
        return (
            df.select("company", F.col(value).alias("v"), F.explode(F.array(F.lit("ALL"), F.col("bu"))).alias("bu_scope"))
            .groupBy("bu_scope", "company")
            .agg(F.sum("v").alias(name))
        )

    f = per_scope(table, "amount", "forecast_total")
    c = per_scope(cost_table, "cost_of_sale", "cost_total")
    return f.join(c, ["bu_scope", "company"], "inner").select("bu_scope", "company", "forecast_total", "cost_total")


def bu_group_of(bu: Column) -> Column:
    out = None
    for group, units in BU_GROUPS:
        out = F.when(bu.isin(*units), F.lit(group)) if out is None else out.when(bu.isin(*units), F.lit(group))
    return out.otherwise(F.lit("OTROS"))


def bu_group_subtotals(table: DataFrame) -> DataFrame:
    bu = F.col("bu")
    levels = F.array_compact(F.array(
        F.struct(bu_group_of(bu).alias("bu_group"), F.lit(None).cast("string").alias("bu")),
        F.when(bu.isin(*TESTING_DETAIL), F.struct(F.lit("TESTING").alias("bu_group"), bu.alias("bu"))),
    ))
    return (
        table.select("month_start", "amount", F.inline(levels))
        .groupBy("bu_group", "bu", "month_start")
        .agg(F.sum("amount").alias("amount"))
    )


def bu_project_rollup(table: DataFrame) -> DataFrame:
    agg = table.rollup("month_start", "bu", "opportunity_name").agg(
        F.sum("amount").alias("amount"),
        F.grouping("month_start").alias("_gm"),
        F.grouping("bu").alias("_gb"),
        F.grouping("opportunity_name").alias("_go"),
    )
    level = F.when(F.col("_gb") == 1, 0).when(F.col("_go") == 1, 1).otherwise(2)
    return agg.where(F.col("_gm") == 0).select(
        level.cast("int").alias("level"), "bu", "opportunity_name", "month_start", "amount"
    )


def monthly_totals(table: DataFrame, cost_table: DataFrame) -> DataFrame:
    both = table.select("month_start", F.col("amount").alias("f"), F.lit(0.0).alias("c")).unionByName(
        cost_table.select(F.col("cost_month").alias("month_start"), F.lit(0.0).alias("f"), F.col("cost_of_sale").alias("c"))
    )
    per = both.groupBy("month_start").agg(F.sum("f").alias("forecast_amount"), F.sum("c").alias("cost_amount"))
    kept = per.where((F.col("forecast_amount") != 0) | (F.col("cost_amount") != 0))
    total = both.agg(
        F.coalesce(F.sum("f"), F.lit(0.0)).alias("forecast_amount"), F.coalesce(F.sum("c"), F.lit(0.0)).alias("cost_amount")
    ).select(F.lit(None).cast("date").alias("month_start"), "*")
    return kept.unionByName(total)
