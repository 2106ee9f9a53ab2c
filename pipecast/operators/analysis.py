"""Analysis over forecast tables and events: rankings, shares, bands and
comparisons. Global orderings and running totals only run after aggregation
to months or business units (at most a few hundred rows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.functions.dates import month_label
from pipecast.functions.numbers import safe_ratio
from pipecast.operators.forecast_tables import PROJECT, share_of_total
from pipecast.rules import UNCLASSIFIED_COMPANY


def project_totals(table: DataFrame) -> DataFrame:
    """One row per project of a forecast table: (opportunity_name, bu, company, total)."""
    return table.groupBy(*PROJECT).agg(
        F.first("company").alias("company"), F.first("row_total").alias("total")
    ) if "row_total" in table.columns else project_totals_from_events(table)


def project_totals_from_events(events: DataFrame) -> DataFrame:
    """Per project the weighted total and the company of its first event, in
    one aggregate over the events (the same figures as the forecast table's
    row total and company, without building the month table)."""
    first = F.min(F.struct("file_id", "row_idx", "stage_ord", "company")).alias("_f")
    return events.groupBy(*PROJECT).agg(F.sum("amount_adjusted").alias("total"), first).select(
        *PROJECT, F.col("_f.company").alias("company"), "total"
    )


def top_projects(table: DataFrame, n: int = 10, bu: str | None = None) -> DataFrame:
    """The n projects with the largest total (ties: name, then bu), from a
    forecast table or directly from billing events.

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: every partition
    keeps its own top n and only those reach the final merge.
    """
    projects = project_totals(table)
    if bu is not None:
        projects = projects.where(F.col("bu") == bu)
    top = projects.orderBy(F.desc("total"), "opportunity_name", "bu").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total"), "opportunity_name", "bu"))
    return top.select(rank.cast("int").alias("rank"), *PROJECT, "company", "total")


def top_months(monthly: DataFrame, n: int = 5) -> DataFrame:
    top = monthly.orderBy(F.desc("total_adjusted"), "month_start").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("total_adjusted"), "month_start"))
    return top.select(rank.cast("int").alias("rank"), "month_start", "month_label", "total_adjusted")


def first_months(monthly: DataFrame, n: int = 6) -> DataFrame:
    first = monthly.orderBy("month_start").limit(n).select("month_start", "month_label", "total_adjusted")
    total = first.agg(F.coalesce(F.sum("total_adjusted"), F.lit(0.0)).alias("total_adjusted")).select(
        F.lit(None).cast("date").alias("month_start"), F.lit("TOTAL").alias("month_label"), "total_adjusted"
    )
    return first.unionByName(total)


def bu_analysis(events: DataFrame, bu: str | None = None) -> DataFrame:
    per = events.groupBy("bu").agg(
        F.sum("amount_adjusted").alias("amount"),
        F.countDistinct("opportunity_name").alias("n_projects"),
        F.count(F.lit(1)).alias("n_events"),
    )
    out = per.select(
        "bu", "amount", share_of_total("amount").alias("share_pct"),
        F.col("n_projects").cast("long"), F.col("n_events").cast("long"),
    )
    if bu is not None:
        out = out.where(F.col("bu") == bu)
    return out.orderBy(F.desc("amount"), "bu")


def company_analysis(table: DataFrame) -> DataFrame:
    per = table.groupBy("company").agg(
        F.sum("amount").alias("amount"), F.countDistinct(*PROJECT).alias("n_projects")
    )
    return per.select(
        "company", "amount", share_of_total("amount").alias("share_pct"), F.col("n_projects").cast("long")
    ).orderBy(F.desc("amount"), "company")


def cost_analysis(cost_table: DataFrame) -> DataFrame:
    """Totals overall (bu null) and per bu, from one rollup."""
    agg = cost_table.rollup("bu").agg(
        F.sum("total_adjusted").alias("amount"),
        F.sum("gm_adjusted").alias("margin"),
        F.sum("cost_of_sale").alias("cost"),
        F.grouping("bu").alias("_g"),
    )
    # rollup's grand total has bu null; a real null bu group (grouping = 0) keeps its own row
    return agg.select(
        "bu", F.coalesce("amount", F.lit(0.0)).alias("amount"), F.coalesce("margin", F.lit(0.0)).alias("margin"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"), safe_ratio("margin", "amount", 100.0).alias("margin_pct"),
    )


def project_search(table: DataFrame, pattern: str) -> DataFrame:
    """Projects whose name contains a match of the regular expression, case
    ignored (from a forecast table or billing events; the name filter is
    pushed below the per-project aggregate)."""
    projects = project_totals(table)
    return projects.where(F.col("opportunity_name").rlike("(?iu)" + pattern)).select(*PROJECT, "company", "total")


def risk_bands(events: DataFrame) -> DataFrame:
    """Event count and weighted amount per probability band; always three rows."""
    p = F.col("probability")
    band = F.when(p < 0.3, "high_risk").when(p < 0.7, "medium_risk").when(p >= 0.7, "low_risk")
    counts = events.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("amount_adjusted").alias("amount")
    )
    bands = events.sparkSession.createDataFrame([("high_risk",), ("medium_risk",), ("low_risk",)], "band string")
    return bands.join(counts, "band", "left").select(
        "band", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def bu_concentration(bu_dist: DataFrame) -> DataFrame:
    agg = bu_dist.agg(
        F.sum("total_adjusted").alias("_sum"),
        F.min_by("bu", F.struct(-F.col("total_adjusted"), F.col("bu"))).alias("top_bu"),
        F.max("total_adjusted").alias("_max"),
    )
    share = F.when(F.col("_sum") > 0, F.col("_max") / F.col("_sum")).otherwise(F.lit(0.0))
    return agg.select("top_bu", share.alias("max_share"), (share > 0.6).alias("is_concentrated"))


def cumulative_timeline(monthly: DataFrame) -> DataFrame:
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("month_start", "total_adjusted", F.sum("total_adjusted").over(w).alias("cumulative"))


def nonzero_min_max_scaling(table: DataFrame) -> DataFrame:
    """Within each month, scale amounts to 0-1 among the month's non-zero values.

    The month's bounds are an aggregate (one row per month, pre-aggregated
    map-side) sent to all tasks, so a month holding many projects is neither one
    window partition nor one join key."""
    a = F.col("amount")
    nz = F.when(a.isNotNull() & (a != 0), a)
    bounds = table.groupBy("month_start").agg(F.min(nz).alias("_lo"), F.max(nz).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    scaled = F.when(a.isNull() | (a == 0), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise((a - lo) / (hi - lo))
    return table.join(F.broadcast(bounds), "month_start", "left").select(*PROJECT, "month_start", "amount", scaled.alias("scaled"))


def period_comparison(current_total: Column, previous_total: Column) -> list[Column]:
    diff = current_total - previous_total
    return [
        current_total.alias("current_total"),
        previous_total.alias("previous_total"),
        diff.alias("difference"),
        F.when(previous_total > 0, F.lit(100.0) * diff / previous_total).otherwise(F.lit(0.0)).alias("pct_change"),
        F.when(diff > 0, "up").when(diff < 0, "down").otherwise("stable").alias("trend"),
    ]


def status_bands(lines: DataFrame) -> DataFrame:
    """Lines per probability status band; always five rows."""
    prob = F.col("probability")
    p = F.when(prob <= 1, prob * 100).otherwise(prob)
    band = (
        F.when(prob.isNull(), "Desconocido").when(p >= 75, "Alta").when(p >= 50, "Media").when(p >= 25, "Baja")
        .otherwise("Muy Baja")
    )
    counts = lines.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_lines"))
    bands = lines.sparkSession.createDataFrame(
        [("Alta",), ("Media",), ("Baja",), ("Muy Baja",), ("Desconocido",)], "band string"
    )
    return bands.join(counts, "band", "left").select("band", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def event_details(events: DataFrame) -> DataFrame:
    """Event listing for review: display defaults and text dates."""
    return events.select(
        "file_id", "row_idx", "opportunity_name", "bu",
        F.coalesce("company", F.lit(UNCLASSIFIED_COMPANY)).alias("company"),
        F.lit("N/A").alias("region"),
        "stage",
        F.date_format("event_date", "dd/MM/yyyy").alias("date_text"),
        month_label("month_start").alias("month_label"),
        "amount", "amount_adjusted", "probability",
        # one decimal, no thousands separator, ties to even
        F.format_string("%.1f sem", F.bround("lead_time", 1)).alias("lead_time_text"),
    )


ALL_VALUES = ("Todas", "Todos")


def filter_details(details: DataFrame, **equal) -> DataFrame:
    """Equality filters on detail columns; 'Todas' / 'Todos' (or None) mean no filter."""
    out = details
    for column, value in equal.items():
        if value is None or value in ALL_VALUES:
            continue
        out = out.where(F.col(column) == F.lit(value))
    return out


def filter_options(details: DataFrame) -> DataFrame:
    """Sorted distinct values per filter dimension (months in calendar order), in one pass."""
    month = F.date_format(F.to_date(F.concat(F.lit("1 "), F.col("month_label")), "d MMMM yyyy"), "yyyy-MM")
    place = {"company": F.col("company"), "bu": F.col("bu"), "stage": F.col("stage"), "month_label": month}
    entries = F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value"), by.alias("place")) for c, by in place.items()))
    values = details.select(F.inline(entries)).where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("dimension").orderBy("place", "value")
    return values.select("dimension", "value", F.row_number().over(order).cast("int").alias("ord"))
