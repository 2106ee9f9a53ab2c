"""Billing backlog of the two companies: SAPI milestone rows and LLC invoices.

Per-project attributes come from the project's first row (smallest
(file_id, row_idx)), taken with a ``min(struct)`` aggregate; per-project
totals over months are windows over already-aggregated (project, month) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.functions.dates import DAY_FIRST_FORMATS, month_label, month_start, parse_lenient
from pipecast.functions.numbers import plain_decimal
from pipecast.functions.text import col_of, squash_ws, strip_chars, trim_ws
from pipecast.rules import BACKLOG_ARROWS, CONTABLE, FINANCIERA

SAPI_CLEAN_COLUMNS = (
    "file_id", "row_idx", "project_name", "status", "location", "main_bu", "customer", "po", "share",
    "billing_amount", "cost", "cost_tbd", "billing_date", "month_start",
)


def sapi_clean(rows: DataFrame, dedup: bool = True) -> DataFrame:
    """Open or on-hold SAPI rows outside LLC, typed; rows without a real date dropped.

    Repeated deliveries of a (file_id, row_idx) are identical rows, so they are
    dropped (``distinct``, a hash aggregate) after the row filters: only kept
    rows reach the de-dup shuffle.
    """
    status = F.lower(trim_ws("status"))
    location = F.upper(trim_ws("location"))
    project = F.upper(trim_ws("project_name"))
    kept = rows.where(
        status.isin("abierto", "on hold")
        & (location.isNull() | ~location.isin("LLC", "0"))
        & (project.isNull() | (project != "NOT FOUND"))
    )
    if dedup:
        kept = kept.distinct()
    share = F.coalesce(plain_decimal("billing_pct"), F.lit(0.0))
    typed = kept.select(
        "file_id", "row_idx", "project_name", "status", "location", "main_bu", "customer",
        F.coalesce(plain_decimal("total_po"), F.lit(0.0)).alias("po"),
        F.when(share > 1, share / 100).otherwise(share).alias("share"),
        F.coalesce(plain_decimal("cost_of_sale"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.upper(trim_ws("cost_of_sale")) == "TBD", F.lit(False)).alias("cost_tbd"),
        parse_lenient("billing_date", DAY_FIRST_FORMATS).alias("billing_date"),
    ).where(F.col("billing_date").isNotNull())
    return typed.select(
        *SAPI_CLEAN_COLUMNS[:9],
        (F.col("po") * F.col("share")).alias("billing_amount"),
        "cost", "cost_tbd", "billing_date",
        month_start("billing_date").alias("month_start"),
    )


def sapi_bu(c) -> Column:
    """Business unit of a SAPI project; 'N/A' when missing."""
    bu = trim_ws(squash_ws(strip_chars(c, BACKLOG_ARROWS)))
    missing = bu.isNull() | (bu == "") | F.lower(bu).isin("nan", "none")
    return F.when(missing, F.lit("N/A")).otherwise(bu)


def _share_text(share) -> Column:
    return F.concat(F.round(col_of(share) * 100, 0).cast("long").cast("string"), F.lit("%"))


def _sapi_first() -> Column:
    return F.min(
        F.struct("file_id", "row_idx", "main_bu", "location", "status", "customer", "po", "share", "cost")
    ).alias("_first")


def _sapi_attrs(first: Column) -> list[Column]:
    return [
        sapi_bu(first.getField("main_bu")).alias("bu"),
        first.getField("location").alias("location"),
        first.getField("status").alias("status"),
        first.getField("customer").alias("customer"),
        first.getField("po").alias("total_po"),
        _share_text(first.getField("share")).alias("share_text"),
        first.getField("cost").alias("cost"),
    ]


def sapi_billing(clean: DataFrame) -> DataFrame:
    """Accrual billing per (project, month) with the project's first-row attributes."""
    per_month = (
        clean.where(F.col("project_name").isNotNull())
        .groupBy("project_name", "month_start")
        .agg(F.sum("billing_amount").alias("amount"), _sapi_first())
    )
    first = F.min("_first").over(Window.partitionBy("project_name"))
    staged = per_month.select("project_name", "month_start", "amount", first.alias("_p"))
    return staged.select("project_name", "month_start", "amount", *_sapi_attrs(F.col("_p")))


def sapi_billing_financial(clean: DataFrame) -> DataFrame:
    """Each project's PO billed whole in the month of its last billing date."""
    last = F.max(F.struct("billing_date", "file_id", "row_idx", "month_start")).alias("_last")
    per_project = (
        clean.where(F.col("project_name").isNotNull()).groupBy("project_name").agg(_sapi_first(), last)
    )
    return per_project.select(
        "project_name",
        F.col("_last.month_start").alias("month_start"),
        F.col("_first.po").alias("amount"),
        *_sapi_attrs(F.col("_first")),
    )


LLC_CLEAN_COLUMNS = (
    "file_id", "row_idx", "project", "invoice_status", "invoice_amount", "invoice_date", "month_start",
    "main_bu", "customer", "location", "quoted_cost",
)


def llc_bu(c) -> Column:
    bu = trim_ws(strip_chars(trim_ws(c), BACKLOG_ARROWS))
    return F.when(bu.isin("", "nan", "None"), F.lit(None).cast("string")).otherwise(bu)


def llc_clean(rows: DataFrame, dedup: bool = True) -> DataFrame:
    """Pending LLC invoices with a date; null amounts and costs as 0 (repeated
    deliveries dropped after the filter, as for SAPI)."""
    kept = rows.where((F.lower(trim_ws("invoice_status")) == "pending") & F.col("invoice_date").isNotNull())
    if dedup:
        kept = kept.distinct()
    return kept.select(
        "file_id", "row_idx", "project", "invoice_status",
        F.coalesce("invoice_amount", F.lit(0.0)).alias("invoice_amount"),
        "invoice_date",
        month_start("invoice_date").alias("month_start"),
        llc_bu("main_bu").alias("main_bu"),
        "customer", "location",
        F.coalesce("quoted_cost", F.lit(0.0)).alias("quoted_cost"),
    )


def llc_billing(clean: DataFrame, billing_type: str = CONTABLE) -> DataFrame:
    """LLC billing per (project, month) (Contable) or per project at its last
    invoice month (Financiera); total PO is the sum of pending invoices."""
    rows = clean.where(F.col("project").isNotNull())
    first = F.min(F.struct("file_id", "row_idx", "quoted_cost", "main_bu", "customer"))
    if billing_type == FINANCIERA:
        per = rows.groupBy("project").agg(
            F.sum("invoice_amount").alias("total_po"),
            first.alias("_p"),
            F.max(F.struct("invoice_date", "month_start")).getField("month_start").alias("month_start"),
        ).select("project", "month_start", F.col("total_po").alias("amount"), "total_po", "_p")
    elif billing_type == CONTABLE:
        w = Window.partitionBy("project")
        per = (
            rows.groupBy("project", "month_start")
            .agg(F.sum("invoice_amount").alias("amount"), first.alias("_p"))
            .select(
                "project", "month_start", "amount",
                F.sum("amount").over(w).alias("total_po"),
                F.min("_p").over(w).alias("_p"),
            )
        )
    else:
        raise ValueError(f"unknown billing type {billing_type!r}")
    return per.select(
        "project",
        "month_start",
        "amount",
        F.coalesce(F.col("_p.main_bu"), F.lit("N/A")).alias("bu"),
        F.lit("LLC").alias("location"),
        F.lit("Pending").alias("status"),
        F.col("_p.customer").alias("customer"),
        "total_po",
        F.lit("100%").alias("share_text"),
        F.col("_p.quoted_cost").alias("cost"),
    )


def combined_billing(sapi: DataFrame, llc: DataFrame) -> DataFrame:
    """Both companies in one long table: (company, project, month_start, ...)."""
    cols = ["month_start", "amount", "bu", "customer", "total_po", "cost"]
    return sapi.select(F.lit("SAPI").alias("company"), F.col("project_name").alias("project"), *cols).unionByName(
        llc.select(F.lit("LLC").alias("company"), "project", *cols)
    )


def cost_last_month(combined: DataFrame) -> DataFrame:
    """Each project's cost placed in the last month in which it bills anything."""
    positive = combined.where(F.col("amount") > 0)
    return positive.groupBy("company", "project").agg(
        F.max("month_start").alias("cost_month"),
        # cost and bu are per-project values repeated on every month row
        F.max("cost").alias("cost"),
        F.max("bu").alias("bu"),
    ).select("company", "project", "bu", "cost_month", "cost")


def _distinct_with_null(c: str) -> Column:
    """Distinct values of a column, a null counting as one more value."""
    return F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def backlog_summary(sapi: DataFrame, llc: DataFrame) -> DataFrame:
    s = sapi.agg(
        F.coalesce(_distinct_with_null("project_name"), F.lit(0)).alias("n_projects"),
        F.coalesce(F.sum("billing_amount"), F.lit(0.0)).alias("total_billing"),
        F.coalesce(F.sum("po"), F.lit(0.0)).alias("total_po"),
        F.countDistinct(F.when(F.col("cost_tbd"), F.col("project_name"))).alias("n_tbd_projects"),
    ).select(F.lit("SAPI").alias("source"), "*")
    total = F.coalesce(F.sum("invoice_amount"), F.lit(0.0))
    l_ = llc.agg(
        F.coalesce(_distinct_with_null("project"), F.lit(0)).alias("n_projects"),
        total.alias("total_billing"),
        total.alias("total_po"),
        F.lit(0).alias("n_tbd_projects"),
    ).select(F.lit("LLC").alias("source"), "*")
    both = s.unionByName(l_)
    t = both.agg(
        F.sum("n_projects").alias("n_projects"),
        F.sum("total_billing").alias("total_billing"),
        F.sum("total_po").alias("total_po"),
        F.sum("n_tbd_projects").alias("n_tbd_projects"),
    ).select(F.lit("TOTAL").alias("source"), "*")
    return both.unionByName(t).select(
        "source", F.col("n_projects").cast("long"), "total_billing", "total_po", F.col("n_tbd_projects").cast("long")
    )


def backlog_distributions(sapi: DataFrame, llc: DataFrame) -> DataFrame:
    """Billing by BU and by month, row counts by status; per company and combined."""

    def dims(df: DataFrame, source: str, amount: str, status: Column) -> DataFrame:
        bu = trim_ws(strip_chars("main_bu", BACKLOG_ARROWS))
        entries = F.array(
            F.struct(F.lit("bu").alias("dimension"), bu.alias("item"), F.col(amount).alias("value")),
            F.struct(F.lit("month").alias("dimension"), month_label("month_start").alias("item"), F.col(amount).alias("value")),
            F.struct(F.lit("status").alias("dimension"), status.alias("item"), F.lit(1.0).alias("value")),
        )
        exploded = df.select(F.inline(entries))
        exploded = exploded.where(
            (F.col("dimension") != "bu") | (F.col("item").isNotNull() & ~F.col("item").isin("", "nan"))
        )
        return exploded.select(F.lit(source).alias("source"), "dimension", "item", "value")

    both = dims(sapi, "SAPI", "billing_amount", F.col("status")).unionByName(
        dims(llc, "LLC", "invoice_amount", F.lit("Pending"))
    )
    per = both.groupBy("source", "dimension", "item").agg(F.sum("value").alias("value"))
    total = both.groupBy("dimension", "item").agg(F.sum("value").alias("value")).select(
        F.lit("TOTAL").alias("source"), "dimension", "item", "value"
    )
    return per.unionByName(total)
