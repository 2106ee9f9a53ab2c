"""Backlog queries: the two companies' billing backlog by project and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecast.operators import admission as adm
from pipecast.operators import backlog as bl
from pipecast.operators import backlog_sheets as bs
from pipecast.plans.output import run_dir, write_table
from pipecast.rules import CONTABLE, FINANCIERA
from pipecast.sources import tables as src
from pipecast.sources.sheet_csv import grids_of_dumps


def _sapi_rows(spark: SparkSession, folder: str, admitted: DataFrame | None = None) -> DataFrame:
    rows = src.read_table(spark, folder, "sapi_backlog")
    return rows if admitted is None else rows.join(admitted, "file_id", "left_semi")


def _llc_rows(spark: SparkSession, folder: str, admitted: DataFrame | None = None) -> DataFrame:
    rows = src.read_table(spark, folder, "llc_backlog")
    return rows if admitted is None else rows.join(admitted, "file_id", "left_semi")


def sapi_backlog_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Open / on-hold SAPI backlog rows outside LLC, typed."""
    return bl.sapi_clean(_sapi_rows(spark, folder))


def sapi_backlog_billing(spark: SparkSession, folder: str) -> DataFrame:
    """SAPI accrual billing per project and month."""
    return bl.sapi_billing(sapi_backlog_clean(spark, folder))


def sapi_backlog_billing_financial(spark: SparkSession, folder: str) -> DataFrame:
    """SAPI billing under Financiera rules: the whole PO at the last billing month."""
    return bl.sapi_billing_financial(sapi_backlog_clean(spark, folder))


def llc_backlog_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Pending LLC invoices with a date, typed."""
    return bl.llc_clean(_llc_rows(spark, folder))


def llc_backlog_billing(spark: SparkSession, folder: str, billing_type: str = CONTABLE) -> DataFrame:
    return bl.llc_billing(llc_backlog_clean(spark, folder), billing_type)


def combined(spark: SparkSession, folder: str, billing_type: str = CONTABLE, admitted: DataFrame | None = None) -> DataFrame:
    """Both backlog feeds as (company, project, month_start, amount, bu, customer, total_po, cost)."""
    return billing_of(_sapi_rows(spark, folder, admitted), _llc_rows(spark, folder, admitted), billing_type)


def billing_of(sapi_rows: DataFrame, llc_rows: DataFrame, billing_type: str = CONTABLE) -> DataFrame:
    sapi = bl.sapi_clean(sapi_rows)
    sapi_b = bl.sapi_billing_financial(sapi) if billing_type == FINANCIERA else bl.sapi_billing(sapi)
    return bl.combined_billing(sapi_b, bl.llc_billing(bl.llc_clean(llc_rows), billing_type))


def backlog_sheets_billing(spark: SparkSession, folder: str, billing_type: str = CONTABLE, out_dir: str | None = None) -> DataFrame:
    """Both companies' backlog billing straight from their raw sheets. Sheets without a
    column of billing dates bill nothing and are listed in a table."""
    out = run_dir(spark, "backlog_sheets_billing", out_dir)
    grids = grids_of_dumps(src.read_table(spark, folder, "sheet_dumps"))
    write_table(bs.undated_sheets(grids), f"{out}/undated_sheets")
    return billing_of(*bs.as_backlog_tables(bs.backlog_sheet_rows(grids)), billing_type)


def backlog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bl.backlog_summary(sapi_backlog_clean(spark, folder), llc_backlog_clean(spark, folder))


def backlog_distributions(spark: SparkSession, folder: str) -> DataFrame:
    return bl.backlog_distributions(sapi_backlog_clean(spark, folder), llc_backlog_clean(spark, folder))


def backlog_cost_last_month(spark: SparkSession, folder: str) -> DataFrame:
    return bl.cost_last_month(combined(spark, folder, CONTABLE))


def backlog_run(spark: SparkSession, folder: str, billing_type: str = CONTABLE, out_dir: str | None = None) -> DataFrame:
    """Whole backlog job over admitted files.

    Writes, under one run folder: the combined billing table, the cost view,
    the summary and the distributions. Returns the combined billing table as
    written. An empty feed gives empty tables.
    """
    out = run_dir(spark, "backlog_run", out_dir)
    admitted = adm.admitted_file_ids(src.upload_files(spark, folder))
    sapi = bl.sapi_clean(_sapi_rows(spark, folder, admitted))
    llc = bl.llc_clean(_llc_rows(spark, folder, admitted))
    sapi_b = bl.sapi_billing_financial(sapi) if billing_type == FINANCIERA else bl.sapi_billing(sapi)
    billing = write_table(bl.combined_billing(sapi_b, bl.llc_billing(llc, billing_type)), f"{out}/billing")
    accrual = billing if billing_type == CONTABLE else bl.combined_billing(bl.sapi_billing(sapi), bl.llc_billing(llc, CONTABLE))
    write_table(bl.cost_last_month(accrual), f"{out}/cost_last_month")
    write_table(bl.backlog_summary(sapi, llc), f"{out}/summary")
    write_table(bl.backlog_distributions(sapi, llc), f"{out}/distributions")
    return billing.select("company", "project", "month_start", "amount", "bu", "customer", "total_po", "cost")


def upload_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded workbook: may it be loaded, and if not, why."""
    return adm.upload_admission(src.upload_files(spark, folder))
