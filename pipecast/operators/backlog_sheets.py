"""Backlog rows from raw sheets whose columns stand in any order under varying headings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecast.functions.dates import MONTH_FIRST_FORMATS, parse_lenient
from pipecast.functions.numbers import plain_decimal
from pipecast.operators.sheets import SHEET, heading_position
from pipecast.rules import BACKLOG_ARROWS

# Which headings ``x`` (lower case) give a field; of several conditions the first that any heading meets.
COMMON_FIELDS = {
    "main_bu": ["x = 'bu' or x like '%main bu%' and x not like '%main bu2%'"],
    "customer": ["x = 'customer'"],
    "location": ["x = 'location'"],
}
SAPI_FIELDS = {
    "project": ["x = 'project name'", "x like '%registro de proyecto%'"],
    "status": ["x = 'status'"],
    "amount": ["x like '%total%' and x like '%po%'"],
    "share": ["contains(x, 'facturaci') and contains(x, '%')"],
    "billing_date": ["x like '%probable%' and x like '%fecha%' and x like '%facturaci%' or x like 'probable fecha%'"],
    "cost": ["x like '%costo%' and x like '%venta%'"],
    **COMMON_FIELDS,
}
LLC_FIELDS = {
    "project": ["x = 'project'"],
    "status": ["x like '%status%' and x like '%invoice%'"],
    "amount": ["x like '%invoice amount%'"],
    "share": [],
    "billing_date": ["x like '%invoice date%' and x not like '%estimated%'"],
    "cost": ["x like '%quoted cost%'"],
    **COMMON_FIELDS,
}
# Feed, sheet name, row of the headings and fields.
FEEDS = (("SAPI", "Billing", 0, SAPI_FIELDS), ("LLC", "Data Base", 2, LLC_FIELDS))
FIELDS = ("project", "status", "amount", "share", "billing_date", "main_bu", "customer", "location", "cost")


def comparable_headings(cells: str) -> Column:
    """Headings without arrows, in lower case, white space squashed and trimmed."""
    return F.expr(
        f"transform({cells}, c -> lower(regexp_replace(regexp_replace(regexp_replace("
        f"c, '[{BACKLOG_ARROWS}]', ''), r'(?U)\\s+', ' '), '^ | $', '')))"
    )


def _places(of_feed: DataFrame, header_row: int, fields: dict) -> DataFrame:
    """Per sheet the column of each field."""
    at = lambda field: F.coalesce(F.lit(None).cast("int"), *[heading_position("headings", test) for test in fields[field]])
    return of_feed.where(F.col("row_idx") == header_row).select(*SHEET, comparable_headings("cells").alias("headings")).select(
        *SHEET, *[at(field).alias(f"at_{field}") for field in FIELDS]
    )


def _rows_of_feed(grids: DataFrame, feed: str, sheet: str, header_row: int, fields: dict) -> DataFrame:
    of_feed = grids.where(F.col("sheet") == sheet)
    places = _places(of_feed, header_row, fields)
    rows = of_feed.where((F.col("row_idx") > header_row) & F.exists("cells", lambda c: c.isNotNull()))
    return rows.join(places, list(SHEET), "left").select(
        F.lit(feed).alias("feed"), "file_id", "row_idx", *[F.get("cells", F.col(f"at_{field}")).alias(field) for field in FIELDS]
    )


def backlog_sheet_rows(grids: DataFrame) -> DataFrame:
    """Rows of the backlog sheets among ``grids``; cell texts stay as they are."""
    sapi, llc = (_rows_of_feed(grids, *feed) for feed in FEEDS)
    return sapi.unionByName(llc)


def undated_sheets(grids: DataFrame) -> DataFrame:
    """Backlog sheets without a column of billing dates: ``feed``, ``file_id`` and ``sheet``."""

    def of_feed(feed: str, sheet: str, header_row: int, fields: dict) -> DataFrame:
        rows = grids.where(F.col("sheet") == sheet)
        dated = _places(rows, header_row, fields).where(F.col("at_billing_date").isNotNull())
        return rows.select(*SHEET).distinct().join(dated, list(SHEET), "left_anti").select(F.lit(feed).alias("feed"), *SHEET)

    sapi, llc = (of_feed(*feed) for feed in FEEDS)
    return sapi.unionByName(llc)


def as_backlog_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sheet rows in the form of the two companies' backlog tables."""
    common = ["file_id", "row_idx", "main_bu", "customer", "location"]
    sapi = rows.where("feed = 'SAPI'").select(
        *common, F.col("project").alias("project_name"), "status", F.col("amount").alias("total_po"), F.col("share").alias("billing_pct"),
        "billing_date", F.col("cost").alias("cost_of_sale"),
    )
    llc = rows.where("feed = 'LLC'").select(
        *common, "project", F.col("status").alias("invoice_status"), plain_decimal("amount").alias("invoice_amount"),
        parse_lenient("billing_date", MONTH_FIRST_FORMATS).alias("invoice_date"), plain_decimal("cost").alias("quoted_cost"),
    )
    return sapi, llc
