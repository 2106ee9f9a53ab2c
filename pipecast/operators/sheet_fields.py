"""Funnel sheets by the fields they provide, under English, Spanish or other headings.

A sheet's header is its primary header row or, without one, the row in which
most fields are found. Fields are matched by the headings listed first, then by
the other accepted ones, then by parts of headings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.operators.sheets import (
    EXTRA_FIELDS,
    HEADER_SEARCH_ROWS,
    REQUIRED_COLUMNS,
    SHEET,
    clean_header_cells,
    column_map,
    explode_header,
    header_candidates,
    heading_named,
    primary_headers,
    sheet_lines,
)
from pipecast.session import materialize

# Each field of a line, its name in reports and the headings that come first.
FIELDS = (
    ("opportunity_name", "Opportunity Name", ("Nombre Proyecto",)),
    ("bu", "BU", ("Unidad Negocio",)),
    ("amount", "Amount", ("Monto",)),
    ("close_date", "Close Date", ("Fecha Cierre",)),
    ("lead_time", "Lead Time", ("Tiempo Entrega",)),
    ("payment_terms", "Payment Terms", ("Terminos Pago",)),
    ("probability", "Probability (%)", ("Probabilidad",)),
    ("pia", "Calculated PIA", ("Paid in Advance",)),
)
# The fields with all their headings: REQUIRED_COLUMNS lists the others in the same order.
FIELD_HEADINGS = tuple(
    (name, (*first, *others)) for (_, name, first), (_, others) in zip(FIELDS, REQUIRED_COLUMNS)
)
# Least number of fields that make a row a header.
FEWEST_FIELDS = 2
# Any cell with one of these texts marks a row of sums.
SUM_WORDS = r"(?i)sum|avg|count|average|total"


def comparable_cells(cells: str) -> Column:
    """Header cells without arrows, punctuation and outer white space. The share
    column 'PIA %' is no heading of the advance and becomes null."""
    return F.expr(
        f"transform({cells}, c -> case when c rlike r'(?iU)^\\W*pia\\s*%\\W*$' then null "
        r"else regexp_replace(regexp_replace(c, r'(?U)[^\w\s]', ''), r'(?U)^\s+|\s+$', '') end)"
    )


def fallback_headers(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Per sheet of ``sheets`` the first of its first rows with the most fields."""
    rows = cells.where((F.col("row_idx") >= 0) & (F.col("row_idx") < HEADER_SEARCH_ROWS)).join(sheets, list(SHEET), "left_semi")
    named = explode_header(rows.withColumn("names", comparable_cells("cells")), "names", [*SHEET, "row_idx", "cells"])
    fields = header_candidates(named.where(F.col("name") != ""), FIELD_HEADINGS).groupBy(*SHEET, "row_idx", "cells").agg(
        F.countDistinct("column").alias("n_fields")
    )
    best = fields.where(F.col("n_fields") >= FEWEST_FIELDS).groupBy(*SHEET).agg(
        F.max(F.struct("n_fields", (-F.col("row_idx")).alias("from_top"), "cells")).alias("best")
    )
    return best.select(*SHEET, (-F.col("best.from_top")).alias("header_row"), clean_header_cells("best.cells").alias("header_cells"))


def located_headers(cells: DataFrame) -> DataFrame:
    """One row per sheet: header_row, header_cells and how they were found
    ('primary', 'fallback' or 'none')."""
    primary = primary_headers(cells)
    without = primary.where(F.col("header_row").isNull()).select(*SHEET)
    fallback = fallback_headers(cells, without).withColumnsRenamed({"header_row": "_row", "header_cells": "_cells"})
    found = primary.join(fallback, list(SHEET), "left")
    method = F.when(F.col("header_row").isNotNull(), "primary").when(F.col("_row").isNotNull(), "fallback").otherwise("none")
    return found.select(
        *SHEET, method.alias("header_method"), F.coalesce("header_row", "_row").alias("header_row"),
        F.coalesce("header_cells", "_cells").alias("header_cells"),
    )


def field_positions(headers: DataFrame) -> DataFrame:
    """Per sheet the position of each field (columns ``at_<field>``) and the names
    of those not found, in the order of FIELDS."""
    with_header = headers.where(F.col("header_row").isNotNull())
    mapped = column_map(with_header.select(*SHEET, comparable_cells("header_cells").alias("header_cells")), FIELD_HEADINGS)
    at = [F.max(F.when(F.col("column") == name, F.col("source_index"))).alias(f"at_{field}") for field, name, _ in FIELDS]
    absent = F.collect_list(F.when(F.col("source_index").isNull(), F.struct("column_order", "column")))
    found = mapped.groupBy(*SHEET).agg(*at, F.transform(F.sort_array(absent), lambda c: c["column"]).alias("missing_columns"))
    every = F.array(*[F.lit(name) for _, name, _ in FIELDS])
    return headers.join(found, list(SHEET), "left").withColumn("missing_columns", F.coalesce("missing_columns", every))


def fallback_lines(cells: DataFrame, positions: DataFrame) -> DataFrame:
    """Lines below fallback headers: all rows before the first with the probability
    TOTAL, without rows of sums; probability and BU filled from above."""
    extra = [heading_named("header_cells", heading).alias(f"at_{field}") for field, heading in EXTRA_FIELDS]
    places = positions.where(F.col("header_method") == "fallback").select(
        *SHEET, "header_row", *[f"at_{field}" for field, _, _ in FIELDS], *extra
    )
    cell = lambda field: F.get(F.col("cells"), F.col(f"at_{field}"))
    rows = cells.join(places, list(SHEET)).where(F.col("row_idx") > F.col("header_row"))
    order = Window.partitionBy(*SHEET).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    is_total = F.coalesce(F.upper(F.trim(cell("probability"))) == "TOTAL", F.lit(False))
    sums = F.exists("cells", lambda c: F.coalesce(c.rlike(SUM_WORDS), F.lit(False)))
    kept = rows.withColumn("_ended", F.max(is_total).over(order)).where(~F.col("_ended") & ~sums)
    filled = lambda field: F.last(cell(field), ignorenulls=True).over(order) if field in ("probability", "bu") else cell(field)
    return kept.select(
        *SHEET, "row_idx", F.lit(None).cast("string").alias("account_name"),
        *[filled(field).alias(field) for field, _, _ in FIELDS], *[cell(field).alias(field) for field, _ in EXTRA_FIELDS],
    )


def located_lines(cells: DataFrame, positions: DataFrame) -> DataFrame:
    """Lines of all sheets with a header, each by the rules of its kind of header.

    They are stored, as later steps read them several times. Both kinds are divided by
    sheet, but adaptive execution may deal them out differently: joined by sheet without
    being stored first, such lines can fail for unequal numbers of partitions.
    """
    primary = positions.where(F.col("header_method") == "primary").select(*SHEET, "header_row", "header_cells")
    return materialize(sheet_lines(cells, primary, EXTRA_FIELDS).unionByName(fallback_lines(cells, positions)))
