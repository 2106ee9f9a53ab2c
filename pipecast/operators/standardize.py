"""Cleaning of flat funnel export lines (row-local, no shuffle)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipecast.functions.dates import parse_staged, roll_past_month, staged_date_columns
from pipecast.functions.text import col_of, squash_ws, strip_chars, trim_sql, trim_ws
from pipecast.rules import (
    COMPANY_BY_REGION_PREFIX,
    DEFAULT_AS_OF,
    DEFAULT_RULES,
    FUNNEL_ARROWS,
    UNCLASSIFIED_COMPANY,
    Rules,
)

UNKNOWN_CLIENT = "Unknown Client"


def _trim(x: str) -> str:
    return trim_sql(x)


def title_case_sql(x: str) -> str:
    """Python-style title case: a letter is upper-cased when it starts the text or
    follows a non-letter, every other letter lower-cased (Spark's initcap only
    looks at spaces). Letter runs and non-letter runs are cased separately."""
    return (
        f"array_join(transform(regexp_extract_all({x}, r'(\\p{{L}}+|\\P{{L}}+)', 1), "
        "r -> case when r rlike r'^\\p{L}' then concat(upper(substring(r, 1, 1)), lower(substring(r, 2))) else r end), '')"
    )


def client_from_name_sql(t: str, words: str) -> str:
    """Client from the trimmed name ``t`` and its white-space separated ``words``."""
    low = f"lower({t})"
    return f"""case
        when {t} is null or {t} = '' then '{UNKNOWN_CLIENT}'
        when instr({t}, ' - ') > 0 then {_trim(f"substring_index({t}, ' - ', 1)")}
        when instr({low}, ' para ') > 0 then {title_case_sql(_trim(f"element_at(split({low}, ' para '), 2)"))}
        when size({words}) = 1 then {t}
        when lower(element_at({words}, -1)) like '%project%' or lower(element_at({words}, -1)) like '%proyecto%'
            then array_join(slice({words}, 1, size({words}) - 1), ' ')
        else array_join(slice({words}, 1, 2), ' ')
    end"""


def with_name_parts(df: DataFrame, name: str = "opportunity_name") -> DataFrame:
    """Add the trimmed name and its words as columns, computed once."""
    staged = df.select("*", trim_ws(name).alias("_name_t"))
    return staged.select("*", F.expr(r"split(_name_t, '(?U)\\s+')").alias("_name_w"))


def client_from_name(name: str = "opportunity_name") -> Column:
    """The client an opportunity belongs to, derived from its name.

    '<client> - <project>' gives the client; '<project> para <client>' gives the
    client title-cased; otherwise the name without a trailing 'project' /
    'proyecto' word, or its first two words.
    """
    t = _trim(f"`{name}`")
    return F.expr(client_from_name_sql(t, f"split({t}, r'(?U)\\s+')"))


def client_from_staged() -> Column:
    """client_from_name over the columns added by ``with_name_parts``."""
    return F.expr(client_from_name_sql("_name_t", "_name_w"))


def clean_bu(c, arrows: str = FUNNEL_ARROWS) -> Column:
    """Business-unit text without arrows, trimmed, inner white space squashed."""
    return squash_ws(trim_ws(strip_chars(c, arrows)))


def company_from_region(c) -> Column:
    r = F.upper(trim_ws(col_of(c)))
    out = None
    for prefix, company in COMPANY_BY_REGION_PREFIX:
        cond = r.startswith(prefix)
        out = F.when(cond, F.lit(company)) if out is None else out.when(cond, F.lit(company))
    return out.otherwise(F.lit(UNCLASSIFIED_COMPANY))


def with_client_name(lines: DataFrame) -> DataFrame:
    return lines.select("file_id", "row_idx", "opportunity_name", client_from_name("opportunity_name").alias("client_name"))


def standardize_lines(lines: DataFrame, as_of: dt.datetime | Column | None = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                      extra: tuple = ()) -> DataFrame:
    """Typed, cleaned funnel lines.

    Dates are parsed leniently; a close date in a month before ``as_of``'s month
    rolls to the end of that month, and stays if ``as_of`` is None; lead time gets its floor; null margin and
    advance become 0; the company comes from the region prefix. Lines with
    unusable values are kept: validity is decided later. ``extra`` names
    further columns of the line key to carry.
    """
    lead = F.col("lead_time")
    close = parse_staged("_close")
    # Trimmed texts and their parts are computed once; the parsers read them.
    staged = staged_date_columns(
        with_name_parts(lines), {"close_date": "_close", "invoice_date": "_invoice", "sat_date": "_sat"}
    )
    return staged.select(
        "file_id",
        *extra,
        "row_idx",
        "opportunity_name",
        client_from_staged().alias("client_name"),
        "account_name",
        clean_bu("bu").alias("bu"),
        "amount",
        F.coalesce("gross_margin", F.lit(0.0)).alias("gross_margin"),
        "probability",
        (close if as_of is None else roll_past_month(close, as_of)).alias("close_date"),
        parse_staged("_invoice").alias("invoice_date"),
        parse_staged("_sat").alias("sat_date"),
        F.when(lead.isNotNull(), F.greatest(lead, F.lit(rules.min_lead_time))).alias("lead_time"),
        lead.alias("lead_time_original"),
        "payment_terms",
        F.coalesce("paid_in_advance", F.lit(0.0)).alias("paid_in_advance"),
        "region",
        company_from_region("region").alias("company"),
        # the close date text as delivered: the history store keys on it
        F.col("close_date").alias("close_date_text"),
    )
