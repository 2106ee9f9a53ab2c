"""Validity rules of funnel lines: the forecastable subset, exclusion reasons,
per-line validation codes and the load verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecast.functions.dates import VALIDATION_DATE_FORMATS, parse_lenient
from pipecast.functions.numbers import safe_ratio
from pipecast.functions.text import is_blank, trim_ws
from pipecast.rules import BUSINESS_UNITS

VALID_COLUMNS = (
    "file_id", "row_idx", "opportunity_name", "client_name", "account_name", "bu", "amount",
    "probability", "close_date", "lead_time", "lead_time_original", "lead_time_source",
    "payment_terms", "payment_terms_source", "paid_in_advance", "gross_margin", "company",
    "invoice_date", "sat_date",
)

VALID_SCHEMA = (
    "file_id long, row_idx long, opportunity_name string, client_name string, account_name string, bu string, "
    "amount double, probability double, close_date timestamp_ntz, lead_time double, lead_time_original double, "
    "lead_time_source string, payment_terms string, payment_terms_source string, paid_in_advance double, "
    "gross_margin double, company string, invoice_date timestamp_ntz, sat_date timestamp_ntz"
)


def bu_present() -> Column:
    bu = F.col("bu")
    return bu.isNotNull() & (bu != "") & (F.upper(bu) != "NAN")


def passes_rules(check_bu_list: bool = True) -> Column:
    """The validity conjunction on completed lines (100 % deals are out)."""
    cond = (
        F.col("lead_time").isNotNull()
        & F.col("opportunity_name").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("close_date").isNotNull()
        & F.col("probability").isNotNull()
        & (F.col("amount") > 0)
        & bu_present()
        & (F.col("probability") >= 0)
        & (F.col("probability") < 1.0)
        & (F.col("lead_time") > 0)
    )
    if check_bu_list:
        cond = cond & F.col("bu").isin(*BUSINESS_UNITS)
    return cond


def valid_opportunities(completed: DataFrame, extra: tuple = ()) -> DataFrame:
    """Lines that can be forecast; a non-positive advance or margin becomes null.
    ``extra`` names further columns to carry."""
    kept = completed.where(passes_rules())
    return kept.select(
        *[
            F.when(F.col(c) > 0, F.col(c)).alias(c) if c in ("paid_in_advance", "gross_margin") else F.col(c)
            for c in (*VALID_COLUMNS, *extra)
        ]
    )


def exclusion_tests() -> list[tuple[str, Column]]:
    """Reasons a completed line is left out of the forecast, with their test."""
    return [
        ("lead_time_null", F.col("lead_time").isNull()),
        ("name_null", F.col("opportunity_name").isNull()),
        ("amount_null", F.col("amount").isNull()),
        ("amount_not_positive", F.col("amount").isNotNull() & (F.col("amount") <= 0)),
        ("bu_invalid", ~bu_present()),
        ("close_date_null", F.col("close_date").isNull()),
        ("probability_null", F.col("probability").isNull()),
        ("probability_100", F.col("probability") >= 1.0),
    ]


def exclusion_reasons(completed: DataFrame) -> DataFrame:
    """Number of lines failing each validity condition (one pass, one row per
    reason with failures), most frequent first."""
    tests = exclusion_tests()
    counts = completed.agg(*[F.count(F.when(test, 1)).alias(name) for name, test in tests])
    pairs = F.array(*[F.struct(F.lit(name).alias("reason"), F.col(name).alias("n_lines")) for name, _ in tests])
    return (
        counts.select(F.inline(pairs))
        .where(F.col("n_lines") > 0)
        .select("reason", F.col("n_lines").cast("long"))
        .orderBy(F.desc("n_lines"), "reason")
    )


def _code(name: str, test: Column) -> Column:
    return F.when(test, F.lit(name))


def validation_codes(lines: DataFrame) -> DataFrame:
    """Per raw line the list of problems, as codes in a fixed order."""
    bu_t = trim_ws("bu")
    codes = [
        _code("missing_name", is_blank("opportunity_name")),
        _code("missing_bu", is_blank("bu")),
        _code("missing_amount", F.col("amount").isNull()),
        _code("missing_close_date", is_blank("close_date")),
        _code("missing_lead_time", F.col("lead_time").isNull()),
        _code("missing_payment_terms", is_blank("payment_terms")),
        _code("bad_bu", ~is_blank("bu") & ~bu_t.isin(*BUSINESS_UNITS)),
        _code("amount_not_positive", F.col("amount") <= 0),
        _code("lead_time_not_positive", F.col("lead_time") <= 0),
        _code("bad_close_date", ~is_blank("close_date") & parse_lenient("close_date", VALIDATION_DATE_FORMATS).isNull()),
        _code("negative_pia", F.col("paid_in_advance") < 0),
    ]
    # array_compact drops the nulls of codes that do not apply
    errors = F.array_compact(F.array(*codes))
    return lines.select("file_id", "row_idx", errors.alias("errors")).withColumn("is_valid", F.size("errors") == 0)


def validation_rollup(codes: DataFrame) -> DataFrame:
    agg = codes.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_lines"),
        F.coalesce(F.sum(F.size("errors")), F.lit(0)).alias("n_warnings"),
    )
    share = safe_ratio("valid_lines", "total_lines")
    return agg.select(
        F.col("total_lines").cast("long"),
        F.col("valid_lines").cast("long"),
        share.alias("valid_share"),
        F.col("n_warnings").cast("long"),
        F.when(F.col("valid_lines") == 0, "error").when(share < 0.5, "warning").otherwise("ok").alias("status"),
    )


def processing_summary(completed: DataFrame) -> DataFrame:
    """One-row report of a load from its completed lines (one aggregate)."""
    keep = passes_rules()
    agg = completed.agg(
        F.count(F.lit(1)).alias("original_lines"),
        F.count(F.when(keep, 1)).alias("valid_lines"),
        F.count(F.when(F.col("probability") == 1.0, 1)).alias("excluded_100_percent"),
        F.count(F.when(F.col("lead_time_original") < 4, 1)).alias("lead_time_adjusted"),
        F.count(F.when(F.col("lead_time_source") == "historical", 1)).alias("lead_time_historical"),
        F.count(F.when(F.col("lead_time_source") == "estimated", 1)).alias("lead_time_estimated"),
        F.count(F.when(F.col("payment_terms_source") == "historical", 1)).alias("terms_historical"),
        F.count(F.when(F.col("payment_terms_source") == "default", 1)).alias("terms_default"),
        F.min(F.when(keep, F.col("close_date"))).alias("min_close_date"),
        F.max(F.when(keep, F.col("close_date"))).alias("max_close_date"),
    )
    longs = ("original_lines", "valid_lines", "excluded_100_percent")
    return agg.select(
        *[F.col(c).cast("long") for c in longs],
        safe_ratio("valid_lines", "original_lines", 100.0).alias("success_rate"),
        *[F.col(c).cast("long") for c in (
            "lead_time_adjusted", "lead_time_historical", "lead_time_estimated", "terms_historical", "terms_default")],
        "min_close_date",
        "max_close_date",
    )


def first_warnings(codes: DataFrame, k: int | None = None) -> DataFrame:
    """Lines with problems, numbered within their file in row order, with their
    codes joined: all of them, or the first ``k`` of every file. A file is bounded
    by the size of an upload, so numbering its lines is a small sort."""
    in_file = Window.partitionBy("file_id").orderBy("row_idx")
    flagged = codes.where(~F.col("is_valid")).withColumn("position", F.row_number().over(in_file).cast("long"))
    if k is not None:
        flagged = flagged.where(F.col("position") <= k)
    return flagged.select("file_id", "position", "row_idx", F.concat_ws(", ", "errors").alias("codes"), F.size("errors").cast("long").alias("n_codes"))
