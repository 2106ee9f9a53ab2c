"""Data-quality profiles of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecast.functions.numbers import nan_to_null, plain_decimal, safe_ratio
from pipecast.functions.text import is_blank

REQUIRED_FUNNEL_COLUMNS = (
    "opportunity_name", "bu", "amount", "close_date", "lead_time", "payment_terms", "probability", "paid_in_advance",
)


def required_column_profile(lines: DataFrame, columns=REQUIRED_FUNNEL_COLUMNS) -> DataFrame:
    """Per column: nulls, null share, type and exact distinct count.

    Equal cells of a column are put together first, with their number, so that a distinct
    count is one over a column's different values."""
    types = dict(lines.dtypes)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns))
    counts = lines.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"), F.count("value").alias("n_distinct")
    )
    # Every column has its row, also for no lines at all.
    names = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type")) for c in columns))
    every = lines.sparkSession.range(1).select(F.inline(names))
    return every.join(found, "column_name", "left").fillna(0).select(
        "column_name", F.col("n_null").cast("long").alias("n_null"), safe_ratio("n_null", "n_rows", 100.0).alias("null_pct"), "data_type",
        F.col("n_distinct").cast("long").alias("n_distinct"),
    )


def column_totals(df: DataFrame, columns) -> DataFrame:
    """Per file and column: total, average and number of the numbers, and how many texts are none.

    Texts are read as plain decimals; NaN counts as null. One pass, one row per cell only
    within the aggregation.
    """
    types = dict(df.dtypes)

    def entry(c: str):
        is_text = types[c] == "string"
        number = plain_decimal(c) if is_text else nan_to_null(F.col(c).cast("double"))
        unread = number.isNull() & ~is_blank(c) if is_text else F.lit(False)
        return F.struct(F.lit(c).alias("column_name"), number.alias("number"), unread.alias("unread"))

    cells = df.select("file_id", F.inline(F.array(*map(entry, columns))))
    return cells.groupBy("file_id", "column_name").agg(
        F.coalesce(F.sum("number"), F.lit(0.0)).alias("total"), F.avg("number").alias("average"),
        F.count("number").alias("n_numbers"), F.count_if("unread").alias("n_unread"),
    )


# Columns whose approximate distinct count is at most this are recounted exactly.
EXACT_RECOUNT_LIMIT = 2000
# HyperLogLog sketch size (2^14 buckets: about 0.8 % relative standard error).
SKETCH_LG_K = 14


def sketch_key(df: DataFrame, column: str):
    """A value the sketch can take that is distinct exactly when the column
    values are: text is prefixed (the sketch skips empty strings), other types
    are rendered as text, arrays as JSON."""
    kind = dict(df.dtypes)[column]
    c = F.col(column)
    if kind in ("bigint", "int"):
        return c
    if kind == "string":
        return F.concat(F.lit("s"), c)
    if kind.startswith("array") or kind.startswith("struct") or kind.startswith("map"):
        return F.to_json(c)
    return c.cast("string")


def approx_profile(table_name: str, df: DataFrame) -> list[tuple]:
    """Rows, nulls and approximate distinct counts of every column of a table
    (one small tuple per column).

    One pass computes the counts and a HyperLogLog sketch per column; sketches
    are small binary buffers merged map-side, so the cost does not grow with
    the number of distinct values. Columns whose estimate is small are
    recounted exactly in a second pass: they have few values, so the exact
    distinct aggregate stays cheap, and small counts come out exact.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__n_null"),
            F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(df, c), SKETCH_LG_K)).alias(f"{c}__approx"),
        ]
    est = df.agg(*aggs).first()
    small = [c for c in cols if est[f"{c}__approx"] <= EXACT_RECOUNT_LIMIT]
    exact = {}
    if small:
        row = df.agg(*[F.countDistinct(c).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    return [
        (table_name, c, int(est["_n"]), int(est[f"{c}__n_null"]), int(exact.get(c, est[f"{c}__approx"])))
        for c in cols
    ]


PROFILE_SCHEMA = "table_name string, column_name string, n_rows long, n_null long, n_distinct_approx long"


def probability_mix(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("probability").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
    return per.select(
        "probability", "n_lines",
        F.coalesce(F.col("probability") == 1.0, F.lit(False)).alias("is_100"),
        F.coalesce(F.col("probability") > 1, F.lit(False)).alias("scale_100"),
    ).orderBy(F.asc_nulls_first("probability"))
