"""Column totals and summary rows of displayed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecast.functions.numbers import plain_decimal


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in ("double", "float", "int", "bigint", "smallint") or t.startswith("decimal")]


def column_totals(df: DataFrame, columns=None, omit_zero: bool = True) -> DataFrame:
    """(column, total) per numeric column, from one aggregate; zero totals are
    left out when ``omit_zero``."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, total double")
    wide = df.agg(*[F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in cols])
    long = wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("total")) for c in cols])))
    return long.where(F.col("total") != 0) if omit_zero else long


def column_summary(df: DataFrame, columns=None) -> DataFrame:
    """(column, total, mean) per numeric column."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    wide = df.agg(*[x for c in cols for x in (F.sum(c).alias(f"{c}__sum"), F.avg(c).alias(f"{c}__mean"))])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__sum").cast("double").alias("total"),
                 F.col(f"{c}__mean").cast("double").alias("mean"))
        for c in cols
    ])))


def _number(df: DataFrame, column: str):
    return plain_decimal(column) if dict(df.dtypes)[column] == "string" else F.col(column).cast("double")


def lenient_totals(df: DataFrame, columns) -> DataFrame:
    """One row: per requested column the sum of its values read as numbers
    (text that is not a number counts as nothing); 0.0 for absent columns."""
    present = set(df.columns)
    aggs = [
        (F.coalesce(F.sum(_number(df, c)), F.lit(0.0)) if c in present else F.lit(0.0)).alias(c)
        for c in columns
    ]
    return df.agg(*aggs) if aggs else df.sparkSession.range(1).select()


def with_total_row(df: DataFrame, label_column: str, label: str = "TOTAL") -> DataFrame:
    """The table plus a last row: numeric columns summed, the label column set
    to ``label``, other text columns blank."""
    nums = set(numeric_columns(df))
    total = df.agg(*[
        (F.sum(c).cast(t) if c in nums else (F.lit(label) if c == label_column else F.lit(None).cast(t))).alias(c)
        for c, t in df.dtypes
    ])
    return df.unionByName(total)


def fuzzy_select(df: DataFrame, wanted) -> DataFrame:
    """Select, for each wanted name, the first column whose name contains it or
    is contained in it (case ignored), renamed to the wanted name; names
    without a match are skipped."""
    cols = []
    for w in wanted:
        lw = w.lower()
        match = next((c for c in df.columns if lw in c.lower() or c.lower() in lw), None)
        if match is not None:
            cols.append(F.col(match).alias(w))
    return df.select(*cols)
