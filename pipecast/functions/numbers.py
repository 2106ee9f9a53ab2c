"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipecast.functions.text import col_of, trim_ws

# A plain decimal number: optional sign, digits with an optional fraction. No
# thousands separators, currency symbols, percent signs or exponents.
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def plain_decimal(c) -> Column:
    """Trimmed text read as a plain decimal number, else null.

    A bare ``cast`` would also accept '1d', 'NaN' or 'Infinity'; the regex
    guard keeps only what a spreadsheet user would call a number.
    """
    text = trim_ws(col_of(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def nan_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(num, den, scale: float = 1.0) -> Column:
    """scale * num / den when den > 0, else 0."""
    num, den = col_of(num), col_of(den)
    return F.when(den > 0, F.lit(scale) * num / den).otherwise(F.lit(0.0))


def round_half_up(c, digits: int) -> Column:
    """Round on the decimal value (2.675 -> 2.68), returned as DOUBLE."""
    return F.round(col_of(c).cast("decimal(38,10)"), digits).cast("double")


def probability_factor(p, rules) -> Column:
    """Penalty factor: rules.factor_60 when p is 0.60 (within the tolerance), else
    rules.factor_default."""
    p = col_of(p)
    return F.when(F.abs(p - F.lit(0.6)) < F.lit(rules.factor_tolerance), F.lit(rules.factor_60)).otherwise(
        F.lit(rules.factor_default)
    )
