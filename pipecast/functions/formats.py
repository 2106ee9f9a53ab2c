"""Display formatting of amounts, percents and months (for exports and screens)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipecast.functions.text import col_of

# Spanish month names, January to December, used on exported sheets.
SPANISH_MONTHS = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def currency_text(c, default: str = "$0.00") -> Column:
    """'$1,234.50'; null gives the default."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit(default)).otherwise(
        F.concat(F.when(x < 0, F.lit("-$")).otherwise(F.lit("$")), F.format_number(F.abs(x), 2))
    )


def percent_text(c, digits: int = 1, default: str = "0.0%") -> Column:
    """'25.0%'; values up to 1 are read as fractions and scaled by 100."""
    x = col_of(c)
    scaled = F.when(F.abs(x) <= 1, x * 100).otherwise(x)
    return F.when(x.isNull(), F.lit(default)).otherwise(F.concat(F.format_string(f"%.{digits}f", scaled), F.lit("%")))


def compact_amount(c) -> Column:
    """Short amount text with K / M / B suffixes: '$1.2M', '$950'."""
    x = col_of(c)
    a = F.abs(x)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    body = (
        F.when(a >= 1e9, F.concat(F.format_string("%.1f", a / 1e9), F.lit("B")))
        .when(a >= 1e6, F.concat(F.format_string("%.1f", a / 1e6), F.lit("M")))
        .when(a >= 1e3, F.concat(F.format_string("%.1f", a / 1e3), F.lit("K")))
        .otherwise(F.format_string("%.0f", a))
    )
    return F.when(x.isNull(), F.lit("$0")).otherwise(F.concat(sign, F.lit("$"), body))


def spanish_month(year_month) -> Column:
    """'2026-03' -> 'Marzo 2026'; text that is not 'yyyy-MM' stays as it is."""
    ym = col_of(year_month)
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    month = F.substring(ym, 6, 2).cast("int")
    ok = ym.rlike(r"^\d{4}-(0[1-9]|1[0-2])$")
    return F.when(ok, F.concat(F.element_at(names, month), F.lit(" "), F.substring(ym, 1, 4))).otherwise(ym)


# Label formats accepted when month labels are read back: full or short month
# name, four- or two-digit year.
_LABEL_FORMATS = ("MMMM yyyy", "MMM yyyy", "MMMM yy", "MMM yy")
# Labels that are not months sort after every real month.
LAST_MONTH = "2099-12-31"


def month_from_label(label) -> Column:
    """First day of the month a label such as 'March 2026' or 'Mar 26' names;
    unparseable labels give 2099-12-31 so they sort last."""
    text = F.concat(F.lit("1 "), F.trim(col_of(label)))
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit("d " + f)) for f in _LABEL_FORMATS])
    return F.coalesce(F.to_date(parsed), F.to_date(F.lit(LAST_MONTH)))


def is_month_label(label) -> Column:
    """True for text holding an English month name and a digit."""
    names = "january|february|march|april|may|june|july|august|september|october|november|december"
    return F.lower(col_of(label)).rlike(f"({names})") & col_of(label).rlike(r"\d")
