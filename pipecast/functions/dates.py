"""Lenient date parsing and month arithmetic on TIMESTAMP_NTZ columns.

Dates in the source sheets are free text. A text is accepted by a format only
when it matches the format wholly and names a real calendar day; the parts are
cut out with a regular expression and assembled with ``try_make_timestamp_ntz``,
which returns null for impossible days (31/02) instead of rolling over. The
result never depends on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipecast.functions.text import col_of, trim_sql

# Order in which funnel texts are tried: day first, ISO, month first, ISO with time.
FUNNEL_DATE_FORMATS = ("d/M/yyyy", "yyyy-M-d", "M/d/yyyy", "yyyy-M-d H:m:s")
# Formats accepted by the row validator (no time of day).
VALIDATION_DATE_FORMATS = ("d/M/yyyy", "yyyy-M-d", "M/d/yyyy")
# Backlog sheets are read day first.
DAY_FIRST_FORMATS = ("d/M/yyyy", "yyyy-M-d", "yyyy-M-d H:m:s")
MONTH_FIRST_FORMATS = ("M/d/yyyy", "yyyy-M-d", "yyyy-M-d H:m:s")


def _sql_of(c) -> str:
    """SQL text of a column given by name (quoted) or as a SQL snippet."""
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    raise TypeError("pass a column name")


def _trim_sql(x: str) -> str:
    return trim_sql(x)


# Shape of each format (whole text) and the 0-based positions, in the text's
# digit groups, of year, month, day, hour, minute and second.
_SHAPES = {
    "d/M/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}$", (2, 1, 0, None, None, None)),
    "M/d/yyyy": (r"^\d{1,2}/\d{1,2}/\d{4}$", (2, 0, 1, None, None, None)),
    "yyyy-M-d": (r"^\d{4}-\d{1,2}-\d{1,2}$", (0, 1, 2, None, None, None)),
    "yyyy-M-d H:m:s": (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", (0, 1, 2, 3, 4, 5)),
}


def date_parts_sql(text: str) -> str:
    """The digit groups of a date text, as an array of strings."""
    return f"split({text}, '[/: -]')"


def parse_format_sql(text: str, fmt: str, parts: str | None = None) -> str:
    """SQL parsing trimmed text with one format; null when it does not fit.

    ``parts`` is the SQL of the text's digit groups (see ``date_parts_sql``);
    pass a column holding them to split the text only once for all formats.
    """
    shape, pos = _SHAPES[fmt]
    parts = parts or date_parts_sql(text)

    def part(i):
        return "0" if i is None else f"cast(get({parts}, {i}) as int)"

    y, m, d, hh, mi, ss = pos
    ok = f"{text} rlike r'{shape}'"
    if ss is not None:
        # make_timestamp turns second 60 into the next minute; :60 is not a real time
        ok += f" and {part(ss)} < 60"
    build = f"try_make_timestamp_ntz({part(y)}, {part(m)}, {part(d)}, {part(hh)}, {part(mi)}, {part(ss)})"
    return f"case when {ok} then {build} end"


def parse_lenient_sql(x: str, formats=FUNNEL_DATE_FORMATS, trimmed: bool = False, parts: str | None = None) -> str:
    text = x if trimmed else _trim_sql(x)
    return "coalesce(" + ", ".join(parse_format_sql(text, f, parts) for f in formats) + ")"


def parse_format(c, fmt: str) -> Column:
    """Parse a text column (by name) with one format, untrimmed; null when it does not fit."""
    return F.expr(parse_format_sql(_sql_of(c), fmt))


def parse_lenient(c, formats=FUNNEL_DATE_FORMATS, trimmed: bool = False, parts: str | None = None) -> Column:
    """First format (in order) that fits the trimmed text wholly, else null.

    Pass ``trimmed=True`` for a column that is already trimmed, and ``parts``
    (a column name) holding ``split`` of it, so both are computed once in an
    earlier projection."""
    return F.expr(parse_lenient_sql(_sql_of(c), formats, trimmed, _sql_of(parts) if parts else None))



def staged_date_columns(df, columns: dict):
    """Add, for each {source: prefix}, the trimmed text and its digit groups as
    columns '<prefix>_t' and '<prefix>_p' (computed once, read by the parsers)."""
    from pipecast.functions.text import trim_ws

    cols = []
    for source, prefix in columns.items():
        cols.append(trim_ws(source).alias(f"{prefix}_t"))
    out = df.select("*", *cols)
    return out.select("*", *[F.expr(date_parts_sql(f"`{p}_t`")).alias(f"{p}_p") for p in columns.values()])


def parse_staged(prefix: str, formats=FUNNEL_DATE_FORMATS) -> Column:
    return parse_lenient(f"{prefix}_t", formats, trimmed=True, parts=f"{prefix}_p")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def date_literal(value: dt.date) -> Column:
    return F.expr(f"DATE '{value.strftime('%Y-%m-%d')}'")


def month_start(ts) -> Column:
    """First day of the timestamp's month, as DATE."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def month_label(d) -> Column:
    """English 'MMMM yyyy' label, e.g. 'March 2026'."""
    return F.date_format(col_of(d), "MMMM yyyy")


def roll_past_month(ts, as_of: dt.datetime | Column) -> Column:
    """A date in a month before as_of's month moves to the last day of as_of's
    month, at as_of's time of day; dates in as_of's month or later stay."""
    if not isinstance(as_of, Column):
        as_of = ntz_literal(as_of)
    ts = col_of(ts)
    target = F.timestamp_add("DAY", F.day(F.last_day(as_of)) - F.day(as_of), as_of)
    return F.when(month_start(ts) < month_start(as_of), target).otherwise(ts)


def add_weeks(ts, weeks) -> Column:
    """Add a (possibly fractional) number of weeks, to the microsecond."""
    micros = F.round(col_of(weeks) * F.lit(7 * 24 * 3600 * 1_000_000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, col_of(ts))


def add_days(ts, days) -> Column:
    d = F.lit(days) if isinstance(days, int) else col_of(days)
    return F.timestamp_add("DAY", d, col_of(ts))


def months_between_inclusive(first, last) -> Column:
    """Number of calendar months from first to last, both counted."""
    first, last = col_of(first), col_of(last)
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first) + 1
