"""Text column functions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s and \w Unicode-aware in Java regexes, so a no-break space counts
# as white space and accented letters count as word characters.
_EDGE_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from both ends of a text: ASCII blanks and controls plus
# the no-break and other Unicode space characters found in spreadsheet exports.
EDGE_WHITESPACE = (
    " \t\n\r\f\v\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_sql(x: str) -> str:
    """SQL trimming white space of any kind from both ends (a character-set
    trim: much cheaper than a regular expression)."""
    chars = "".join(ch if ch == " " else f"\\u{ord(ch):04x}" for ch in EDGE_WHITESPACE)
    return f"trim(BOTH '{chars}' FROM {x})"


def trim_ws(c) -> Column:
    """Strip leading and trailing white space of any kind (not only ' ')."""
    return F.trim(col_of(c), F.lit(EDGE_WHITESPACE))


def squash_ws(c) -> Column:
    """Replace every run of white space (line breaks included) by one space."""
    return F.regexp_replace(col_of(c), _WS_RUN, " ")


def strip_chars(c, chars: str) -> Column:
    """Remove every occurrence of the given characters."""
    return F.regexp_replace(col_of(c), "[" + "".join("\\" + ch for ch in chars) + "]", "")


def is_blank(c) -> Column:
    """True for null or for text that is empty after trimming."""
    c = col_of(c)
    return c.isNull() | (trim_ws(c) == "")
