"""Text cleanup and lenient number parsing as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a text: ASCII whitespace, the
# information separators, NEL and every Unicode space or line separator
# (no-break spaces included), i.e. what Python's str.strip() removes.
WHITESPACE = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.  Anything else ('12d', '1,234.50', 'NaN',
# 'N/A', ' ') does not parse.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer whitespace, Unicode spaces included (``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_double(c) -> Column:
    """Trimmed plain decimal text as a double; anything else is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def parse_int(c) -> Column:
    """Trimmed integer text as an int; anything else (or overflow) is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast("int"))


def normalize_flag(c) -> Column:
    """Whole-value, case-sensitive flag spelling: True/1 -> Yes;
    False/0/No internet service/No phone service -> No; others unchanged."""
    c = _col(c)
    return (F.when(c.isin("True", "1"), F.lit("Yes"))
            .when(c.isin("False", "0", "No internet service", "No phone service"), F.lit("No"))
            .otherwise(c))


def no_service_as_no(c) -> Column:
    """Map the 'No internet service' / 'No phone service' placeholders to No."""
    c = _col(c)
    return F.when(c.isin("No internet service", "No phone service"), F.lit("No")).otherwise(c)


def senior_flag(c) -> Column:
    """Senior-citizen text: True or 1 -> 1, False or 0 -> 0, anything else NULL."""
    c = _col(c)
    return (F.when(c.isin("True", "1"), F.lit(1))
            .when(c.isin("False", "0"), F.lit(0))
            .cast("int"))
