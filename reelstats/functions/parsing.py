"""Strict text-to-number parsing as column expressions.

Parsing never raises: a value that does not follow the rule becomes null, so callers
can route it to a quarantine table instead of failing the job.  Validation is a regular
expression over ASCII digits (so non-ASCII digits, ``1_000``, hex and exponents are
rejected) followed by ``try_cast``, which turns 64-bit overflow into null independently
of the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and one or more ASCII digits, nothing else.  ``\z`` (not ``$``) so a
# trailing line terminator such as U+2028 cannot slip through.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An optional sign and ASCII digits with at most one decimal point and at least one digit:
# 3, 3.5, 4.0, .5 and 3. are accepted; NaN, 1e3, 3,5 and empty text are not.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(text: Column | str) -> Column:
    """Remove a single trailing carriage return (CRLF files read line by line)."""
    return F.regexp_replace(_col(text), r"\r\z", "")


def trim_chars(text: Column | str, chars: str) -> Column:
    """Trim the given characters from both ends (not general whitespace)."""
    return F.btrim(_col(text), F.lit(chars))


def strict_long(text: Column | str) -> Column:
    """Signed 64-bit integer from text, or null when the text is not a plain integer."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_decimal(text: Column | str) -> Column:
    """Double from plain decimal text, or null when the text is not a plain decimal."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
