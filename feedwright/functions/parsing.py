"""Strict, never-failing parsers for text dates and numbers (NULL when the text is not valid)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.text import trim_spaces

_EIGHT_DIGITS = r"\A[0-9]{8}\z"
# Optional sign, digits, optional fraction: no separators, letters or exponent.
_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _real_date(text: Column, pattern: str, year_at: int) -> Column:
    # Year 0000 is not a calendar year; the remaining validity checks are Spark's own.
    year_ok = F.substring(text, year_at, 4) != F.lit("0000")
    return F.when(text.rlike(_EIGHT_DIGITS) & year_ok, F.try_to_date(text, pattern))


def parse_compact_date(c: Column) -> Column:
    """Exactly eight digits read as YYYYMMDD when that is a real date, else NULL."""
    return _real_date(c, "yyyyMMdd", 1)


def parse_month_first_date(c: Column) -> Column:
    """Trimmed text, left-padded with '0' to 8 characters or cut to its first 8, read as MMDDYYYY.

    Restores the leading zero a numeric export drops: '3051985' is 1985-03-05.
    """
    padded = F.lpad(trim_spaces(c), 8, "0")
    return _real_date(padded, "MMddyyyy", 5)


def parse_whole_number(c: Column) -> Column:
    """Trimmed plain decimal text rounded half away from zero to decimal(38,0), else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("decimal(38,0)"))
