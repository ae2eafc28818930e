"""Text helpers for positional, delimited feed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the delimited feed format treats as missing, after trimming.
NULL_TOKENS = ("", "NULL", "null")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing space characters only; tabs and other blanks stay."""
    return F.trim(c)


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.trim(c, F.lit(" \t"))


def clean_token(c: Column) -> Column:
    """Trim spaces, then map the null tokens ('', 'NULL', 'null') to NULL."""
    t = trim_spaces(c)
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def split_fields(line: Column, delimiter: str = "|") -> Column:
    """Split on every occurrence of a single-character delimiter; no quoting, empty pieces kept."""
    return F.split(line, "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter, -1)


def field(fields: Column, position: int) -> Column:
    """1-based positional field; NULL when the record is too short."""
    return F.get(fields, position - 1)


def clock_text(c: Column, digits: int = 0) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' with `digits` of the fraction, in no time zone but its own."""
    text = c.cast("string")
    second = F.substring(text, 1, 19)
    return F.concat(second, F.lit("."), F.rpad(F.substring(text, 21, digits), digits, "0")) if digits else second
