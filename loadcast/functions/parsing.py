"""Lenient parsing of text cells into numbers, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent, after the decimal comma
# has been turned into a point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integral id such as '28' or '28.0'.
INTEGRAL_PATTERN = r"^[+-]?[0-9]+([.]0*)?$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decimal_text(col: Column) -> Column:
    """Trimmed text with the decimal comma replaced by a point."""
    return F.translate(strip_space(col), ",", ".")


def parse_decimal(col: Column) -> Column:
    """Decimal-comma text to double; NULL, empty, 'nan' and junk give NULL."""
    plain, text = F.translate(col, ",", "."), decimal_text(col)  # only text that isn't a number as it stands gets trimmed
    return F.when(plain.rlike(DECIMAL_PATTERN), plain.cast("double")).when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def is_blank_or_nan(col: Column) -> Column:
    """True for NULL, empty (after trimming) or 'nan' in any case."""
    text = F.lower(strip_space(col))
    return col.isNull() | (text == "") | (text == "nan")


def is_unparseable(col: Column) -> Column:
    """Present, non-blank text that is not a number: the cells sent back to a sender."""
    return parse_decimal(col).isNull() & ~is_blank_or_nan(col)


def parse_integral_id(col: Column) -> Column:
    """Trimmed text holding an integral number ('28', ' 28 ', '28.0') to bigint, else NULL."""
    text = strip_space(col)
    return F.when(text.rlike(INTEGRAL_PATTERN), F.regexp_replace(text, r"[.]0*$", "").try_cast("bigint"))
