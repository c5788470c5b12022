"""Parsing numbers and missing markers typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import MISSING_MARKERS

# Optional sign, digits, optional point with digits, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def trimmed(text: Column) -> Column:
    """The text without leading and trailing ASCII spaces."""
    return F.trim(text)


def is_missing_text(text: Column, trim: bool = True) -> Column:
    """True when the text is NULL, empty or one of the missing markers."""
    t = trimmed(text) if trim else text
    return text.isNull() | (t == F.lit("")) | t.isin(*MISSING_MARKERS)


def is_bad_number(text: Column) -> Column:
    """True when the text is present but, trimmed, is not a decimal number."""
    return (~is_missing_text(text)) & (~trimmed(text).rlike(DECIMAL_TEXT))


def parse_decimal(text: Column) -> Column:
    """Double value of a decimal text; NULL when missing or malformed."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double")).otherwise(F.lit(None).cast("double"))


def missing_to_null(text: Column) -> Column:
    """The text unchanged, or NULL when empty or exactly a missing marker."""
    return F.when(is_missing_text(text, trim=False), F.lit(None).cast("string")).otherwise(text)


def nan_to_null(value: Column) -> Column:
    """NULL in place of NaN, for stores that cannot hold NaN."""
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def float32(value: Column) -> Column:
    """The value rounded to single precision, carried as a double."""
    return value.cast("float").cast("double")
