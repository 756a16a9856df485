"""Lenient readers for amounts and codes that arrive as numbers or as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent form, surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number in plain form, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def lenient_double(text: Column) -> Column:
    """Text read as a decimal number, else null, also where it is too large for a double. Never fails."""
    value = F.trim(text).try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def lenient_int(text: Column) -> Column:
    """Text read as a whole number within 32 bits, else null: '12.0', fractions and exponents give null."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def round_money(value: Column) -> Column:
    """Round a reported figure to two places, half to even."""
    return F.bround(value, 2)
