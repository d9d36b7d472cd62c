"""Normalization and parsing of manually entered values."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,3})?\z"


def ascii_lower(text: Column) -> Column:
    """Convert A-Z to lowercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert a-z to uppercase, leaving all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def parse_numeric_key(column: str) -> Column:
    """Parse a manually entered key such as ``' 0017 '`` or ``'16.5'`` as a bigint, rounding half up.

    Return null if the value is not a decimal number or overflows a bigint.
    """
    trimmed = F.trim(column)
    return F.when(
        trimmed.rlike(_DECIMAL_PATTERN),
        trimmed.try_cast("decimal(38,0)").try_cast("bigint"),
    )
