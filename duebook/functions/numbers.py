"""Parsing of formatted amounts, and arithmetic that handles nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    exp,
    lit,
    regexp_extract,
    replace,
    try_divide,
    when,
)

# Amounts are decimals so that sums are exact and independent of partitioning.
AMOUNT_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(38,6)"

_VALID_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# The cast rejects zero with a large exponent and stalls on very long exponents. Drop the exponent
# for zero, and truncate other exponents to a length that still gives the same result.
_ZERO_MANTISSA_PATTERN = r"[^1-9eE]++(?=[eE])"
_TRUNCATED_EXPONENT_PATTERN = r"[^eE]++(?:[eE][+-]?0*+\d{0,5})?"
_DECIMAL_PATTERN = rf"^\s*+(?={_VALID_NUMBER_PATTERN})({_ZERO_MANTISSA_PATTERN}|{_TRUNCATED_EXPONENT_PATTERN})"


def parse_decimal(text: Column, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Parse a standard decimal string, returning null if it is malformed or overflows the type."""
    return regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast(decimal_type)


def parse_amount(text: Column) -> Column:
    """Parse an amount in the lender's format (``$ 1.234,5`` is 1234.5), or return null if invalid.

    Dollar signs, spaces and dots are stripped and the comma is the decimal separator, so ``30.0``
    parses as 300.
    """
    cleaned = text
    for old, new in (("$", ""), (" ", ""), (".", ""), (",", ".")):
        cleaned = replace(cleaned, lit(old), lit(new))
    # Fast path: with a sign and an exponent added, only plain unsigned numbers pass the cast. This
    # handles nearly every value without a regex, which would more than double the cost.
    unsigned = concat(lit("+"), cleaned, lit("e0")).try_cast(AMOUNT_TYPE)
    # Failed casts are slow, so skip both for empty strings and words (which sort after digits).
    may_be_number = (cleaned > "") & (cleaned < ":")
    return when(may_be_number, coalesce(unsigned, parse_decimal(cleaned)))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability. Extreme values saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-log_odds))
