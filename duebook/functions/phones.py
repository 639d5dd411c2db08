"""Phone number normalization and classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace, when

MOBILE = "CELULAR"
LANDLINE = "FIJO"

# Mobile and landline number formats from the numbering plan.
MOBILE_PATTERN = "7[0-5][0-9]{8}"
LANDLINE_PATTERN = "[1-5][0-9]{6}"
VALID_LENGTHS = (7, 10)


def extract_phone_digits(raw_phone: Column) -> Column:
    """Extract all digits, including prefixes and extensions, or return null if there are none."""
    return nullif(regexp_replace(raw_phone, r"\D+", ""), lit(""))


def is_mobile(digits: Column, pattern: str = MOBILE_PATTERN) -> Column:
    """Check whether the digits form a mobile number. Null input returns false."""
    return _is_full_match(digits, pattern)


def is_landline(digits: Column, pattern: str = LANDLINE_PATTERN) -> Column:
    """Check whether the digits form a landline number. Null input returns false."""
    return _is_full_match(digits, pattern)


def phone_type(digits: Column) -> Column:
    """Classify a number as ``CELULAR`` (mobile) or ``FIJO`` (landline), or null if neither."""
    return when(is_mobile(digits), MOBILE).when(is_landline(digits), LANDLINE)


def _is_full_match(text: Column, pattern: str) -> Column:
    return coalesce(text.rlike(rf"^(?:{pattern})\z"), lit(False))
