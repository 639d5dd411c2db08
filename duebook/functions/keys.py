"""Extraction and normalization of customer and account join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, when

from duebook.functions.text import null_if_missing


def as_key(text: Column) -> Column:
    """Normalize a join key by stripping leading zeros from all-digit values.

    Missing-value markers become null. Other values are unchanged.
    """
    unpadded = regexp_replace(text, r"^(?=\d++\z)0+(?!\z)", "")
    return when(text.startswith("0"), unpadded).otherwise(null_if_missing(text))


def first_digit_run(text: Column) -> Column:
    """Extract the first digit sequence with leading zeros (``007`` in ``CX-007-12``), or null."""
    return nullif(regexp_extract(text, r"^\D*(\d+)", 1), lit(""))


def embedded_key(text: Column) -> Column:
    """Extract the first digit sequence as a join key (``7`` in ``CX-007-12``), or null."""
    return nullif(regexp_extract(text, r"^\D*0*(\d+)", 1), lit(""))


def is_all_digits(text: Column) -> Column:
    """Check whether the text consists only of digits."""
    return text.rlike(r"^\d+\z")
