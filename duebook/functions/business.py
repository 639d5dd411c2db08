"""Business categories used to segment debt collections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from duebook.functions.numbers import parse_decimal, safe_divide

# Exclusive upper bounds of the delinquency bands, in days past due.
BAND_BOUNDS = (30, 60, 90, 120, 180, 360, 540)

# Payment compliance levels, and the fraction of the minimum due required for partial compliance.
FULL_COMPLIANCE = "CUMPLE TOTAL"
PARTIAL_COMPLIANCE = "CUMPLE PARCIAL"
NO_COMPLIANCE = "NO CUMPLE"
PARTIAL_COMPLIANCE_RATIO = 0.7

# Product families in order of precedence, with the substrings that identify them.
PRODUCT_KEYWORDS = {
    "CREDITO": ("credito", "cx"),
    "TARJETA": ("tarjeta",),
    "HIPOTECARIO": ("hipotec",),
    "VEHICULO": ("vehicul",),
    "ROTATIVO": ("rotativo",),
}
OTHER_PRODUCT = "OTRO"

# Report labels for a missing category and for a rolled-up dimension.
NO_DATA = "SIN DATO"
ALL = "ALL"


def band_names(bounds: Sequence[int] = BAND_BOUNDS) -> list[str]:
    """Return the delinquency band labels, ordered from current to most overdue."""
    return ["AL DIA", *(f"MENOS {bound}" for bound in bounds), f"MAS DE {bounds[-1]}"]


def delinquency_band(
    days_past_due: Column, bounds: Sequence[int] = BAND_BOUNDS
) -> Column:
    """Map days past due to a delinquency band. Nulls fall into the most overdue band."""
    current_band, *bounded_bands, worst_band = band_names(bounds)
    band = when(days_past_due == 0, current_band)
    for bound, name in zip(bounds, bounded_bands, strict=True):
        band = band.when(days_past_due < bound, name)
    return band.otherwise(worst_band)


def agreement_status(flag: Column) -> Column:
    """Return ``CON_ACUERDO`` if the flag parses to 1 (``01``, ``1.0``), else ``SIN_ACUERDO``."""
    is_one = flag.contains("1") & (parse_decimal(flag, "decimal(38,28)") == 1)
    return when(is_one, "CON_ACUERDO").otherwise("SIN_ACUERDO")


def customer_type(product_count: Column) -> Column:
    """Return ``MONOPRODUCTO`` for exactly one product, else ``MULTIPRODUCTO`` (including null)."""
    return when(product_count == 1, "MONOPRODUCTO").otherwise("MULTIPRODUCTO")


def compliance_level(
    paid: Column, minimum_due: Column, partial_ratio: float = PARTIAL_COMPLIANCE_RATIO
) -> Column:
    """Classify payment compliance by the ratio of the amount paid to the minimum due.

    Full compliance requires strictly more than the minimum. A zero or null minimum is always
    non-compliant.
    """
    payment_ratio = safe_divide(paid, minimum_due)
    return (
        when(payment_ratio > 1, FULL_COMPLIANCE)
        .when(payment_ratio >= partial_ratio, PARTIAL_COMPLIANCE)
        .otherwise(NO_COMPLIANCE)
    )


def product_family(
    normalized_name: Column, keywords: Mapping[str, Sequence[str]] = PRODUCT_KEYWORDS
) -> Column:
    """Return the first product family with a keyword in the name, else ``OTHER_PRODUCT``.

    The name must already be normalized with ``fold_text``. Null input returns null.
    """
    matches = [
        when(normalized_name.contains(keyword), family)
        for family, family_keywords in keywords.items()
        for keyword in family_keywords
    ]
    return coalesce(*matches, when(normalized_name.isNotNull(), OTHER_PRODUCT))
