"""Clean and classify obligation rows. None of these transformations require a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from duebook.functions.business import (
    NO_DATA,
    agreement_status,
    delinquency_band,
    product_family,
)
from duebook.functions.keys import as_key, embedded_key, first_digit_run
from duebook.functions.numbers import AMOUNT_TYPE, parse_amount
from duebook.functions.text import fold_text, null_if_missing
from duebook.layouts import OBLIGATIONS
from duebook.operators.frames import compute_once, quoted

AMOUNTS = OBLIGATIONS.amounts


def parse_amounts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to decimals by parsing formatted strings and casting numeric types."""
    dtypes = dict(frame.dtypes)
    return frame.withColumns(
        {
            name: (
                parse_amount(col(name))
                if dtypes[name] == "string"
                else col(name).try_cast(AMOUNT_TYPE)
            )
            for name in columns
        }
    )


def clean_obligations(raw: DataFrame) -> DataFrame:
    """Parse amounts, derive join keys and convert missing values in other string columns to null.

    ``identificacion`` becomes the customer key. ``obligacion_num`` is the first digit sequence in
    the obligation number, and ``cuenta``, the account key, is that sequence without leading zeros.
    """
    string_cols = {
        name: null_if_missing(col(quoted(name)))
        for name, data_type in raw.dtypes
        if data_type == "string" and name not in ("identificacion", *AMOUNTS)
    }
    obligation_number = null_if_missing(col("obligacion").cast("string"))
    key_cols = {
        "identificacion": as_key(col("identificacion").cast("string")),
        "obligacion_num": first_digit_run(obligation_number),
        "cuenta": embedded_key(obligation_number),
    }
    return parse_amounts(raw, AMOUNTS).withColumns(string_cols | key_cols)


def filter_with_account(obligations: DataFrame) -> DataFrame:
    """Return the cleaned obligations that have a non-null account key."""
    account = col("cuenta")
    return compute_once(obligations, cuenta=account).filter(account.isNotNull())


def with_band_and_agreement_status(obligations: DataFrame) -> DataFrame:
    """Add each cleaned obligation's delinquency band and agreement status."""
    return obligations.withColumns(
        {
            "rango_dias_mora": delinquency_band(col("dias_mora")),
            "estado_origen": agreement_status(col("estado_cliente").cast("string")),
        }
    )


def with_normalized_text(obligations: DataFrame) -> DataFrame:
    """Add the product name and the collector's full note, normalized for text search."""
    return obligations.withColumns(
        {
            "producto_normalizado": fold_text(col("producto")),
            "observacion_normalizada": fold_text(col("observacion")),
        }
    )


def with_product_family(
    obligations: DataFrame, unnamed: str | None = NO_DATA
) -> DataFrame:
    """Add ``product_family``, defaulting to ``unnamed`` when the product name is missing."""
    normalized = obligations.withColumn("product_family", fold_text(col("producto")))
    family = coalesce(product_family(col("product_family")), lit(unnamed))
    return normalized.withColumn("product_family", family)
