"""Queries for each ETL stage, from cleaning through portfolio export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import obligations, payments, phones, portfolio
from duebook.operators.frames import cast_decimals_to_double
from duebook.plans.etl import read_and_verify_exports
from duebook.queries.book import Book
from duebook.session import run_concurrently
from duebook.sources.exports import SEPARATORS, write_contacts
from duebook.storage import checkpoint, new_scratch_folder


def clean_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all obligations with typed amounts and customer and account keys."""
    key_columns = ["row_id", "identificacion", "obligacion", "obligacion_num", "cuenta"]
    return cast_decimals_to_double(
        Book(spark, data_dir).obligations.select(*key_columns, *obligations.AMOUNTS)
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize product names and collector notes to lowercase words for matching and search."""
    normalized = obligations.with_normalized_text(Book(spark, data_dir).obligations)
    return normalized.select(
        "row_id", "producto_normalizado", "observacion_normalizada"
    )


def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text product names to product families."""
    standardized = obligations.with_product_family(
        Book(spark, data_dir).obligations, unnamed=None
    )
    return standardized.select("row_id", "producto", "product_family")


def obligation_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delinquency band and payment agreement status of each obligation."""
    statuses = obligations.with_band_and_agreement_status(
        Book(spark, data_dir).obligations
    )
    return cast_decimals_to_double(
        statuses.select("row_id", "dias_mora", "rango_dias_mora", "estado_origen")
    )


def approved_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed ledger of approved payments from which all totals are computed."""
    return cast_decimals_to_double(Book(spark, data_dir).approved)


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and count of approved payments per account."""
    return cast_decimals_to_double(Book(spark, data_dir).totals)


def settled_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare account totals before and after deduplicating attempts and applying reversals."""
    return cast_decimals_to_double(
        payments.compute_settled_totals(Book(spark, data_dir).raw("payments"))
    )


def minimum_payment_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each obligation's payment totals and minimum payment compliance status."""
    columns = [
        "row_id",
        "cuenta",
        "pago_minimo",
        "total_pagos",
        "num_pagos",
        "cumple_pago_minimo",
    ]
    return cast_decimals_to_double(Book(spark, data_dir).credited.select(columns))


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count, total balance and maximum delinquency per customer."""
    return cast_decimals_to_double(Book(spark, data_dir).customers)


def classify_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and classify all phone numbers, retaining invalid ones for follow-up."""
    classified = phones.classify_phones(Book(spark, data_dir).raw("phones"))
    return classified.select(
        "identificacion", "telefono", "telefono_limpio", "tipo_telefono"
    )


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid phone numbers, normalized to digits and classified as mobile or landline."""
    valid_phones = Book(spark, data_dir).phones
    return valid_phones.select(
        "identificacion", "telefono", "telefono_limpio", "tipo_telefono"
    )


def number_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer's valid phone numbers to slots in the contact table."""
    return phones.assign_phone_slots(Book(spark, data_dir).phones)


def phones_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export contacts with one column per phone slot and return them as phone lists."""
    valid_phones = Book(spark, data_dir).phones
    contacts, phone_slots = run_concurrently(
        spark,
        lambda: checkpoint(phones.build_contact_lists(valid_phones)),
        lambda: phones.compute_slot_names(valid_phones),
    )
    write_contacts(contacts, phone_slots, new_scratch_folder(spark, "contacts"))
    return contacts


def enrich_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched portfolio from the raw tables as a single lazy plan with no writes."""
    return cast_decimals_to_double(Book(spark, data_dir).enriched)


def paid_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and matched obligation rows to validate the ETL's payment join."""
    return portfolio.summarize_payment_matches(Book(spark, data_dir).credited)


def paid_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return obligations that matched a payment, with their payment counts and totals."""
    return cast_decimals_to_double(
        portfolio.select_paid_obligations(Book(spark, data_dir).credited)
    )


def business_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six business columns for each obligation."""
    categorized = obligations.with_band_and_agreement_status(
        Book(spark, data_dir).profiled
    )
    return cast_decimals_to_double(portfolio.select_business_columns(categorized))


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows and first paid rows of the enriched portfolio for manual inspection."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        portfolio.build_portfolio_previews(book.store(book.enriched, "portfolio"), rows)
    )


def export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the portfolio in both delimited formats and return the rows read back from each."""
    book = Book(spark, data_dir)
    raw_obligations = book.raw("obligations")
    reloaded = read_and_verify_exports(
        spark, book.export(*SEPARATORS), raw_obligations.count()
    )
    return cast_decimals_to_double(
        reloaded.select(
            "export_format", *raw_obligations.columns, *portfolio.ADDED_COLUMNS
        )
    )
