"""Data quality audits for the raw tables and ETL joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import audits, sketches
from duebook.operators.frames import cast_decimals_to_double
from duebook.operators.payments import clean_payments
from duebook.queries.book import Book


def payment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment rows by raw status to expose spellings that are not treated as approved."""
    return audits.count_by_status(Book(spark, data_dir).raw("payments"))


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, unmatched and null join keys for the payment and phone joins."""
    book = Book(spark, data_dir)
    return audits.join_key_audit(book.obligations, book.approved, book.phones)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against the portfolio, reporting matched, dropped and overcounted rows."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        audits.payment_reconciliation(book.obligations, book.raw("payments"))
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments with no current obligation and look them up in historical cuts."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        audits.orphan_payments(book.totals, book.obligations, book.cuts)
    )


def orphan_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest accounts for orphan payments whose account key has one wrong digit or extra text."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        audits.orphan_match_suggestions(book.totals, book.obligations)
    )


def account_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report account keys shared by multiple obligations and how much they overstate payments."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        audits.account_key_collisions(book.obligations, book.totals)
    )


def repeated_obligation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate obligation rows in the extract and how much they overstate the balance."""
    return cast_decimals_to_double(
        audits.repeated_obligation_lines(Book(spark, data_dir).obligations)
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source field for missing values and values that cleaning would set to null."""
    book = Book(spark, data_dir)
    return audits.raw_field_profile(
        {table_name: book.raw(table_name) for table_name in audits.SOURCE_FIELDS}
    )


def phone_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize phone number validity and rejection reasons by source."""
    return audits.phone_quality_by_source(Book(spark, data_dir).raw("phones"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, customers and phones in over 0.5% of rows (pooled accounts, placeholders)."""
    book = Book(spark, data_dir)
    return sketches.find_heavy_hitters(
        {
            "ACCOUNT": clean_payments(book.raw("payments")).select("cuenta"),
            "CUSTOMER": book.obligations.select("identificacion"),
            "PHONE": book.phones.select("telefono_limpio"),
        }
    )
