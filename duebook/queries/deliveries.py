"""Ingestion queries for the delimited files delivered by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.layouts import OBLIGATIONS, PAYMENTS, PHONES, FileLayout
from duebook.operators.frames import cast_decimals_to_double
from duebook.plans.deliveries import run_deliveries
from duebook.queries.book import Book
from duebook.sources.deliveries import (
    parse_and_validate_lines,
    get_valid_records,
    get_rejected_lines,
    validate_headers,
)
from duebook.storage import new_scratch_folder


def validate_extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized header and validation result for each delivered file."""
    return validate_headers(Book(spark, data_dir).raw("extract_lines"))


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines, preserving their raw bytes, and return the rejection reasons."""
    book = Book(spark, data_dir)
    rejected_lines = get_rejected_lines(
        parse_and_validate_lines(book.raw("extract_lines"))
    )
    return book.store(rejected_lines, "quarantine").drop("raw_line")


def scan_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered obligation files into one typed table."""
    return _load_delivered_records(Book(spark, data_dir), OBLIGATIONS)


def scan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered payment files into one typed table."""
    return _load_delivered_records(Book(spark, data_dir), PAYMENTS)


def scan_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered phone files into one table."""
    return _load_delivered_records(Book(spark, data_dir), PHONES)


def enrich_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL on delivered files: quarantine invalid lines, enrich and export the rest."""
    lines = Book(spark, data_dir).raw("extract_lines")
    return cast_decimals_to_double(
        run_deliveries(lines, new_scratch_folder(spark, "deliveries"))
    )


def _load_delivered_records(book: Book, layout: FileLayout) -> DataFrame:
    lines = book.raw("extract_lines")
    parsed_lines = parse_and_validate_lines(
        lines.filter(lines["file_kind"] == layout.kind)
    )
    return cast_decimals_to_double(
        book.store(get_valid_records(parsed_lines, layout), layout.kind)
    )
