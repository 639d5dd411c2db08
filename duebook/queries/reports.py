"""Reports and work lists for the collections team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import linking, recoveries, reports, sketches
from duebook.operators.frames import cast_decimals_to_double
from duebook.operators.obligations import with_band_and_agreement_status
from duebook.queries.book import Book


def aging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize balance, customers and recovery by product family and band, with all subtotals."""
    return cast_decimals_to_double(
        reports.aging_report(
            with_band_and_agreement_status(Book(spark, data_dir).credited)
        )
    )


def compliance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compliance and shortfall by customer type, agreement and customer's worst band."""
    return cast_decimals_to_double(
        reports.compliance_by_segment(
            with_band_and_agreement_status(Book(spark, data_dir).profiled)
        )
    )


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phone contact coverage of customers and balances per delinquency band."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        reports.contact_coverage(book.customers, book.raw("phones"))
    )


def top_debtors_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 debtors in each delinquency band, with a contact number."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        reports.build_top_debtors_report(book.customers, book.phones)
    )


def balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total debt held by each customer percentile."""
    return cast_decimals_to_double(
        reports.balance_concentration(Book(spark, data_dir).customers)
    )


def call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the call list of reachable delinquent customers, ranked by payment propensity."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        book.store(reports.call_list(book.scored, book.phones), "call-list")
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers sharing mobile numbers, with group size and debt."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        linking.group_linked_customers(book.obligations, book.phones)
    )


def daily_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approved payments by channel and day, with month-to-date and 7-day totals."""
    return cast_decimals_to_double(
        recoveries.daily_collections(Book(spark, data_dir).approved)
    )


def minimum_reached_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each obligation's cumulative payments first reached partial and full compliance."""
    book = Book(spark, data_dir)
    return recoveries.minimum_reached_at(book.obligations, book.approved)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of balance, minimum payment and days past due per product family."""
    return sketches.estimate_feature_quantiles(Book(spark, data_dir).obligations)


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of paying accounts by month and channel, with rollup totals."""
    return sketches.estimate_distinct_payers(Book(spark, data_dir).approved)
