"""Portfolio history across monthly cuts (snapshots), and monthly incremental table updates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.operators import history, recoveries
from duebook.operators.frames import cast_decimals_to_double
from duebook.plans import account_master, payment_loads
from duebook.plans.backfill import run_backfill
from duebook.queries.book import Book
from duebook.storage import new_scratch_folder


def account_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned history with one row per account and cut."""
    return cast_decimals_to_double(Book(spark, data_dir).cuts)


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account and balance transitions between delinquency bands across consecutive cuts."""
    return cast_decimals_to_double(history.roll_rate_matrix(Book(spark, data_dir).cuts))


def delinquency_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project accounts per delinquency band over the next 12 months using historical roll rates."""
    return history.delinquency_projection(Book(spark, data_dir).cuts)


def balance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly principal changes into account entries, exits, increases and decreases."""
    return cast_decimals_to_double(history.balance_bridge(Book(spark, data_dir).cuts))


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each account's delinquency band history with effective date ranges."""
    book = Book(spark, data_dir)
    return book.store(history.delinquency_spells(book.cuts), "spells")


def collections_by_band_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly collections by the account's last known band at the time of payment."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        recoveries.collections_by_band_as_of(book.approved, book.cuts)
    )


def vintage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recovery of the opening balance by month for each monthly vintage."""
    book = Book(spark, data_dir)
    return cast_decimals_to_double(
        recoveries.vintage_recovery(book.approved, book.cuts)
    )


def agreement_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-month minimum payment compliance with and without a payment agreement."""
    book = Book(spark, data_dir)
    return recoveries.agreement_outcomes(book.history, book.approved)


def backfill_monthly_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all historical cuts, write the result partitioned by cut and return it."""
    book = Book(spark, data_dir)
    raw_tables = map(book.raw, ("obligation_history", "payments", "phones"))
    backfilled = run_backfill(*raw_tables, new_scratch_folder(spark, "history"))
    return cast_decimals_to_double(
        backfilled.drop("estado_cliente", "producto", "obligacion_num")
    )


def merge_new_payments(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Build the compliance table as of ``cutoff``, merge newer payments and return the diff."""
    book = Book(spark, data_dir)
    payments = book.raw("payments")
    is_new = col("recibido_en") >= lit(cutoff.isoformat()).cast("timestamp_ntz")
    table = payment_loads.get_compliance_table(
        spark, new_scratch_folder(spark, "compliance")
    )
    payment_loads.initialize_compliance(
        table, book.raw("obligations"), payments.filter(~is_new)
    )
    load_id = f"{cutoff:%Y%m%dT%H%M%S}"
    payment_loads.merge_payments(table, load_id, payments.filter(is_new))
    return cast_decimals_to_double(payment_loads.get_merge_diff(table, load_id))


def upsert_account_master(
    spark: SparkSession, data_dir: str, current_cut: date = date(2025, 6, 30)
) -> DataFrame:
    """Build the account master from history, upsert the current cut and return the result."""
    book = Book(spark, data_dir)
    table = account_master.get_master_table(
        spark, new_scratch_folder(spark, "account-master")
    )
    account_master.initialize_master(table, book.raw("obligation_history"))
    account_master.upsert_cut(table, current_cut, book.raw("obligations"))
    return cast_decimals_to_double(table.read().drop("last_cut"))
