"""Streaming queries that process an entire raw table and return the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.operators.frames import cast_decimals_to_double
from duebook.operators.obligations import AMOUNTS
from duebook.queries.book import Book
from duebook.sources.tables import stream_table
from duebook.storage import new_scratch_folder
from duebook.streaming.live_table import LiveTable
from duebook.streaming.payments import (
    live_attempts,
    live_compliance,
    live_hourly_collections,
)
from duebook.streaming.phones import live_directory
from duebook.streaming.scores import live_scores
from duebook.streaming.sessions import live_sessions


def stream_minimum_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return obligations that have met their minimum payment and need no more collection calls."""
    payments = stream_table(spark, data_dir, "payments")
    return _run_to_completion(
        live_compliance(payments, Book(spark, data_dir).obligations)
    )


def stream_hourly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, approvals, amounts and late arrivals by channel and payment hour."""
    return _run_to_completion(
        live_hourly_collections(stream_table(spark, data_dir, "payments"))
    )


def stream_latest_payment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment attempt's latest state after pending, duplicate and reversal events."""
    return _run_to_completion(live_attempts(stream_table(spark, data_dir, "payments")))


def stream_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize payment attempts by account and return the amount collected per session."""
    return _run_to_completion(live_sessions(stream_table(spark, data_dir, "payments")))


def stream_phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct valid phone numbers with report timestamps and counts."""
    return _run_to_completion(live_directory(stream_table(spark, data_dir, "phones")))


def stream_score_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical obligation row using its customer's total balance in the same cut."""
    scores = live_scores(stream_table(spark, data_dir, "obligation_history"))
    return _run_to_completion(scores).drop(*AMOUNTS)


def _run_to_completion(table: LiveTable) -> DataFrame:
    return cast_decimals_to_double(
        table.catch_up(new_scratch_folder(table.stream.sparkSession, "live"))
    )
