"""Access to a data directory's raw tables and the cleaned views shared by most queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from duebook.models.features import (
    OBLIGATION_PAYMENT_TASK,
    select_complete_examples,
    with_payment_label,
)
from duebook.models.scorecard import PAYMENT_SCORECARD, Scorecard
from duebook.operators.customers import customer_rollup, aggregate_by_customer
from duebook.operators.history import build_account_cuts
from duebook.operators.obligations import clean_obligations
from duebook.operators.payments import (
    get_approved_payments,
    payment_totals,
    with_payments,
)
from duebook.operators.phones import clean_phones
from duebook.operators.portfolio import join_portfolio, enrich_obligations
from duebook.plans.etl import Extracts, build_portfolio
from duebook.sources.exports import export_path, write_exports
from duebook.sources.tables import read_table
from duebook.storage import materialize, new_scratch_folder


@dataclass
class Book:
    """Lazy views over a loan book, so a query reads only the tables and columns it uses."""

    spark: SparkSession
    data_dir: str
    scorecard: Scorecard = PAYMENT_SCORECARD

    def raw(self, table_name: str) -> DataFrame:
        """Read a raw table by name."""
        return read_table(self.spark, self.data_dir, table_name)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame in a new scratch directory and return the stored table."""
        return materialize(df, label)

    def export(self, *formats: str) -> str:
        """Export the enriched portfolio to a new scratch directory and return its path."""
        output_dir = new_scratch_folder(self.spark, "exports")
        portfolio, phone_slots = build_portfolio(
            Extracts(*map(self.raw, Extracts._fields))
        )
        write_exports(portfolio, phone_slots, output_dir, formats)
        return output_dir

    @cached_property
    def pipe_export(self) -> str:
        """Path to the pipe-delimited portfolio export, written on first access."""
        return export_path(self.export("pipe"), "pipe")

    @cached_property
    def obligations(self) -> DataFrame:
        """Cleaned obligations from the current cut (monthly snapshot)."""
        return clean_obligations(self.raw("obligations"))

    @cached_property
    def approved(self) -> DataFrame:
        """Approved payments."""
        return get_approved_payments(self.raw("payments"))

    @cached_property
    def totals(self) -> DataFrame:
        """Sum and count of approved payments per account."""
        return payment_totals(self.approved)

    @cached_property
    def phones(self) -> DataFrame:
        """Valid phone numbers."""
        return clean_phones(self.raw("phones"))

    @cached_property
    def customers(self) -> DataFrame:
        """One summary row per customer."""
        return customer_rollup(self.obligations)

    @cached_property
    def history(self) -> DataFrame:
        """Cleaned obligations from historical cuts."""
        return clean_obligations(self.raw("obligation_history"))

    @cached_property
    def cuts(self) -> DataFrame:
        """One row per account and historical cut."""
        return build_account_cuts(self.history)

    @cached_property
    def credited(self) -> DataFrame:
        """Obligations with payment totals and compliance status."""
        return with_payments(self.obligations, self.totals)

    @cached_property
    def profiled(self) -> DataFrame:
        """Obligations with payment totals, compliance status and customer aggregates."""
        return enrich_obligations(
            self.obligations, self.totals, aggregate_by_customer(self.obligations)
        )

    @cached_property
    def examples(self) -> DataFrame:
        """Features and payment labels for obligations with no missing features."""
        return select_complete_examples(
            with_payment_label(self.profiled), OBLIGATION_PAYMENT_TASK
        )

    @cached_property
    def scored(self) -> DataFrame:
        """The ``profiled`` view with payment labels and scorecard scores."""
        return self.scorecard.apply(with_payment_label(self.profiled))

    @cached_property
    def enriched(self) -> DataFrame:
        """The enriched portfolio."""
        return join_portfolio(self.obligations, self.approved, self.phones)
