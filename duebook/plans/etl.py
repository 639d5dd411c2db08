"""ETL job that builds and exports the enriched portfolio from the lender's three extracts."""

from __future__ import annotations

import logging
import posixpath
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.layouts import LAYOUTS, FileLayout
from duebook.operators.frames import union_all
from duebook.operators.phones import Slots, clean_phones, compute_slot_names
from duebook.operators.portfolio import (
    select_business_columns,
    enrich_portfolio,
    summarize_payment_matches,
    select_paid_obligations,
    preview_rows,
)
from duebook.reporting import ReportRun
from duebook.session import run_concurrently
from duebook.sources.exports import SEPARATORS, read_portfolio, write_exports
from duebook.sources.extracts import read_extract
from duebook.storage import materialize

log = logging.getLogger(__name__)


class Extracts(NamedTuple):
    """The three raw inputs of one monthly cut."""

    obligations: DataFrame
    payments: DataFrame
    phones: DataFrame


class ExportValidationError(RuntimeError):
    """Raised when an export is incomplete or does not match its source portfolio."""


def run_etl(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Enrich the extracts in ``input_dir``, overwrite both exports and return the portfolio."""
    return publish_portfolio(read_extracts(spark, input_dir), output_dir)


def read_extracts(spark: SparkSession, input_dir: str) -> Extracts:
    """Read and validate the three extracts in ``input_dir`` concurrently."""

    def read(layout: FileLayout) -> DataFrame:
        return read_extract(spark, posixpath.join(input_dir, layout.file_name), layout)

    return Extracts(
        *run_concurrently(spark, *(partial(read, layout) for layout in LAYOUTS))
    )


def build_portfolio(extracts: Extracts) -> tuple[DataFrame, Slots]:
    """Materialize the enriched portfolio and compute the phone slot columns for its exports."""
    portfolio, slots = run_concurrently(
        extracts.obligations.sparkSession,
        lambda: materialize(enrich_portfolio(*extracts), "portfolio"),
        lambda: compute_slot_names(clean_phones(extracts.phones)),
    )
    return portfolio, slots


def publish_portfolio(
    extracts: Extracts, output_dir: str, **extra_reports: DataFrame
) -> DataFrame:
    """Overwrite both exports and publish checks and previews as a new run in ``reports_path``."""
    spark = extracts.obligations.sparkSession
    portfolio, slots = build_portfolio(extracts)
    reports = {
        "payment_matches": summarize_payment_matches(portfolio),
        "first_paid_obligations": preview_rows(select_paid_obligations(portfolio)),
        "first_business_columns": preview_rows(select_business_columns(portfolio)),
    }
    with ReportRun(spark, reports_path(output_dir)) as run:
        export_task = partial(write_exports, portfolio, slots, output_dir)
        run_concurrently(
            spark, export_task, partial(run.publish, reports | extra_reports)
        )
    log.info("Exports written to %s", output_dir)
    return portfolio


def reports_path(output_dir: str) -> str:
    """Return the directory for ETL run reports under ``output_dir``."""
    return posixpath.join(output_dir, "reports")


def check_row_count(
    export_format: str, exported_rows: int, obligation_rows: int
) -> None:
    """Raise ``ExportValidationError`` if the export and obligation row counts differ."""
    if exported_rows != obligation_rows:
        raise ExportValidationError(
            f"the {export_format} export has {exported_rows} rows for {obligation_rows} obligations"
        )


def read_and_verify_exports(
    spark: SparkSession, output_dir: str, obligation_rows: int
) -> DataFrame:
    """Read both exports, validate their row counts and union them, tagged by ``export_format``."""

    def read_and_verify(export_format: str) -> DataFrame:
        portfolio = read_portfolio(spark, output_dir, export_format)
        check_row_count(export_format, portfolio.count(), obligation_rows)
        return portfolio.select(lit(export_format).alias("export_format"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(read_and_verify, name) for name in SEPARATORS)
        )
    )
