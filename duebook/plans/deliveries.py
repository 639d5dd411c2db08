"""Run the ETL on branch deliveries, quarantining invalid files and lines instead of failing."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from duebook.layouts import LAYOUTS
from duebook.plans.etl import Extracts, publish_portfolio
from duebook.sources.deliveries import (
    parse_and_validate_lines,
    get_valid_records,
    get_rejected_lines,
    store_lines,
)
from duebook.storage import new_run_folder, store_table


def run_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Combine all deliveries into one portfolio, keyed by ``line_id``, and overwrite both exports.

    Rejected lines are excluded from the portfolio and written, with their rejection reasons and
    raw bytes, to a new directory under ``<output_dir>/quarantine``. The key is exported as
    ``row_id`` to match the monthly ETL, so the model jobs can read these exports too.
    """
    parsed_lines = store_lines(parse_and_validate_lines(lines))
    quarantine_dir = new_run_folder(posixpath.join(output_dir, "quarantine"))
    quarantine = store_table(get_rejected_lines(parsed_lines), quarantine_dir)

    obligations, payments, phones = (
        get_valid_records(parsed_lines, layout) for layout in LAYOUTS
    )
    obligations = obligations.drop("delivery_id").withColumnRenamed("line_id", "row_id")
    portfolio = publish_portfolio(
        Extracts(obligations, payments, phones),
        output_dir,
        lines_set_aside=quarantine.groupBy("reason").count(),
    )
    return portfolio.withColumnRenamed("row_id", "line_id")
