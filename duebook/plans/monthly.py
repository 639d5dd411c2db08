"""Resumable month-end pipeline that runs the ETL and then model training."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_if, lit

from duebook.functions.numbers import sum_or_zero
from duebook.models.features import OBLIGATION_PAYMENT_TASK, has_all_features
from duebook.operators.payments import is_paid
from duebook.plans.etl import (
    ExportValidationError,
    check_row_count,
    publish_portfolio,
    read_extracts,
)
from duebook.plans.training import run_training
from duebook.reporting import read_result
from duebook.sources.exports import export_path, read_export
from duebook.storage import (
    checkpoint,
    is_finished,
    find_latest_run_folder,
    new_run_folder,
)

log = logging.getLogger(__name__)


def run_month(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Export the portfolio, train on the export, and return one row of control totals and metrics.

    A stage is complete once its last output is written. Rerunning with the same ``output_dir``
    resumes an interrupted run, so each month needs its own directory.
    """
    controls_dir = posixpath.join(output_dir, "export_controls")
    model_dir = posixpath.join(output_dir, "model")
    export_dir = export_path(output_dir, "pipe")

    if find_latest_run_folder(spark, controls_dir) is None:
        extracts = read_extracts(spark, input_dir)
        publish_portfolio(extracts, output_dir)
        control_totals = checkpoint(export_controls(read_export(spark, export_dir)))
        check_row_count(
            "pipe", control_totals.first().obligation_rows, extracts.obligations.count()
        )
        control_totals.write.parquet(new_run_folder(controls_dir))
    else:
        log.info("The exports in %s are already finished", output_dir)

    if find_latest_run_folder(spark, model_dir) is None:
        if not is_finished(spark, export_dir):
            raise ExportValidationError(f"{export_dir} is no longer a finished export")
        run_training(spark, export_dir, model_dir)
    else:
        log.info("The model in %s is already finished", model_dir)

    control_totals = spark.read.parquet(find_latest_run_folder(spark, controls_dir))
    return _with_model_metrics(
        control_totals, read_result(spark, model_dir, "test_summary")
    )


def export_controls(export: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling an export with its sources."""
    first_slots = [name for name in ("celular_1", "fijo_1") if name in export.columns]
    return export.agg(
        count("*").alias("obligation_rows"),
        count_if(is_paid()).alias("paid_rows"),
        count(coalesce(*first_slots, lit(None))).alias("rows_with_phone"),
        count_if(has_all_features(OBLIGATION_PAYMENT_TASK.features)).alias(
            "complete_rows"
        ),
        sum_or_zero("total_pagos").alias("total_pagos"),
    )


def _with_model_metrics(control_totals: DataFrame, summary: DataFrame) -> DataFrame:
    metrics = summary.first()
    return control_totals.withColumns(
        {name: lit(metrics[name]).cast(data_type) for name, data_type in summary.dtypes}
    )
