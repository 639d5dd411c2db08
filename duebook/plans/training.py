"""Model jobs: train and evaluate payment models, and score exports with a saved model.

Each job creates a run directory under ``model_dir``; ``reporting.read_result`` reads the latest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit

from duebook.models import validation
from duebook.models.features import (
    OBLIGATION_PAYMENT_TASK,
    Task,
    select_complete_examples,
    label_distribution,
    model_input,
)
from duebook.models.logistic import LogisticModel, fit_logistic
from duebook.models.validation import HoldoutResult, Model
from duebook.operators.portfolio import preview_rows
from duebook.reporting import ReportRun, read_result
from duebook.session import run_concurrently
from duebook.sources.exports import read_export
from duebook.storage import checkpoint, materialize

FitFunction = Callable[[DataFrame, Task], Model]


def run_training(
    spark: SparkSession, export: str, model_dir: str
) -> HoldoutResult[LogisticModel]:
    """Train and evaluate the payment model on a 70/30 split of a pipe-delimited export.

    Rows with missing features are counted and excluded. The run saves input summaries,
    coefficients, predictions and evaluation reports.
    """
    portfolio = read_export(spark, export)
    examples = materialize(model_input(portfolio), "model-input")
    input_reports = {
        "export_shape": export_shape(portfolio, examples),
        "first_rows": preview_rows(portfolio),
        "labels": label_distribution(examples).orderBy(desc("obligation_rows")),
    }
    with ReportRun(spark, model_dir) as run:
        result, _ = run_concurrently(
            spark,
            lambda: validation.validate_holdout(
                examples, OBLIGATION_PAYMENT_TASK, fit_logistic
            ),
            lambda: run.publish(input_reports),
        )
        model_reports = {
            "coefficients": result.model.to_frame(spark),
            **result.report(),
        }
        run.publish(model_reports, predictions=result.predictions)
    return result


def train_on_all(portfolio: DataFrame, model_dir: str) -> None:
    """Fit the payment model on all complete rows (e.g. pooled historical cuts) and save it."""
    spark = portfolio.sparkSession
    examples = checkpoint(
        select_complete_examples(model_input(portfolio), OBLIGATION_PAYMENT_TASK)
    )
    with ReportRun(spark, model_dir) as run:
        run.publish(
            {
                "coefficients": fit_logistic(
                    examples, OBLIGATION_PAYMENT_TASK
                ).to_frame(spark)
            }
        )


def run_holdout(
    examples: DataFrame, task: Task, fit_fn: FitFunction, model_dir: str
) -> DataFrame:
    """Run 70/30 holdout validation, save the test reports and return the predictions."""
    result = validation.validate_holdout(examples, task, fit_fn)
    with ReportRun(examples.sparkSession, model_dir) as run:
        run.publish(result.report())
    return result.predictions


def run_cross_validation(
    examples: DataFrame, task: Task, fit_fn: FitFunction, model_dir: str
) -> DataFrame:
    """Run 5-fold cross-validation, save the ROC AUC mean and spread, and return the predictions."""
    result = validation.cross_validate(examples, task, fit_fn)
    with ReportRun(examples.sparkSession, model_dir) as run:
        run.publish({"fold_summary": result.summary})
    return result.predictions


def table_shape(table: DataFrame) -> DataFrame:
    """Return the table's row and column counts as a single-row DataFrame."""
    column_count = lit(len(table.columns))
    return table.agg(count("*").alias("row_count"), column_count.alias("column_count"))


def export_shape(portfolio: DataFrame, examples: DataFrame) -> DataFrame:
    """Return an export's row and column counts and the number of rows with missing features."""
    return examples.agg(
        count("*").alias("row_count"),
        lit(len(portfolio.columns)).alias("column_count"),
        count_if(~col("complete")).alias("rows_set_aside"),
    )


def score_export(spark: SparkSession, export: str, model_dir: str) -> DataFrame:
    """Score an export with the latest saved model. Rows with missing features get null scores."""
    model = LogisticModel.from_frame(read_result(spark, model_dir, "coefficients"))
    scored = validation.predict(model, read_export(spark, export))
    return scored.select(
        "row_id", "identificacion", "obligacion", "probability", "prediction"
    )
