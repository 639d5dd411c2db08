"""Out-of-sample model evaluation: holdout, cross-validation and out-of-time validation."""

from __future__ import annotations

import statistics
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Generic, NamedTuple, Protocol, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from duebook.models.features import Task, select_complete_examples
from duebook.models.metrics import (
    classification_report_with_counts,
    confusion_counts,
    confusion_matrix,
    roc_auc,
)
from duebook.models.splits import SEED, TEST, stratified_folds, stratified_split
from duebook.operators.frames import create_small_dataframe, union_all
from duebook.session import run_concurrently
from duebook.storage import checkpoint

DECISION_THRESHOLD = 0.5


class Model(Protocol):
    """Interface for binary classifiers that score a DataFrame."""

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability``."""


M = TypeVar("M", bound=Model)


def predict(
    model: Model, df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 if the probability exceeds ``threshold``)."""
    prediction = (col("probability") > threshold).cast("int")
    return model.with_probability(df).withColumn("prediction", prediction)


@dataclass(frozen=True)
class HoldoutResult(Generic[M]):
    """A model fitted on the training set, with predictions for both the training and test sets."""

    task: Task
    model: M
    predictions: DataFrame
    test_auc: float | None

    def summary(self) -> DataFrame:
        """Return one materialised row with the split sizes, test confusion counts and test AUC."""
        label = self.task.label
        masked_df = self.predictions.withColumn(
            "prediction", when(_is_test(), col("prediction"))
        )
        summary = masked_df.agg(
            count_if(~_is_test()).alias("train_rows"),
            count_if(_is_test()).alias("test_rows"),
            count_if(_is_test() & (col(label) == 1)).alias("test_positives"),
            *confusion_counts(label),
            _double_literal("test_auc", self.test_auc),
        )
        return create_small_dataframe(
            summary.sparkSession, [summary.first()], summary.schema.toDDL()
        )

    def report(self) -> dict[str, DataFrame]:
        """Return the test summary, confusion matrix and classification report, keyed by name."""
        summary = self.summary()
        auc = _double_literal("test_auc", self.test_auc)
        return {
            "test_summary": summary,
            "confusion_matrix": confusion_matrix(summary, self.task.label),
            "holdout_report": classification_report_with_counts(summary).select(
                "*", auc
            ),
        }


class CrossValidationResult(NamedTuple):
    """Out-of-fold predictions and a one-row summary of the mean and spread of the fold AUCs."""

    predictions: DataFrame
    summary: DataFrame


def validate_holdout(
    df: DataFrame, task: Task, fit: Callable[[DataFrame, Task], M]
) -> HoldoutResult[M]:
    """Make a stratified 70/30 split of complete rows, fit on the training set and score both."""
    split_df = stratified_split(select_complete_examples(df, task), task)
    model = fit(split_df.filter(~_is_test()), task)
    scored_df = predict(model, split_df)
    auc = roc_auc(scored_df.filter(_is_test()), "probability", task.label).first().auc
    predictions = scored_df.select(
        *task.key,
        "split_name",
        task.label,
        "probability",
        "prediction",
        _double_literal("test_auc", auc),
    )
    return HoldoutResult(task, model, predictions, auc)


def cross_validate(
    df: DataFrame,
    task: Task,
    fit: Callable[[DataFrame, Task], Model],
    folds: int = 5,
    seed: int = SEED,
) -> CrossValidationResult:
    """Score each complete row with a model fitted on the other folds, and add its fold's AUC."""
    folds_df = stratified_folds(select_complete_examples(df, task), task, folds, seed)

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        return fit(folds_df.filter(~is_held_out), task).with_probability(
            folds_df.filter(is_held_out)
        )

    fold_jobs = (partial(score_fold, fold) for fold in range(folds))
    scored_df = union_all(run_concurrently(df.sparkSession, *fold_jobs))
    fold_metrics = sorted(
        roc_auc(scored_df, "probability", task.label, ["fold"]).collect()
    )
    aucs = [row.auc for row in fold_metrics]
    summary = create_small_dataframe(
        df.sparkSession,
        [(folds, statistics.mean(aucs), statistics.pstdev(aucs), min(aucs), max(aucs))],
        "folds int, mean_auc double, auc_deviation double, least_auc double, greatest_auc double",
    )
    fold_auc = lit(aucs)[col("fold")].alias("fold_auc")
    predictions = scored_df.select(
        *task.key, task.label, "fold", "probability", fold_auc
    )
    return CrossValidationResult(predictions, summary)


def validate_out_of_time(
    df: DataFrame, task: Task, fit: Callable[[DataFrame, Task], Model]
) -> DataFrame:
    """Fit on all earlier snapshots and score the latest one, using only complete rows."""
    df = checkpoint(df)
    is_latest = col("fecha_corte") == df.agg(F.max("fecha_corte")).first()[0]
    examples = select_complete_examples(df, task)
    scored_df = fit(examples.filter(~is_latest), task).with_probability(
        examples.filter(is_latest)
    )
    auc = roc_auc(scored_df, "probability", task.label).first().auc
    return scored_df.select(
        *task.key, task.label, "probability", _double_literal("test_auc", auc)
    )


def _is_test() -> Column:
    return col("split_name") == TEST


def _double_literal(name: str, value: float | None) -> Column:
    return lit(value).cast("double").alias(name)
