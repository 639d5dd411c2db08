"""Scoring, evaluation and explainability queries for the current scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.models import metrics
from duebook.models.calibration import calibrate
from duebook.models.explain import with_scorecard_shap_values
from duebook.models.features import OBLIGATION_PAYMENT_TASK
from duebook.models.scorecard import PAYMENT_SCORECARD, Scorecard
from duebook.operators.obligations import with_product_family
from duebook.queries.book import Book
from duebook.storage import checkpoint

_LABEL = OBLIGATION_PAYMENT_TASK.label


def score_obligations(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = PAYMENT_SCORECARD
) -> DataFrame:
    """Compute each obligation's score, payment probability and prediction using ``scorecard``."""
    scored = Book(spark, data_dir, scorecard).scored
    return scored.select("row_id", _LABEL, "score", "probability", "prediction")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each obligation's score to a payment probability using observed payment rates."""
    scored = Book(spark, data_dir).scored
    return calibrate(scored.select("row_id", _LABEL, "score"), "score", _LABEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored obligations by actual and predicted class."""
    counts = Book(spark, data_dir).scored.agg(*metrics.confusion_counts(_LABEL))
    return metrics.confusion_matrix(counts, _LABEL)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages and accuracy."""
    counts = Book(spark, data_dir).scored.agg(*metrics.confusion_counts(_LABEL))
    return metrics.classification_report(counts)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, overall and per product family."""
    scored = with_product_family(Book(spark, data_dir).scored)
    return metrics.roc_auc_with_total(scored, "points", _LABEL, "product_family")


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC curve with 100 points."""
    return metrics.roc_curve(Book(spark, data_dir).scored, "score", _LABEL)


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate decision thresholds from 1% to 99% and identify the one with the highest F1."""
    return metrics.compute_threshold_metrics(Book(spark, data_dir).scored, _LABEL)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payers captured and the predicted and actual payment rates per score decile."""
    return metrics.gains_by_decile(Book(spark, data_dir).scored, "points", _LABEL)


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values and the top contributor for each obligation's score."""
    features = checkpoint(Book(spark, data_dir).examples.drop(_LABEL))
    return with_scorecard_shap_values(features, PAYMENT_SCORECARD).drop(
        *OBLIGATION_PAYMENT_TASK.features
    )
