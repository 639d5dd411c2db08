"""Model training and validation queries.

Queries that accept ``model_dir`` write their reports there, defaulting to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.models import features, logistic, segments, trees, validation
from duebook.models.explain import with_boosted_tree_shap_values
from duebook.models.features import (
    CUSTOMER_PAYMENT_TASK,
    OBLIGATION_PAYMENT_TASK,
    NEXT_MONTH_PAYMENT_TASK,
)
from duebook.models.splits import TRAIN, stratified_split
from duebook.operators.history import collect_cut_dates
from duebook.plans import training as jobs
from duebook.plans.backfill import enrich_cuts
from duebook.queries.book import Book
from duebook.reporting import read_result
from duebook.sources.exports import read_export
from duebook.storage import checkpoint, new_scratch_folder


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the payment model on the full portfolio and return its coefficients."""
    examples = checkpoint(Book(spark, data_dir).examples)
    return logistic.fit_logistic(examples, OBLIGATION_PAYMENT_TASK).to_frame(spark)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the export as read by the training job."""
    return jobs.table_shape(read_export(spark, Book(spark, data_dir).pipe_export))


def payment_propensity(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Export the portfolio, then train and evaluate the payment model on that export."""
    export_path = Book(spark, data_dir).pipe_export
    return jobs.run_training(spark, export_path, _folder(spark, model_dir)).predictions


def holdout_report(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Train the ``payment_propensity`` model and return per-class and average test metrics."""
    model_dir = _folder(spark, model_dir)
    jobs.run_training(spark, Book(spark, data_dir).pipe_export, model_dir)
    return read_result(spark, model_dir, "holdout_report")


def score_export(spark: SparkSession, data_dir: str, model_dir: str = "") -> DataFrame:
    """Train a model on historical cuts, save it and use it to score the current export."""
    book = Book(spark, data_dir)
    model_dir = _folder(spark, model_dir)
    history = book.raw("obligation_history")
    enriched_cuts = enrich_cuts(
        history, book.raw("payments"), book.raw("phones"), collect_cut_dates(history)
    )
    jobs.train_on_all(enriched_cuts, model_dir)
    return book.store(jobs.score_export(spark, book.pipe_export, model_dir), "scores")


def cross_validated_logistic(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Return each obligation's out-of-fold payment probability from 5-fold cross-validation."""
    examples = Book(spark, data_dir).examples
    model_dir = _folder(spark, model_dir)
    return jobs.run_cross_validation(
        examples, OBLIGATION_PAYMENT_TASK, logistic.fit_logistic, model_dir
    )


def random_forest_propensity(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Train a random forest on 70% of the obligations and evaluate it on the rest."""
    examples = Book(spark, data_dir).examples
    model_dir = _folder(spark, model_dir)
    return jobs.run_holdout(
        examples, OBLIGATION_PAYMENT_TASK, trees.fit_random_forest, model_dir
    )


def boosted_trees_propensity(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Train gradient-boosted trees on 70% of the obligations and evaluate them on the rest."""
    examples = Book(spark, data_dir).examples
    model_dir = _folder(spark, model_dir)
    return jobs.run_holdout(
        examples, OBLIGATION_PAYMENT_TASK, trees.fit_boosted_trees, model_dir
    )


def tree_score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature SHAP values for the ``boosted_trees_propensity`` model."""
    split_examples = stratified_split(
        Book(spark, data_dir).examples, OBLIGATION_PAYMENT_TASK
    )
    model = trees.fit_boosted_trees(
        split_examples.filter(split_examples["split_name"] == TRAIN),
        OBLIGATION_PAYMENT_TASK,
    )
    shap_values = with_boosted_tree_shap_values(
        model.with_probability(split_examples), model
    )
    return shap_values.drop(
        *OBLIGATION_PAYMENT_TASK.features, OBLIGATION_PAYMENT_TASK.label, "split_name"
    )


def customer_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a model that predicts whether a customer pays on any obligation."""
    customer_features = features.build_customer_features(Book(spark, data_dir).credited)
    return validation.validate_holdout(
        customer_features, CUSTOMER_PAYMENT_TASK, logistic.fit_logistic
    ).predictions


def next_month_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict payment in the month after the latest cut using a model trained on earlier cuts."""
    book = Book(spark, data_dir)
    examples = features.build_next_month_features(book.cuts, book.raw("payments"))
    return validation.validate_out_of_time(
        examples, NEXT_MONTH_PAYMENT_TASK, logistic.fit_logistic
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by balance, delinquency and product count."""
    return segments.cluster_customers(Book(spark, data_dir).customers)


def _folder(spark: SparkSession, model_dir: str) -> str:
    return model_dir or new_scratch_folder(spark, "models")
