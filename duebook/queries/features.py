"""Model inputs: labels, features, train/test splits and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.models import diagnostics, features, splits
from duebook.models.features import OBLIGATION_PAYMENT_TASK
from duebook.models.scaling import Scaler, scale_and_weight
from duebook.operators.frames import cast_decimals_to_double
from duebook.operators.obligations import AMOUNTS
from duebook.queries.book import Book
from duebook.storage import checkpoint


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four features and the payment label for each obligation."""
    return cast_decimals_to_double(features.model_input(Book(spark, data_dir).profiled))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the payment label."""
    return features.label_distribution(
        features.model_input(Book(spark, data_dir).profiled)
    )


def customer_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each obligation was paid and whether its customer paid on any obligation."""
    book = Book(spark, data_dir)
    return features.build_customer_labels(book.obligations, book.totals)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 split of complete examples, exactly stratified by label."""
    split_examples = splits.stratified_split(
        Book(spark, data_dir).examples, OBLIGATION_PAYMENT_TASK
    )
    return split_examples.select("row_id", "target_pago", "split_name")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and population standard deviation over complete examples."""
    return Scaler.fit(
        Book(spark, data_dir).examples, OBLIGATION_PAYMENT_TASK.features
    ).to_frame(spark)


def scale_and_weight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features, add balanced class weights and save the scaler for use on new data."""
    book = Book(spark, data_dir)
    scaled_examples, scaler = scale_and_weight(
        checkpoint(book.examples), OBLIGATION_PAYMENT_TASK
    )
    book.store(scaler.to_frame(spark), "scaler")
    return scaled_examples


def rolling_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time rolling payment features for each account and cut."""
    book = Book(spark, data_dir)
    account_cuts = book.cuts.select("cuenta", "fecha_corte")
    return cast_decimals_to_double(
        features.with_rolling_features(account_cuts, book.raw("payments"))
    )


def feature_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for target leakage using each candidate feature's univariate predictive power."""
    labeled = features.with_payment_label(Book(spark, data_dir).profiled)
    candidate_features = [*OBLIGATION_PAYMENT_TASK.features, "total_pagos", "num_pagos"]
    return diagnostics.check_target_leakage(
        labeled, candidate_features, OBLIGATION_PAYMENT_TASK.label
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of account features against the first cut."""
    book = Book(spark, data_dir)
    cut_features = book.store(book.cuts.select("fecha_corte", *AMOUNTS), "cut-features")
    return diagnostics.feature_drift(cut_features, AMOUNTS)
