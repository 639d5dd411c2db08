"""Assertion helpers and single-node reference implementations for verifying Spark results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from duebook.queries.sql import expand_placeholders
from duebook.reporting import read_result
from duebook.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Expand a statement's placeholders and run it in DuckDB on the raw tables in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection.execute(expand_placeholders(statement))


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall(), data_dir)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], context: str = ""
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{context}: {len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{context}: {actual_row} instead of {expected_row}"


def assert_reports_match_predictions(
    spark: SparkSession, model_dir: str, test_pdf: pd.DataFrame
) -> None:
    """Assert that the saved confusion matrix and holdout report match the test set predictions."""
    counts = np.zeros((2, 2), int)
    np.add.at(counts, (test_pdf.target_pago, test_pdf.prediction), 1)
    saved_matrix = read_result(spark, model_dir, "confusion_matrix").collect()
    assert sorted(saved_matrix) == [
        (*index, count) for index, count in np.ndenumerate(counts)
    ]

    true_positives = counts.diagonal()
    support = counts.sum(axis=1)
    predicted = counts.sum(axis=0)
    class_metrics = true_positives[:, None] / np.column_stack(
        [predicted.clip(1), support, (support + predicted) / 2]
    )
    overall_metrics = [
        true_positives.sum() / len(test_pdf),
        pairwise_auc(test_pdf.probability, test_pdf.target_pago),
    ]
    expected = [
        *(
            [support[y], *counts[y], *class_metrics[y], *overall_metrics]
            for y in (0, 1)
        ),
        *(
            [
                len(test_pdf),
                *predicted,
                *np.average(class_metrics, 0, w),
                *overall_metrics,
            ]
            for w in (None, support)
        ),
    ]
    report = sorted(read_result(spark, model_dir, "holdout_report").collect())
    assert [row.report_row for row in report] == ["0", "1", "macro", "weighted"]
    np.testing.assert_allclose([row[1:] for row in report], expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(margins).mean() + 1) / 2 if margins.size else math.nan


class NewtonLogisticRegression:
    """Reference class-balanced, L2-regularised logistic regression, solved by Newton's method."""

    def __init__(
        self, rows: pd.DataFrame, features: Sequence[str], label_col: str
    ) -> None:
        self.features = list(features)
        values = rows[self.features].to_numpy(float)
        labels = rows[label_col].to_numpy(int)
        self.means = values.mean(axis=0)
        stddevs = values.std(axis=0)
        self.scales = np.where(stddevs > 0, stddevs, 1)
        design_matrix = self._design(rows)
        weights = len(rows) / (2 * np.bincount(labels)[labels])
        penalty = np.diag([1.0] * len(features) + [0.0])
        self.terms = np.zeros(len(features) + 1)
        for _ in range(50):
            probs = self.probability(rows)
            gradient = (
                design_matrix.T @ (weights * (probs - labels)) + penalty @ self.terms
            )
            hessian = (
                design_matrix.T * (weights * probs * (1 - probs)) @ design_matrix
                + penalty
            )
            self.terms -= np.linalg.solve(hessian, gradient)

    def probability(self, rows: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self._design(rows) @ self.terms / 2)) / 2

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        scaled = (rows[self.features].to_numpy(float) - self.means) / self.scales
        return np.column_stack([scaled, np.ones(len(rows))])


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
