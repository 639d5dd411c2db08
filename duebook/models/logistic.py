"""Class-balanced, L2-regularised logistic regression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from duebook.functions.numbers import sigmoid
from duebook.models.features import Task
from duebook.models.scaling import (
    Scaler,
    balanced_class_weight,
    count_classes_and_fit_scaler,
)
from duebook.operators.frames import create_small_dataframe

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression coefficients for standardised features, with the fitted scaler."""

    scaler: Scaler
    coefficients: Mapping[str, float]
    intercept: float

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability``, which is null if any feature is null."""
        terms = (
            self.scaler.scaled(name) * value
            for name, value in self.coefficients.items()
        )
        return df.withColumn("probability", sigmoid(sum(terms, lit(self.intercept))))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per term."""
        rows = [
            (name, value, self.scaler.means[name], self.scaler.scales[name])
            for name, value in self.coefficients.items()
        ]
        schema = (
            "term string, coefficient double, feature_mean double, feature_scale double"
        )
        return create_small_dataframe(
            spark, [*rows, (INTERCEPT, self.intercept, None, None)], schema
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LogisticModel:
        """Restore a model from the output of ``to_frame``."""
        terms = {row.term: row for row in df.collect()}
        intercept = terms.pop(INTERCEPT).coefficient
        scaler = Scaler(
            {name: row.feature_mean for name, row in terms.items()},
            {name: row.feature_scale for name, row in terms.items()},
        )
        return cls(
            scaler, {name: row.coefficient for name, row in terms.items()}, intercept
        )


def fit_logistic(
    training: DataFrame, task: Task, penalty: float = 1.0, max_iterations: int = 1000
) -> LogisticModel:
    """Fit a logistic regression with balanced class weights and L2 regularisation.

    Minimises the weighted sum of log losses plus ``penalty`` / 2 times the squared coefficient
    norm. The intercept is not penalised. Scaling statistics and class weights are computed from
    ``training``, which is scanned twice and should be checkpointed.
    """
    class_counts, scaler = count_classes_and_fit_scaler(training, task, at_least=1)
    instances = training.select(
        array_to_vector(array(*map(scaler.scaled, task.features))).alias("features"),
        col(task.label).alias("label"),
        balanced_class_weight(task.label, class_counts).alias("weight"),
    )
    model = LogisticRegression(
        weightCol="weight",
        # MLlib averages the loss over the total weight, so the penalty is divided by it as well.
        regParam=penalty / sum(class_counts),
        standardization=False,
        family="binomial",
        maxIter=max_iterations,
        tol=1e-12,
    ).fit(instances)
    coefficients = dict(
        zip(task.features, model.coefficients.toArray().tolist(), strict=True)
    )
    return LogisticModel(scaler, coefficients, model.intercept)
