"""Feature standardisation and balanced class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from duebook.models.features import Task
from duebook.operators.frames import create_small_dataframe


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and population standard deviations, reusable for scaling new data.

    MLlib's ``StandardScaler`` uses the sample standard deviation instead.
    """

    means: Mapping[str, float]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute feature statistics in one pass. Constant features get a scale of 1."""
        return cls.from_moments(
            features, df.agg(*map(_mean_and_stddev, features)).first()
        )

    @classmethod
    def from_moments(
        cls, features: Sequence[str], moments: Sequence[Sequence[float]]
    ) -> Scaler:
        """Build a scaler from one (mean, scale) pair per feature."""
        means, scales = zip(*moments, strict=True)
        return cls(dict(zip(features, means)), dict(zip(features, scales)))

    def scaled(self, feature: str) -> Column:
        """Return the feature's z-score."""
        return (col(feature).cast("double") - self.means[feature]) / self.scales[
            feature
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        rows = [(name, mean, self.scales[name]) for name, mean in self.means.items()]
        schema = "feature string, feature_mean double, feature_scale double"
        return create_small_dataframe(spark, rows, schema)


def count_classes(df: DataFrame, label_col: str, at_least: int = 0) -> tuple[int, int]:
    """Count rows labelled 0 and 1, raising ``ValueError`` if either count is below ``at_least``."""
    return _validate_class_counts(
        label_col, df.agg(*_class_counts(label_col)).first(), at_least
    )


def count_classes_and_fit_scaler(
    df: DataFrame, task: Task, at_least: int = 0
) -> tuple[tuple[int, int], Scaler]:
    """Compute the results of ``count_classes`` and ``Scaler.fit`` in a single pass."""
    stats = df.agg(
        *_class_counts(task.label), *map(_mean_and_stddev, task.features)
    ).first()
    class_counts = _validate_class_counts(task.label, stats[:2], at_least)
    return class_counts, Scaler.from_moments(task.features, stats[2:])


def balanced_class_weight(label_col: str, class_counts: tuple[int, int]) -> Column:
    """Return sample weights that sum to the row count and give both classes equal total weight."""
    class_count = when(col(label_col) == 1, class_counts[1]).otherwise(class_counts[0])
    return try_divide(lit(sum(class_counts) / 2), class_count)


def scale_and_weight(examples: DataFrame, task: Task) -> tuple[DataFrame, Scaler]:
    """Standardise the features as ``z_<feature>`` and add ``weight``. Also returns the scaler."""
    class_counts, scaler = count_classes_and_fit_scaler(examples, task)
    weight = balanced_class_weight(task.label, class_counts)
    scaled_features = [scaler.scaled(name).alias(f"z_{name}") for name in task.features]
    return (
        examples.select(
            *task.key, task.label, *scaled_features, weight.alias("weight")
        ),
        scaler,
    )


def _mean_and_stddev(feature: str) -> Column:
    value = col(feature).cast("double")
    # Compare min and max because rounding can give a constant feature a tiny non-zero stddev.
    has_variance = F.min(value) < F.max(value)
    constant_stats = array(F.min(value), lit(1.0))
    return when(has_variance, array(avg(value), stddev_pop(value))).otherwise(
        constant_stats
    )


def _class_counts(label_col: str) -> list[Column]:
    return [count_if(col(label_col) == value) for value in (0, 1)]


def _validate_class_counts(
    label_col: str, class_counts: Sequence[int], at_least: int
) -> tuple[int, int]:
    negatives, positives = class_counts
    if min(class_counts) < at_least:
        raise ValueError(
            f"each class of {label_col} needs at least {at_least} rows, "
            f"but there are {negatives} negative and {positives} positive"
        )
    return negatives, positives
