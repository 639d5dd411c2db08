"""Class-balanced tree ensembles for modelling non-linear relationships."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from duebook.models.features import Task
from duebook.models.scaling import balanced_class_weight, count_classes
from duebook.models.splits import SEED
from duebook.storage import checkpoint

# Minimum fraction of the total training weight per leaf, to limit overfitting on small
# portfolios.
_MIN_LEAF_FRACTION = 0.02


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib ensemble and its feature names."""

    ensemble: RandomForestClassificationModel | GBTClassificationModel
    features: Sequence[str]

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability``. All features must be non-null."""
        scored_df = self.ensemble.transform(
            df.withColumn("features", feature_vector(self.features))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("probability")
        )


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble the feature columns into an MLlib vector."""
    return array_to_vector(array(*features).cast("array<double>"))


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort within partitions by ``key_cols``, then checkpoint.

    MLlib seeds its sampling per partition, so reproducible training requires deterministic
    partitioning and row order as well as a fixed seed.
    """
    # A few partitions for thousands of rows, about a thousand for a billion.
    num_partitions = 1 + math.isqrt(row_count) // 32
    return checkpoint(
        df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )


def fit_random_forest(
    training: DataFrame, task: Task, trees: int = 60, depth: int = 5, seed: int = SEED
) -> TreeModel:
    """Fit a random forest. Trees are trained in parallel, with one pass over the data per level."""
    return _fit(
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
        training,
        task,
    )


def fit_boosted_trees(
    training: DataFrame,
    task: Task,
    trees: int = 20,
    depth: int = 2,
    learning_rate: float = 0.15,
    seed: int = SEED,
) -> TreeModel:
    """Fit gradient-boosted trees. Training is sequential, so the default is a few shallow trees."""
    estimator = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=learning_rate, seed=seed
    )
    return _fit(estimator, training, task)


def _fit(
    estimator: RandomForestClassifier | GBTClassifier, training: DataFrame, task: Task
) -> TreeModel:
    class_counts = count_classes(training, task.label, at_least=1)
    instances = repartition_deterministically(
        training, task.key, sum(class_counts)
    ).select(
        feature_vector(task.features).alias("features"),
        col(task.label).alias("label"),
        balanced_class_weight(task.label, class_counts).alias("weight"),
    )
    estimator.setParams(weightCol="weight", minWeightFractionPerNode=_MIN_LEAF_FRACTION)
    return TreeModel(estimator.fit(instances), task.features)
