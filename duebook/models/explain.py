"""SHAP values: each feature's contribution to the difference between a row's score and the mean.

The input DataFrame is also the background dataset, so ``base_score`` is its mean score and a row's
SHAP values sum to its score minus ``base_score``, in log-odds.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    lit,
    pandas_udf,
    struct,
    when,
)

from duebook.models.scaling import Scaler
from duebook.models.scorecard import Scorecard
from duebook.models.trees import TreeModel
from duebook.storage import new_scratch_folder


def with_scorecard_shap_values(df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add ``base_score``, ``shap_<feature>`` and ``main_driver`` for a linear scorecard.

    All features must be non-null. The input is scanned twice.
    """
    weights = {name: float(value) for name, value in scorecard.coefficients.items()}
    means = {
        name: lit(mean).cast("double")
        for name, mean in Scaler.fit(df, list(weights)).means.items()
    }
    base_score = sum(
        (means[name] * weights[name] for name in weights),
        lit(float(scorecard.intercept)),
    )
    shap_columns = {
        f"shap_{name}": (col(name) - means[name]) * weights[name] for name in weights
    }
    shap_df = df.withColumns({"base_score": base_score, **shap_columns})
    return shap_df.withColumn("main_driver", _top_contributing_feature(list(weights)))


def with_boosted_tree_shap_values(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add exact ``base_score``, ``shap_<feature>`` and ``main_driver`` values for boosted trees.

    Each leaf defines one interval per feature, so its contribution depends only on the row's
    pattern: the set of features within those intervals. The first pass counts rows by leaf and
    pattern to build a small lookup table of SHAP values. The second pass sums the matching entries
    for each row. The cost is linear in the row count, with no sampling or pairwise comparisons.
    """
    features = list(model.features)
    leaves = _read_leaves(df.sparkSession, model)
    encode_patterns = _make_pattern_encoder(leaves)
    base_score, shap_table = _build_shapley_table(
        leaves, _compute_pattern_frequencies(df.select(features), leaves)
    )

    @pandas_udf(", ".join(f"shap_{name} double" for name in features))
    def compute_shap_values(batch: pd.DataFrame) -> pd.DataFrame:
        leaf_contributions = (
            lookup[patterns]
            for lookup, patterns in zip(shap_table, encode_patterns(batch))
        )
        return pd.DataFrame(sum(leaf_contributions))

    return (
        df.withColumns(
            {
                "base_score": lit(base_score),
                "shap": compute_shap_values(struct(*features)),
            }
        )
        .select(*df.columns, "base_score", "shap.*")
        .withColumn("main_driver", _top_contributing_feature(features))
    )


@dataclass(frozen=True)
class _Leaf:
    """A leaf that adds ``log_odds`` to the score if ``above < x <= up_to`` for every feature."""

    above: np.ndarray
    up_to: np.ndarray
    log_odds: float


def _read_leaves(spark: SparkSession, model: TreeModel) -> list[_Leaf]:
    """Return the leaves of all trees. PySpark exposes tree nodes only through the saved model."""
    model_path = new_scratch_folder(spark, "boosted-trees")
    model.ensemble.save(model_path)
    node_rows = spark.read.parquet(posixpath.join(model_path, "data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    weights = model.ensemble.treeWeights
    feature_indices = np.arange(len(model.features))

    def iter_leaves(
        tree_id: int, node_id: int, lower: np.ndarray, upper: np.ndarray
    ) -> Iterator[_Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            # MLlib's boosting margin is half the log-odds.
            yield _Leaf(lower, upper, 2 * weights[tree_id] * node.prediction)
            return
        is_split_feature = feature_indices == node.split.featureIndex
        (threshold,) = node.split.leftCategoriesOrThreshold
        yield from iter_leaves(
            tree_id, node.leftChild, lower, np.where(is_split_feature, threshold, upper)
        )
        yield from iter_leaves(
            tree_id,
            node.rightChild,
            np.where(is_split_feature, threshold, lower),
            upper,
        )

    root_bounds = np.full(len(feature_indices), -np.inf), np.full(
        len(feature_indices), np.inf
    )
    return [
        leaf
        for tree_id in range(len(weights))
        for leaf in iter_leaves(tree_id, 0, *root_bounds)
    ]


def _make_pattern_encoder(
    leaves: Sequence[_Leaf],
) -> Callable[[pd.DataFrame], Iterator[np.ndarray]]:
    """Return a function that yields, for each leaf, the pattern bitmask of every row in a batch.

    The closure captures only NumPy arrays, so executors can run it without this package installed.
    """
    leaf_bounds = [(leaf.above, leaf.up_to) for leaf in leaves]

    def encode_patterns(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        values = batch.to_numpy(dtype=float)
        bits = 1 << np.arange(values.shape[1])
        for lower, upper in leaf_bounds:
            yield ((values > lower) & (values <= upper)) @ bits

    return encode_patterns


def _compute_pattern_frequencies(
    features_df: DataFrame, leaves: Sequence[_Leaf]
) -> np.ndarray:
    """Return the fraction of rows with each pattern, indexed by leaf and pattern."""
    encode_patterns = _make_pattern_encoder(leaves)
    num_patterns = 1 << len(features_df.columns)

    def count_patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch_counts = [
                np.bincount(patterns, minlength=num_patterns)
                for patterns in encode_patterns(batch)
            ]
            yield pd.DataFrame(
                {
                    "cell": np.arange(np.size(batch_counts)),
                    "rows": np.ravel(batch_counts),
                }
            )

    counts = np.zeros((len(leaves), num_patterns))
    counts_df = (
        features_df.mapInPandas(count_patterns, "cell bigint, rows bigint")
        .groupBy("cell")
        .sum("rows")
    )
    for flat_index, row_count in counts_df.collect():
        counts.flat[flat_index] = row_count
    return counts / max(counts[0].sum(), 1)


def _build_shapley_table(
    leaves: Sequence[_Leaf], frequencies: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score and the SHAP values indexed by leaf, pattern and feature."""
    num_features = len(leaves[0].above)
    masks = np.arange(1 << num_features)
    full_mask = masks[-1]
    log_odds = np.array([leaf.log_odds for leaf in leaves])

    def coalition_value(coalition: int) -> np.ndarray:
        """Return the expected output by leaf and pattern, marginalising non-coalition features."""
        background_fraction = frequencies[:, (masks | coalition) == full_mask].sum(
            axis=1
        )
        return np.outer(
            log_odds * background_fraction, (masks & coalition) == coalition
        )

    shap_table = np.zeros((len(leaves), len(masks), num_features))
    for feature in range(num_features):
        bit = 1 << feature
        for coalition in masks[(masks & bit) == 0].tolist():
            inverse_weight = num_features * math.comb(
                num_features - 1, coalition.bit_count()
            )
            shap_table[:, :, feature] += (
                coalition_value(coalition | bit) - coalition_value(coalition)
            ) / inverse_weight
    return float(log_odds @ frequencies[:, full_mask]), shap_table


def _top_contributing_feature(features: Sequence[str]) -> Column:
    """Return the feature with the largest absolute SHAP value, taking the first on a tie."""
    magnitudes = {name: F.abs(f"shap_{name}") for name in features}
    max_magnitude = array_max(array(*magnitudes.values()))
    return coalesce(
        *(
            when(magnitude == max_magnitude, name)
            for name, magnitude in magnitudes.items()
        )
    )
