"""Reproducible stratified train/test splits and folds with exact class counts.

Rows are ordered by a hash of their key and the seed, so assignments are independent of partitioning
and task retries. ``sampleBy`` guarantees neither this nor exact sample sizes.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from duebook.models.features import Task
from duebook.models.scaling import count_classes
from duebook.operators.ordering import with_global_row_number

# Default seed for all random operations, and the fraction of rows held out for testing.
SEED = 42
TEST_FRACTION = 0.3

TRAIN = "train"
TEST = "test"

_RANDOM_RANK = "_draw"


def compute_train_sizes(
    class_counts: tuple[int, int], test_share: float = TEST_FRACTION
) -> tuple[int, int]:
    """Return proportional training row counts per class, using the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    total_rows = sum(class_counts)
    train_size = total_rows - math.ceil(total_rows * Fraction(str(test_share)))
    # With two classes, largest remainder is rounding to the nearest integer; ties go to label 0.
    train_negatives = math.floor(
        Fraction(train_size * class_counts[0], total_rows) + Fraction(1, 2)
    )
    return train_negatives, train_size - train_negatives


def stratified_split(
    examples: DataFrame, task: Task, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` (train or test), stratified by label. The rows are checkpointed."""
    ranked_df, class_counts = _rank_randomly_by_class(examples, task, seed, at_least=2)
    train_negatives, train_positives = compute_train_sizes(class_counts, test_share)
    max_train_rank = when(col(task.label) == 0, train_negatives).otherwise(
        class_counts[0] + train_positives
    )
    split_name = when(col(_RANDOM_RANK) <= max_train_rank, TRAIN).otherwise(TEST)
    return ranked_df.withColumn("split_name", split_name).drop(_RANDOM_RANK)


def stratified_folds(
    examples: DataFrame, task: Task, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``, stratified by label. The rows are checkpointed."""
    ranked_df, _ = _rank_randomly_by_class(examples, task, seed, at_least=folds)
    return ranked_df.withColumn("fold", (col(_RANDOM_RANK) % folds).cast("int")).drop(
        _RANDOM_RANK
    )


def _rank_randomly_by_class(
    examples: DataFrame, task: Task, seed: int, at_least: int
) -> tuple[DataFrame, tuple[int, int]]:
    """Assign global row numbers, negatives first, in pseudo-random order within each class."""
    key_hash = xxhash64(lit(seed), *task.key)
    ranked_df, _ = with_global_row_number(
        examples, _RANDOM_RANK, task.label, key_hash, *task.key
    )
    return ranked_df, count_classes(ranked_df, task.label, at_least)
