"""Shared training utilities: deterministic sampling and the Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

_SAMPLE_HASH_COLUMN = "_draw"


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> pa.Table:
    """Collect up to ``limit`` rows, selected and ordered by a hash of ``keys``.

    The sample is independent of partitioning. The input is scanned twice. Rows are prefiltered by
    hash, so tasks emit only about twice ``limit`` rows in total.
    """
    hashed = df.withColumn(
        _SAMPLE_HASH_COLUMN, shiftrightunsigned(xxhash64(*keys), 11) / (1 << 53)
    )
    fraction = (2 * limit + 100) / max(1, df.count())
    sampled = (
        hashed.filter(col(_SAMPLE_HASH_COLUMN) <= fraction)
        .orderBy(_SAMPLE_HASH_COLUMN)
        .limit(limit)
    )
    return sampled.drop(_SAMPLE_HASH_COLUMN).toArrow()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each weight array."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
