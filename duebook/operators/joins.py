"""Many-to-one joins that use salting to handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from duebook.operators.frames import create_small_dataframe, quoted
from duebook.session import is_small, shuffle_partitions

_KEY_HASH = "_key_hash"
_SALT_COUNT = "_salts"
_SALT = "_salt"

# Fraction of rows sampled to detect hot keys. It affects partitioning only, never the join result.
_SAMPLE_SHARE = 0.02
_MAX_HOT_KEYS = 1_000

# (key hash, salt count) pairs for keys that would overload a single task.
HotKeys = list[tuple[int, int]]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str = "row_id",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have one row per key. Null keys never match.

    Rows with hot keys are salted by a hash of the ``spread_by`` column, which is deterministic
    across task retries, and their lookup rows are replicated once per salt. Detecting hot keys
    triggers an eager scan of the join keys unless the table is small. If ``rows`` is expensive to
    compute, pass ``hot_keys`` from a cheaper table with the same keys.

    Adaptive query execution handles any remaining skew, but only if both sides read directly from
    a shuffle. Adding the key hash to the join keys ensures this by preventing Spark from reusing
    the partitioning of an aggregated ``lookup``. Neither side has a broadcast hint.
    """
    key_hash = xxhash64(*join_keys)
    row_hash = xxhash64(rows[spread_by])
    left, right = rows.withColumn(_KEY_HASH, key_hash), lookup.withColumn(
        _KEY_HASH, key_hash
    )
    temp_cols = [_KEY_HASH]

    if hot_keys is None:
        hot_keys = find_hot_keys(rows, join_keys)
    if hot_keys:
        salt_counts = create_small_dataframe(
            rows.sparkSession, hot_keys, f"{_KEY_HASH} bigint, {_SALT_COUNT} bigint"
        )
        left, right = (
            side.join(broadcast(salt_counts), _KEY_HASH, "left")
            for side in (left, right)
        )
        num_salts = coalesce(_SALT_COUNT, lit(1))
        left = left.withColumn(_SALT, pmod(row_hash, num_salts)).drop(_SALT_COUNT)
        right = right.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1))).drop(
            _SALT_COUNT
        )
        temp_cols.append(_SALT)

    joined = left.join(right, [*temp_cols, *join_keys], how).drop(*temp_cols)
    return joined.select(*map(quoted, dict.fromkeys([*rows.columns, *joined.columns])))


def find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> HotKeys:
    """Find keys exceeding the average partition size, with one salt per partition needed."""
    return find_hot_keys_per_join(rows, join_keys)[0]


def find_hot_keys_per_join(rows: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Find the hot keys for several sets of join keys in a single scan of ``rows``."""
    hashes = rows.select(
        *(xxhash64(*keys).alias(f"key_{n}") for n, keys in enumerate(key_sets))
    )
    if is_small(hashes):
        return [[] for _ in key_sets]
    sketches = (
        expr(f"approx_top_k({name}, {_MAX_HOT_KEYS})") for name in hashes.columns
    )
    sample_size, *top_k_per_join = (
        hashes.sample(_SAMPLE_SHARE, seed=0).agg(count("*"), *sketches).first()
    )
    partition_size = max(1, sample_size / shuffle_partitions(rows.sparkSession))
    return [
        [(key, math.ceil(n / partition_size)) for key, n in top_k if n > partition_size]
        for top_k in top_k_per_join
    ]
