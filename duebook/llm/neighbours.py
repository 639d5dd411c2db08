"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

The index follows Bawa et al., "LSH Forest" (2005), with each tree stored as a sorted array of
random-hyperplane hashes. A query descends every tree to its longest matching prefix, then ascends
all trees together, one bit at a time, until a closer neighbour is unlikely to have been missed.
The stopping criterion is from Aumüller et al., "PUFFINN" (2019).

Vectors are hash-partitioned by id into shards of bounded size, and queries into blocks, so duplicate
embeddings do not cause skew. Each task builds the forest for one shard and searches it for one query
block. Blocks are processed and materialised sequentially, so each pass shuffles a vector only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from duebook.llm.batches import lists_to_matrix, prepare_workers, concat_ranges
from duebook.operators.frames import union_all
from duebook.storage import materialize_with_shuffle_cleanup

_HASH_BITS = 32
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class ForestSearchConfig:
    """Settings for an LSH forest search.

    Each query independently widens its search until every true neighbour has been found with
    probability at least ``recall``. This needs few candidates for clustered vectors and many for
    uniformly distributed ones. A recall of 1 makes the search exhaustive.
    """

    k: int = 5
    recall: float = 0.98
    trees: int = 96
    shard_rows: int = 20_000
    block_rows: int = 20_000
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact cosine similarity
    in double precision, with ties broken by the smaller id. Vectors with the query's dimension and
    a different id are eligible, and all are returned if there are fewer than ``k``. Rows with a
    null id are ignored, as are vectors that are null, zero, or contain a null or non-finite
    component. Duplicate ids are deduplicated by keeping the highest score.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / config.block_rows))
    prepare_workers(vectors.sparkSession)
    query_blocks = (
        queries.filter(_hash_group_id(num_blocks) == block_id)
        for block_id in range(num_blocks)
    )
    return union_all(
        _search_query_block(vectors, block, num_shards, config)
        for block in query_blocks
    )


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    config: ForestSearchConfig = ForestSearchConfig(),
) -> float:
    """Return the recall of ``config`` against an exhaustive search, or 1 if no neighbours exist."""
    exact_df = find_nearest_neighbours(
        vectors, queries, replace(config, recall=1.0, trees=1)
    )
    approx_df = find_nearest_neighbours(vectors, queries, config).withColumn(
        "found", lit(1)
    )
    joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
    hits, total = joined_df.agg(count("found"), count("*")).first()
    return hits / total if total else 1.0


class LshForest:
    """An LSH index with hash keys sorted within each tree and concatenated into one array."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        shape = (trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._size = len(vectors)
        keys = self.hash_strings(vectors).T
        self._rows = np.concatenate(
            [np.argsort(tree_keys).astype(np.int32) for tree_keys in keys]
        )
        keys.sort(axis=1)
        self._keys = keys.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a key per vector and tree: the tree index followed by one bit per hyperplane."""
        vectors = vectors.astype(np.float32)
        keys = np.empty((len(self._planes), len(vectors)), np.int64)
        for tree_index, planes in enumerate(self._planes):
            bits = np.packbits(vectors @ planes > 0, axis=1).view(">u4")[:, 0]
            keys[tree_index] = np.int64(tree_index << _HASH_BITS) | bits
        return keys.T

    def descend(self, query_keys: np.ndarray) -> int:
        """Return the length of the query's longest hash prefix match in any tree."""
        positions = np.searchsorted(self._keys, query_keys)
        adjacent_keys = self._keys.take([positions - 1, positions], mode="clip")
        return _HASH_BITS - int((adjacent_keys ^ query_keys).min()).bit_length()

    def ascend(self, query_keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative mask of visited rows per level, from the deepest match to the roots."""
        visited = np.zeros(self._size, bool)
        # The index range in each tree already covered by deeper levels.
        starts = ends = np.searchsorted(self._keys, query_keys)
        for suffix_bits in range(_HASH_BITS - self.descend(query_keys), _HASH_BITS + 1):
            prefix = query_keys >> suffix_bits
            low, high = np.searchsorted(
                self._keys, [prefix << suffix_bits, prefix + 1 << suffix_bits]
            )
            new_positions = concat_ranges(
                np.append(low, ends), np.append(starts - low, high - ends)
            )
            visited[self._rows[new_positions]] = True
            starts, ends = low, high
            yield visited


class _Vectors:
    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("vec_id")
        values = lists_to_matrix(rows["embedding"], rows["length"][0].as_py())
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.ids = rows["vec_id"].to_numpy()
        self.values = np.ldexp(values, -exponents)
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))


def _search_query_block(
    vectors: DataFrame,
    query_block: DataFrame,
    num_shards: int,
    config: ForestSearchConfig,
) -> DataFrame:
    """Search every shard for a block of queries and materialise the top ``k`` per query."""
    index_df = vectors.withColumns(
        {"shard": _hash_group_id(num_shards), "is_query": lit(False)}
    )
    query_df = query_block.withColumns(
        {"shard": _explode_group_ids(num_shards), "is_query": lit(True)}
    )
    cells = (
        index_df.unionByName(query_df)
        .repartitionById(num_shards, "shard")
        .groupBy("shard", "length")
    )
    candidates_df = cells.applyInArrow(
        lambda cell: _search_cell(cell, config),
        "query_id bigint, vec_id bigint, score double",
    )
    grouped_pairs = candidates_df.repartition("query_id").groupBy("query_id", "vec_id")
    deduplicated_df = grouped_pairs.agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return materialize_with_shuffle_cleanup(
        ranked_df.filter(col("rank") <= config.k), "neighbours"
    )


def _search_cell(cell: pa.Table, config: ForestSearchConfig) -> pa.Table:
    index_rows = cell.filter(pc.invert(cell["is_query"]))
    query_rows = cell.filter(cell["is_query"])
    if not (len(index_rows) and len(query_rows)):
        return _RESULT_SCHEMA.empty_table()
    shard = _Vectors(index_rows)
    queries = _Vectors(query_rows)
    forest = LshForest(shard.values, config.trees, config.seed)
    keys = forest.hash_strings(queries.values)

    results = []
    for query_index, query_id in enumerate(queries.ids):
        ids, scores = _search_forest(
            forest, keys[query_index], shard, queries, query_index, config
        )
        results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))), schema=_RESULT_SCHEMA
    )


def _search_forest(
    forest: LshForest,
    query_keys: np.ndarray,
    shard: _Vectors,
    queries: _Vectors,
    query_index: int,
    config: ForestSearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one query's neighbour ids and cosine scores, ascending until the target recall is met."""
    ids, scores = np.empty(0, np.int64), np.empty(0)
    unscored = shard.ids != queries.ids[query_index]
    kth_score = -np.inf
    for depth, visited in zip(
        range(forest.descend(query_keys), -1, -1),
        forest.ascend(query_keys),
        strict=True,
    ):
        rows = np.flatnonzero(visited & unscored)
        unscored[rows] = False
        # Unlike a matrix product, einsum rounds every row identically, so duplicates tie exactly.
        dot_products = np.einsum(
            "ij,j->i", shard.values.take(rows, axis=0), queries.values[query_index]
        )
        cosines = dot_products / (shard.norms[rows] * queries.norms[query_index])
        if (is_candidate := cosines >= kth_score).any():
            ids = np.append(ids, shard.ids[rows[is_candidate]])
            scores = np.append(scores, cosines[is_candidate])
            ids, scores = _top_k(ids, scores, config.k)
            kth_score = scores.min(initial=np.inf) if len(ids) == config.k else -np.inf
        if _miss_probability(kth_score, depth, config.trees) < 1 - config.recall:
            break
    return ids, scores


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their highest scores, breaking ties by the smaller id."""
    order = np.lexsort((ids, -scores))
    _, first_indices = np.unique(ids[order], return_index=True)
    top_indices = order[np.sort(first_indices)[:k]]
    return ids[top_indices], scores[top_indices]


def _miss_probability(cosine: float, depth: int, trees: int) -> float:
    """Return the probability that a vector at ``cosine`` has no ``depth``-bit prefix match in any tree."""
    bit_collision_prob = 1 - math.acos(max(-1, min(1, cosine))) / math.pi
    return (1 - bit_collision_prob**depth) ** trees


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_nonzero = exists(embedding, lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("bigint"), embedding, size("embedding").alias("length")
    )


def _hash_group_id(num_groups: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_groups)).cast("int")


def _explode_group_ids(num_groups: int) -> Column:
    return explode(sequence(lit(0), lit(num_groups - 1)))
