import math

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.corpus import read_corpus_table
from duebook.llm.neighbours import (
    ForestSearchConfig,
    LshForest,
    measure_recall,
    find_nearest_neighbours,
)
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import add_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    nearest_pairs = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:k]
    }
    return nearest_pairs, similarities


def assert_search_recall(result_df, vectors, query_ids):
    rows, (expected_pairs, similarities) = sorted(result_df.collect()), brute_force_knn(
        vectors, query_ids
    )
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    for row in rows:
        assert row.score == pytest.approx(
            similarities[row.query_id, row.vec_id], abs=1e-12
        )
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(expected_pairs)


def test_query_meets_recall_target(spark, sample_dir):
    rows = sorted(read_corpus_table(spark, sample_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    result_df = queries.neighbour_search(spark, sample_dir)
    assert_search_recall(result_df, vectors, range(0, len(rows), 50))


def test_recall_is_preserved_across_shards_and_blocks(spread_spark):
    vectors = np.random.default_rng(1).normal(size=(3_000, 24))
    embeddings_df = create_small_dataframe(
        spread_spark, enumerate(vectors.tolist()), SCHEMA
    )
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    config = ForestSearchConfig(shard_rows=1_000, block_rows=100)
    assert_search_recall(
        find_nearest_neighbours(embeddings_df, queries_df, config),
        vectors,
        range(0, 3_000, 20),
    )
    assert (
        measure_recall(
            embeddings_df, queries_df, ForestSearchConfig(recall=0.3, trees=4)
        )
        < 0.9
    )


@pytest.mark.parametrize("noise", [0, 1e-3])
def test_duplicate_cluster_does_not_degrade_recall_for_other_queries(spark, noise):
    vectors = np.random.default_rng(4).normal(size=(9_000, 64))
    vectors[::3] = vectors[0] + noise * vectors[::3]
    embeddings_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    rows = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0")
    ).collect()
    actual_pairs = {(row.query_id, row.vec_id) for row in rows}

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    duplicate_hits, other_hits = [], []
    for query_id in range(0, 9_000, 50):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        hits = other_hits if query_id % 3 else duplicate_hits
        hits += [
            (query_id, vec_id) in actual_pairs
            for vec_id in np.argsort(-similarities, kind="stable")[:5]
        ]
    assert np.mean(duplicate_hits) == 1
    assert np.mean(other_hits) >= 0.95


def test_ascend_visits_similar_vectors_first():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(500, 32)), 6, axis=0)
    vectors += rng.normal(0, 0.1, vectors.shape)
    forest = LshForest(vectors, trees=16, seed=0)
    query_hashes = forest.hash_strings(vectors[:1])[0]
    candidate_masks = [mask.copy() for mask in forest.ascend(query_hashes)]
    assert forest.descend(query_hashes) == 32 and candidate_masks[-1].all()
    assert next(mask for mask in candidate_masks if mask[:6].all()).sum() < 30


def test_each_level_selects_exactly_the_rows_with_matching_hash_prefix():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(800, 16))
    forest = LshForest(vectors, trees=5, seed=0)
    query_hashes = forest.hash_strings(rng.normal(size=(1, 16)))[0]
    xor_distances = (forest.hash_strings(vectors) ^ query_hashes).min(axis=1)
    for suffix_bits, mask in enumerate(
        forest.ascend(query_hashes), 32 - forest.descend(query_hashes)
    ):
        assert (mask == (xor_distances >> suffix_bits == 0)).all()


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [0.3, 0.1]),
        *((n, [0.3, 0.1]) for n in [10, *range(10, 99)]),
    ]
    rows += [(200, [1e300, 0.0, 0.0]), (201, [-1e-300, 0.0, 0.0]), (202, [1.0])]
    embeddings_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "score", "shard", "length"
    )
    queries_df = embeddings_df.filter(
        "vec_id < 6 or vec_id in (12, 200, 202) or vec_id is null"
    )
    neighbours = sorted(
        find_nearest_neighbours(
            embeddings_df, queries_df, ForestSearchConfig(shard_rows=30)
        ).collect()
    )
    expected_ties = [
        (12, rank, vec_id) for rank, vec_id in enumerate([10, 11, 13, 14, 15], 1)
    ]
    assert [row[:3] for row in neighbours] == [*expected_ties, (200, 1, 201)]
    assert neighbours[-1].score == -1
    assert find_nearest_neighbours(embeddings_df.limit(0), queries_df).collect() == []
