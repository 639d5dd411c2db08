"""Jaccard similarity self-join on documents' word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are collapsed into one representative, the *leader*.
2. Leaders are shuffled by band hash. Leaders that share a bucket become candidates.
3. In buckets too large for one task, leaders that differ only in n-grams unique to each are also
   collapsed, and those with too few shared n-grams to match are pruned (``jaccard_twins``).
4. Candidates are assigned to tiles and compared on their full n-gram sets (``jaccard_tiles``).
5. Tile-local components are merged into classes using distributed connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from duebook.llm import jaccard_tiles as tiles
from duebook.llm.batches import matrix_to_lists, map_texts
from duebook.llm.jaccard_twins import find_equivalent_docs
from duebook.llm.minhash import LshBanding
from duebook.llm.words import Words
from duebook.operators.joins import salted_join
from duebook.operators.linking import find_connected_components
from duebook.storage import materialize_with_shuffle_cleanup

_SKETCH_TYPE = pa.struct(
    [("digest", pa.binary()), ("size", pa.int64()), ("buckets", pa.list_(pa.int64()))]
)


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity and tiling settings for the Jaccard self-join.

    Two documents are linked if their ``width``-word shingle sets have a Jaccard similarity of at
    least ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. Pairs below the threshold are never linked. The
    remaining settings only affect tiling.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    small_bucket: int = 16
    block_members: int = 512
    block_shingles: int = 250_000

    @property
    def banding(self) -> LshBanding:
        """The LSH band and row counts that achieve the target recall."""
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def similarity_classes(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and link count, ``n_links``.

    A class is a connected component of linked documents, identified by its smallest id. Words are
    not normalized. Texts shorter than ``width`` words link only to texts with the same words, and
    null or blank texts are never linked. Rows with a null id are ignored, and the rest are
    deduplicated by id. Empty input produces empty output.
    """
    members, postings, texts = _generate_candidates(docs, join)
    assignments = tiles.assign_tiles_all_pairs(postings, join)
    components = _merge_components(
        tiles.compare_tiles(assignments, _filter_leaders(members), texts, join)
    )
    return _propagate_to_members(members, components)


def near_duplicate_classes(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` as in ``similarity_classes``, skipping costly link counts.

    Oversized buckets are first compared within each block, which connects most of a near-duplicate
    cluster. Only members outside the bucket's largest class are then compared with all the others.
    """
    members, postings, texts = _generate_candidates(docs, join)
    leaders = _filter_leaders(members)
    oversized_postings = postings.filter(tiles.is_oversized_bucket())
    components = _merge_components(
        tiles.compare_tiles(
            tiles.assign_tiles_within_blocks(postings, join), leaders, texts, join
        )
    )
    if not oversized_postings.isEmpty():
        components = materialize_with_shuffle_cleanup(components, "jaccard-classes")
        initial_roots = leaders.join(components, "leader", "left").select(
            "doc_id", "size", coalesce("root", "doc_id").alias("root")
        )
        assignments = tiles.assign_tiles_across_classes(
            oversized_postings.join(initial_roots, "doc_id"), join
        )
        components = _merge_components(
            components.unionByName(
                tiles.compare_tiles(assignments, leaders, texts, join)
            )
        )
    return _propagate_to_members(members, components).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class from ``near_duplicate_classes``.

    All columns are preserved. Rows with a null id belong to no class and are always kept.
    """
    classes = near_duplicate_classes(docs, join)
    duplicate_ids = classes.filter(col("doc_id") != col("class_id")).select("doc_id")
    rows = _versioned_texts(docs, struct("*").alias("row")).drop("text")
    deduplicated = _deduplicate_by_id(rows).join(duplicate_ids, "doc_id", "left_anti")
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _versioned_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select texts with non-null ids, adding a ``version`` hash to distinguish same-id texts."""
    text = col("text").cast("string")
    columns = (text.alias("text"), xxhash64(text).alias("version"), *extra_columns)
    return docs.select(col("doc_id").cast("bigint"), *columns).dropna(subset="doc_id")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


class _Candidates(NamedTuple):
    """Document-to-leader mapping, shared-bucket postings, and the texts needed for verification."""

    members: DataFrame
    postings: DataFrame
    texts: DataFrame


def _generate_candidates(docs: DataFrame, join: JaccardJoinConfig) -> _Candidates:
    texts = _versioned_texts(docs)
    members = materialize_with_shuffle_cleanup(
        _collapse_exact_duplicates(_compute_sketches(texts, join)), "jaccard-members"
    )
    postings = tiles.build_shared_postings(_filter_leaders(members), join)
    if postings.filter(tiles.is_oversized_bucket()).isEmpty():
        return _Candidates(members, postings, texts)

    # Oversized buckets need several passes, so filter first to avoid reshuffling the whole corpus.
    candidate_ids = postings.select("doc_id").distinct()
    texts = materialize_with_shuffle_cleanup(
        texts.join(candidate_ids, "doc_id", "left_semi"), "jaccard-texts"
    )
    equivalent_docs = find_equivalent_docs(
        postings, _filter_leaders(members), texts, join.width
    )
    members = materialize_with_shuffle_cleanup(
        _collapse_equivalent_docs(members, equivalent_docs, join.threshold),
        "jaccard-members",
    )
    remaining_leaders = _filter_leaders(members).join(
        candidate_ids, "doc_id", "left_semi"
    )
    return _Candidates(
        members, tiles.build_shared_postings(remaining_leaders, join), texts
    )


def _compute_sketches(texts: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Compute the size, 128-bit digest and band hashes of each document's n-gram set."""
    banding = join.banding

    def sketch_batch(column: pa.Array) -> pa.Array:
        shingle_sets = Words.of(column).shingle_sets(join.width)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        buckets = matrix_to_lists(banding.keys(shingle_sets))
        return pa.StructArray.from_arrays(
            [digests, sizes, buckets], fields=list(_SKETCH_TYPE)
        )

    with_sketches = texts.withColumn(
        "sketch", map_texts(sketch_batch, _SKETCH_TYPE, col("text"))
    )
    sketches = _deduplicate_by_id(with_sketches.select("doc_id", "version", "sketch.*"))
    return materialize_with_shuffle_cleanup(sketches, "jaccard-sketches")


def _collapse_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Group identical n-gram sets, adding each document's ``leader`` and group size (``copies``).

    ``own_class`` and ``own_links`` are the fallback result when the leader has no other links.
    """
    duplicate_groups = (
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    leader = coalesce("leader", "doc_id")
    copies = coalesce("copies", lit(1))
    group_columns = {
        "leader": leader,
        "copies": copies,
        "own_class": leader,
        "own_links": copies - 1,
        "can_link": col("size") > 0,
    }
    joined = salted_join(sketches, duplicate_groups, ["digest"], spread_by="doc_id")
    return joined.withColumns(group_columns).drop("digest")


def _collapse_equivalent_docs(
    members: DataFrame, equivalent_docs: DataFrame, threshold: float
) -> DataFrame:
    """Assign equivalent documents one leader. Unlike exact duplicates, they may be unlinked."""
    are_linked = col("twin_similarity") >= threshold
    updates = {
        "leader": col("first_twin"),
        "copies": col("twin_copies"),
        "own_class": when(are_linked, col("first_twin")),
        "own_links": when(are_linked, col("twin_copies") - 1),
        "can_link": col("best_similarity") >= threshold,
    }
    return (
        salted_join(members, equivalent_docs, ["leader"], spread_by="doc_id")
        .withColumns({name: coalesce(update, name) for name, update in updates.items()})
        .select(members.columns)
    )


def _filter_leaders(members: DataFrame) -> DataFrame:
    return members.filter((col("doc_id") == col("leader")) & col("can_link"))


def _merge_components(tile_results: DataFrame) -> DataFrame:
    """Merge tile results into a final ``root`` and total ``links`` for each linked ``leader``."""
    edges = (
        tile_results.filter(col("leader") > col("root"))
        .select("leader", "root")
        .distinct()
    )
    roots = find_connected_components(edges.toDF("node", "parent")).toDF(
        "leader", "root"
    )
    link_counts = tile_results.groupBy("leader").agg(F.sum("links").alias("links"))
    return link_counts.join(roots, "leader", "left").withColumn(
        "root", coalesce("root", "leader")
    )


def _propagate_to_members(members: DataFrame, components: DataFrame) -> DataFrame:
    return salted_join(members, components, ["leader"], spread_by="doc_id").select(
        "doc_id",
        coalesce("root", "own_class").alias("class_id"),
        (col("own_links") + coalesce("links", lit(0))).alias("n_links"),
    )
