"""Exact n-gram set comparison of MinHash bucket members, in tiles of bounded size.

A *posting* maps a document to a bucket, and an *assignment* maps it to one side of a tile. Each
tile emits a link count and a local component root per member instead of individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from duebook.llm.batches import lists_to_matrix, map_to_rows, iter_rows, split_batches
from duebook.llm.words import Words, distinct
from duebook.operators.joins import salted_join
from duebook.operators.ordering import RANGE_PARTITION_ID, one_slice_per_task
from duebook.session import shuffle_partitions
from duebook.storage import materialize_with_shuffle_cleanup

if TYPE_CHECKING:
    from duebook.llm.jaccard import JaccardJoinConfig

_TILE_KEYS = ["bucket", "left_block", "right_block"]
# Membership matrices are multiplied in chunks of this many cells.
_MAX_CHUNK_CELLS = 1 << 20


def build_shared_postings(leaders: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Return postings for multi-member buckets, with their ``members`` and ``blocks`` counts."""
    postings = leaders.select(
        "doc_id", "size", posexplode("buckets").alias("band", "bucket")
    )
    num_blocks = _num_blocks(count("*"), F.sum("size"), join)
    buckets = (
        postings.groupBy("bucket")
        .agg(count("*").alias("members"), num_blocks.alias("blocks"))
        .filter(col("members") > 1)
    )
    shared_postings = salted_join(
        postings.drop("size"), buckets, ["bucket"], "inner", spread_by="doc_id"
    )
    return materialize_with_shuffle_cleanup(shared_postings, "jaccard-buckets")


def is_oversized_bucket() -> Column:
    """Return a predicate for postings whose bucket is too large for one tile."""
    return col("blocks") > 1


def assign_tiles_all_pairs(postings: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    """Assign tiles so that every pair of members in a bucket is compared."""
    return _assign_tiles(postings, join, _all_block_ids(col("blocks")))


def assign_tiles_within_blocks(
    postings: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Assign tiles so that members of an oversized bucket are compared only within their block.

    Every band is treated as band 0, so a link is emitted by every tile that finds it.
    """
    paired_blocks = array(_hash_block_id(col("blocks")))
    return _assign_tiles(postings.withColumn("band", lit(0)), join, paired_blocks)


def assign_tiles_across_classes(
    postings: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Tile all pairs except those in a bucket's largest class. Requires ``root`` and ``size``."""
    classes = postings.groupBy("bucket", "root").agg(
        count("*").alias("members"), F.sum("size").alias("shingles")
    )
    main_class = F.max(struct("members", "root", "shingles"))
    other_totals = (
        F.sum("members") - main_class["members"],
        F.sum("shingles") - main_class["shingles"],
    )
    buckets = classes.groupBy("bucket").agg(
        main_class["root"].alias("main_root"),
        _num_blocks(main_class["members"], main_class["shingles"], join).alias(
            "main_blocks"
        ),
        _num_blocks(*other_totals, join).alias("other_blocks"),
    )
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    mixed_postings = salted_join(
        postings,
        buckets.filter(other_blocks > 0),
        ["bucket"],
        "inner",
        spread_by="doc_id",
    )
    in_main_class = col("root") == col("main_root")
    block_id = when(
        in_main_class, other_blocks + _hash_block_id(main_blocks)
    ).otherwise(_hash_block_id(other_blocks))
    return _assign_block_tiles(
        mixed_postings,
        block_id,
        _all_block_ids(
            when(in_main_class, other_blocks).otherwise(other_blocks + main_blocks)
        ),
    )


def compare_tiles(
    assignments: DataFrame,
    leaders: DataFrame,
    texts: DataFrame,
    join: JaccardJoinConfig,
) -> DataFrame:
    """Return the smallest reachable id and link count for each linked ``leader`` in each tile."""
    # Range partitioning balances tasks; hash partitioning could put several full tiles in one.
    # Set the partition count explicitly, or Spark would coalesce on sizes that exclude the texts.
    partitioned = assignments.repartitionByRange(
        shuffle_partitions(assignments.sparkSession), *_TILE_KEYS
    )
    tiles = (
        materialize_with_shuffle_cleanup(
            partitioned.withColumn(RANGE_PARTITION_ID, spark_partition_id()),
            "jaccard-seats",
        )
        .join(leaders.select("doc_id", "version", "copies", "buckets"), "doc_id")
        .join(texts, ["doc_id", "version"])
        .transform(one_slice_per_task)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    schema = "leader bigint, root bigint, links bigint"
    return materialize_with_shuffle_cleanup(
        map_to_rows(tiles, partial(_verify_tiles, join), schema), "jaccard-links"
    )


def _assign_tiles(
    postings: DataFrame, join: JaccardJoinConfig, paired_blocks: Column
) -> DataFrame:
    is_small = col("members") <= join.small_bucket
    block_assignments = _assign_block_tiles(
        postings.filter(~is_small), _hash_block_id(col("blocks")), paired_blocks
    )
    return _assign_star_tiles(postings.filter(is_small)).unionByName(block_assignments)


def _assign_star_tiles(postings: DataFrame) -> DataFrame:
    """For small buckets, tile each document with its distinct higher-id candidates across bands."""
    buckets = postings.groupBy("bucket", "band").agg(
        collect_list("doc_id").alias("ids")
    )
    candidate_pairs = (
        buckets.withColumn("hub", explode("ids"))
        .withColumn(
            "doc_id", explode(F.filter("ids", lambda doc_id: doc_id >= col("hub")))
        )
        .filter(col("hub") < array_max("ids"))
        .groupBy("hub", "doc_id")
        .agg(F.min("band").alias("band"))
    )
    return candidate_pairs.select(
        col("hub").alias("bucket"),
        lit(-2).alias("left_block"),
        lit(-1).alias("right_block"),
        (col("doc_id") != col("hub")).alias("on_right"),
        "band",
        "doc_id",
    )


def _assign_block_tiles(
    postings: DataFrame, block_id: Column, paired_blocks: Column
) -> DataFrame:
    """For large buckets, tile each member's ``block_id`` with every block in ``paired_blocks``."""
    other_block_id = col("other")
    return postings.withColumn("other", explode(paired_blocks)).select(
        "bucket",
        least(block_id, other_block_id).alias("left_block"),
        greatest(block_id, other_block_id).alias("right_block"),
        (block_id > other_block_id).alias("on_right"),
        "band",
        "doc_id",
    )


def _num_blocks(
    num_members: Column, num_shingles: Column, join: JaccardJoinConfig
) -> Column:
    return ceil(
        greatest(num_members / join.block_members, num_shingles / join.block_shingles)
    )


def _hash_block_id(num_blocks: Column) -> Column:
    """Hash a member to a block, salted by bucket so a cluster's blocks overlap across buckets."""
    return pmod(xxhash64("doc_id", "bucket"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0), num_blocks - 1)


class _TileMember(NamedTuple):
    bucket: int
    left_block: int
    right_block: int
    on_right: bool
    band: int
    doc_id: int
    copies: int
    buckets: np.ndarray
    shingles: np.ndarray


def _verify_tiles(
    join: JaccardJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int, int]]:
    for _, tile in groupby(_read_tile_members(join, batches), attrgetter(*_TILE_KEYS)):
        members = sorted(
            {member.doc_id: member for member in tile}.values(),
            key=attrgetter("doc_id"),
        )
        left, right = _find_similar_pairs(members, join.threshold)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        copies = np.array([member.copies for member in members])
        link_counts = np.bincount(src, copies[dst], len(members))
        roots = _connected_components(len(members), src, dst)
        for index in np.flatnonzero(link_counts):
            yield members[index].doc_id, members[roots[index]].doc_id, int(
                link_counts[index]
            )


def _read_tile_members(
    join: JaccardJoinConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[_TileMember]:
    num_bands = join.banding.bands
    for batch in split_batches(batches):
        scalar_rows = iter_rows([batch.select(list(_TileMember._fields[:-2]))])
        buckets = lists_to_matrix(batch["buckets"], num_bands)
        shingle_sets = Words.of(batch["text"]).shingle_sets(join.width)
        for row, keys, shingles in zip(scalar_rows, buckets, shingle_sets, strict=True):
            yield _TileMember(*row, keys, shingles)


def _find_similar_pairs(
    members: Sequence[_TileMember], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's linked pairs, counting each pair only in its first shared band."""
    on_right = np.array([member.on_right for member in members])
    is_diagonal = members[0].left_block == members[0].right_block
    left = np.flatnonzero(~on_right)
    right = left if is_diagonal else np.flatnonzero(on_right)

    sizes = np.array([len(member.shingles) for member in members])
    intersections = _intersection_sizes(
        [member.shingles for member in members], left, right
    )
    is_linked = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )

    buckets = np.array([member.buckets for member in members])
    assigned_bands = np.array([member.band for member in members])[right]
    for band in range(assigned_bands.max(initial=0)):
        is_linked &= (buckets[left, band, None] != buckets[right, band]) | (
            band >= assigned_bands
        )
    rows, columns = np.nonzero(np.triu(is_linked, 1) if is_diagonal else is_linked)
    return left[rows], right[columns]


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the pairwise intersection sizes between the left and right sets."""
    values = np.concatenate(shingle_sets)
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[order]

    # N-grams found in only one set are in no intersection, so omit them from the matrix.
    shared = distinct(values[1:][values[1:] == values[:-1]])
    columns = np.searchsorted(shared, values)
    is_shared = np.searchsorted(shared, values, "right") > columns
    set_indices = set_indices[is_shared]
    columns = columns[is_shared]

    intersections = np.zeros((len(left), len(right)))
    chunk_width = max(1, _MAX_CHUNK_CELLS // len(shingle_sets))
    for start in range(0, len(shared), chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        chunk = np.zeros(
            (len(shingle_sets), min(chunk_width, len(shared) - start)), np.float32
        )
        chunk[set_indices[cells], columns[cells] - start] = 1
        intersections += chunk[left] @ chunk[right].T
    return intersections


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
