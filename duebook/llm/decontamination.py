"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero between a short item and a long
document that contains it. Items are therefore partitioned by size, as in Zhu et al., "LSH Ensemble"
(2016), and each partition scans documents in overlapping windows twice its maximum item length.
With both sizes bounded, the containment threshold implies a minimum Jaccard similarity, which
determines how many min-hashes the partition needs. An item that shares a min-hash with a window
becomes a candidate and is verified against the document's full shingle set.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from duebook.llm.batches import map_texts, concat_ranges
from duebook.llm.minhash import permute_hashes, required_trials
from duebook.llm.words import Words, distinct, rolling_hashes
from duebook.operators.frames import compute_once, union_all
from duebook.operators.joins import salted_join
from duebook.storage import materialize

_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the benchmark containment search.

    A document matches an item if it contains at least ``threshold`` of the item's ``width``-word
    shingles. A passage that meets the threshold and is no longer than the item is detected with
    probability ``recall``. Each broadcast index covers about ``shard_characters`` of benchmark
    text. Larger benchmarks need one document scan per shard, which does not affect the result.
    Only the matches are materialized between scans.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    shard_characters: int = 8_000_000


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and exact ``containment`` of each matched item.

    Case and punctuation are ignored. Items shorter than ``width`` words must appear in full. Null
    texts and texts without words never match on either side, and an empty benchmark yields no
    matches. Benchmark rows are deduplicated, and each document row is evaluated independently.
    """
    with_matches = _find_matches(docs, benchmark, config)
    row = col("row").withField("matches", col("matches"))
    return with_matches.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return the rows with no ``find_benchmark_items`` matches, preserving all columns."""
    return (
        _find_matches(docs, benchmark, config)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("bigint"), col("text").cast("string"))
    items = items.distinct()
    # Count each item as at least 100 characters to cover the fixed cost of its signature.
    total_chars = items.agg(F.sum(greatest(length("text"), lit(100)))).first()[0] or 1
    num_shards = math.ceil(total_chars / config.shard_characters)

    def broadcast_index(shard: int) -> Broadcast:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        return docs.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(shard_items.toArrow(), config)
        )

    rows = docs.select(struct("*").alias("row"))
    matches = _matches_column(broadcast_index(0))
    if num_shards > 1:
        rows = _with_stored_matches(rows, map(broadcast_index, range(1, num_shards)))
        matches = concat(matches, coalesce("stored", array()))
    return rows.select("row", sort_array(matches).alias("matches"))


def _with_stored_matches(rows: DataFrame, indexes: Iterable[Broadcast]) -> DataFrame:
    """Search each index in turn and add the combined matches as ``stored`` (null if none).

    Matches are keyed by text digest, so duplicate texts are stored only once.
    """
    digest = unhex(sha2(col("row.text").cast("string"), 256))
    keyed = rows.withColumns({"digest": digest, "doc_id": col("row.doc_id")})

    def materialize_matches(index: Broadcast) -> DataFrame:
        matched = compute_once(keyed, stored=_matches_column(index)).filter(
            F.size("stored") > 0
        )
        shard_matches = materialize(
            matched.select("digest", "stored").distinct(), "shard-matches"
        )
        index.destroy()
        return shard_matches

    by_digest = union_all(map(materialize_matches, indexes)).groupBy("digest")
    merged = by_digest.agg(flatten(collect_list("stored")).alias("stored"))
    return salted_join(
        keyed, materialize(merged, "benchmark-matches"), ["digest"], spread_by="doc_id"
    )


def _matches_column(index: Broadcast) -> Column:
    return map_texts(
        lambda texts: index.value.matches(texts), _MATCHES_TYPE, col("row.text")
    )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    shingles: np.ndarray


class _BenchmarkIndex:
    """Index of benchmark items, partitioned into power-of-two size ranges."""

    def __init__(self, items: pa.Table, config: ContainmentConfig) -> None:
        words = Words.of(items["text"].combine_chunks(), fold=True)
        entries = map(
            _BenchmarkItem,
            items["item_id"].to_pylist(),
            words.shingle_sets(config.width),
        )
        by_size = defaultdict(list)
        for item, word_count in zip(entries, words.counts.tolist(), strict=True):
            if word_count:
                width = min(word_count, config.width)
                by_size[width, 1 << (word_count - width).bit_length()].append(item)
        self.threshold = config.threshold
        self.partitions = [
            _IndexPartition(*size, group, config) for size, group in by_size.items()
        ]

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return each text's candidate items whose exact containment meets the threshold."""
        words = Words.of(texts, fold=True)
        widths = {partition.width for partition in self.partitions}
        shingles_by_width = {
            width: rolling_hashes(words.hashes, width) for width in widths
        }
        results = [[] for _ in range(len(texts))]
        for partition in self.partitions:
            shingles = shingles_by_width[partition.width]
            starts = words.bounds[:-1]
            ends = words.bounds[1:] - partition.width + 1
            for row, candidates in partition.candidates(shingles, starts, ends):
                doc_shingles = distinct(shingles[starts[row] : ends[row]])
                for item_id, item_shingles in candidates:
                    nearest = doc_shingles.take(
                        np.searchsorted(doc_shingles, item_shingles), mode="clip"
                    )
                    containment = np.count_nonzero(nearest == item_shingles) / len(
                        item_shingles
                    )
                    if containment >= self.threshold:
                        results[row].append((item_id, containment))
        return pa.array(results, _MATCHES_TYPE)


class _IndexPartition:
    """MinHash index of the items that span at most ``span`` shingles of ``width`` words."""

    def __init__(
        self,
        width: int,
        span: int,
        items: Sequence[_BenchmarkItem],
        config: ContainmentConfig,
    ) -> None:
        self.width = width
        self.span = span
        self.items = items
        sizes = np.array([len(item.shingles) for item in items])
        self.least_overlap = config.threshold * sizes.min()
        min_jaccard = self.least_overlap / (2 * span + sizes.min() - self.least_overlap)
        self.hash_count = required_trials(config.recall, min_jaccard)

        shingles = np.concatenate([item.shingles for item in items])
        offsets = np.cumsum(sizes) - sizes
        min_hashes = np.concatenate(
            [
                np.minimum.reduceat(values, offsets)
                for values in permute_hashes(shingles, self.hash_count)
            ]
        )
        hash_indices, item_indices = np.divmod(np.arange(len(min_hashes)), len(items))
        keys = hash_indices << 32 | min_hashes
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holders = item_indices[order]
        # Prefilter on the low bits: one lookup rejects most values before the binary search.
        self.low_bits = np.uint32((1 << (16 * len(min_hashes)).bit_length()) - 1)
        self.is_possible = np.zeros(self.low_bits + 1, bool)
        self.is_possible[min_hashes & self.low_bits] = True

    def candidates(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, list[_BenchmarkItem]]]:
        """Yield ``(row, items)`` for each text (a ``shingles`` range) with a min-hash collision."""
        lengths = ends - starts
        is_long_enough = lengths >= max(1, math.floor(self.least_overlap))
        block_counts = np.where(is_long_enough, -(-lengths // self.span), 0)
        block_rows = np.repeat(np.arange(len(starts)), block_counts)
        block_starts = starts[block_rows] + concat_ranges(0, block_counts) * self.span
        # One column per block. A window covers a block and the next block of the same text.
        blocks = shingles[
            np.minimum(
                block_starts + np.arange(self.span)[:, None], ends[block_rows] - 1
            )
        ]
        next_blocks = np.arange(len(block_starts)) + (
            block_starts + self.span < ends[block_rows]
        )

        pairs = np.empty(0, np.int64)
        for hash_index, values in enumerate(permute_hashes(blocks, self.hash_count)):
            min_hashes = values.min(axis=0)
            min_hashes = np.minimum(min_hashes, min_hashes[next_blocks])
            windows = np.flatnonzero(self.is_possible.take(min_hashes & self.low_bits))
            keys = np.int64(hash_index << 32) | min_hashes[windows]
            hit_starts = np.searchsorted(self.keys, keys)
            hit_counts = np.searchsorted(self.keys, keys, "right") - hit_starts
            if hit_counts.any():
                rows = np.repeat(block_rows[windows], hit_counts)
                item_indices = self.holders[concat_ranges(hit_starts, hit_counts)]
                pairs = distinct(
                    np.concatenate([pairs, rows * len(self.items) + item_indices])
                )

        rows, item_indices = np.divmod(pairs, len(self.items))
        for row in distinct(rows):
            candidate_indices = item_indices[
                slice(*np.searchsorted(rows, [row, row + 1]))
            ]
            yield row, [self.items[item_index] for item_index in candidate_indices]
