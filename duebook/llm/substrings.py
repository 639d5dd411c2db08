"""Exact substring deduplication of long word sequences, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
onto the cover by the same offset, smaller than the period. Two identical windows therefore always
share an *anchor* at the same offset: a shorter n-gram that starts on the cover in both documents.

1. Only anchors are hashed and shuffled: 5 of every 21 positions, by default.
2. Each duplicate anchor is extended, left and right, to every full window that contains it.
3. These candidate windows are grouped by a 128-bit hash, and duplicates are removed from the text.

Both aggregations emit the *unique* positions, and each document treats the rest as duplicates. This
avoids skew: even a passage shared by a third of the corpus is partially aggregated to one row per
task before the shuffle, and its occurrences are never paired or joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, xxhash64

from duebook.llm.batches import to_list_array, map_batches, concat_ranges, split_batches
from duebook.llm.words import Words, rolling_hashes
from duebook.storage import materialize_with_shuffle_cleanup

# Perfect difference sets, which are the smallest possible covers of their periods.
_PERFECT_DIFFERENCE_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Rows are keyed by id and text checksum, so duplicate and null ids are supported.
_ROW_KEYS = ["row_id", "checksum"]
_POSITION_SCHEMA = "row_id bigint, checksum int, position int"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every residue modulo ``period``."""
    if period in _PERFECT_DIFFERENCE_COVERS:
        return _PERFECT_DIFFERENCE_COVERS[period]
    step = math.isqrt(period - 1) + 1
    offsets = [*range(step), *range(step, period + step, step)]
    return tuple(sorted({offset % period for offset in offsets}))


@dataclass(frozen=True)
class _WindowLayout:
    window: int
    period: int

    @property
    def anchor(self) -> int:
        """The maximum anchor length that fits in a window at any offset below the period."""
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the words that start an anchor."""
        on_cover = np.isin(np.arange(self.period), difference_cover(self.period))
        return on_cover[words.positions % self.period] & words.has_room(self.anchor)

    def extensions(self, words: Words, unique_anchors: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that start a window containing a duplicate anchor."""
        duplicate_mask = _unmask_positions(self.anchors(words), words, unique_anchors)
        return _dilate_mask(duplicate_mask[::-1], self.period)[::-1] & words.has_room(
            self.window
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and duplicates are detected on
    the original input. Words are split on ASCII whitespace and compared without normalization.
    ``period`` controls anchor density and length; it never changes the result.

    Returns, for each input row, ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as
    word positions with exclusive ends, and ``text``: the remaining words joined by single spaces.
    Null text has no words. Duplicate rows count as repeated text too, and ids may be null.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window length")
    geometry = _WindowLayout(window, period)
    doc_id = col("doc_id").cast("bigint")
    text = col("text").cast("string")
    keyed_docs = docs.select(
        doc_id,
        coalesce(doc_id, xxhash64(text)).alias("row_id"),
        F.hash(text).alias("checksum"),
        text,
    )

    anchors = map_batches(
        keyed_docs, partial(_hash_anchors, geometry), f"{_POSITION_SCHEMA}, hash bigint"
    )
    unique_anchors = materialize_with_shuffle_cleanup(
        _find_unique_positions(anchors, "lone_anchors", "hash"), "lone-anchors"
    )
    with_anchors = keyed_docs.join(unique_anchors, _ROW_KEYS, "left")

    extensions = map_batches(
        with_anchors,
        partial(_hash_extensions, geometry),
        f"{_POSITION_SCHEMA}, high bigint, low bigint",
    )
    with_windows = with_anchors.join(
        _find_unique_positions(extensions, "lone_windows", "high", "low"),
        _ROW_KEYS,
        "left",
    )
    return map_batches(
        with_windows,
        partial(_remove_repeated_words, geometry),
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>, text string",
    )


def _find_unique_positions(
    positions: DataFrame, output_column: str, *hash_columns: str
) -> DataFrame:
    """Collect, for each document, the positions whose hash occurs exactly once in the corpus."""
    position_aggs = (F.min(column).alias(column) for column in [*_ROW_KEYS, "position"])
    hash_counts = positions.groupBy(*hash_columns).agg(
        count("*").alias("occurrences"), *position_aggs
    )
    unique_positions = hash_counts.filter(col("occurrences") == 1)
    # Repartition first: a task has few positions per document, so map-side aggregation won't help.
    return (
        unique_positions.repartition(*_ROW_KEYS)
        .groupBy(*_ROW_KEYS)
        .agg(collect_list("position").alias(output_column))
    )


def _hash_anchors(
    geometry: _WindowLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        hashes = rolling_hashes(words.hashes, geometry.anchor)
        yield _build_position_batch(batch, words, geometry.anchors(words), hash=hashes)


def _hash_extensions(
    geometry: _WindowLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        extension_mask = geometry.extensions(words, batch["lone_anchors"])
        high, low = (
            rolling_hashes(words.hashes, geometry.window, seed) for seed in (1, 2)
        )
        yield _build_position_batch(batch, words, extension_mask, high=high, low=low)


def _remove_repeated_words(
    geometry: _WindowLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        extension_mask = geometry.extensions(words, batch["lone_anchors"])
        removal_mask = _dilate_mask(
            _unmask_positions(extension_mask, words, batch["lone_windows"]),
            geometry.window,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.owners[removal_mask], minlength=len(batch)
                ),
                "removed": _mask_to_spans(words, removal_mask),
                "text": _join_words(words, np.flatnonzero(~removal_mask)),
            }
        )


def _build_position_batch(
    batch: pa.RecordBatch, words: Words, mask: np.ndarray, **hash_columns: np.ndarray
) -> pa.RecordBatch:
    indices = np.flatnonzero(mask)
    columns = {name: batch[name].take(words.owners[indices]) for name in _ROW_KEYS}
    columns["position"] = words.positions[indices].astype(np.int32)
    return pa.record_batch(
        columns
        | {
            name: hashes[indices].view(np.int64)
            for name, hashes in hash_columns.items()
        }
    )


def _unmask_positions(
    mask: np.ndarray, words: Words, positions: pa.Array
) -> np.ndarray:
    """Clear ``mask`` in place at the word positions listed for each document."""
    sizes = pc.fill_null(pc.list_value_length(positions), 0).to_numpy()
    mask[
        np.repeat(words.bounds[:-1], sizes) + pc.list_flatten(positions).to_numpy()
    ] = False
    return mask


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true value forward to cover ``width`` positions, including its own."""
    prefix_sums = np.cumsum(mask)
    return (
        prefix_sums
        > np.concatenate([np.zeros(width, prefix_sums.dtype), prefix_sums])[
            : len(prefix_sums)
        ]
    )


def _mask_to_spans(words: Words, mask: np.ndarray) -> pa.ListArray:
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[:-1] & mask[1:] & (words.positions[1:] > 0)
    is_start = mask & ~continues_span[:-1]
    is_end = mask & ~continues_span[1:]
    span_bounds = [words.positions[is_start], words.positions[is_end] + 1]
    span_counts = np.bincount(words.owners[is_start], minlength=len(words.counts))
    return to_list_array(
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]), span_counts
    )


def _join_words(words: Words, indices: np.ndarray) -> pa.Array:
    lengths = words.ends[indices] - words.starts[indices]
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    data = words.data[concat_ranges(words.starts[indices], lengths)]
    strings = pa.StringArray.from_buffers(
        len(indices), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    word_counts = np.bincount(words.owners[indices], minlength=len(words.counts))
    return pc.binary_join(to_list_array(strings, word_counts), " ")
