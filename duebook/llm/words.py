"""Vectorized tokenization and 64-bit word and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from duebook.llm.batches import concat_ranges

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_ASCII_MARKS_TO_SPACE = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Words are delimited by ASCII whitespace; ``starts`` and ``ends`` are byte offsets into ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold: bool = False) -> Words:
        """Tokenize texts, treating null as empty. ``fold`` lowercases and also splits on punctuation."""
        texts = pc.fill_null(texts, "")
        if fold:
            texts = pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
            )
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        offsets = np.append(0, np.cumsum(pc.binary_length(terminated).to_numpy()))
        raw = terminated.buffers()[2].to_pybytes()[: offsets[-1]] + b" " * 8
        data = np.frombuffer(
            raw.translate(_ASCII_MARKS_TO_SPACE) if fold else raw, np.uint8
        )
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks) + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full n-gram of ``width`` words in their text."""
        return self.positions + width <= self.counts[self.owners]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return sorted, distinct shingle hashes per text. A text under ``width`` words is one shingle."""
        ngram_hashes = rolling_hashes(self.hashes, width)

        def get_shingles(start: int, end: int) -> np.ndarray:
            if end - start >= width:
                return distinct(ngram_hashes[start : end - width + 1])
            return rolling_hashes(self.hashes[start:end], end - start)[:1]

        return [
            get_shingles(start, end) for start, end in pairwise(self.bounds.tolist())
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window length."""
    window_hashes = hashes ^ np.uint64(seed)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        window_hashes = mix64(
            window_hashes[:-step] * _GOLDEN_RATIO_64 + window_hashes[step:]
        )
        current_width += step
    return window_hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
