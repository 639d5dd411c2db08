"""Language- and topic-independent shape features that distinguish prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from duebook.llm.words import Words, distinct, rolling_hashes

# ASCII character classes whose frequencies are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*<>[\\]^_`{|}~",
    "line_breaks": "\n",
}
_REPEAT_WIDTHS = (1, 2, 5)

FEATURE_NAMES = (
    *_CHARACTER_CLASSES,
    *(f"repeated_{width}_grams" for width in _REPEAT_WIDTHS),
    "stutters",
    "short_words",
    "bare_marks",
    "word_length",
    "log_words",
)

# Smooth ratios with this many extra words, so one unusual word cannot dominate a very short text.
_PRIOR_WORDS = 4
_BYTES_PER_WORD = 6


def compute_shape_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` per text, without truncation. Null is treated as empty."""
    words = Words.of(texts)
    lengths = words.ends - words.starts

    def compute_smoothed_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / (
            words.counts + _PRIOR_WORDS
        )

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup.take(words.data)
    text_offsets = np.append(words.starts, len(words.data))[words.bounds]
    trimmed_ends = np.where(
        words.counts > 0, np.append(0, words.ends)[words.bounds[1:]], text_offsets[:-1]
    )
    smoothed_sizes = trimmed_ends - text_offsets[:-1] + _PRIOR_WORDS * _BYTES_PER_WORD

    def compute_byte_ratio(char_class: int) -> np.ndarray:
        offsets = np.flatnonzero(byte_classes == char_class)
        return (
            np.searchsorted(offsets, trimmed_ends)
            - np.searchsorted(offsets, text_offsets[:-1])
        ) / smoothed_sizes

    is_punctuation = np.isin(np.arange(256), list(string.punctuation.encode()))
    features = [
        *(compute_byte_ratio(index + 1) for index in range(len(_CHARACTER_CLASSES))),
        *(
            _count_repeated_ngrams(words, width) / (words.counts + _PRIOR_WORDS)
            for width in _REPEAT_WIDTHS
        ),
        compute_smoothed_mean(
            (words.hashes == np.roll(words.hashes, 1)) & (words.positions > 0)
        ),
        compute_smoothed_mean(lengths <= 3),
        compute_smoothed_mean(
            is_punctuation[words.data[words.starts]]
            & is_punctuation[words.data[words.ends - 1]]
        ),
        compute_smoothed_mean(np.log(lengths / (_BYTES_PER_WORD - 1))),
        np.log1p(words.counts),
    ]
    return np.column_stack(features).astype(np.float32)


def _count_repeated_ngrams(words: Words, width: int) -> np.ndarray:
    """Count the n-grams of ``width`` words that duplicate an earlier one in the same text."""
    starts = np.flatnonzero(words.has_room(width))
    index_bits = np.uint64(len(words.counts).bit_length())
    # Pack the text index into the high bits, so one sort deduplicates the n-grams of every text.
    key_prefixes = words.owners[starts].astype(np.uint64) << (64 - index_bits)
    keys = distinct(
        key_prefixes | rolling_hashes(words.hashes, width)[starts] >> index_bits
    )
    distinct_counts = np.bincount(
        (keys >> (64 - index_bits)).astype(np.int64), minlength=len(words.counts)
    )
    return np.maximum(words.counts - width + 1, 0) - distinct_counts
