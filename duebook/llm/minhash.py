"""MinHash permutations and LSH banding parameters for a target recall."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from duebook.llm.words import mix64


def permute_hashes(hashes: np.ndarray, num_perm: int) -> Iterator[np.ndarray]:
    """Yield the hashes under ``num_perm`` fixed 32-bit permutations, reusing one output array."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = (
        mix64(np.arange(1, num_perm + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(num_perm, 2)
    )
    result = np.empty_like(values)
    for xor_mask, multiplier in keys:
        np.bitwise_xor(values, xor_mask, out=result)
        result *= multiplier | np.uint32(1)
        yield result


def required_trials(recall: float, success_prob: float) -> int:
    """Return the number of independent trials needed for a success with probability ``recall``."""
    if not (0 < recall < 1 and 0 < success_prob <= 1):
        raise ValueError("recall must lie in (0, 1) and the threshold in (0, 1]")
    return (
        1
        if success_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-success_prob))
    )


class LshBanding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        options = []
        for rows in range(1, max_hashes + 1):
            bands = required_trials(recall, threshold**rows)
            if bands * rows > max_hashes:
                break
            options.append(cls(bands, rows))
        if not options:
            raise ValueError(
                f"a recall of {recall} at {threshold} takes over {max_hashes} hashes"
            )
        return options[-1]

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity collides in any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute a bucket key per set and band. Each band is seeded to give different keys."""
        sizes = np.array([len(members) for members in sets])
        non_empty = np.flatnonzero(sizes)
        offsets = (np.cumsum(sizes) - sizes)[non_empty]
        keys = np.repeat(
            mix64(np.arange(self.bands, dtype=np.uint64))[:, None], len(sets), axis=1
        )
        for perm_index, values in enumerate(
            permute_hashes(np.concatenate(sets), self.bands * self.rows)
        ):
            band = keys[perm_index // self.rows]
            band[non_empty] = mix64(
                band[non_empty] + np.minimum.reduceat(values, offsets)
            )
        return keys.T.astype(np.int64)
