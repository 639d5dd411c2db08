"""A small character-level CNN in NumPy that classifies a string using its surrounding context.

Characters are embedded, convolved and max-pooled, separately for the string and for its left and
right context. One hidden layer maps the three pooled vectors to a logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.learning import Adam, sigmoid

# The three parts of a snippet: left context, target string and right context.
Snippet = tuple[str, str, str]

_NUM_PARTS = 3
_VOCAB_SIZE = 128
_EMBEDDING_DIM = 12
_KERNEL_SIZE = 5
_NUM_FILTERS = 32
_HIDDEN_DIM = 32
# Convolution chunk size in characters, which bounds memory for strings of any length.
_SLAB = 1 << 14
_PADDING = "\0" * (_KERNEL_SIZE - 1)


class CharacterNetwork(NamedTuple):
    """Weights of the character-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharacterNetwork:
        """Create a network with randomly initialized weights.

        Characters of the same class (lowercase, uppercase, digit) start with similar embeddings,
        so training needs far fewer examples.
        """

        def he_normal(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) * (2 / shape[0]) ** 0.5

        embedding = rng.standard_normal((_VOCAB_SIZE, _EMBEDDING_DIM))
        for in_char_class in (str.islower, str.isupper, str.isdigit):
            codes = [code for code in range(_VOCAB_SIZE) if in_char_class(chr(code))]
            embedding[codes] = embedding[codes] / 4 + rng.standard_normal(
                _EMBEDDING_DIM
            )
        weights = (
            embedding / 2,
            he_normal(_KERNEL_SIZE * _EMBEDDING_DIM, _NUM_FILTERS),
            np.zeros(_NUM_FILTERS),
            he_normal(_NUM_PARTS * _NUM_FILTERS, _HIDDEN_DIM),
            np.zeros(_HIDDEN_DIM),
            he_normal(_HIDDEN_DIM) / 4,
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the log-odds that each snippet belongs to class 1."""
        batch_size = _SLAB // 64
        batches = (
            snippets[i : i + batch_size] for i in range(0, len(snippets), batch_size)
        )
        batch_logits = [self._head(self._pool(*_encode(batch)))[1] for batch in batches]
        return np.concatenate([np.empty(0), *batch_logits])

    def gradients(
        self, snippets: Sequence[Snippet], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        windows, part_ids = _encode(snippets)
        argmax_indices = np.zeros((_NUM_PARTS * len(snippets), _NUM_FILTERS), np.int64)
        pooled = self._pool(windows, part_ids, argmax_indices)
        hidden, logits = self._head(pooled)

        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(hidden.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).reshape(pooled.shape) * (pooled > 0)
        grad_conv = np.zeros((len(windows), _NUM_FILTERS), hidden.dtype)
        np.add.at(grad_conv, (argmax_indices, np.arange(_NUM_FILTERS)), grad_pooled)
        grad_embedded = (grad_conv @ self.filters.T).reshape(-1, _EMBEDDING_DIM)
        codes = windows.ravel()
        return [
            np.column_stack(
                [np.bincount(codes, grad, _VOCAB_SIZE) for grad in grad_embedded.T]
            ),
            self._embed(windows).T @ grad_conv,
            grad_pooled.sum(axis=0),
            pooled.reshape(len(snippets), -1).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]

    def _embed(self, windows: np.ndarray) -> np.ndarray:
        return self.embedding.take(windows, axis=0).reshape(len(windows), -1)

    def _pool(
        self,
        windows: np.ndarray,
        part_ids: np.ndarray,
        argmax_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Apply convolution, ReLU and max pooling to each snippet part.

        If given, ``argmax_indices`` is filled in place with the window index of each maximum.
        """
        pooled = np.zeros((part_ids[-1] + 1, _NUM_FILTERS), self.filters.dtype)
        for start in range(0, len(windows), _SLAB):
            chunk_parts = part_ids[start : start + _SLAB]
            conv_out = (
                self._embed(windows[start : start + _SLAB]) @ self.filters
                + self.filter_bias
            )
            offsets = np.flatnonzero(np.diff(chunk_parts, prepend=-1))
            chunk_max = np.maximum.reduceat(conv_out, offsets)
            pooled[chunk_parts[offsets]] = np.maximum(
                pooled[chunk_parts[offsets]], chunk_max
            )
            if argmax_indices is not None:
                positions, filter_ids = np.nonzero(conv_out == pooled[chunk_parts])
                argmax_indices[chunk_parts[positions], filter_ids] = start + positions
        return pooled

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = pooled.reshape(-1, _NUM_PARTS * _NUM_FILTERS)
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return hidden, hidden @ self.output + self.output_bias


def train_network(
    snippets: Sequence[Snippet],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 64,
) -> CharacterNetwork:
    """Train a network on 0/1 labels for ``steps`` mini-batch Adam updates."""
    rng = np.random.default_rng(seed)
    network = CharacterNetwork.untrained(rng)
    optimizer = Adam(network)
    for step in range(steps):
        batch_indices = rng.integers(len(snippets), size=batch_size)
        gradients = network.gradients(
            [snippets[i] for i in batch_indices], labels[batch_indices]
        )
        optimizer.step(gradients, 0.01 * (1 - step / steps))
    return network


def _encode(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of character codes and the part index of each window.

    All non-ASCII characters map to the same code.
    """
    parts = [part + _PADDING for snippet in snippets for part in snippet]
    code_points = np.frombuffer(
        (_PADDING + "".join(parts)).encode("utf-32-le", "replace"), "<u4"
    )
    codes = np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8)
    part_ids = np.repeat(np.arange(len(parts), dtype=np.int32), list(map(len, parts)))
    return sliding_window_view(codes, _KERNEL_SIZE), part_ids
