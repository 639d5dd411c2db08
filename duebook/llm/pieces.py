"""SentencePiece encoding and decoding, with a single-pass Viterbi encoder.

An Aho-Corasick automaton over the vocabulary scans each word once. At each position it follows its
output links to every piece that ends there, and each match relaxes that position's best score.

This is sufficient for unigram models. BPE scores are merge ranks, so maximising their sum does not
give the BPE encoding. However, a piece sequence is the BPE encoding of its text if and only if every
adjacent pair is the BPE encoding of its own text (Berglund and van der Merwe, 2023). For BPE, the
search therefore allows only those transitions, and produces the same ids as applying the merges.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Collection
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from duebook.llm.batches import to_list_array, map_texts, prepare_workers
from duebook.llm.piece_model import SPACE_MARKER, PieceType, PieceModel

_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _IDS_TYPE, "round_trip": pa.bool_()})
_UNKNOWN_SURFACE = " ⁇ "
# Per-worker cache limits for encoded words and BPE pair checks; longer words are not cached.
_MAX_CACHE_SIZE = 340_000
_MAX_CACHED_LENGTH = 32


def encode_pieces(docs: DataFrame, model: PieceModel, check: bool = False) -> DataFrame:
    """Encode the full ``text`` into piece ``ids``, also adding ``round_trip`` if ``check`` is set.

    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false if the model
    normalises or lacks a character, or if the text contains the space marker, U+2581. Null text
    yields null ids and empty text an empty array. Ties between unigram paths are broken by the
    longer final piece. User-defined pieces are extracted first by leftmost-longest match and are
    never merged. Each row is encoded independently.
    """
    serialized = model.serialized

    def encode(texts: pa.Array) -> pa.Array:
        codec = _load_codec(serialized)
        ids = codec.encode(texts)
        if not check:
            return ids
        round_trip = pc.fill_null(pc.equal(codec.decode(ids), texts), True)
        return pa.StructArray.from_arrays(
            [ids, round_trip], fields=list(_ROUND_TRIP_TYPE)
        )

    encoded_df = docs.withColumn(
        "ids", map_texts(encode, _ROUND_TRIP_TYPE if check else _IDS_TYPE, col("text"))
    )
    fields = {name: col("ids")[name] for name in _ROUND_TRIP_TYPE.names}
    return encoded_df.withColumns(fields) if check else encoded_df


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. A null array yields null text.

    Control pieces decode to an empty string. Null and out-of-range ids decode as the unknown piece,
    and invalid UTF-8 bytes as replacement characters.
    """
    serialized = model.serialized
    prepare_workers(df.sparkSession)
    decode_udf = arrow_udf(lambda ids: _load_codec(serialized).decode(ids), "string")
    return df.withColumn("text", decode_udf(col("ids").cast("array<bigint>")))


class PieceCodec:
    """Encoder and decoder. Its automaton and lookup tables store the space marker as a plain space."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._texts = [piece.text.replace(SPACE_MARKER, " ") for piece in model.pieces]
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        self._automaton = ahocorasick.Automaton()
        self._scores = {}
        self._byte_ids = {}
        self._symbols, surfaces = {}, []
        for piece_id, (text, (_, score, kind)) in enumerate(
            zip(self._texts, model.pieces)
        ):
            if kind == PieceType.NORMAL:
                self._scores[text] = score
                self._automaton.add_word(
                    text, (piece_id, len(text), 0.0 if model.is_bpe else score)
                )
                surfaces.append(text.encode())
            elif kind == PieceType.USER_DEFINED:
                self._symbols[text] = piece_id
                surfaces.append(text.encode())
            elif kind == PieceType.BYTE:
                self._byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            else:
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if kind == PieceType.UNKNOWN else b""
                )
        self._automaton.make_automaton()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._normalise = self._normaliser()
        self._split = _build_word_splitter(self._scores, self._symbols)
        self._encoded = _BoundedCache(
            self._encode_word, lambda word: len(word) <= _MAX_CACHED_LENGTH
        )
        self._may_follow = _BoundedCache(self._survives_merging)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        encode_word = self._encoded.__getitem__
        encoded = [
            (
                b"".join(map(encode_word, self._split(self._normalise(text))))
                if text
                else b""
            )
            for text in texts.to_pylist()
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        id_lists = to_list_array(
            ids, [len(packed_ids) // ids.itemsize for packed_ids in encoded]
        )
        return (
            pc.if_else(texts.is_valid(), id_lists, None)
            if texts.null_count
            else id_lists
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = pc.fill_null(pc.list_flatten(id_lists), -1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        sizes = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
        byte_strings = pc.binary_join(
            to_list_array(self._surfaces.take(ids), sizes), b""
        ).to_pylist()
        prefix = " " * self._model.adds_prefix
        texts = [
            raw.decode(errors="replace").removeprefix(prefix) for raw in byte_strings
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def _normaliser(self) -> Callable[[str], str]:
        if self._model.rewrites_text:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._model.serialized
            )
            return lambda text: processor.normalize(text).replace(SPACE_MARKER, " ")
        prefix = " " * self._model.adds_prefix
        return lambda text: prefix + text.replace(SPACE_MARKER, " ")

    def _encode_word(self, word: str) -> bytes:
        """Encode a word as packed int32 ids. Its characters are either all known or all unknown."""
        if word in self._symbols:
            ids = [self._symbols[word]]
        elif word[0] in self._scores:
            ids = self._viterbi(word)
        else:
            ids = (
                map(self._byte_ids.get, word.encode())
                if self._byte_ids
                else [self._unknown]
            )
        return array("i", ids).tobytes()

    def _viterbi(self, word: str) -> list[int]:
        """Return the best path's ids. State ``i`` ends at character ``i``; -1 is the start state."""
        best_scores = [-math.inf] * len(word) + [0.0]
        last_ids = [self._unknown] * len(best_scores)
        is_unigram = not self._model.is_bpe
        may_follow = self._may_follow
        texts = self._texts
        vocab_size = len(texts)
        for end, (piece_id, length, score) in self._automaton.iter(word):
            score += best_scores[end - length]
            # Longer pieces are matched first, so a single character is always the last fallback.
            if score > best_scores[end] and (
                is_unigram
                or length == 1
                or may_follow[last_ids[end - length] * vocab_size + piece_id]
            ):
                best_scores[end], last_ids[end] = score, piece_id

        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_ids[end])
            end -= len(texts[last_ids[end]])
        return ids[::-1]

    def _survives_merging(self, pair_key: int) -> bool:
        """Check that BPE re-encodes a pair's text as the same pair. The unknown id means no piece."""
        piece_ids = divmod(pair_key, len(self._texts))
        pair = [
            self._texts[piece_id] for piece_id in piece_ids if piece_id != self._unknown
        ]
        symbols = list("".join(pair))
        while ranks := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            merge_pos = ranks.index(max(ranks))
            if ranks[merge_pos] == -math.inf:
                break
            symbols[merge_pos : merge_pos + 2] = [
                symbols[merge_pos] + symbols[merge_pos + 1]
            ]
        return symbols == pair


def _build_word_splitter(
    pieces: Collection[str], symbols: Collection[str]
) -> Callable[[str], list[str]]:
    """Build a pre-tokeniser that splits text into user-defined ``symbols`` and words."""
    find_words = _word_pattern(pieces).findall
    if not symbols:
        return find_words
    symbol_patterns = map(re.escape, sorted(symbols, key=len, reverse=True))
    split_on_symbols = re.compile(f"({'|'.join(symbol_patterns)})").split
    return lambda text: [
        word
        for part in split_on_symbols(text)
        for word in ([part] if part in symbols else find_words(part))
    ]


def _word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a word regex whose boundaries no piece can span, so words can be encoded independently.

    Characters that are adjacent in any piece belong to the same connected component. A word is a
    run of characters from one component, with optional leading spaces.
    """
    component_by_char = {}
    for left, right in {pair for text in pieces for pair in pairwise(text.lstrip(" "))}:
        component = component_by_char.get(left, {left}) | component_by_char.get(
            right, {right}
        )
        component_by_char.update(dict.fromkeys(component, component))
    known_chars = re.escape("".join(sorted(text for text in pieces if len(text) == 1)))
    if " " in component_by_char:
        return re.compile(f"[{known_chars}]+|[^{known_chars}]+")
    components = sorted(
        {"".join(sorted(component)) for component in component_by_char.values()},
        key=len,
        reverse=True,
    )
    runs_pattern = "".join(f"[{re.escape(component)}]+|" for component in components)
    return re.compile(f" *(?:{runs_pattern}[{known_chars}])|[^{known_chars}]+")


class _BoundedCache(dict):
    """A memoisation cache that evicts all entries when it reaches its size limit."""

    def __init__(
        self, compute: Callable, should_cache: Callable = lambda _: True
    ) -> None:
        self._compute = compute
        self._is_worth_keeping = should_cache

    def __missing__(self, key: str | int) -> bytes | bool:
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        if self._is_worth_keeping(key):
            self[key] = value
        return value


@lru_cache(maxsize=1)
def _load_codec(serialized: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(serialized))
