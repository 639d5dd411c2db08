from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from duebook.llm import corpus, queries
from duebook.llm.piece_model import PieceModel
from duebook.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    add_conflicting_columns,
)

# Protobuf messages appended to a serialized model to override its type or collapse whitespace.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"
WORD_MODEL_SPEC = b"\x12\x02\x18\x03"
COLLAPSE_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"
FRAGMENTS = ["the", "ing", "aa", "   ", "--", *"ae \n\r=*7é▁я─"]


@pytest.fixture(scope="module")
def model():
    return corpus.load_piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
@settings(max_examples=500, deadline=None)
def test_encode_and_decode_match_sentencepiece(codec, library, text):
    token_ids = codec.encode(pa.array([text]))
    assert token_ids.to_pylist() == [library.encode(text)]
    assert codec.decode(token_ids).to_pylist() == [text.replace("▁", " ")]


def test_encoding_matches_sentencepiece_for_all_pieces_and_repeated_spaces(
    model, codec, library
):
    texts = [piece.text * 2 for piece in model.pieces] + [
        " " * size + "a" for size in range(70)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_unigram_model_finds_highest_scoring_segmentation(model):
    serialized = model.serialized + UNIGRAM_MODEL_SPEC + COLLAPSE_WHITESPACE_SPEC
    reference_tokenizer = SentencePieceProcessor(model_proto=serialized)
    texts = ["  Internationalisation  isn't  ñew 🦩 ", "thstingoner 12", " "]
    encoded = (
        PieceCodec(PieceModel.parse(serialized)).encode(pa.array(texts)).to_pylist()
    )
    for actual, expected in zip(
        encoded, reference_tokenizer.encode(texts), strict=True
    ):
        assert reference_tokenizer.decode(actual) == reference_tokenizer.decode(
            expected
        )
        assert sum(map(reference_tokenizer.get_score, actual)) == sum(
            map(reference_tokenizer.get_score, expected)
        )
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(model.serialized + WORD_MODEL_SPEC)


@pytest.mark.parametrize("normalisation", [b"", COLLAPSE_WHITESPACE_SPEC])
def test_user_defined_pieces_are_not_split_and_match_sentencepiece(
    model, normalisation
):
    def serialize_user_defined_piece(text):
        piece = b"\x0a" + bytes([len(text.encode())]) + text.encode() + b"\x18\x04"
        return b"\x0a" + bytes([len(piece)]) + piece

    symbols = ["<turn>", "<turn>>", "▁<mask>", "\n\n", "heing", "🦩"]
    serialized = (
        model.serialized
        + b"".join(map(serialize_user_defined_piece, symbols))
        + normalisation
    )
    reference_tokenizer = SentencePieceProcessor(model_proto=serialized)
    rng = Random(12)
    fragments = [*symbols, *FRAGMENTS, "<mask>", "<turn", ">"]
    texts = [
        "a" + "".join(rng.choices(fragments, k=size % 30)) for size in range(2_000)
    ]
    texts += ["<turn>", "<mask>"]
    codec = PieceCodec(PieceModel.parse(serialized))
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == reference_tokenizer.encode(texts)
    assert codec.decode(token_ids).to_pylist() == reference_tokenizer.decode(
        token_ids.to_pylist()
    )


def test_edge_case_texts_round_trip(spark, model):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "<s>\x00\t🦩",
        "ab" * 100_000,
        "word " * 200_000,
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, texts), "ids").coalesce(
        1
    )
    assert (
        collect_by_doc_id(
            decode_pieces(encode_pieces(docs_df, model).drop("text"), model), "text"
        )
        == texts
    )
    assert encode_pieces(docs_df.limit(0), model).collect() == []
    space_marker_df = make_documents_df(spark, ["a▁b", None]).coalesce(1)
    assert collect_by_doc_id(
        encode_pieces(space_marker_df, model, check=True), "round_trip"
    ) == [False, True]


def test_invalid_token_ids_decode_to_placeholders(spark, model, library):
    token_ids = [
        1,
        *library.encode("hi"),
        2,
        None,
        10**10,
        library.piece_to_id("<0xFF>"),
    ]
    tokens_df = create_small_dataframe(spark, [(token_ids,)], "ids array<bigint>")
    assert decode_pieces(tokens_df, model).first().text == "hi ⁇  ⁇ \ufffd"


def test_query_matches_sentencepiece(spark, sample_dir, library):
    texts = collect_by_doc_id(
        corpus.read_corpus_table(spark, sample_dir, "documents"), "text"
    )
    rows = sorted(queries.piece_encoding(spark, sample_dir).collect())
    assert [row.ids for row in rows] == library.encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
