import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.batches import SLICE_BYTES, iter_text_slices
from duebook.llm.minhash import LshBanding
from duebook.llm.words import Words, rolling_hashes

TEXT = st.none() | st.text("ab \t\n\x0b\x00\xa0é😀", max_size=120)


@given(st.lists(TEXT, min_size=1, max_size=6))
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == list(map(len, expected))
    all_words = [word for word_list in expected for word in word_list]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_hashes_depend_on_every_byte_in_word_and_every_word_in_ngram():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes)) == 100
    ngram_word_hashes = (
        Words.of(pa.array([" ".join(variant[:35])])).hashes for variant in variants[:36]
    )
    assert len({rolling_hashes(hashes, 35)[0] for hashes in ngram_word_hashes}) == 36


def test_normalisation_ignores_case_and_punctuation():
    words = Words.of(pa.array(["ÑU, “QUOTED”!! x—y", "ñu quoted x y"]), fold=True)
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_slices_cover_all_rows_without_splitting_long_texts():
    texts = pa.array(["a", None, "b" * 3 * SLICE_BYTES, "", *["c" * 1000] * 2000])
    chunks = [texts[row_slice] for row_slice in iter_text_slices(texts)]
    assert len(chunks) > 4 and pa.concat_arrays(chunks) == texts
    assert not list(iter_text_slices(texts[:0]))


def test_chooses_most_selective_banding_that_meets_recall_target():
    banding = LshBanding.for_recall(0.8, 0.999, 100)
    assert banding == (18, 5)
    assert LshBanding(17, 5).recall(0.8) < 0.999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="hashes"):
        LshBanding.for_recall(0.01, 0.999, 100)


def test_band_collision_rate_matches_theoretical_probability():
    rng, collision_rates = Random(1), []
    for _ in range(400):
        hashes = np.array([rng.getrandbits(64) for _ in range(50)], np.uint64)
        left_keys, right_keys = LshBanding(20, 5).keys([hashes[:45], hashes[5:]])
        collision_rates.append((left_keys == right_keys).mean())
    expected_rate = 0.8**5
    assert np.mean(collision_rates) == pytest.approx(expected_rate, abs=0.02)
    assert np.var(collision_rates) == pytest.approx(
        expected_rate * (1 - expected_rate) / 20, rel=0.25
    )
