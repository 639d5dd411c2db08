import re
from collections import Counter
from random import Random

import pytest

from duebook.llm import queries
from duebook.llm.definitions import REPEATED_PASSAGES_SQL
from duebook.llm.substrings import difference_cover, remove_repeated_passages
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import (
    assert_matches_sql,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)


def brute_force_substring_dedup(rows, window):
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    ngram_lists = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in word_lists
    ]
    ngram_counts = Counter(ngram for ngrams in ngram_lists for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, word_lists, ngram_lists):
        removed_positions = {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(window)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), frozenset(
            removed_positions
        ), deduplicated_text


def assert_matches_brute_force(spark, rows, window, period):
    docs_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string"), "row_id"
    )
    actual = [
        (
            *row[:3],
            frozenset(pos for span in row.removed for pos in range(*span)),
            row.text,
        )
        for row in remove_repeated_passages(docs_df, window, period).collect()
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, window))


def test_difference_cover_is_valid_for_each_period():
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_only_full_window_duplicates_at_every_offset_pair(spark):
    rng, texts = Random(7), []
    for length in (34, 35):
        for offsets in ((first, second) for first in range(21) for second in range(21)):
            passage = generate_words(rng, length)
            for offset in offsets:
                padding = [f"only{len(texts)}"]
                texts.append(
                    " ".join(padding * offset + passage + padding * rng.randint(0, 2))
                )
    assert_matches_brute_force(spark, list(enumerate(texts)), 35, 21)


@pytest.mark.parametrize(("window", "period"), [(13, 7), (12, 12)])
def test_edge_cases_and_dense_duplicates_match_brute_force(
    spread_spark, window, period
):
    rng = Random(8)
    texts = [
        " ".join(rng.choices(["a", "é\xa0b"], k=rng.randint(0, 90))) for _ in range(60)
    ]
    shared_text, other_text, duplicate_text, long_text = (
        " \t".join(generate_words(rng, n)) for n in (40, 40, 40, 150_000)
    )
    rows = [
        *enumerate(
            [
                *texts,
                None,
                "",
                "\n",
                "z " * window,
                "y " * (window + 1),
                long_text + shared_text,
            ]
        )
    ]
    rows += [
        (100, shared_text),
        (100, other_text),
        (101, duplicate_text),
        (101, duplicate_text),
        (None, other_text[:150]),
        (None, "x"),
    ]
    assert_matches_brute_force(spread_spark, rows, window, period)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert_matches_sql(result_df, REPEATED_PASSAGES_SQL, sample_dir)
