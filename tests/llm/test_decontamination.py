import re
from random import Random
from unittest.mock import patch

import pytest

from duebook.llm import queries
from duebook.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_benchmark_items,
)
from duebook.llm.definitions import BENCHMARK_CONTAINMENT_SQL
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import (
    assert_matches_sql,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_small_dataframe(
        spark, enumerate(items), "item_id bigint, text string"
    )


def brute_force_contamination(text, items):
    def shingles(words, n):
        return set(zip(*(words[start:] for start in range(n))))

    doc_words = re.findall(r"\w+", (text or "").lower())
    doc_shingles = {}
    for item_id, item in enumerate(items):
        if item_words := re.findall(r"\w+", (item or "").lower()):
            n = min(5, len(item_words))
            if n not in doc_shingles:
                doc_shingles[n] = shingles(doc_words, n)
            containment = len(shingles(item_words, n) & doc_shingles[n]) / len(
                shingles(item_words, n)
            )
            if containment >= 0.8:
                yield item_id, containment


@pytest.mark.parametrize("shard_characters", [10**6, 10_000])
def test_search_matches_brute_force_across_item_sizes(spark, shard_characters):
    rng = Random(9)
    sizes = [3, 5, 6, 9, 14, 19, 20, 21, 36, 37, 59, 300] * 3
    items = [" ".join(generate_words(rng, size)) for size in sizes] + ["ha " * 40]

    def embed_in_document(item, padding):
        words = item.split()
        words = words[: len(words) - rng.randint(0, len(words) // 4)]
        passage = rng.choice([" ", ",\n", "!! "]).join(words)
        prefix, suffix = (
            " ".join(generate_words(rng, rng.randint(0, padding))) for _ in "ab"
        )
        return f"{prefix} {rng.choice([passage, passage.upper()])} {suffix}"

    texts = [
        embed_in_document(item, padding)
        for item in items
        for padding in (0, 10, 100, 1_000)
    ]
    texts += [
        None,
        "",
        "?!",
        " ".join(generate_words(rng, 150_000)) + f" {items[4]} {items[5]}",
    ]
    items += [None, "", "..."]
    benchmark = make_benchmark_df(spark, items)
    result = find_benchmark_items(
        add_conflicting_columns(make_documents_df(spark, texts), "matches", "row"),
        benchmark.union(benchmark),
        ContainmentConfig(shard_characters=shard_characters),
    )
    expected = [list(brute_force_contamination(text, items)) for text in texts]
    assert [
        list(map(tuple, matches)) for matches in collect_by_doc_id(result, "matches")
    ] == expected
    assert 40 < sum(map(bool, expected)) < len(texts) - 20


def test_preserves_uncontaminated_rows(spark):
    docs = make_documents_df(
        spark, ["one two three four five six", "one two three", None]
    )
    docs = add_conflicting_columns(docs.union(docs), "matches", "row")
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, ["Two, three, four, five, six."])
    )
    assert clean_df.dtypes == docs.dtypes and collect_by_doc_id(clean_df, "doc_id") == [
        1,
        1,
        2,
        2,
    ]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 6


def test_sharded_search_materializes_matches_without_document_text(spark, tmp_path):
    rng = Random(11)
    items = [" ".join(generate_words(rng, 20)) for _ in range(12)]
    texts = [" ".join(items)] * 100 + [
        " ".join(generate_words(rng, 1_000)) for _ in range(200)
    ]
    with patch("duebook.storage.shared_folder", return_value=str(tmp_path)):
        config = ContainmentConfig(shard_characters=500)
        result = find_benchmark_items(
            make_documents_df(spark, texts), make_benchmark_df(spark, items), config
        )
    assert (
        collect_by_doc_id(result, "matches.item_id")
        == [list(range(12))] * 100 + [[]] * 200
    )
    bytes_written = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < bytes_written < sum(map(len, texts)) / 50


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.decontamination(spark, sample_dir)
    assert_matches_sql(result, BENCHMARK_CONTAINMENT_SQL, sample_dir)
