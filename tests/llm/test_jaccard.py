from itertools import combinations
from random import Random

import pytest

from duebook.llm import queries
from duebook.llm.corpus import read_corpus_table
from duebook.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    similarity_classes,
)
from duebook.operators.frames import create_small_dataframe
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.work import recorded

SMALL_BLOCK_JOIN = JaccardJoinConfig(small_bucket=3, block_members=7)


def brute_force_duplicates(texts):
    def shingles(words):
        return {
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [shingles((text or "").split()) for text in texts]
    class_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if 5 * min_size >= 4 * max_size > 0 and 9 * len(left & right) >= 4 * (
            min_size + max_size
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, degrees))


def generate_near_duplicate_texts():
    """Generate variants above and below the threshold, a chain, a skewed group and edge cases."""
    rng, texts = Random(5), []
    for num_copies, num_words in [(60, 150), (9, 100), (3, 60), (2, 30_000)]:
        original = generate_words(rng, num_words)
        for _ in range(num_copies):
            edited = list(original)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(num_words)] = f"edit{rng.random()}"
            texts.append(" ".join(edited))
    # Adjacent texts in this chain share 40 of 50 shingles, which is exactly the threshold.
    chain = generate_words(rng, 150)
    texts += [" ".join(chain[start : start + 49]) for start in range(0, 100, 5)]
    texts += [texts[0]] * 50 + [
        None,
        None,
        "",
        " ",
        "two words",
        "two\n words",
        "Two words",
    ]
    rng.shuffle(texts)
    return texts


def fill_template(template, pages, num_unique_words):
    """Generate pages by appending page-specific unique words to a shared template."""
    prefixes = [f"{template[0]}-{num_unique_words}-{page}" for page in range(pages)]
    return [
        " ".join([*template, *(f"{prefix}-{n}" for n in range(num_unique_words))])
        for prefix in prefixes
    ]


def reworded(template, pages):
    """Yield pages with two words replaced from a small vocabulary, so unique n-grams are rare."""
    rng = Random(pages)
    for _ in range(pages):
        page = list(template)
        for pos in rng.sample(range(0, len(page), 10), 2):
            page[pos] = rng.choice("ABCDEFGH")
        yield " ".join(page)


def generate_templated_pages():
    """Generate template variants that match directly, only via their template, or not at all."""
    rng = Random(7)
    clique, star, isolated = (generate_words(rng, 84) for _ in range(3))
    # With 80 shared shingles, two variants are exactly at the threshold with 10 unique words each.
    # A variant and its template are at the threshold with 20.
    texts = (
        fill_template(clique, 40, 1)
        + fill_template(clique, 30, 10)
        + fill_template(clique, 30, 11)
    )
    texts += (
        fill_template(star, 60, 20) + fill_template(star, 60, 21) + [" ".join(star)]
    )
    texts += fill_template(isolated, 60, 15) + fill_template(isolated, 90, 40)
    # Add duplicates of variants, and pages whose only match depends on non-template words.
    texts += [texts[0], texts[100], texts[230], texts[-1], f"{texts[-2]} more"]
    texts += [" ".join(text.split()[23:]) for text in texts[300:320]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("join", [JaccardJoinConfig(), SMALL_BLOCK_JOIN])
def test_classes_and_edge_counts_match_brute_force(spread_spark, join):
    texts = generate_near_duplicate_texts()
    docs = add_conflicting_columns(
        make_documents_df(spread_spark, texts), "class_id", "size", "version"
    )
    assert sorted(
        map(tuple, similarity_classes(docs, join).collect())
    ) == brute_force_duplicates(texts)


def test_collapsing_template_variants_preserves_classes_and_edge_counts(spread_spark):
    texts = generate_templated_pages()
    result = similarity_classes(
        make_documents_df(spread_spark, texts), SMALL_BLOCK_JOIN
    )
    assert sorted(map(tuple, result.collect())) == brute_force_duplicates(texts)


def test_classes_without_counts_match_brute_force(spread_spark):
    texts = [
        *generate_near_duplicate_texts(),
        *generate_templated_pages(),
        *reworded(generate_words(Random(8), 60), 150),
    ]
    result = near_duplicate_classes(
        make_documents_df(spread_spark, texts), SMALL_BLOCK_JOIN
    )
    assert sorted(map(tuple, result.collect())) == [
        row[:2] for row in brute_force_duplicates(texts)
    ]


@pytest.mark.parametrize(
    ("classify", "family"),
    [
        (similarity_classes, lambda template, pages: fill_template(template, pages, 2)),
        (near_duplicate_classes, reworded),
    ],
)
def test_shuffle_size_scales_linearly_with_near_duplicate_count(
    spark, tmp_path, classify, family
):
    def measure_shuffle_bytes(pages):
        docs = make_documents_df(spark, family(generate_words(Random(9), 300), pages))
        (tmp_path / str(pages)).mkdir()
        with recorded(spark, tmp_path / str(pages)) as metrics:
            assert set(
                collect_by_doc_id(
                    classify(docs, JaccardJoinConfig(block_members=32)), "class_id"
                )
            ) == {0}
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(2000) < 5 * measure_shuffle_bytes(500)


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    text = " ".join(generate_words(Random(6), 80))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (None, text),
    ]
    docs = add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id int, text string"), "row", "version"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 2, 4, 5]


def test_query_matches_brute_force(spark, sample_dir):
    texts = collect_by_doc_id(read_corpus_table(spark, sample_dir, "documents"), "text")
    result = queries.jaccard_join(spark, sample_dir).collect()
    assert sorted(map(tuple, result)) == brute_force_duplicates(texts)
