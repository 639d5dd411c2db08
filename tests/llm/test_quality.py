import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import queries
from duebook.llm.corpus import read_corpus_table
from duebook.llm.quality import (
    QualityTrainingConfig,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from duebook.llm.text_shape import FEATURE_NAMES, compute_shape_features
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
)


def generate_mixed_quality_texts(seed, count):
    """Generate test texts: 70% clean prose and 30% deliberately corrupted prose."""
    rng = Random(seed)
    corruptions = {
        7: lambda words: [f"{word.upper()}!!" for word in words],
        8: lambda words: [f"{word} #{rng.randint(0, 999)}" for word in words],
        9: lambda words: words[:3] * len(words),
    }
    word_lists = (generate_prose(rng, rng.randint(3, 20)).split() for _ in range(count))
    return [
        " ".join(corruptions.get(n % 10, list)(words))
        for n, words in enumerate(word_lists)
    ]


@pytest.fixture(scope="module")
def model(spread_spark):
    docs_df = make_documents_df(
        spread_spark, generate_mixed_quality_texts(1, 3_000)
    ).repartition(3)
    positives_df = docs_df.filter("doc_id % 10 < 7 and doc_id % 3 = 0")
    return fit_quality(
        docs_df,
        positives_df.union(positives_df),
        QualityTrainingConfig(sample_rows=300),
    )


def test_learns_prior_and_classes_without_negative_labels(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.04)
    predictions = collect_by_doc_id(
        score_quality(
            make_documents_df(spark, generate_mixed_quality_texts(2, 500)), model
        ),
        "predicted",
    )
    assert np.mean(np.equal(predictions, np.arange(500) % 10 < 7)) >= 0.98


def test_fit_uses_all_unlabelled_texts_regardless_of_sample_size(spark):
    docs_df = make_documents_df(spark, generate_mixed_quality_texts(4, 2_000))
    positives_df = docs_df.filter("doc_id % 20 = 0")
    sampled_model = fit_quality(
        docs_df, positives_df, QualityTrainingConfig(sample_rows=100)
    )
    full_model = fit_quality(
        docs_df.repartition(3), positives_df, QualityTrainingConfig(sample_rows=2_000)
    )
    assert sampled_model.prior == pytest.approx(full_model.prior, abs=1e-6)
    assert sampled_model.weights == pytest.approx(full_model.weights, abs=1e-4)


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = Random(5)
    docs_df = make_documents_df(
        spark, [generate_prose(rng, rng.randint(3, 20)) for _ in range(600)]
    )
    model = fit_quality(docs_df, docs_df.filter("doc_id % 3 = 0"))
    assert drop_low_quality(docs_df, model).count() == 600


def test_edge_case_texts_get_valid_scores(spark, model):
    prose = generate_prose(Random(3), 10)
    docs_df = make_documents_df(
        spark, [None, "", " \n", prose, prose, prose + " BUY!!" * 200_000]
    )
    docs_df = add_conflicting_columns(docs_df, "score", "predicted")
    scores = collect_by_doc_id(score_quality(docs_df, model), "score")
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] > 0.5 > scores[5] >= 0
    assert collect_by_doc_id(drop_low_quality(docs_df, model), "score") == [
        "mine",
        "mine",
    ]


def test_accepts_all_non_blank_texts_without_positive_examples(spark):
    docs_df = make_documents_df(spark, ["some words", None])
    model = fit_quality(docs_df.limit(0), docs_df)
    assert collect_by_doc_id(score_quality(docs_df, model), "predicted") == [1, 0]
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_shape_features_are_independent_of_batching():
    texts = ["", "GO go go | 12!\nend", None, "\n\n", "go go "]
    batch_features = compute_shape_features(pa.array(texts))
    per_text_features = [
        compute_shape_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(batch_features, per_text_features)
    features = dict(zip(FEATURE_NAMES, batch_features[1]))
    assert features["capitals"] == features["digits"] == pytest.approx(2 / (18 + 24))
    assert features["stutters"] == features["bare_marks"] == pytest.approx(1 / (6 + 4))


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.95
