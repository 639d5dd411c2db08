from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duebook.llm import corpus
from duebook.llm.pieces import decode_pieces
from tests.llm.support import generate_prose

# Fake credential for testing; it grants no access.
CREDENTIAL = "9f8e7d6c5b4a" * 3


def write_corpus(data_dir, texts, high_quality_ids, benchmark_items):
    conflicting_column = pa.array(["mine"] * len(texts), pa.string())
    tables = {
        "documents": {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
            **dict.fromkeys(
                ["score", "class_id", "matches", "secrets"], conflicting_column
            ),
        },
        "labels": {
            "doc_id": pa.array(high_quality_ids, pa.int64()),
            "quality": pa.array([1] * len(high_quality_ids), pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    rng = Random(10)
    clean_texts = [generate_prose(rng, rng.randint(10, 40)) for _ in range(300)]
    benchmark_item, item_prefix, secret_prefix = (
        generate_prose(rng, size) for size in (3, 30, 40)
    )
    rejected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} Extra.",
        f"{item_prefix} {benchmark_item}",
        "BUY!! NOW!! " * 40,
        None,
        "",
    ]
    texts = [*clean_texts, f"{secret_prefix} token={CREDENTIAL}", *rejected_texts]
    texts += [f"{text.upper().replace(' ', '!! ')}" for text in clean_texts[:40]]
    data_dir = write_corpus(tmp_path, texts, range(200), [benchmark_item])
    output_dir = str(tmp_path / "out")

    def raise_interrupted(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], raise_interrupted)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    resumed_stages = [
        *((name, raise_interrupted) for name, _ in stages[:2]),
        *stages[2:],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", resumed_stages)
    tokens_df = corpus_pipeline.run(spark, data_dir, output_dir)

    rows = sorted(decode_pieces(tokens_df, corpus.load_piece_model()).collect())
    assert [row.text for row in rows] == [
        *clean_texts,
        f"{secret_prefix} token=[SECRET]",
    ]
    assert all(row.round_trip and row.n_chars == len(row.text) for row in rows)
    expected_dtypes = corpus.read_corpus_table(spark, data_dir, "documents").dtypes
    for name, _ in stages[:-1]:
        assert spark.read.parquet(f"{output_dir}/{name}/*").dtypes == expected_dtypes


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
