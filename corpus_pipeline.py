"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Every stage takes the Spark session, the output of the previous stage, and the corpus directory. All
stages except the last preserve their input columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from duebook.llm import corpus
from duebook.llm.decontamination import drop_contaminated
from duebook.llm.jaccard import drop_near_duplicates
from duebook.llm.pieces import encode_pieces
from duebook.llm.quality import drop_low_quality
from duebook.llm.secret_scan import redact_secrets
from duebook.storage import (
    find_latest_run_folder,
    new_run_folder,
    new_scratch_folder,
    store_table,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return drop_low_quality(docs, corpus.train_quality_model(docs, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Rows with a blank text or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, corpus.read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_secrets(docs, corpus.train_secret_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and a ``round_trip`` check. Nulls propagate."""
    encoded_df = encode_pieces(docs, corpus.load_piece_model(), check=True)
    return encoded_df.withColumn("n_tokens", array_size("ids")).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet.

    Pass the ``output_dir`` of an interrupted run to resume after the last completed stage.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = posixpath.join(output_dir, name)
        if completed_run_dir := find_latest_run_folder(spark, stage_dir):
            docs = spark.read.parquet(completed_run_dir)
        else:
            docs = store_table(stage(spark, docs, sf_dir), new_run_folder(stage_dir))
    return docs
