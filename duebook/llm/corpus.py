"""Helpers for reading corpus tables and for training or loading the models applied to them."""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from duebook.llm.piece_model import PieceModel
from duebook.llm.quality import QualityModel, fit_quality
from duebook.llm.secret_scan import (
    SecretModel,
    fit_secret_model,
    weakly_label_candidates,
    generate_synthetic_findings,
)

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the held-out evaluation split (one third, by id hash)."""
    return crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on ``docs``.

    Positive examples are the documents labeled high quality, excluding the held-out split.
    """
    labels_df = read_corpus_table(docs.sparkSession, data_dir, "labels")
    positives_df = labels_df.filter((col("quality") == 1) & ~is_held_out(col("doc_id")))
    return fit_quality(docs, positives_df)


def train_secret_model(docs: DataFrame) -> SecretModel:
    """Train the secret scanner on synthetic findings and weakly labeled candidates in ``docs``."""
    return fit_secret_model(
        generate_synthetic_findings(docs.sparkSession),
        presumed=weakly_label_candidates(docs),
    )


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the tokenizer model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return PieceModel.load(Path(model_dir, PIECE_MODEL_FILE))
