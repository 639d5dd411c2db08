"""Detect and redact credentials using fixed rules and a character-level CNN.

Regexes generate candidates, and the network scores each one with its context. Scores are calibrated
on all held-out findings, and each heuristic kind gets a threshold that meets the target recall on
those findings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when

from duebook.llm.batches import (
    map_batches,
    map_texts,
    map_to_rows,
    iter_rows,
    split_batches,
)
from duebook.llm.charnet import CharacterNetwork, Snippet, train_network
from duebook.llm.learning import bounded_sample, sigmoid
from duebook.llm.secret_candidates import (
    HEURISTIC_PATTERNS,
    RULE_KINDS,
    find_candidates,
)
from duebook.llm.secret_examples import generate_synthetic_examples
from duebook.operators.frames import create_small_dataframe
from duebook.storage import materialize

FINDING_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)
REDACTED = "[SECRET]"

_SNIPPET_COLUMNS = ["before", "value", "after"]
_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)
_HOSTNAME_PATTERN = r"(?i)\.(?:com|org|net|edu|gov)\z"
_HEURISTIC_KINDS = tuple(pattern.kind for pattern in HEURISTIC_PATTERNS)
# Held-out findings are aggregated into logit bins, so calibration scales to any number of them.
_LOGIT_RANGE = 64
_BIN_WIDTH = 1 / 16


@dataclass(frozen=True)
class SecretTrainingConfig:
    """Training settings for the secret classifier.

    The network trains on at most ``max_findings`` labelled and ``max_presumed`` weakly labelled
    findings. These limits do not apply to calibration or threshold selection.
    """

    recall: float = 0.97
    max_findings: int = 15_000
    max_presumed: int = 1_500
    steps: int = 400
    seed: int = 0


class Secret(NamedTuple):
    """A value's span in code points (end exclusive) and calibrated probability of being a secret.

    ``match_start`` includes the value's prefix, such as the name in an assignment.
    """

    kind: str
    start: int
    end: int
    probability: float
    match_start: int


@dataclass(frozen=True)
class SecretModel:
    """A network with its calibration slope and intercept, and a threshold per heuristic kind."""

    network: CharacterNetwork
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet's value is a secret."""
        slope, intercept = self.calibration
        return sigmoid(slope * self.network.logits(snippets) + intercept)

    def secrets(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Secret]]]:
        """Yield the row index, text and secrets for each text that contains secrets."""
        matches = list(find_candidates(texts))
        snippets = [
            c.snippet(text) for _, text, candidates in matches for c in candidates
        ]
        probs = iter(self.probabilities(snippets).tolist())
        for row, text, candidates in matches:
            secrets, max_end = [], 0
            for start, _, end, kind, match_start in candidates:
                prob = next(probs)
                if kind in RULE_KINDS or (
                    end > max_end and prob >= self.thresholds[kind]
                ):
                    secrets.append(Secret(kind, start, end, prob, match_start))
                    max_end = max(max_end, end)
            if secrets:
                yield row, text, secrets


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` column with the ``Secret`` spans in ``text``, sorted by start, then kind.

    Rule matches (``assign``, ``access``, ``hex``) are always included. A heuristic match
    (``keyed``, ``token``) is included if the model accepts it and no included span already covers
    it. Null and empty texts get an empty list, and rows are scored independently.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        secrets_by_row = {row: secrets for row, _, secrets in model.secrets(texts)}
        return pa.array(
            [secrets_by_row.get(row, []) for row in range(len(texts))], _SECRETS_TYPE
        )

    return docs.withColumn("secrets", map_texts(scan_batch, _SECRETS_TYPE, col("text")))


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = REDACTED
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlaps. Nothing else changes."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = {
            row: _redact_text(text, spans, marker)
            for row, text, spans in model.secrets(texts)
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    text = col("text")
    return docs.withColumn(
        "text", coalesce(map_texts(redact_batch, pa.string(), text), text)
    )


def list_candidates(docs: DataFrame) -> DataFrame:
    """List all candidates with context for review. ``by_rule`` flags those a rule match covers."""

    def extract_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            for row, text, candidates in find_candidates(batch["text"]):
                doc_id, max_end = batch["doc_id"][row].as_py(), 0
                for match in candidates:
                    if match.kind in RULE_KINDS:
                        max_end = max(max_end, match.end)
                    yield doc_id, match.start, match.kind, *match.snippet(
                        text
                    ), match.end <= max_end

    return map_to_rows(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string")),
        extract_candidates,
        "doc_id bigint, start bigint, kind string, before string, value string, after string, "
        "by_rule boolean",
    )


def weakly_label_candidates(docs: DataFrame) -> DataFrame:
    """Return weak labels for the candidates that can be classified without manual review.

    Rule matches are labelled positive; hostnames and email addresses are labelled negative.
    """
    is_benign = col("value").rlike(_HOSTNAME_PATTERN) | col("after").startswith("@")
    label = when(col("by_rule"), True).when((col("kind") == "token") & is_benign, False)
    return (
        list_candidates(docs)
        .select("kind", *_SNIPPET_COLUMNS, label.alias("is_secret"))
        .dropna()
    )


def generate_synthetic_findings(
    spark: SparkSession, n_examples: int = 6_000
) -> DataFrame:
    """Generate labelled findings from ``n_examples`` synthetic texts, for an unreviewed corpus."""
    examples = list(generate_synthetic_examples(n_examples, seed=0))
    texts = pa.array([example.text for example in examples], pa.string())
    findings = [
        (candidate.kind, *candidate.snippet(text), examples[row].is_secret)
        for row, text, candidates in find_candidates(texts)
        for candidate in candidates
        if candidate.start < examples[row].end and examples[row].start < candidate.end
    ]
    return create_small_dataframe(spark, findings, FINDING_SCHEMA)


def fit_secret_model(
    findings: DataFrame,
    config: SecretTrainingConfig = SecretTrainingConfig(),
    presumed: DataFrame | None = None,
) -> SecretModel:
    """Train on labelled findings (see ``FINDING_SCHEMA``), which must contain both classes.

    Findings with a null value or label are dropped, and the rest are deduplicated. A quarter of the
    values are held out, with all their findings. Weakly labelled (``presumed``) findings are
    plentiful and easy to classify, so their total calibration weight is capped at that of the
    labelled findings, and the recall target must be met on each set separately.
    """
    presumed = findings.limit(0) if presumed is None else presumed
    cleaned = materialize(
        _clean_findings(findings, False).union(_clean_findings(presumed, True)),
        "findings",
    )
    is_held_out = pmod(F.hash("value"), lit(4)) == 0
    train_set = cleaned.where(~is_held_out)
    sample = pa.concat_tables(
        bounded_sample(
            train_set.where(col("presumed") == is_presumed), limit, *cleaned.columns
        )
        for is_presumed, limit in (
            (False, config.max_findings),
            (True, config.max_presumed),
        )
    ).to_pandas()
    _require_both_classes(sample)
    snippets = sample[_SNIPPET_COLUMNS].to_numpy().tolist()
    labels = sample["is_secret"].to_numpy()
    network = train_network(snippets, labels, config.steps, config.seed)

    bins = _logit_bins(cleaned.where(is_held_out), network)
    _require_both_classes(bins)
    slope, intercept = _fit_platt_scaling(bins)
    # Use each bin's minimum probability, so a threshold set there accepts the whole bin.
    bins["chance"] = sigmoid(
        slope * bins["logit"] + intercept - abs(slope) * _BIN_WIDTH / 2
    )
    thresholds = dict.fromkeys(_HEURISTIC_KINDS, 0.5)
    for (kind, _), positive_bins in bins[bins["is_secret"]].groupby(
        ["kind", "presumed"]
    ):
        thresholds[kind] = min(
            thresholds[kind], _threshold_for_recall(positive_bins, config.recall)
        )
    return SecretModel(network, (slope, intercept), thresholds)


def _clean_findings(findings: DataFrame, presumed: bool) -> DataFrame:
    labelled = findings.select("kind", *_SNIPPET_COLUMNS, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    return labelled.fillna("").distinct().withColumn("presumed", lit(presumed))


def _require_both_classes(findings: pd.DataFrame) -> None:
    if findings["is_secret"][~findings["presumed"]].nunique() < 2:
        raise ValueError("training needs more findings, both secret and harmless")


def _logit_bins(findings: DataFrame, network: CharacterNetwork) -> pd.DataFrame:
    """Count findings by heuristic ``kind``, ``presumed`` flag, label and binned ``logit``."""
    group_cols = ["kind", "presumed", "is_secret"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = network.logits(list(iter_rows([batch.select(_SNIPPET_COLUMNS)])))
            bins = np.round(logits.clip(-_LOGIT_RANGE, _LOGIT_RANGE) / _BIN_WIDTH)
            yield batch.select(group_cols).append_column(
                "logit", pa.array(bins * _BIN_WIDTH)
            )

    normalised = findings.withColumn(
        "kind", when(col("kind").isin(*_HEURISTIC_KINDS), col("kind"))
    )
    schema = "kind string, presumed boolean, is_secret boolean, logit double"
    counts = (
        map_batches(normalised, score_batches, schema)
        .groupBy(*group_cols, "logit")
        .count()
    )
    return counts.toArrow().to_pandas().sort_values([*group_cols, "logit"])


def _fit_platt_scaling(bins: pd.DataFrame) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Soft targets keep weights finite on separable data."""
    counts = bins["count"].to_numpy(float, copy=True)
    presumed = bins["presumed"].to_numpy()
    counts[presumed] /= max(1, counts[presumed].sum() / counts[~presumed].sum())
    is_secret = bins["is_secret"].to_numpy()
    n_positive = counts[is_secret].sum()
    n_negative = counts[~is_secret].sum()
    targets = np.where(
        is_secret, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    terms = np.column_stack([bins["logit"], np.ones(len(bins))])
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(terms @ weights)
        hessian = terms.T * (counts * probs * (1 - probs)) @ terms + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(hessian, (counts * (probs - targets)) @ terms)
    return float(weights[0]), float(weights[1])


def _threshold_for_recall(positive_bins: pd.DataFrame, recall: float) -> float:
    """Return the highest threshold that meets ``recall`` with a margin of two standard errors."""
    sorted_bins = positive_bins.sort_values("chance")
    expected_misses = sorted_bins["count"].sum() * (1 - recall)
    allowed_misses = max(
        0, int(expected_misses - 2 * math.sqrt(expected_misses * recall))
    )
    return float(
        sorted_bins["chance"][sorted_bins["count"].cumsum() > allowed_misses].iloc[0]
    )


def _redact_text(text: str, secrets: Sequence[Secret], marker: str) -> str:
    parts, offset = [], 0
    for secret in secrets:
        if secret.start >= offset:
            parts += [text[offset : secret.start], marker]
        offset = max(offset, secret.end)
    return "".join(parts) + text[offset:]
