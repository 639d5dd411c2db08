"""A text-quality classifier trained with positive-unlabelled (PU) learning on trusted documents.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). With the sigmoid loss, a class prior ``p`` and mean scores ``T`` over the
trusted and ``U`` over all documents, that risk is ``p (1 - T) + max(0, U - p T)``.

Each iteration computes means, gradients and Hessians over the whole corpus in a single Spark pass
over the materialized features. Newton's method keeps the number of passes low.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from duebook.llm.batches import matrix_to_lists, lists_to_matrix, map_batches, map_texts
from duebook.llm.learning import bounded_sample, sigmoid
from duebook.llm.text_shape import FEATURE_NAMES, compute_shape_features
from duebook.storage import materialize

ACCEPT_THRESHOLD = 0.5

# Hinge positions, in standard deviations above and below each feature's trusted mean.
_KNOTS = (2.0, 4.0, 8.0)
_MIN_DEVIATION = 0.005
_SCORE_BINS = 400
_LOGIT_RANGE = 10.0
# Training stops when a step's predicted loss reduction falls below this value.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality classifier.

    ``sample_rows`` caps the trusted sample collected to standardise the features. ``steps`` caps
    the iterations of a fit, which stops early on convergence. ``prior`` is the fraction of good
    documents; it is estimated if not given.
    """

    sample_rows: int = 10_000
    steps: int = 120
    weight_decay: float = 1e-3
    prior: float | None = None


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each text feature's deviation from its mean in trusted documents."""

    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    prior: float = math.nan

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix, with the intercept term in the last column."""
        z_scores = (features - self.means) / self.deviations
        hinges = [
            np.maximum(sign * z_scores - knot, 0) for knot in _KNOTS for sign in (1, -1)
        ]
        return np.column_stack([*map(np.log1p, hinges), np.ones(len(features))])

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 (worst) to 1 (best). Null or blank text scores 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = compute_shape_features(texts)
            has_words = features[:, FEATURE_NAMES.index("log_words")] > 0
            logits = (self.terms(features) * self.weights).sum(axis=1)
            return pa.array(np.where(has_words, sigmoid(logits), 0.0))

        return map_texts(score_batch, pa.float64(), text)


def fit_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train with all ``docs`` as unlabelled examples and those in ``trusted_ids`` as positives.

    Features come only from the text. Blank texts are ignored, and duplicate rows count each time.
    If there are no trusted texts, the returned model accepts every non-blank text.
    """
    corpus = materialize(_extract_features(docs, trusted_ids), "text-measures")
    trusted = _sample_trusted_features(corpus.filter("trusted"), config)
    accept_all = np.append(np.zeros(2 * len(_KNOTS) * len(FEATURE_NAMES)), 1.0)
    if not len(trusted):
        return QualityModel(
            np.zeros(len(FEATURE_NAMES)), np.ones(len(FEATURE_NAMES)), accept_all
        )
    deviations = np.maximum(trusted.std(axis=0, dtype=float), _MIN_DEVIATION)
    model = QualityModel(trusted.mean(axis=0, dtype=float), deviations, accept_all)
    decay = _weight_decay(len(trusted), len(accept_all), config)

    model = replace(
        model, weights=_fit_logistic_weights(corpus, model, decay, config.steps)
    )
    prior = config.prior or _estimate_prior(
        _corpus_sums(corpus, model, _score_histogram)
    )
    model = replace(model, weights=model.weights + accept_all, prior=prior)
    return _minimise_risk(corpus, model, decay, config.steps)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise."""
    scored = docs.withColumn("score", model.score(col("text")))
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that the model accepts, preserving all columns."""
    return docs.filter(model.score(col("text")) >= ACCEPT_THRESHOLD)


def _extract_features(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    features = map_texts(
        lambda texts: matrix_to_lists(compute_shape_features(texts)),
        pa.list_(pa.float32()),
        col("text"),
    )
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    return (
        docs.filter(col("text").rlike(r"\S"))
        .select("doc_id", features.alias("measures"))
        .join(trusted_flags, "doc_id", "left")
        .select(col("trusted").isNotNull().alias("trusted"), "doc_id", "measures")
    )


def _sample_trusted_features(
    corpus: DataFrame, config: QualityTrainingConfig
) -> np.ndarray:
    """Sample feature rows. The key includes ``doc_id`` so duplicates are sampled independently."""
    sample = bounded_sample(corpus, config.sample_rows, "doc_id", "measures")
    features = lists_to_matrix(sample["measures"], len(FEATURE_NAMES))
    return features[np.lexsort(features.T)]


def _corpus_sums(
    corpus: DataFrame,
    model: QualityModel,
    stats_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``stats_fn(terms, weights)`` over trusted documents (row 0) and all documents (row 1)."""
    n_stats = len(stats_fn(np.zeros((0, len(model.weights))), model.weights))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, n_stats))
        for batch in batches:
            terms = model.terms(lists_to_matrix(batch["measures"], len(FEATURE_NAMES)))
            sums[0] += stats_fn(terms[np.asarray(batch["trusted"])], model.weights)
            sums[1] += stats_fn(terms, model.weights)
        yield pa.record_batch(
            [np.arange(n_stats), *sums], ["entry", "trusted", "overall"]
        )

    partial_sums = map_batches(
        corpus, sum_partition, "entry bigint, trusted double, overall double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .sum("trusted", "overall")
        .toArrow()
        .sort_by("entry")
    )
    return np.array([column.to_numpy() for column in totals.columns[1:]])


def _corpus_means(
    corpus: DataFrame,
    model: QualityModel,
    loss_fn: Callable[[np.ndarray], tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean loss, gradient and Hessian over trusted documents and over all documents.

    ``loss_fn`` maps logits to loss values and their first and second derivatives.
    """
    dim = len(model.weights)

    def compute_stats(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        losses, first_derivs, second_derivs = loss_fn(terms @ weights)
        hessian_upper = (terms.T * second_derivs @ terms)[np.triu_indices(dim)]
        return np.concatenate(
            [[len(terms), losses.sum()], first_derivs @ terms, hessian_upper]
        )

    sums = _corpus_sums(corpus, model, compute_stats)
    # Round off floating-point differences caused by the order in which partial sums are added.
    means = np.round(sums[:, 1:] / sums[:, :1], 8)
    hessians, (rows, columns) = np.empty((2, dim, dim)), np.triu_indices(dim)
    hessians[:, rows, columns] = hessians[:, columns, rows] = means[:, dim + 1 :]
    return means[:, 0], means[:, 1 : dim + 1], hessians


def _softplus_curve(logits: np.ndarray) -> tuple[np.ndarray, ...]:
    scores = sigmoid(logits)
    return np.logaddexp(0, logits), scores, scores * (1 - scores)


def _sigmoid_curve(logits: np.ndarray) -> tuple[np.ndarray, ...]:
    scores = sigmoid(logits)
    first_derivs = scores * (1 - scores)
    return scores, first_derivs, first_derivs * (1 - 2 * scores)


def _score_histogram(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = np.clip(terms @ weights, -_LOGIT_RANGE, _LOGIT_RANGE)
    return np.histogram(logits, _SCORE_BINS, (-_LOGIT_RANGE, _LOGIT_RANGE))[0]


def _weight_decay(
    n_trusted: int, terms: int, config: QualityTrainingConfig
) -> np.ndarray:
    """Return per-weight L2 penalties: larger with fewer trusted texts, zero for the intercept."""
    return np.append(np.full(terms - 1, config.weight_decay + 1 / n_trusted), 0)


def _fit_logistic_weights(
    corpus: DataFrame, model: QualityModel, decay: np.ndarray, max_steps: int
) -> np.ndarray:
    """Fit a trusted-versus-unlabelled logistic regression, which ranks low-quality texts last."""
    # Regularise heavily: overfitting the trusted texts would underestimate the prior.
    penalty = np.diag(20 * decay + 1e-6)
    weights = np.zeros(len(decay))
    model = replace(model, weights=weights)
    _, gradients, hessians = _corpus_means(corpus, model, _softplus_curve)
    # The loss of a trusted text is softplus(logit) - logit. At zero weights the softplus derivative
    # is 0.5, so doubling the gradient gives the mean of the trusted terms.
    trusted_terms = 2 * gradients[0]
    for _ in range(max_steps):
        gradient = gradients.sum(axis=0) - trusted_terms + penalty @ weights
        step = np.linalg.solve(hessians.sum(axis=0) + penalty, gradient)
        weights = weights - step
        if gradient @ step / 2 < _CONVERGENCE_TOLERANCE:
            break
        model = replace(model, weights=weights)
        _, gradients, hessians = _corpus_means(corpus, model, _softplus_curve)
    return weights


def _estimate_prior(histograms: np.ndarray) -> float:
    """Estimate the class prior from the score histograms of trusted and of all documents.

    Uses best-bin estimation (Garg et al., 2021): above a score that no negative reaches, the
    fraction of all documents equals the prior times the fraction of trusted ones. Overestimating
    the prior forces false positives, while underestimating it costs little, so the estimate is
    reduced by its margin of error.
    """
    counts = histograms.sum(axis=1)
    trusted, overall = np.cumsum(histograms[:, ::-1], axis=1) / counts[:, None]
    trusted, overall = trusted[trusted > 0], overall[trusted > 0]
    error_bound = np.sqrt(math.log(40) / (2 * counts)).sum()
    best_bin = np.argmin((overall + error_bound) / trusted)
    variance = (1 - trusted[best_bin] + 1 / counts[0]) / (trusted[best_bin] * counts[0])
    return float(
        min(1, overall[best_bin] / trusted[best_bin]) / (1 + 2 * math.sqrt(variance))
    )


def _minimise_risk(
    corpus: DataFrame, model: QualityModel, decay: np.ndarray, max_steps: int
) -> QualityModel:
    """Minimise the risk with damped Newton steps, retrying with more damping if it doesn't drop."""
    risk, damping = _Risk(corpus, model, decay), 0.01
    for _ in range(max_steps):
        step, predicted_reduction = risk.step(damping)
        if predicted_reduction < _CONVERGENCE_TOLERANCE:
            break
        trial_model = replace(model, weights=model.weights + step)
        if (trial_risk := _Risk(corpus, trial_model, decay)).value < risk.value:
            model = trial_model
            risk = trial_risk
            damping = damping / 4
        else:
            damping = max(8 * damping, 1e-4)
    return model


class _Risk:
    """A model's regularised PU risk over the whole corpus, with its gradients and Hessian."""

    def __init__(
        self, corpus: DataFrame, model: QualityModel, decay: np.ndarray
    ) -> None:
        scores, gradients, hessians = _corpus_means(corpus, model, _sigmoid_curve)
        weights, prior = model.weights, model.prior
        self._bad_accepted = scores[1] - prior * scores[0]
        self._bad_gradient = gradients[1] - prior * gradients[0]
        self._good_gradient = decay * weights - prior * gradients[0]
        self._curvature = hessians[1] - 2 * prior * hessians[0] + np.diag(decay)
        self.value = (
            prior * (1 - scores[0])
            + max(0, self._bad_accepted)
            + decay @ weights**2 / 2
        )

    def step(self, damping: float) -> tuple[np.ndarray, float]:
        """Return a weight update and a first-order estimate of the resulting risk reduction."""
        # The sigmoid loss is non-convex, so use absolute eigenvalues to ensure a descent direction.
        eigenvalues, eigenvectors = np.linalg.eigh(self._curvature)
        inv_hessian = eigenvectors / (np.abs(eigenvalues) + damping) @ eigenvectors.T
        pos_step = -inv_hessian @ self._good_gradient
        neg_step = -inv_hessian @ self._bad_gradient
        # The negative-class risk only goes below zero through overfitting, so stop at zero.
        residual = max(0, self._bad_accepted + self._bad_gradient @ pos_step)
        reduction = -self._bad_gradient @ neg_step
        step = (
            pos_step + (residual / reduction if residual < reduction else 1) * neg_step
        )
        neg_risk = max(0, self._bad_accepted + self._bad_gradient @ step)
        return step, max(0, self._bad_accepted) - neg_risk - self._good_gradient @ step
