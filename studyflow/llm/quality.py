"""Score text quality using positive-unlabelled (PU) learning on trusted examples.

No negative labels are required. The negative-class risk is the risk on unlabelled web text minus
the contribution of the positives it contains, and is kept non-negative to prevent overfitting
(Kiryo et al., "Positive-unlabeled learning with non-negative risk estimator", 2017). The fraction
of positives, or class prior, is estimated from the top-scoring texts (Garg et al., "Mixture
proportion estimation and PU learning: a modern approach", 2021).

Features measure how far a text's statistics fall outside the inlier range of the trusted texts.
Their weights are non-positive, so defects not seen in the training sample cannot raise a score.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.llm.stop_words import STOP_WORDS
from studyflow.llm.training import sampling_sort_key, sample_texts, sigmoid
from studyflow.llm.words import TokenizedTexts, hash_ngrams, make_text_udf, text_bytes

MAX_SAMPLE_ROWS = 20_000

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@\\^_`{|}~",
    "\n",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_INLIER_QUANTILES = (0.02, 0.98)
_HISTOGRAM_BINS = 200
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of how far each statistic falls below ``low`` or above ``high``."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _out_of_range_features(text_statistics(texts), self.low, self.high)
            @ self.weights
        )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_rows: int = MAX_SAMPLE_ROWS,
) -> QualityModel:
    """Fit a quality model on ``docs``, using texts whose ``doc_id`` is in ``trusted`` as positives.

    Samples up to ``max_rows`` each of trusted and unlabelled texts, and collects only their
    statistics to the driver. ``prior``, the fraction of high-quality texts in ``docs``, is
    estimated from all rows if not provided. Sampling skips null ids and deduplicates the rest. With
    no trusted texts, every score is 0.5. The model does not depend on row order.
    """
    positives, unlabelled = (
        _sample_statistics(docs, ids, max_rows) for ids in (trusted, docs)
    )
    if not len(positives):
        return QualityModel(
            *np.zeros((2, _NUM_STATISTICS)), np.zeros(2 * _NUM_STATISTICS + 1), 0.5
        )
    low, high = np.quantile(positives, _INLIER_QUANTILES, axis=0)
    positives, unlabelled = (
        _out_of_range_features(statistics, low, high)
        for statistics in (positives, unlabelled)
    )
    if prior is None:
        naive_model = QualityModel(
            low, high, _fit_naive_pu_classifier(positives, unlabelled), 0.5
        )
        prior = estimate_prior(
            docs, naive_model, sigmoid(positives @ naive_model.weights)
        )
    return QualityModel(
        low, high, minimise_pu_risk(positives, unlabelled, prior), prior
    )


def score_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add a column ``name`` with the probability that ``text`` is high quality.

    The score depends only on the full text, so duplicate rows get the same score. A null text is
    scored as an empty string, whose statistics are all 0. Empty input produces empty output.
    """
    score_udf = make_text_udf(lambda texts: pa.array(model.scores(texts)), "double")
    return docs.withColumn(name, score_udf(F.make_valid_utf8("text")))


def minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Minimise ``prior * R_p+ + max(0, R_u- - prior * R_p-)`` under the logistic loss."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_class_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_class_grad = _weighted_mean(
            sigmoid(unlabelled_logits), unlabelled
        ) - prior * _weighted_mean(sigmoid(positive_logits), positives)
        # A risk below zero indicates overfitting, so use gradient ascent to bring it back to zero.
        if negative_class_risk < 0:
            return -negative_class_grad
        return negative_class_grad - prior * _weighted_mean(
            sigmoid(-positive_logits), positives
        )

    return _minimise_with_adam(compute_gradient, positives.shape[1])


def estimate_prior(
    docs: DataFrame, naive_model: QualityModel, trusted_scores: np.ndarray
) -> float:
    """Estimate the fraction of positives in ``docs`` from a histogram of ``naive_model`` scores.

    For a threshold that almost no negatives reach, the fraction of all texts above it equals the
    prior times the fraction of trusted texts above it. Uses the threshold that minimises the upper
    confidence bound on that ratio.
    """
    thresholds = np.unique(
        np.quantile(trusted_scores, np.linspace(0, 1, _HISTOGRAM_BINS), method="lower")
    )

    def assign_score_bins(texts: pa.Array) -> pa.Array:
        return pa.array(thresholds.searchsorted(naive_model.scores(texts), "right"))

    binned = docs.select(
        make_text_udf(assign_score_bins, "bigint")(F.make_valid_utf8("text")).alias(
            "cuts"
        )
    )
    histogram = np.bincount(
        *zip(*binned.groupBy("cuts").count().collect()), len(thresholds) + 1
    )
    overall_pass_rate = 1 - np.cumsum(histogram)[:-1] / histogram.sum()
    trusted_pass_rate = 1 - np.sort(trusted_scores).searchsorted(thresholds) / len(
        trusted_scores
    )
    margin = len(trusted_scores) ** -0.5 + histogram.sum() ** -0.5
    best_idx = np.argmin((overall_pass_rate + margin) / trusted_pass_rate)
    return float(
        np.clip(overall_pass_rate[best_idx] / trusted_pass_rate[best_idx], 0.01, 0.99)
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute character, word and repetition statistics for each text, as ratios and means."""
    data, offsets = text_bytes(texts)
    byte_lengths = np.diff(offsets)
    bins = np.repeat(np.arange(len(texts)) * 256, byte_lengths) + data
    byte_counts = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
    byte_ratios = [
        byte_counts[:, [*byte_class.encode()]].sum(axis=1) / byte_lengths.clip(1)
        for byte_class in _BYTE_CLASSES
    ]

    words = TokenizedTexts.of(texts)
    doc_indices = words.owners
    hashes = words.hashes(pc.utf8_lower)
    word_lengths = pc.utf8_length(words.values).to_numpy()
    stop_word_hashes = np.sort(TokenizedTexts.of(pa.array(STOP_WORDS)).hashes())
    trigrams = hash_ngrams(hashes, 3)
    is_same_doc = doc_indices[: len(trigrams)] == doc_indices[2:]
    doc_trigram_keys = np.sort(
        doc_indices[2:][is_same_doc] << 40
        | (trigrams[is_same_doc] >> np.uint64(24)).astype(np.int64)
    )
    word_metrics = [
        (doc_indices, np.log(word_lengths)),
        (doc_indices, word_lengths == 1),
        (doc_indices, word_lengths > 20),
        (
            doc_indices,
            stop_word_hashes[stop_word_hashes[:-1].searchsorted(hashes)] == hashes,
        ),
        (doc_indices, pc.utf8_is_alpha(words.values).to_numpy(zero_copy_only=False)),
        (
            doc_indices[1:],
            (hashes[1:] == hashes[:-1]) & (doc_indices[1:] == doc_indices[:-1]),
        ),
        (doc_trigram_keys[1:] >> 40, doc_trigram_keys[1:] == doc_trigram_keys[:-1]),
    ]
    word_means = [
        np.bincount(*metric, len(texts)) / words.counts.clip(1)
        for metric in word_metrics
    ]
    return np.column_stack(byte_ratios + word_means)


def _sample_statistics(docs: DataFrame, ids: DataFrame, max_rows: int) -> np.ndarray:
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = pa.array(text_statistics(texts).ravel())
        return pa.FixedSizeListArray.from_arrays(values, _NUM_STATISTICS).cast(
            pa.list_(pa.float64())
        )

    sample = sample_texts(docs, ids.select("doc_id").distinct(), max_rows)
    sample_stats = sample.select(
        sampling_sort_key(), make_text_udf(compute_statistics, "array<double>")("text")
    )
    table = sample_stats.toDF("order", "statistics").toArrow().sort_by("order")
    return pc.list_flatten(table["statistics"]).to_numpy().reshape(-1, _NUM_STATISTICS)


def _out_of_range_features(
    statistics: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a bias column, then log-scaled distances below ``low``, then those above ``high``."""
    width = high - low + 0.02
    distances = np.hstack(
        [(low - statistics) / width, (statistics - high) / width]
    ).clip(0)
    return np.column_stack([np.ones(len(statistics)), np.log1p(distances)])


def _fit_naive_pu_classifier(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression that treats every unlabelled row as a negative."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_grad = _weighted_mean(sigmoid(unlabelled @ weights), unlabelled)
        return unlabelled_grad - _weighted_mean(
            sigmoid(-positives @ weights), positives
        )

    return _minimise_with_adam(compute_gradient, positives.shape[1])


def _weighted_mean(row_weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return row_weights @ features / len(features)


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Run Adam, constraining all weights except the bias (index 0) to be non-positive."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY * weights
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        weights[1:] = weights[1:].clip(max=0)
    return weights
