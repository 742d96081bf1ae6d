"""Toxicity scoring with FTRL-Proximal logistic regression on hashed word n-grams and skip-grams.

Per-coordinate learning rates let rare features converge as fast as common ones, and L1
regularisation leaves nearly all weights at exactly zero (McMahan et al., "Ad click prediction:
a view from the trenches", 2013). The non-zero weights are broadcast, so scoring needs no shuffle.

Features are binary, since an insult is no less toxic in a longer text. Each is scaled by the
log-ratio of its frequencies in toxic and non-toxic texts (Wang and Manning, "Baselines and bigrams",
2012), so the many neutral words in a text do not outweigh the few informative ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.llm.training import sampling_sort_key, sample_texts, sigmoid
from studyflow.llm.words import (
    TokenizedTexts,
    array_from_bytes,
    counts_to_offsets,
    hash_pairs,
    make_text_udf,
    release_unused_memory,
    text_bytes,
)

MAX_SKIP = 2
# Word prefixes of these lengths are also features, so that inflected forms share weights.
STEM_CHARS = (3, 5, 7)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "«»‹›‘’‚“”„–—…¡¿"
_FILTER_BITS = 20
# Scale the constant feature like a strongly predictive word, so that the bias converges as fast.
_BIAS_VALUE = 3.0


@dataclass(frozen=True)
class FtrlConfig:
    """Training settings. A single task fits a sample of whole texts, capped in rows and features.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 8
    max_rows: int = 20_000
    max_features: int = 24_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted 32-bit feature ``hashes`` and their non-zero ``weights``."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        matched_keys = []
        for text_indices, hashes in _extract_features(texts):
            candidates = np.flatnonzero(self._filter[hashes >> (32 - _FILTER_BITS)])
            matched, weight_indices = _find_hash_indices(
                self.hashes, hashes[candidates]
            )
            matched_keys.append(
                text_indices[candidates[matched]] << 32 | weight_indices
            )
        text_indices, weight_indices = np.divmod(
            _sorted_distinct(np.concatenate(matched_keys)), 1 << 32
        )
        return sigmoid(
            self.bias
            + np.bincount(text_indices, self.weights[weight_indices], len(texts))
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        """A hash-prefix lookup table that rejects most unknown features before the binary search."""
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.hashes >> (32 - _FILTER_BITS)] = True
        return table


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Null ids and labels are skipped, and an id with conflicting labels is treated as toxic. With no
    labelled documents, every score is 0.5. The model does not depend on input row order.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    features = make_text_udf(_distinct_features, "array<int>")("text").alias("features")
    sample = sample_texts(docs, doc_labels, settings.max_rows).select(
        "doc_id", "toxic", features
    )
    fitted = (
        sample.repartition(1)
        .sortWithinPartitions(sampling_sort_key())
        .mapInArrow(partial(_fit, settings=settings), "hash bigint, weight double")
        .toArrow()
    )
    weights = fitted.drop_null().sort_by("hash")
    bias = pc.sum(fitted["weight"].filter(fitted["hash"].is_null())).as_py() or 0.0
    return ToxicityModel(
        weights["hash"].to_numpy().astype(np.uint32), weights["weight"].to_numpy(), bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add a column ``name`` with the probability that ``text`` is toxic.

    The score depends only on the full text, so duplicate rows get the same score. A null or empty
    text is scored from the bias alone. Empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return docs.withColumn(name, score_udf(F.make_valid_utf8("text")))


def ftrl_proximal(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    settings: FtrlConfig,
) -> np.ndarray:
    """Fit weights with FTRL-Proximal. Each row lists its active indices into ``feature_values``."""
    z = np.zeros(len(feature_values))
    n = np.zeros(len(feature_values))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-settings.l1, settings.l1)
        return -soft_thresholded / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for row, label in zip(rows, labels):
            x, sqrt_n = feature_values[row], np.sqrt(n[row])
            weights = compute_weights(z[row], sqrt_n)
            gradient = (sigmoid((weights * x).sum()) - label) * x
            n[row] += gradient**2
            z[row] += gradient - (np.sqrt(n[row]) - sqrt_n) / settings.alpha * weights
    return compute_weights(z, np.sqrt(n))


def _fit(
    batches: Iterator[pa.RecordBatch], settings: FtrlConfig
) -> Iterator[pa.RecordBatch]:
    """Train on the rows within the feature budget and yield weights; the bias has a null hash."""
    rows = []
    labels = []
    feature_budget = settings.max_features
    for batch in batches:
        for features, toxic in zip(batch["features"], batch["toxic"].to_pylist()):
            if len(features) <= feature_budget:
                rows.append(features.values.to_numpy().astype(np.uint32))
                labels.append(toxic)
                feature_budget -= len(features)
    labels = np.array(labels, bool)
    hashes, feature_values = _select_informative_features(rows, labels)
    for i, row in enumerate(rows):
        rows[i] = np.append(_find_hash_indices(hashes, row)[1], len(hashes)).astype(
            np.int32
        )
    feature_values = np.append(feature_values, _BIAS_VALUE)
    weights = ftrl_proximal(rows, labels, feature_values, settings) * feature_values
    rows.clear()
    release_unused_memory()
    hash_column = pa.concat_arrays(
        [pa.array(hashes, pa.int64()), pa.nulls(1, pa.int64())]
    )
    yield pa.record_batch({"hash": hash_column, "weight": weights}).filter(weights != 0)


def _select_informative_features(
    rows: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-ratios of features that are overrepresented in toxic texts.

    Each log-ratio is reduced by 1.5 standard errors to filter out chance associations.
    """
    toxic_features = np.concatenate(
        [np.empty(0, np.uint32), *(rows[i] for i in np.flatnonzero(labels))]
    )
    hashes, toxic_counts = np.unique(toxic_features, return_counts=True)
    hashes = hashes[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    nontoxic_counts = np.zeros(len(hashes))
    nontoxic_total = 0
    for i in np.flatnonzero(~labels):
        nontoxic_counts[_find_hash_indices(hashes, rows[i])[1]] += 1
        nontoxic_total += len(rows[i])
    expected_counts = (
        (nontoxic_counts + 0.5) * (len(toxic_features) + 1) / (nontoxic_total + 1)
    )
    log_ratios = np.log((toxic_counts + 0.5) / (expected_counts + 0.5)) - 1.5 / np.sqrt(
        toxic_counts
    )
    return hashes[log_ratios > 0], log_ratios[log_ratios > 0]


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and feature hashes for word n-grams (n <= 3), skip-grams and stems."""
    data, offsets = text_bytes(texts)
    cleaned_bytes = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    words = TokenizedTexts.of(array_from_bytes(cleaned_bytes, offsets, pa.string()))
    text_indices = words.owners
    unigrams = words.hashes(_normalize_words)
    bigrams = hash_pairs(unigrams[:-1], unigrams[1:])
    grams = [(0, unigrams), (1, bigrams), (2, hash_pairs(bigrams[:-1], unigrams[2:]))]
    grams += [
        (gap, hash_pairs(~unigrams[:-gap], unigrams[gap:]))
        for gap in range(2, MAX_SKIP + 2)
    ]
    grams += [
        (0, ~words.hashes(partial(_stem_words, chars=chars))) for chars in STEM_CHARS
    ]
    for end_offset, hashes in grams:
        start_text_indices = text_indices[: len(hashes)]
        in_same_text = start_text_indices == text_indices[end_offset:]
        yield start_text_indices[in_same_text], (
            hashes[in_same_text] >> np.uint64(32)
        ).astype(np.uint32)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _TYPOGRAPHIC_MARKS))


def _stem_words(words: pa.Array, chars: int) -> pa.Array:
    return pc.utf8_slice_codeunits(_normalize_words(words), 0, chars)


def _distinct_features(texts: pa.Array) -> pa.Array:
    keys = np.concatenate(
        [
            text_indices << 32 | hashes
            for text_indices, hashes in _extract_features(texts)
        ]
    )
    keys = _sorted_distinct(keys)
    offsets = counts_to_offsets(np.bincount(keys >> 32, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), keys.astype(np.int32))


def _sorted_distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _find_hash_indices(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``hashes`` and in the sorted ``vocabulary``."""
    positions = vocabulary.searchsorted(hashes)
    in_bounds = np.flatnonzero(positions < len(vocabulary))
    matched = in_bounds[vocabulary[positions[in_bounds]] == hashes[in_bounds]]
    return matched, positions[matched]
