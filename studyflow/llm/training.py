"""Deterministic, size-limited sampling of training data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.llm.frames import MAX_BROADCAST_ROWS


def is_held_out(num_folds: int = 5) -> Column:
    """Flag one in ``num_folds`` documents for evaluation, by the CRC-32 of the id as a string."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(False)
    )


def sample_texts(docs: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``ids`` by a hash of ``doc_id`` and join their ``text``.

    Only ids are sorted, and a small enough sample is broadcast to avoid shuffling the corpus.
    Duplicate ids resolve to a single text.
    """
    sampled_ids = ids.dropna().orderBy(sampling_sort_key()).limit(max_rows)
    if max_rows <= MAX_BROADCAST_ROWS:
        sampled_ids = F.broadcast(sampled_ids)
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    return (
        texts.join(sampled_ids, "doc_id")
        .groupBy(*ids.columns)
        .agg(F.max("text").alias("text"))
    )


def sampling_sort_key() -> Column:
    return F.xxhash64("doc_id")


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
