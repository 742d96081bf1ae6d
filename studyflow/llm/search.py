"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries and candidates are sparse integer vectors, both hash-partitioned into blocks. For each pair
of blocks, a task builds an inverted index of the candidates, accumulates each term's weighted
postings into a dense score matrix, and selects each query's top k with a partial sort. A window
function merges the per-block results. Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyflow.llm.frames import hash_bucket, explode_buckets, repartition_for_compute
from studyflow.llm.vectors import is_finite
from studyflow.session import materialize

QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 4096

# Number of queries scored at once. Their score matrix should fit in the CPU cache.
_QUERIES_PER_BATCH = 32
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_INFO = np.iinfo(np.int64)


def quantise_to_sparse_vectors(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise each ``embedding`` to ``terms`` and non-zero ``weights`` using ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    quantised = F.transform(
        "embedding",
        lambda x, i: F.struct(
            i.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    entries = F.filter(quantised, lambda entry: entry["weight"] != 0).alias("entries")
    valid_vectors = embeddings.filter(is_finite(F.col("embedding"))).select(
        "vec_id", entries
    )
    return valid_vectors.select(
        "vec_id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

    Both inputs need ``vec_id`` and the integer arrays ``terms`` (no duplicates) and ``weights``.
    Candidates with the same id as the query are excluded, and ties are broken by ascending id.
    Vectors with no terms in common score 0 and are still ranked; scores are clamped to the 64-bit
    range. Rows with a null in these columns are dropped, duplicate rows count once, and distinct
    vectors with the same query id share one top-k list. Extra columns are ignored. The result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _materialize_vectors(queries)
    candidates = _materialize_vectors(candidates)
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_candidate_blocks = max(1, math.ceil(candidates.count() / candidates_per_block))
    vector_cols = ("vec_id", "terms", "weights")
    query_blocks = queries.select(
        hash_bucket(num_query_blocks, *vector_cols).alias("row"),
        explode_buckets(num_candidate_blocks).alias("column"),
        *vector_cols,
    )
    candidate_blocks = candidates.select(
        explode_buckets(num_query_blocks).alias("row"),
        hash_bucket(num_candidate_blocks, *vector_cols).alias("column"),
        *vector_cols,
    )
    query_blocks, candidate_blocks = (
        repartition_for_compute(df, "row", "column").groupBy("row", "column")
        for df in (query_blocks, candidate_blocks)
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_block(query_block, candidate_block, k), _HITS_SCHEMA
        )

    hits = query_blocks.cogroup(candidate_blocks).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _materialize_vectors(vectors: DataFrame) -> DataFrame:
    array_cols = (F.col(name).cast("array<bigint>") for name in ("terms", "weights"))
    return materialize(
        vectors.select(F.col("vec_id").cast("bigint"), *array_cols).dropna().distinct()
    )


@dataclass(frozen=True)
class _Postings:
    """A term's posting list of row indices and weights. A slice selects all rows."""

    rows: np.ndarray | slice
    weights: np.ndarray


def _build_inverted_index(vectors: pa.Table, dtype: type) -> dict[int, _Postings]:
    """Map each term to its postings, using a dense zero-filled array for terms in most rows."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    rows = pc.list_parent_indices(vectors["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    index = {}
    for term, entry_indices in zip(unique_terms.tolist(), np.split(order, starts[1:])):
        postings = _Postings(rows[entry_indices], weights[entry_indices].astype(dtype))
        if 2 * len(entry_indices) > len(vectors):
            dense_weights = np.zeros(len(vectors), dtype)
            dense_weights[postings.rows] = postings.weights
            postings = _Postings(slice(None), dense_weights)
        index[term] = postings
    return index


def _accumulator_type(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer type that holds every inner product without overflow."""
    bound = pc.max(pc.list_value_length(queries["terms"])).as_py() or 1
    for table in (queries, candidates):
        min_max = pc.min_max(pc.list_flatten(table["weights"])).as_py().values()
        bound *= max(abs(weight or 1) for weight in min_max)
    return next(
        (dtype for dtype in (np.int32, np.int64) if bound <= np.iinfo(dtype).max),
        object,
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    dtype = _accumulator_type(queries, candidates)
    index = _build_inverted_index(candidates, dtype)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        scores = np.zeros((len(batch), len(candidate_ids)), dtype)
        for term, query_postings in _build_inverted_index(batch, dtype).items():
            if candidate_postings := index.get(term):
                term_scores = np.outer(
                    query_postings.weights, candidate_postings.weights
                )
                scores[
                    _outer_index(query_postings.rows, candidate_postings.rows)
                ] += term_scores
        if dtype is object:
            scores = scores.clip(-_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
        query_ids = batch["vec_id"].to_numpy()
        rows, columns = _top_k_indices(scores, query_ids[:, None] == candidate_ids, k)
        hits = [
            query_ids[rows],
            candidate_ids[columns],
            scores[rows, columns].astype(np.int64),
        ]
        yield pa.record_batch(hits, _HITS_SCHEMA)


def _outer_index(rows: np.ndarray | slice, columns: np.ndarray | slice) -> tuple:
    both_arrays = isinstance(rows, np.ndarray) and isinstance(columns, np.ndarray)
    return np.ix_(rows, columns) if both_arrays else (rows, columns)


def _top_k_indices(
    scores: np.ndarray, exclude_mask: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of each row's top ``k`` unmasked scores, breaking ties by lowest column."""
    scores[exclude_mask] = np.iinfo(scores.dtype).min
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero((scores >= thresholds) & ~exclude_mask)
    order = np.lexsort((-scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    return rows[top_k], columns[top_k]
