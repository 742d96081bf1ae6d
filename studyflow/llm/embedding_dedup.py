"""Near-duplicate detection by cosine similarity, using tiled int8 products with error bounds.

Each unit vector ``x`` is quantised to ``x' = step * codes`` with int8 codes, and the norm ``e`` of
its quantisation error is stored. By Cauchy-Schwarz, ``|x.y - x'.y'| <= e_x + e_y + e_x * e_y``.
Pairs whose quantised dot product plus this bound is below the threshold are safely pruned, and the
remaining candidates are verified in double precision. The result matches an exact comparison.

Identical vectors are deduplicated first. Each label's distinct vectors are hashed into blocks, and
each pair of blocks (a tile) is a small independent task that returns link counts and a spanning
forest instead of the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import ceil_div
from studyflow.llm.components import label_connected_components, union_edges
from studyflow.llm.frames import (
    hash_bucket,
    digest,
    explode_buckets,
    repartition_for_compute,
)
from studyflow.llm.vectors import is_finite
from studyflow.operators.joins import join_null_safe
from studyflow.session import materialize

VECTORS_PER_BLOCK = 2048

_INT8_MAX = 127
# Well above the worst-case accumulated rounding error of the double-precision steps.
_ROUNDING_MARGIN = 1e-9
_ROWS_PER_BATCH = 256
_VALUES_PER_RECHECK = 1 << 21


def embedding_groups(
    embeddings: DataFrame, threshold: float, vectors_per_block: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to
    it), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether its
    id equals the component id).

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Vectors of different dimensions never link. Identical vectors always do,
    so duplicate rows count each other. The component id is null only if all ids in the component
    are null. Extra columns are ignored, and empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    vector, label = F.col("embedding"), F.col("label")
    is_valid = (
        label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(F.col("vec_id").cast("bigint"), label, vector)
    distinct_vectors = materialize(
        rows.filter(is_valid)
        .groupBy(digest(label, vector).alias("content"), label, vector)
        .agg(F.min("vec_id").alias("name"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tile_keys = ("label", "width", "row", "column")
    tiles = repartition_for_compute(
        _assign_tiles(distinct_vectors, vectors_per_block), *tile_keys
    ).groupBy(*tile_keys)
    tile_results = materialize(
        tiles.applyInArrow(compare, "node long, parent long, n_links long")
    )
    edges = tile_results.filter("parent < node").select("node", "parent")
    node_stats = (
        distinct_vectors.select(
            "node", "content", "name", (F.col("copies") - 1).alias("n_links")
        )
        .unionByName(tile_results.drop("parent"), allowMissingColumns=True)
        .unionByName(
            label_connected_components(distinct_vectors.select("node", "name"), edges),
            True,
        )
        .groupBy("node")
        .agg(F.max("content"), F.sum("n_links"), F.min("name"))
        .toDF("node", "content", "n_links", "name")
    )
    keyed = rows.select(
        "vec_id", F.when(is_valid, digest(label, vector)).alias("content")
    )
    component_id = F.coalesce("name", "vec_id")
    return join_null_safe(keyed, node_stats, ["content"], "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as ``steps * codes``, with L2 quantisation ``errors``."""

    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        steps = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        return cls(
            codes, steps, np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
        )

    def upper_bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each (row, column) pair."""
        # Floating-point matmul is much faster, and exact as long as the sums fit the mantissa.
        fits_float32 = self.codes.shape[1] * _INT8_MAX**2 < 1 << 24
        dtype = np.float32 if fits_float32 else np.float64
        products = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        bounds = products * np.outer(self.steps[rows], self.steps[columns])
        bounds += np.outer(1 + self.errors[rows], 1 + self.errors[columns])
        bounds += _ROUNDING_MARGIN - 1
        return bounds


def _assign_tiles(distinct_vectors: DataFrame, vectors_per_block: int) -> DataFrame:
    """Replicate each vector to every tile involving its block, as a row, a column or both."""
    group_keys = ["label", "width"]
    vectors = distinct_vectors.withColumn("width", F.size("embedding"))
    block_counts = vectors.groupBy(*group_keys).agg(
        ceil_div(F.count("*"), vectors_per_block).alias("blocks")
    )
    own_block = hash_bucket(F.col("blocks"), "node")
    other_block = F.col("other")
    return (
        join_null_safe(vectors, block_counts, group_keys)
        .withColumn("other", explode_buckets(F.col("blocks")))
        .select(
            *group_keys,
            F.least(own_block, other_block).alias("row"),
            F.greatest(own_block, other_block).alias("column"),
            (own_block - other_block).alias("side"),
            "node",
            "copies",
            "embedding",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's link count and component root (smallest node) within a tile."""
    tile = tile.sort_by("node")
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    vectors = pc.list_flatten(tile["embedding"]).to_numpy().astype(np.float64)
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for left, right in _find_similar_pairs(
        vectors.reshape(len(tile), -1), sides, threshold
    ):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = union_edges(roots, left, right)
    result = pa.table({"node": nodes, "parent": nodes[roots], "n_links": n_links})
    return result.filter(n_links > 0)


def _find_similar_pairs(
    vectors: np.ndarray, sides: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = QuantisedVectors.of(vectors / norms[:, None])
    all_rows = np.flatnonzero(sides <= 0)
    columns = np.flatnonzero(sides >= 0)
    pairs_per_recheck = max(1, _VALUES_PER_RECHECK // vectors.shape[1])
    for row_start in range(0, len(all_rows), _ROWS_PER_BATCH):
        rows = all_rows[row_start : row_start + _ROWS_PER_BATCH]
        row_idx, column_idx = np.nonzero(
            quantised.upper_bounds(rows, columns) >= threshold
        )
        pairs = np.stack([rows[row_idx], columns[column_idx]])
        # Comparing a block with itself produces each pair twice.
        pairs = pairs[:, (sides[pairs[0]] < 0) | (pairs[0] < pairs[1])]
        for pair_start in range(0, pairs.shape[1], pairs_per_recheck):
            left, right = pairs[:, pair_start : pair_start + pairs_per_recheck]
            products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_similar = products / (norms[left] * norms[right]) >= threshold
            yield left[is_similar], right[is_similar]
