"""Near-duplicate detection with SimHash and an anchor-point similarity join.

The anchors are the codewords of a covering code. Every bit string is indexed under an anchor
within the covering radius, so any string within the distance threshold of it is within radius plus
threshold of that anchor. Each fingerprint therefore probes all anchors within that distance and is
compared with the fingerprints indexed there (Afrati et al., "Fuzzy joins using MapReduce", 2012).

A code over all 64 bits either has too few anchors or requires millions of probes. Instead, each
half of a fingerprint is indexed separately and the threshold is split between them: of four
differing bits, at most two are in the low half or at most one is in the high half. The code is the
perfect Hamming code on 31 bits, with 2**26 anchors and radius 1. This takes about 172 probes per
fingerprint and has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studyflow.functions.expressions import ceil_div
from studyflow.llm.components import (
    EDGE_SCHEMA,
    edges_to_batch,
    label_connected_components,
    spanning_forest_edges,
)
from studyflow.llm.frames import (
    hash_bucket,
    array_literal,
    document_key,
    explode_buckets,
    repartition_for_compute,
    unique_column_name,
    with_skew_splits,
)
from studyflow.llm.words import TokenizedTexts, make_text_udf, concat_ranges
from studyflow.operators.joins import join_null_safe
from studyflow.operators.rows import union_all
from studyflow.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
INDEXED_NODES_PER_CELL = 512

_CODE_BITS = 31
_COVERING_RADIUS = 1
_MAX_BUFFERED_EDGES = 500_000
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise strict majority of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` is one shingle. Null texts and texts with no words have fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Rows are connected when their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. It is null only if every id in
    the component is null. Null and blank texts are matched like any other, and long texts are not
    truncated. Duplicate rows are preserved, and a shared id alone does not connect rows. Extra
    columns are ignored, and empty input produces empty output.
    """
    labeled = _with_group_representatives(docs, shingle_words, max_distance)
    return labeled.select(
        F.col("doc.id").alias("doc_id"),
        F.col("node").alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``simhash_groups`` component, the first by id, with all its columns."""
    key_col = unique_column_name(docs, "doc")
    labeled = _with_group_representatives(docs, shingle_words, max_distance)
    representatives = labeled.filter(F.col("doc") == F.col("leader")).select(
        F.col("doc").alias(key_col)
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(representatives.distinct(), key_col, "left_semi").drop(
        key_col
    )


def build_anchor_edges(
    nodes: DataFrame,
    max_distance: int,
    indexed_nodes_per_cell: int = INDEXED_NODES_PER_CELL,
) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full similarity graph.

    The ``node`` column holds distinct fingerprints. To handle skew, an anchor with more than
    ``indexed_nodes_per_cell`` indexed nodes is split into a grid of cells. Indexed nodes are hashed
    to its rows and probes to its columns, so each pair is still compared in one cell.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    thresholds = {0: max_distance // 2, 32: (max_distance - 1) // 2}
    active_thresholds = {
        shift: threshold for shift, threshold in thresholds.items() if threshold >= 0
    }
    indexed_nodes = union_all(
        _explode_anchors(nodes, shift, _COVERING_RADIUS) for shift in active_thresholds
    )
    probes = union_all(
        _explode_anchors(
            repartition_for_compute(nodes, "node"), shift, _COVERING_RADIUS + threshold
        )
        for shift, threshold in active_thresholds.items()
    )
    num_splits = ceil_div(F.count("*"), indexed_nodes_per_cell).alias("parts")
    skewed_anchors = materialize(
        indexed_nodes.groupBy("anchor").agg(num_splits).filter("parts > 1")
    )

    def assign_cells(df: DataFrame, is_probe: bool) -> DataFrame:
        coordinates = [hash_bucket(F.col("parts"), "node"), F.col("across")]
        cell = F.xxhash64(
            "anchor", *(reversed(coordinates) if is_probe else coordinates)
        )
        return (
            with_skew_splits(df, skewed_anchors, ["anchor"])
            .withColumn("across", explode_buckets(F.col("parts")))
            .select(cell.alias("cell"), F.lit(is_probe).alias("is_visitor"), "node")
        )

    partitioned = repartition_for_compute(
        assign_cells(indexed_nodes, False).union(assign_cells(probes, True)), "cell"
    )
    compare = partial(_compare_in_cells, max_distance=max_distance)
    return partitioned.sortWithinPartitions("cell", "is_visitor").mapInArrow(
        compare, EDGE_SCHEMA
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``doc``), fingerprint (``node``) and representative (``leader``)."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("doc"),
            fingerprint("text", shingle_words).alias("node"),
        )
    )
    nulls_last = F.struct(F.col("doc.id").isNull().alias("unnamed"), "doc")
    labels = materialize(
        fingerprints.groupBy("node").agg(F.min(nulls_last).alias("name"))
    )
    component_labels = label_connected_components(
        labels, build_anchor_edges(labels.select("node"), max_distance)
    )
    representatives = (
        labels.union(component_labels)
        .groupBy("node")
        .agg(F.min("name")["doc"].alias("leader"))
    )
    return join_null_safe(fingerprints, representatives, ["node"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, SEED) for shingle in shingles), "<u8", len(starts)
    )
    # A histogram of byte values takes one eighth of the work of counting individual bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _explode_anchors(nodes: DataFrame, shift: int, radius: int) -> DataFrame:
    """Emit a row for each ``anchor`` within ``radius`` of the 31 bits of ``node`` at ``shift``."""
    word = F.shiftrightunsigned("node", shift).bitwiseAND((1 << _CODE_BITS) - 1)
    flip_masks = array_literal(_flips_by_syndrome(radius), "array<array<bigint>>")
    exploded = nodes.select(
        "node", F.explode(flip_masks[_syndrome(word)]).alias("flip")
    )
    anchor = word.bitwiseXOR(F.col("flip")) + (shift << _CODE_BITS)
    return exploded.select("node", anchor.alias("anchor"))


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome, the XOR of the 1-based positions of set bits (0 for anchors)."""
    masks = (
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> k & 1)
        for k in range(5)
    )
    parity_bits = (F.bit_count(word.bitwiseAND(mask)) % 2 for mask in masks)
    return reduce(add, (F.shiftleft(parity, k) for k, parity in enumerate(parity_bits)))


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of up to ``radius`` bits that yield an anchor."""
    flip_masks: list[list[int]] = [[] for _ in range(_CODE_BITS + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return flip_masks


def _compare_in_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each cell's probes with its indexed nodes and yield spanning forest edges.

    Input must be sorted by cell, indexed nodes first. Only those are buffered across batches.
    """
    indexed_cells = indexed_nodes = np.empty(0, np.int64)
    for batch in batches:
        cells, is_probe, nodes = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        in_current_cell = indexed_cells == cells[0]
        indexed_cells = np.concatenate(
            [indexed_cells[in_current_cell], cells[~is_probe]]
        )
        indexed_nodes = np.concatenate(
            [indexed_nodes[in_current_cell], nodes[~is_probe]]
        )
        cells, probes = cells[is_probe], nodes[is_probe]
        starts = indexed_cells.searchsorted(cells, "left")
        ends = indexed_cells.searchsorted(cells, "right")
        edge_buffer = [np.empty((2, 0), np.int64)]
        num_buffered = 0
        for step in count():
            has_candidate = starts + step < ends
            if not has_candidate.any():
                break
            probes = probes[has_candidate]
            starts = starts[has_candidate]
            ends = ends[has_candidate]
            candidates = indexed_nodes[starts + step]
            is_match = (
                np.bitwise_count((probes ^ candidates).view(np.uint64)) <= max_distance
            )
            edge_buffer.append(np.stack([probes[is_match], candidates[is_match]]))
            num_buffered += np.count_nonzero(is_match)
            if num_buffered > _MAX_BUFFERED_EDGES:
                edge_buffer = [spanning_forest_edges(np.hstack(edge_buffer))]
                num_buffered = 0
        yield edges_to_batch(spanning_forest_edges(np.hstack(edge_buffer)))
