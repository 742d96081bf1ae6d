"""Pack token sequences using shortest-pack-first histogram packing.

The plan depends only on the length histogram, which has at most ``max_length`` entries regardless
of corpus size (Krell et al., "Efficient sequence packing without cross-contamination", 2021). It
specifies how many sequences use each pattern of lengths. Each piece is then assigned to a slot by
its rank among pieces of the same length.

    tokens = tokenize(docs, tokenizer_path, eos_id)
    plan = plan_packing(tokens, 2048)
    pieces = assign_pieces_to_sequences(split_into_pieces(tokens, plan), plan)
    sequences = assemble_sequences(pieces, 2048, pad_id)
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyflow.functions.expressions import let
from studyflow.functions.sql_text import quote_identifier
from studyflow.llm.frames import hash_bucket, get_shuffle_partitions
from studyflow.llm.tokens import ID_BYTES
from studyflow.operators.joins import join_null_safe
from studyflow.session import materialize

MAX_PADDING = 0.005

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout of ordered (length, repeats) ``runs`` and the number of ``sequences`` using it."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, num_sequences: int) -> PackingPattern:
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return PackingPattern(
            self.tokens + length * repeats, tuple(runs.items()), num_sequences
        )


@dataclass(frozen=True)
class PackingPlan:
    """Patterns for documents split into full sequences and tail pieces of up to ``tail_length``."""

    max_length: int
    tail_length: int
    patterns: list[PackingPattern]


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with enough capacity.

    All packs that share a pattern are updated together, so runtime is independent of the counts.
    Each length adds at most two patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= max_length:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, 1, num_assigned))
            if num_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_assigned),
                )
            remaining -= num_assigned
        pieces_per_pack = max_length // length
        for repeats, num_sequences in (
            (pieces_per_pack, remaining // pieces_per_pack),
            (remaining % pieces_per_pack, 1),
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(0, (), 0).extended(length, repeats, num_sequences),
                )
    return sorted(patterns, reverse=True)


def plan_packing(
    tokens: DataFrame, max_length: int, max_padding: float = MAX_PADDING
) -> PackingPlan:
    """Plan how to pack documents of length ``doc_tokens`` into sequences of up to ``max_length``.

    Documents are split only at multiples of ``max_length``, unless the sequence count would exceed
    the theoretical minimum by more than the fraction ``max_padding``, as when most documents fill
    just over half a sequence. The maximum tail piece length is then halved repeatedly until the
    plan is within that tolerance.
    """
    if max_length < 1 or max_padding < 0:
        raise ValueError("max_length must be positive and max_padding not negative")
    by_remainder = tokens.filter("doc_tokens > 0").groupBy(
        F.col("doc_tokens") % max_length
    )
    tail_stats = by_remainder.agg(F.count("*"), F.sum("doc_tokens")).collect()
    total_tokens = sum(num_tokens for _, _, num_tokens in tail_stats)
    num_full_sequences = (
        total_tokens
        - sum(remainder * num_docs for remainder, num_docs, _ in tail_stats)
    ) // max_length
    min_sequences = -(-total_tokens // max_length)
    tail_length = max_length
    while True:
        histogram = Counter({max_length: num_full_sequences})
        for remainder, num_docs, _ in tail_stats:
            histogram[tail_length] += remainder // tail_length * num_docs
            histogram[remainder % tail_length] += num_docs
        del histogram[0]
        patterns = shortest_pack_first(histogram, max_length)
        if sum(pattern.sequences for pattern in patterns) <= min_sequences * (
            1 + max_padding
        ):
            return PackingPlan(max_length, tail_length, patterns)
        tail_length //= 2


def split_into_pieces(tokens: DataFrame, plan: PackingPlan) -> DataFrame:
    """Split each row's ``ids`` into pieces according to the plan, adding ``start`` and ``length``.

    Each token belongs to exactly one piece. Rows whose ``doc_tokens`` is null or 0 are dropped.
    """
    num_tokens = F.col("doc_tokens")
    tail_start = num_tokens - num_tokens % plan.max_length
    starts = F.concat(
        _range_array(F.lit(0), tail_start, plan.max_length),
        _range_array(tail_start, num_tokens, plan.tail_length),
    )

    def build_piece(ids: Column, start: Column) -> Column:
        tail_piece_length = F.least(num_tokens - start, F.lit(plan.tail_length))
        length = F.when(start < tail_start, plan.max_length).otherwise(
            tail_piece_length
        )
        byte_offset, num_bytes = (
            (value * ID_BYTES).cast("int") for value in (start, length)
        )
        piece_ids = F.substring(ids, byte_offset + 1, num_bytes).alias("ids")
        return F.struct(start.alias("start"), length.alias("length"), piece_ids)

    # Reading a binary column copies it, so bind it once to avoid copying a long document per piece.
    pieces = let(
        F.col("ids"),
        lambda ids: F.transform(starts, lambda start: build_piece(ids, start)),
    )
    passthrough_cols = tokens.drop("start", "length", "ids").columns
    return tokens.filter(num_tokens > 0).select(
        *map(quote_identifier, passthrough_cols), F.inline_outer(pieces)
    )


def assign_pieces_to_sequences(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    All columns are preserved. Duplicate rows each get their own slot, and pieces of equal length
    are assigned in arbitrary order. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = materialize(pieces.select(F.struct("*").alias("piece"), "length", row_id))
    # Lengths can be skewed, so rank within salt buckets and add the counts of preceding buckets.
    indexed = indexed.withColumn(
        "lane", hash_bucket(get_shuffle_partitions(pieces), "serial")
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    buckets = indexed.groupBy("length", "lane").count()
    buckets = buckets.select(
        "length", "lane", (cumulative_count - F.col("count")).alias("earlier")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("serial")
    )
    ranked = join_null_safe(indexed, buckets, ["length", "lane"])
    ranked = ranked.withColumn("rank", F.col("earlier") + rank_in_bucket - 1)

    # Safe to broadcast: at most 2 * max_length patterns, each with at most sqrt(2 * max_length)
    # distinct lengths.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(plan.patterns))
    )
    assigned_pieces = ranked.join(slots, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_pieces.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def assemble_sequences(
    assigned_pieces: DataFrame, max_length: int, pad_id: int
) -> DataFrame:
    """Concatenate the pieces of each ``sequence_id`` into ``ids`` and record their ``offsets``.

    ``tokens`` is the token count before padding. A sequence is padded to ``max_length`` unless its
    length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("tokens")
    )
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        max_length
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    pad_bytes = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col("parts.offset").alias("offsets"),
        F.rpad(ids, (padded_length * ID_BYTES).cast("int"), pad_bytes).alias("ids"),
    )


def _range_array(start: Column, end: Column, step: int) -> Column:
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step))).otherwise(
        F.array()
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to pattern runs."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            end_rank = next_rank[length] + repeats * pattern.sequences
            slot = (
                length,
                next_rank[length],
                end_rank,
                repeats,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            next_rank[length] = end_rank
            offset += length * repeats
        first_sequence += pattern.sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
