"""Exact substring deduplication using sharded suffix automata.

The corpus is matched against itself. Each reference shard is indexed by a suffix automaton that
recognises the word sequences occurring at least twice in that shard. Documents are streamed
through the automata to compute matching statistics, and maximal spans that meet the length
threshold are removed. Words are compared exactly, so hash collisions cannot cause a removal.

Matching every document against every shard would be quadratic, so the corpus is partitioned by
content. A window's key is its minimizer, the smallest hash of its shorter word n-grams, and all
windows with the same key go to the same shard. A passage is matched only against that shard, or
skipped if its key is unique. Keys are assigned to shards by their first occurrence, which keeps
duplicated text in long contiguous passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from studyflow.functions.expressions import ceil_div
from studyflow.llm.frames import (
    hash_bucket,
    document_key,
    explode_buckets,
    join_lookup,
    repartition_for_compute,
    unique_column_name,
    with_skew_splits,
)
from studyflow.llm.suffix_automaton import RepeatAutomaton
from studyflow.llm.words import (
    TokenizedTexts,
    array_from_bytes,
    doubling_steps,
    hash_ngrams,
    counts_to_offsets,
    make_text_udf,
    concat_ranges,
    iter_batch_slices,
    text_bytes,
)
from studyflow.operators.joins import join_null_safe
from studyflow.session import materialize, release

# A location packs a document hash into the high bits and a word position into this many low bits.
_POSITION_BITS = 24
# Keys whose first locations differ only in this many low bits share a shard.
_HOME_SHARD_BITS = 10
_MAX_BROADCAST_SHARDS = 4096
# Approximate cap on the words one task matches against a shuffled automaton, in shard sizes.
_SHARDS_PER_BUCKET = 8

_RUNS_SCHEMA = "doc struct<id: bigint, hash: bigint>, first int, last int, key bigint"
_PASSAGES_SCHEMA = "doc struct<id: bigint, hash: bigint>, start int, size int, route bigint, text string"
_SPANS_SCHEMA = "doc struct<id: bigint, hash: bigint>, start int, end int"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These affect performance but not the result.

    A shard holds about ``shard_words`` words. The most heavily queried automata are broadcast, up
    to ``broadcast_bytes`` in total; the rest are shuffled to their passages. A minimizer occurring
    more than ``max_occurrences`` times could skew a shard, so its windows are keyed individually.
    """

    shard_words: int = 100_000
    broadcast_bytes: int = 48 << 20
    max_occurrences: int = 32


def remove_repeated_spans(
    docs: DataFrame, min_words: int, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs elsewhere.

    All occurrences are removed, including repeats within a document, and matching uses the
    original input. Whitespace after a removed word is dropped; all other whitespace is preserved.
    Returns all input rows and columns, plus ``n_words`` (before removal) and ``n_removed``.

    Null, empty and short texts are unchanged, and long texts are not truncated. A duplicate row
    counts as another occurrence of its text. Ids may be null or non-unique. Empty input produces
    empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passages = _find_candidate_passages(
        docs.select(document_key().alias("doc"), "text"), min_words, sharding
    )
    spans = _find_repeated_spans(passages, min_words, sharding)
    release(passages)
    temp_col = unique_column_name(docs, "spans")
    remove_udf = make_text_udf(
        _remove_spans, "struct<text: string, n_words: bigint, n_removed: bigint>"
    )
    cleaned = join_lookup(docs, document_key(), spans, temp_col).withColumn(
        temp_col, remove_udf("text", temp_col)
    )
    output_columns = {
        field: F.col(temp_col)[field] for field in ("text", "n_words", "n_removed")
    }
    return cleaned.withColumns(output_columns).drop(temp_col)


def _find_candidate_passages(
    texts: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Materialize the passages that may be duplicated, each with a shard routing key, ``route``.

    The route is ``2 * home`` for the passage's keys, plus 1 if the passage is in the reference set.
    For an individually keyed window, the reference set needs only two occurrences.
    """
    runs = materialize(
        texts.mapInArrow(partial(_minimizer_runs, min_words=min_words), _RUNS_SCHEMA)
    )
    route = F.when(
        F.col("occurrences") <= sharding.max_occurrences, 2 * F.col("home") + 1
    )
    routed = materialize(
        _group_runs_by_document(
            _filter_repeated_runs(runs, ["key"]).withColumn("route", route)
        )
    )
    release(runs)
    candidates = materialize(texts.join(routed, "doc"), "zstd")
    release(routed)

    hot_key_docs = candidates.withColumn(
        "runs", F.filter("runs", lambda run: run["route"].isNull())
    )
    hot_key_docs = hot_key_docs.filter(F.size("runs") > 0)
    split_runs = partial(_split_runs_into_windows, min_words=min_words)
    windows = materialize(
        hot_key_docs.mapInArrow(split_runs, f"{_RUNS_SCHEMA}, minimizer bigint")
    )
    route = 2 * F.col("home") + F.col("is_outermost").cast("int")
    rerouted = _group_runs_by_document(
        _filter_repeated_runs(windows, ["key", "minimizer"]).withColumn("route", route)
    )
    rerouted_docs = join_null_safe(hot_key_docs.drop("runs"), rerouted, ["doc"])
    extract_passages = partial(_extract_passages, min_words=min_words)
    passages = candidates.unionByName(rerouted_docs).mapInArrow(
        extract_passages, _PASSAGES_SCHEMA
    )
    passages = materialize(
        passages.withColumn("serial", F.monotonically_increasing_id()), "zstd"
    )
    release(candidates, windows)
    return passages


def _filter_repeated_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Keep runs whose key occurs more than once, and derive ``home`` from its first occurrence."""
    position = F.col("first").bitwiseAND((1 << _POSITION_BITS) - 1)
    location = F.shiftleft(F.xxhash64("doc"), _POSITION_BITS).bitwiseOR(position)
    key_stats = runs.groupBy(*keys).agg(
        F.count("*").alias("occurrences"),
        F.min(location).alias("low"),
        F.max(location).alias("high"),
    )
    return join_null_safe(runs, key_stats.filter("occurrences > 1"), keys).withColumns(
        {
            "home": F.shiftright("low", _HOME_SHARD_BITS),
            "is_outermost": location.isin(F.col("low"), F.col("high")),
        }
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "last", "key", "route")))
    return runs.groupBy("doc").agg(sorted_runs.alias("runs"))


def _find_repeated_spans(
    passages: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Build each shard's automaton, match its passages, and materialize the repeated spans."""
    is_reference = F.col("route").bitwiseAND(1) == 1
    reference_words = passages.filter(is_reference).agg(F.sum("size")).first()[0] or 1
    num_shards = math.ceil(reference_words / sharding.shard_words)
    passages = passages.withColumn(
        "shard", hash_bucket(num_shards, F.shiftright("route", 1))
    )
    reference = passages.filter(is_reference).groupBy("shard", "text").count()
    by_shard = repartition_for_compute(reference, "shard").groupBy("shard")
    automata = materialize(
        by_shard.applyInArrow(
            _build_shard_automaton, "shard long, bytes long, packed binary"
        )
    )
    shard_load = materialize(
        passages.groupBy("shard").agg(F.sum("size").alias("words"))
    )

    is_broadcast = F.col("shard").isin(
        _select_broadcast_shards(automata, shard_load, sharding.broadcast_bytes)
    )
    broadcast = passages.sparkSession.sparkContext.broadcast(
        automata.filter(is_broadcast).toArrow()
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_spans(batch, broadcast.value, min_words)

    spans = (
        passages.filter(is_broadcast)
        .sortWithinPartitions("shard")
        .mapInArrow(match_batches, _SPANS_SCHEMA)
    )
    num_buckets = ceil_div(
        F.col("words"), _SHARDS_PER_BUCKET * sharding.shard_words
    ).alias("parts")
    shuffle_inputs = (df.filter(~is_broadcast) for df in (passages, automata))
    spans = spans.union(
        _match_by_shuffle(
            *shuffle_inputs, shard_load.select("shard", num_buckets), min_words
        )
    )
    distinct_spans = F.collect_set(F.struct("start", "end")).alias("spans")
    spans = materialize(spans.groupBy("doc").agg(distinct_spans))
    broadcast.destroy()
    release(automata, shard_load)
    return spans


def _select_broadcast_shards(
    automata: DataFrame, shard_load: DataFrame, max_bytes: int
) -> list[int]:
    """Select the shards with the most words to match, up to ``max_bytes`` of automata in total."""
    shard_stats = shard_load.join(automata.select("shard", "bytes"), "shard")
    rows = shard_stats.orderBy(F.desc("words")).limit(_MAX_BROADCAST_SHARDS).collect()
    cumulative_bytes = accumulate(row.bytes for row in rows)
    return [
        row.shard for row, total in zip(rows, cumulative_bytes) if total <= max_bytes
    ]


def _match_by_shuffle(
    passages: DataFrame, automata: DataFrame, bucket_counts: DataFrame, min_words: int
) -> DataFrame:
    """Match passages in ``parts`` salted buckets per shard, replicating the automaton to each."""

    def group_by_bucket(df: DataFrame, bucket: Column) -> GroupedData:
        salted = with_skew_splits(
            df, bucket_counts.filter("parts > 1"), ["shard"]
        ).withColumn("lane", bucket)
        return repartition_for_compute(salted, "shard", "lane").groupBy("shard", "lane")

    def match_bucket(bucket: pa.Table, automaton: pa.Table) -> pa.Table:
        schema = pa.schema(
            [bucket.schema.field("doc"), ("start", pa.int32()), ("end", pa.int32())]
        )
        matches = (
            _match_spans(batch, automaton, min_words) for batch in bucket.to_batches()
        )
        return pa.Table.from_batches(
            (span_batch.cast(schema) for span_batch in chain(*matches)), schema
        )

    grouped_passages = group_by_bucket(passages, hash_bucket(F.col("parts"), "serial"))
    grouped_automata = group_by_bucket(automata, explode_buckets(F.col("parts")))
    return grouped_passages.cogroup(grouped_automata).applyInArrow(
        match_bucket, _SPANS_SCHEMA
    )


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            yield batch[row_slice], TokenizedTexts.of(batch["text"][row_slice])


def _minimizer_runs(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive windows, identified by start position, into runs that share a minimizer."""
    ngram_size = max(1, min_words // 3)
    for batch, words in _iter_word_batches(batches):
        min_hashes = hash_ngrams(words.hashes(), ngram_size)
        positions = np.arange(len(min_hashes))
        for step in doubling_steps(min_words - ngram_size + 1):
            positions = np.where(
                min_hashes[step:] < min_hashes[:-step],
                positions[step:],
                positions[:-step],
            )
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        windows = concat_ranges(
            words.offsets[:-1], (words.counts - min_words + 1).clip(0)
        )
        is_run_start = np.diff(positions[windows], prepend=-1) != 0
        first, last = (
            windows[indices] for indices in _find_run_boundaries(is_run_start)
        )
        row_indices = words.offsets.searchsorted(first, "right") - 1
        yield _runs_to_batch(batch, words, row_indices, first, last, min_hashes[first])


def _split_runs_into_windows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Split runs into individual windows, keyed by the full window hash and the minimizer."""
    for batch, words in _iter_word_batches(batches):
        runs, row_indices, first, last = _flatten_runs(batch, words)
        run_lengths = last - first + 1
        windows = concat_ranges(first, run_lengths)
        keys = hash_ngrams(words.hashes(), min_words)[windows]
        window_batch = _runs_to_batch(
            batch, words, np.repeat(row_indices, run_lengths), windows, windows, keys
        )
        yield window_batch.append_column(
            "minimizer", np.repeat(runs.field("key").to_numpy(), run_lengths)
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent runs with the same route and extract the text that their windows cover."""
    for batch, words in _iter_word_batches(batches):
        runs, *columns = _flatten_runs(batch, words)
        has_route = runs.field("route").is_valid().to_numpy(zero_copy_only=False)
        row_indices, first, last = (column[has_route] for column in columns)
        routes = runs.field("route").drop_null().to_numpy()
        is_passage_start = np.ones(len(routes), bool)
        is_passage_start[1:] = (
            (first[1:] != last[:-1] + 1)
            | (np.diff(routes) != 0)
            | (np.diff(row_indices) != 0)
        )
        first_runs, last_runs = _find_run_boundaries(is_passage_start)
        row_indices = row_indices[first_runs]
        starts = first[first_runs]
        ends = last[last_runs] + min_words
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "start": (starts - words.offsets[row_indices]).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "route": routes[first_runs],
                "text": pa.array(words.phrases(starts, ends), pa.binary()).view(
                    pa.string()
                ),
            }
        )


def _find_run_boundaries(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run, given a boolean mask of run starts."""
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def _flatten_runs(batch: pa.RecordBatch, words: TokenizedTexts) -> tuple:
    """Return the flattened runs, their row indices, and their batch-relative first/last windows."""
    runs = batch["runs"].flatten()
    row_indices = pc.list_parent_indices(batch["runs"]).to_numpy()
    first, last = (
        words.offsets[row_indices] + runs.field(name).to_numpy()
        for name in ("first", "last")
    )
    return runs, row_indices, first, last


def _runs_to_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    row_indices: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    first, last = (
        (bound - words.offsets[row_indices]).astype(np.int32) for bound in (first, last)
    )
    return pa.record_batch(
        {
            "doc": batch["doc"].take(row_indices),
            "first": first,
            "last": last,
            "key": keys.view(np.int64),
        }
    )


def _build_shard_automaton(shard: pa.Table) -> pa.Table:
    passages = TokenizedTexts.of(shard["text"].combine_chunks())
    serialized = RepeatAutomaton.build(passages, shard["count"].to_numpy()).to_bytes()
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "bytes": [len(serialized)],
            "packed": [serialized],
        }
    )


def _match_spans(
    batch: pa.RecordBatch, automata: pa.Table, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Find maximal spans covered by sequences of at least ``min_words`` repeated in the shard."""
    for shard in batch["shard"].unique():
        serialized = automata["packed"][automata["shard"].index(shard).as_py()]
        automaton = RepeatAutomaton.from_bytes(serialized.as_buffer())
        shard_batch = batch.filter(pc.equal(batch["shard"], shard))
        words = TokenizedTexts.of(shard_batch["text"])
        match_lengths = automaton.matching_statistics(words)
        last = np.flatnonzero(match_lengths >= min_words)
        first, row_indices = last + 1 - match_lengths[last], words.owners[last]
        is_span_start = np.ones(len(last), bool)
        is_span_start[1:] = (first[1:] > last[:-1] + 1) | (np.diff(row_indices) != 0)
        first_matches, last_matches = _find_run_boundaries(is_span_start)
        row_indices = row_indices[first_matches]
        shift = (
            shard_batch["start"].to_numpy()[row_indices] - words.offsets[row_indices]
        )
        starts, ends = (
            (shift + bound).astype(np.int32)
            for bound in (first[first_matches], last[last_matches] + 1)
        )
        yield pa.record_batch(
            {"doc": shard_batch["doc"].take(row_indices), "start": starts, "end": ends}
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by ``spans`` from each text, along with their trailing whitespace."""
    data, offsets = text_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    word_starts = np.flatnonzero(in_word & after_boundary[:-1])
    word_offsets = word_starts.searchsorted(offsets)

    base_offsets = word_offsets[pc.list_parent_indices(spans).to_numpy()]
    flat_spans = spans.flatten()
    start_counts, end_counts = (
        np.bincount(
            base_offsets + flat_spans.field(name).to_numpy(),
            minlength=len(word_starts) + 1,
        )
        for name in ("start", "end")
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
    text_ends = offsets[word_offsets.searchsorted(removed_indices, "right")]
    next_starts = np.append(word_starts, len(data))[removed_indices + 1]
    byte_lengths = np.minimum(next_starts, text_ends) - word_starts[removed_indices]
    removed_offsets = removed_indices.searchsorted(word_offsets)
    cleaned_texts = array_from_bytes(
        np.delete(data, concat_ranges(word_starts[removed_indices], byte_lengths)),
        offsets - counts_to_offsets(byte_lengths)[removed_offsets],
        pa.string(),
    )
    cleaned_texts = pc.if_else(texts.is_valid(), cleaned_texts, None)
    fields = [cleaned_texts, np.diff(word_offsets), np.diff(removed_offsets)]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
