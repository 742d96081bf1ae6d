"""Null-safe, skew-tolerant joins and Bloom filter helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEY_BYTES = 64 << 20
# Per-row overhead in a hash table, excluding the values.
_ROW_BYTES = 64

# Maximum number of 64-bit words in a Bloom filter. A million keys give 1.5% false positives.
SIEVE_WORDS = 1 << 20

# At 512 bytes per row across all sides of a join, this many rows can be sorted in 128 MB.
ROWS_PER_JOIN_TASK = 1 << 18


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this when a key may be skewed and the right side was just grouped or joined by it.
    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle. A plain join would reuse the right side's partitioning and pin the key to one task,
    whereas null-safe keys hash differently and force a new shuffle.
    """
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` on all columns of ``keys``, using null-safe equality.

    The keys are read twice because their size is estimated first. If small enough they are
    broadcast, which avoids shuffling the rows.
    """
    (size_bytes,) = keys.agg(
        F.sum(F.octet_length(F.struct("*").cast("string")) + _ROW_BYTES)
    ).first()
    if (size_bytes or 0) <= MAX_BROADCAST_KEY_BYTES:
        keys = F.broadcast(keys)
    return join_null_safe(rows, keys, keys.columns, "left_semi")


def build_key_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a bounded-size Bloom filter for :func:`split_by_bloom_filter`, one bit per key."""
    word_index, mask = _key_bit_position(keys.columns)
    return keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def split_by_bloom_filter(
    rows: DataFrame,
    sieve: DataFrame,
    *keys: Sequence[Column | str],
    also: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into possible matches and non-matches of the Bloom filter ``sieve``.

    Each entry of ``keys`` lists columns with the same order and types as the filter's keys. The
    rows are not shuffled, and only the possible matches need an exact join, regardless of the
    number of keys. Rows satisfying ``also``, which must never be null, count as possible matches.
    """
    flagged = rows.withColumn("_suspect", F.lit(False) if also is None else also)
    for key in keys:
        word_index, mask = _key_bit_position(key)
        is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
        flagged = flagged.join(F.broadcast(sieve), word_index == F.col("_word"), "left")
        flagged = flagged.withColumn("_suspect", F.col("_suspect") | is_set).drop(
            *sieve.columns
        )
    return flagged.filter("_suspect").drop("_suspect"), flagged.filter(
        "NOT _suspect"
    ).drop("_suspect")


def build_id_bloom_filter(rows: DataFrame, id_col: str) -> DataFrame:
    """Build a bounded-size Bloom filter for :func:`prefilter_by_ids`, one bit per integer id."""
    word_index, mask = _id_bit_position(id_col)
    grouped = rows.groupBy(word_index.alias("_word"))
    return grouped.agg(F.bit_or(mask).alias("_bits"), F.count("*").alias("_rows"))


def get_source_row_count(sieve: DataFrame) -> int:
    """Count the source rows of a materialized :func:`build_id_bloom_filter` without a rescan."""
    (count,) = sieve.agg(F.sum("_rows")).first()
    return count or 0


def prefilter_by_ids(rows: DataFrame, sieve: DataFrame, id_col: str) -> DataFrame:
    """Keep the rows whose ``id_col`` may be in the Bloom filter ``sieve``, without a shuffle.

    Null ids never match. False positives are possible, so an exact join must follow.
    """
    word_index, mask = _id_bit_position(id_col)
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(sieve), is_set, "left_semi")


def repartition_for_join(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition one side of a join so that ``row_count`` rows can be sorted in memory.

    AQE only coalesces the session's shuffle partitions and never adds any. If those are enough, the
    rows are returned unchanged. ``key`` should be unique, as a skewed key would no longer be split.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_JOIN_TASK)
    if num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows
    return rows.repartition(num_partitions, key)


def _key_bit_position(key: Sequence[Column | str]) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in a Bloom filter."""
    return _word_index_and_mask(F.xxhash64(*key))


def _id_bit_position(id_col: str) -> tuple[Column, Column]:
    """Return an id's word index and bit mask in a Bloom filter.

    Only the high bits are hashed, so ids with the same high bits never collide.
    """
    value = F.col(id_col).cast("bigint")
    high_bits = F.shiftright(value, (64 * SIEVE_WORDS - 1).bit_length())
    return _word_index_and_mask(value.bitwiseXOR(F.xxhash64(high_bits)))


def _word_index_and_mask(hashed: Column) -> tuple[Column, Column]:
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(hashed, 64).cast("int")
    )
    return F.pmod(F.shiftright(hashed, 6), SIEVE_WORDS), mask
