"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.operators.joins import join_null_safe

# Match a single word character (anything but ASCII whitespace) or whitespace character.
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Assumes a few fixed-width columns per row, so tens of megabytes at most.
MAX_BROADCAST_ROWS = 200_000


def document_key() -> Column:
    """Build a document key that handles null or duplicate ids. Keys sort by id, nulls first."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("hash")
    )


def digest(*columns: Column | str) -> Column:
    """Compute a 128-bit hash; 64 bits would collide across a large corpus's billions of values."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def array_literal(values: list, schema: str) -> Column:
    """Build a single literal from nested lists; ``lit`` would call the JVM for every element."""
    return F.from_json(F.lit(json.dumps(values)), schema)


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Assign rows to buckets by content hash, so that task retries are deterministic."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def explode_buckets(num_buckets: Column | int) -> Column:
    """Replicate each row once per bucket."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets).cast("bigint") - 1))


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small, compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` from a key-value lookup table with unique keys; null if unmatched."""
    key_col = unique_column_name(df, f"{output_col}_key")
    keyed = df.withColumn(key_col, key)
    return join_null_safe(
        keyed, lookup.toDF(key_col, output_col), [key_col], "left"
    ).drop(key_col)


def with_skew_splits(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each key's split count, ``parts``, from the materialized ``skewed_keys``; default 1."""
    if skewed_keys.count() <= MAX_BROADCAST_ROWS:
        skewed_keys = F.broadcast(skewed_keys)
    return df.join(skewed_keys, list(keys), "left").fillna({"parts": 1})
