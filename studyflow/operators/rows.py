"""Row-level helpers for deduplication, replication, unions and cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COPIES_PER_ROW = 1024
_MAX_LOCAL_COPIES = 16


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once and reused by later filters and projections.

    Catalyst inlines a projected expression into every filter it pushes below the projection. It
    cannot do this with generator output, so the value is exploded from a single-element array.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key by ``order``. Spark applies the limit map-side before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def keep_unique_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs exactly once, in one pass that aggregates skewed keys map-side."""
    first_values = [
        F.first(name).alias(name) for name in df.columns if name not in keys
    ]
    counted = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *first_values)
    return counted.filter(F.col("_rows") == 1).select(*df.columns)


def repeat_rows(
    df: DataFrame, count_col: str, max_copies: int | None = None
) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, and drop that column.

    The copies are first split into chunks and repartitioned, in case one row has a very high count.
    This shuffle is skipped if the caller passes a small enough upper bound as ``max_copies``.
    """
    copies = F.col(count_col)
    if max_copies is None or max_copies > _MAX_LOCAL_COPIES:
        chunk_offsets = F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_ROW))
        df = df.withColumn("_done", F.explode(chunk_offsets)).repartition(
            *df.columns, "_done"
        )
        copies = F.least(copies - F.col("_done"), F.lit(_COPIES_PER_ROW))
    repeated = df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
    )
    return repeated.drop(count_col, "_done", "_copy")


def unpivot_non_null(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` into rows in a single scan, dropping null values."""
    return df.unpivot(list(id_cols), list(columns), name_col, value_col).filter(
        F.col(value_col).isNotNull()
    )


def split_into_batches(df: DataFrame, key: str, num_batches: int) -> list[DataFrame]:
    """Hash rows into batches of roughly equal size, keeping rows with the same ``key`` together."""
    batch_id = F.pmod(F.xxhash64(key), F.lit(num_batches))
    return [df.filter(batch_id == index) for index in range(num_batches)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.selectExpr(
        *(
            (
                f"if(`{name}` = '', NULL, `{name}`) AS `{name}`"
                if dtype == "string"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
