"""Pairwise co-occurrence counts of items within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import ceil_div
from studyflow.operators.joins import join_null_safe

ITEMS_PER_TILE = 256


def count_co_occurrences(
    members: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    by: Sequence[str] = (),
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Count the ``groups`` containing both ``item_a`` and ``item_b``, where ``item_a < item_b``.

    ``members`` has one row per group and item, and is read twice. Counts are computed separately
    for each value of ``by``, a subset of ``group_cols``.

    Groups with identical items are aggregated first and exploded once, so the cost scales with the
    distinct item sets rather than the rows. Large groups are hashed into buckets, and each pair of
    buckets (a tile) is processed separately. No array grows much beyond ``items_per_tile``, and the
    counts remain exact.
    """
    sizes = members.groupBy(*group_cols).count().filter(F.col("count") > items_per_tile)
    large_groups = sizes.select(
        *group_cols, ceil_div(F.col("count"), items_per_tile).alias("_parts")
    )
    num_buckets = F.coalesce("_parts", F.lit(1))
    bucket = F.col("_part")
    other_bucket = F.col("_other")
    bucketed = (
        join_null_safe(members, large_groups, group_cols, "left")
        .withColumn("_part", F.pmod(F.xxhash64(item_col), num_buckets))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    )
    tiles = bucketed.groupBy(
        *group_cols, F.least(bucket, other_bucket), F.greatest(bucket, other_bucket)
    ).agg(
        F.sort_array(
            F.collect_list(F.when(bucket <= other_bucket, F.col(item_col)))
        ).alias("_rows"),
        F.sort_array(
            F.collect_list(F.when(bucket >= other_bucket, F.col(item_col)))
        ).alias("_columns"),
        F.bool_and(bucket == other_bucket).alias("_diagonal"),
    )
    tile_counts = (
        tiles.filter(~F.col("_diagonal") | (F.size("_rows") > 1))
        .groupBy(*by, "_rows", "_columns", "_diagonal")
        .count()
    )
    row_item = F.col("_row")
    col_item = F.col("_column")
    return (
        tile_counts.withColumn("_row", F.explode("_rows"))
        .withColumn("_column", F.explode("_columns"))
        .filter(~F.col("_diagonal") | (row_item < col_item))
        .groupBy(
            *by,
            F.least(row_item, col_item).alias("item_a"),
            F.greatest(row_item, col_item).alias("item_b"),
        )
        .agg(F.sum("count").alias("groups"))
    )
