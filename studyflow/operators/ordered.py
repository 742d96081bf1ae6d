"""Order-dependent operations on groups that may be too large for one task.

A window over a whole group runs in a single task, so each group is instead split into blocks:
contiguous ranges of its sort order. One window runs within each block, and a second, over one
summary row per block, propagates running totals and adjacent values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyflow.functions.expressions import ceil_div
from studyflow.operators.joins import join_null_safe
from studyflow.session import materialize

_BLOCK = "_block"

# Sampling splits rows into 2 ** 12 blocks by the leading bits of their hash.
_DRAW_BLOCK_BITS = 12


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the exact values at the given ascending ranks of each group, ignoring nulls.

    ``rank_fns`` maps each output column to a function from the group's size to a 1-based rank.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    blocks = _range_partition(histogram, [*keys, value_col])
    offsets = _block_offsets(blocks, keys, F.sum("count"))
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(value_col)
    cumulative = join_null_safe(blocks, offsets, [*keys, _BLOCK]).withColumn(
        "_through", F.col("_before") + F.sum("count").over(block_window)
    )
    return cumulative.groupBy(*keys).agg(
        *(
            F.min(
                F.when(F.col("_through") >= rank_fn(F.col("_size")), F.col(value_col))
            ).alias(name)
            for name, rank_fn in rank_fns.items()
        )
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / ``one_in``) of each stratum's n rows, and add n as ``stratum_size``.

    The rows with the smallest seeded hashes of the unique ``id_col`` are selected, so the sample is
    independent of row order and partitioning. Only blocks that contribute to it are sorted.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), id_col)
    block_id = F.shiftright(row_hash, 64 - _DRAW_BLOCK_BITS)
    blocks = materialize(df.withColumns({"_draw": row_hash, _BLOCK: block_id}))
    sample_size = ceil_div(F.col("_size"), one_in)
    offsets = _block_offsets(blocks, strata, F.count("*")).filter(
        F.col("_before") < sample_size
    )
    block_window = Window.partitionBy(*strata, _BLOCK).orderBy("_draw", id_col)
    ranked = join_null_safe(blocks, offsets, [*strata, _BLOCK]).withColumn(
        "_place", F.col("_before") + F.row_number().over(block_window)
    )
    sampled = ranked.filter(F.col("_place") <= sample_size)
    return sampled.select(*df.columns, F.col("_size").alias("stratum_size"))


def build_validity_intervals(
    observations: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive runs of equal ``values`` into numbered SCD Type 2 versions.

    ``order`` must start with the observation time and have no ties. ``valid_from`` is the time of a
    version's first observation and ``valid_to`` is the next version's start, or null for the last.
    """
    state = F.struct(*values).alias("_state")
    blocks = _range_partition(
        materialize(observations.select(key, *order, state)), [key, *order]
    )
    block_window = Window.partitionBy(key, _BLOCK).orderBy(*order)
    runs = (
        blocks.withColumn(
            "_repeats", F.lag("_state").over(block_window).eqNullSafe(F.col("_state"))
        )
        .filter(~F.col("_repeats"))
        .select(
            key,
            _BLOCK,
            "_state",
            F.row_number().over(block_window).alias("_run"),
            F.col(order[0]).alias("valid_from"),
            F.lead(order[0]).over(block_window).alias("_next_in_block"),
        )
    )
    versions = runs.join(_resolve_block_boundaries(runs, key), [key, _BLOCK]).filter(
        F.col("_run") > F.col("_carried")
    )
    return versions.select(
        key,
        (F.col("_before") + F.col("_run") - F.col("_carried"))
        .cast("int")
        .alias("version_no"),
        "_state.*",
        "valid_from",
        F.coalesce("_next_in_block", "_next_block_start").alias("valid_to"),
    )


def _resolve_block_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Compute the per-block values needed to merge runs across block boundaries.

    ``_carried`` is 1 if the block's first run continues the previous block, ``_before`` counts the
    versions in earlier blocks, and ``_next_block_start`` is the first version start in later blocks.
    """
    is_first_run = F.col("_run") == 1
    blocks = runs.groupBy(key, _BLOCK).agg(
        F.count("*").alias("_runs"),
        F.min_by("_state", "_run").alias("_first"),
        F.max_by("_state", "_run").alias("_last"),
        F.min("valid_from").alias("_first_start"),
        F.min(F.when(is_first_run, F.col("_next_in_block"))).alias("_second_start"),
    )
    asc_window = Window.partitionBy(key).orderBy(_BLOCK)
    desc_window = Window.partitionBy(key).orderBy(F.desc(_BLOCK))
    later_blocks_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = F.lag("_last").over(asc_window).eqNullSafe(F.col("_first"))
    version_count = F.col("_runs") - F.col("_carried")
    start = F.when(F.col("_carried") == 1, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    return blocks.withColumn("_carried", is_continuation.cast("int")).select(
        key,
        _BLOCK,
        "_carried",
        (F.sum(version_count).over(asc_window) - version_count).alias("_before"),
        F.min(start).over(later_blocks_window).alias("_next_block_start"),
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition into even blocks by ``order``, materializing to pin the sampled boundaries."""
    return materialize(
        df.repartitionByRange(*order).withColumn(_BLOCK, F.spark_partition_id())
    )


def _block_offsets(blocks: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Return each block's preceding weight (``_before``) and its group's total (``_size``)."""
    group_window = Window.partitionBy(*keys)
    weights = blocks.groupBy(*keys, _BLOCK).agg(weight.alias("_weight"))
    return weights.select(
        *keys,
        _BLOCK,
        (F.sum("_weight").over(group_window.orderBy(_BLOCK)) - F.col("_weight")).alias(
            "_before"
        ),
        F.sum("_weight").over(group_window).alias("_size"),
    )
