"""Mix data sources according to target weights, using only built-in Spark functions.

Each source is allocated a word budget and repeated for as many full epochs as the budget allows.
For the final partial epoch, its documents are range-partitioned and sorted by a seeded hash, and a
distributed prefix sum of their word counts locates the exact cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyflow.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    document_key,
    get_shuffle_partitions,
    unique_column_name,
)
from studyflow.operators.joins import join_null_safe
from studyflow.session import materialize, release

# Weights keyed by source name, or a sequence assigned cyclically to the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


def allocate_word_budget(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``source`` and ``text``.

    The total budget, ``total_share`` times the corpus word count, is split across sources by
    weight. A source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the
    excess is redistributed to the others. A sequence of weights is cycled over the sources in
    code-point order; with a mapping, unlisted sources get weight 0. Null is treated as a separate
    source and sorts last.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and the
    document's ``key``. For each source, ``taken`` sums to the rounded target, and the result is
    deterministic for a given ``seed``. Null and empty texts have size 0, and long texts are not
    truncated. Rows with a null or duplicate id are counted separately. Extra columns are ignored,
    and empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and neither they nor the limits may be negative"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"{WORD_CHAR_PATTERN}+")), F.lit(0)
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select(document_key().alias("key"), "source", word_count.alias("size"))
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_word_targets(
        _with_source_weights(sources, weights), total_share, max_epochs
    )
    random_order = [F.xxhash64(F.lit(seed), "key"), F.col("key")]
    doc_offsets = prefix_sums(
        doc_sizes, ["source"], random_order, {"before": F.col("size")}
    )
    release(doc_sizes)
    remaining_words = F.expr("try_mod(budget, source_size)") - F.col("before")
    full_epochs = F.expr("budget DIV nullif(source_size, 0)")
    allocated_words = full_epochs * F.col("size") + F.greatest(
        F.lit(0), F.least(remaining_words, "size")
    )
    return join_null_safe(doc_offsets, targets, ["source"]).select(
        F.col("key.id").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce(allocated_words, F.lit(0)).alias("taken"),
        "key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Build the mix from ``allocate_word_budget``, emitting each row once per 0-based ``epoch``.

    The document that exhausts a source's budget is truncated after its last allocated word. Rows
    with no words are dropped. Rows with the same id, source and text all take their remaining
    columns from one of the duplicates.
    """
    key_col = unique_column_name(docs, "key")
    limit_col = unique_column_name(docs, "cut")
    allocations = allocate_word_budget(
        docs, weights, total_share, max_epochs, seed
    ).filter("taken > 0")
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) DIV size"))
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    doc_epochs = allocations.withColumn("epoch", F.explode(epochs)).select(
        F.struct("key", "source").alias(key_col),
        "epoch",
        F.when(remaining_words < F.col("size"), remaining_words).alias(limit_col),
    )
    keyed_docs = docs.drop("epoch").withColumn(
        key_col, F.struct(document_key().alias("key"), "source")
    )
    # Possessive quantifiers are matched iteratively, so long texts cannot overflow the stack.
    prefix_pattern = F.format_string(
        f"^(?:{WHITESPACE_PATTERN}*+{WORD_CHAR_PATTERN}++){{%d}}+", limit_col
    )
    text = F.when(F.col(limit_col).isNull(), F.col("text")).otherwise(
        F.regexp_substr("text", prefix_pattern)
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(doc_epochs, key_col)
        .withColumn("text", text)
        .drop(key_col, limit_col)
    )


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry of ``sum_exprs`` with its exclusive prefix sum per group.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes a
    local prefix sum and adds the totals of the preceding partitions. Range boundaries come from
    sampling, so the partitioned data is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df), *group_cols, *order_cols
    )
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    partition_keys = [*group_cols, "_range"]
    preceding_rows = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(F.lit(0), *group_cols)
        .orderBy("_range")
        .rowsBetween(*preceding_rows)
    )
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_rows)
    )
    totals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in sum_exprs.items())
    )
    offsets = totals.withColumns(
        {name: F.zeroifnull(F.sum(name).over(offset_window)) for name in sum_exprs}
    )
    local_sums = {
        name: F.zeroifnull(F.sum(value).over(local_window))
        for name, value in sum_exprs.items()
    }
    with_offsets = join_null_safe(partitioned, offsets, partition_keys)
    return with_offsets.withColumns(
        {name: F.col(name) + local_sums[name] for name in sum_exprs}
    ).drop("_range")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit([*weights_by_name]).cast("array<string>"),
            F.lit([*weights_by_name.values()]).cast("array<double>"),
        )
        fallback_weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("source")], fallback_weight)
        )
    ranked = prefix_sums(sources, [], [F.asc_nulls_last("source")], {"rank": F.lit(1)})
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_array[F.col("rank") % len(weights)]).drop(
        "rank"
    )


def _compute_word_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Split the word budget by weight, up to each source's cap, using closed-form water-filling.

    Sources saturate in order of their cap-to-weight ratio. For each source, assuming all earlier
    ones are saturated gives a candidate level (words per unit of weight) for the rest. The highest
    candidate is the actual level.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    saturation_order = [F.try_divide(cap, weight), F.col("source")]
    cumulative = prefix_sums(
        sources, [], saturation_order, {"caps": cap, "weights": weight}
    )
    remaining_words = total_share * (total_words or 0) - F.col("caps")
    candidate_levels = F.try_divide(
        remaining_words, (total_weight or 0.0) - F.col("weights")
    )
    level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(cap, weight * level)
    budget = F.least(F.round(target).cast("bigint"), F.floor(cap))
    return sources.select(
        "source", "source_size", target.alias("target"), budget.alias("budget")
    )
