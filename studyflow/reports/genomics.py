"""Record linkage between lab sample groups and genomics platform samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import first_match
from studyflow.functions.text import normalize_key
from studyflow.operators.joins import join_null_safe


def link_genomic_samples(groups: DataFrame, samples: DataFrame) -> DataFrame:
    """Match each genomic sample to its staged group, and append groups that have no sample yet.

    The platform's ``sdg_id`` is manually entered text containing a group's id or name. Matching
    ignores surrounding whitespace, ASCII case, and the leading zeros and trailing ``.0`` that
    spreadsheets add to numbers. ``outcome`` is ``linked``, ``unknown_group``, ``ambiguous`` (the
    text matches several groups, so none is assigned) or ``not_sequenced``.
    """
    label_variants = F.array(
        F.col("sdg_id").cast("string"), _normalize_label(F.col("sample_subject_id"))
    )
    label_lookup = (
        groups.select("sdg_id", F.explode(label_variants).alias("label"))
        .filter(F.col("label") != "")
        .groupBy("label")
        .agg(F.min("sdg_id").alias("first_id"), F.max("sdg_id").alias("last_id"))
    )
    raw_samples = samples.withColumnRenamed("sdg_id", "group_label")
    normalized = raw_samples.withColumn("label", _normalize_label(F.col("group_label")))
    is_unique = F.col("first_id") == F.col("last_id")
    outcome = first_match(
        {"linked": is_unique, "ambiguous": ~is_unique}, "unknown_group"
    )
    resolved = join_null_safe(normalized, label_lookup, ["label"], "left").select(
        F.when(is_unique, F.col("first_id")).alias("sdg_id"),
        *raw_samples.columns,
        outcome.alias("outcome"),
    )
    group_details = groups.select("sdg_id", "sample_subject_id", "collection_site")
    unsequenced = group_details.join(
        resolved.select("sdg_id").distinct(), "sdg_id", "left_anti"
    )
    return join_null_safe(resolved, group_details, ["sdg_id"], "left").unionByName(
        unsequenced.withColumn("outcome", F.lit("not_sequenced")),
        allowMissingColumns=True,
    )


def _normalize_label(text: Column) -> Column:
    normalized = normalize_key(F.regexp_replace(text, r"\A\s+|\s+\z", ""))
    return F.regexp_replace(normalized, r"\A0*(\d+)(?:\.0+)?\z", "$1")
