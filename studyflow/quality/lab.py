"""Checks for rows that the lab extracts reject or silently drop, and the source issues at fault."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import first_match, sum_or_zero
from studyflow.operators import constraints
from studyflow.operators.joins import join_null_safe
from studyflow.operators.rows import union_all
from studyflow.plans import lab as extracts
from studyflow.plans import lab_rules as rules
from studyflow.session import materialize
from studyflow.sources.feeds import Feeds

# (table, column, target table): each column references the first column of its target table.
FOREIGN_KEYS = (
    ("sdg", "sdg_id", "sdg_user"),
    ("lab_sample", "sdg_id", "sdg"),
    ("lab_sample", "sample_id", "sample_user"),
    ("aliquot", "sample_id", "lab_sample"),
    ("aliquot", "aliquot_id", "aliquot_user"),
    ("aliquot", "unit_id", "lab_unit"),
    ("aliquot_formulation", "parent_aliquot_id", "aliquot"),
    ("aliquot_formulation", "child_aliquot_id", "aliquot"),
)


def missing_values(lab: Feeds, study: str = rules.DEFAULT_STUDY) -> DataFrame:
    """List missing required values in the candidate rows of all three extracts."""
    return _check_extracts(constraints.find_missing_values, lab, study)


def oversized_values(lab: Feeds, study: str = rules.DEFAULT_STUDY) -> DataFrame:
    """List values in candidate rows that exceed their staging column's length limit."""
    return _check_extracts(constraints.find_oversized_values, lab, study)


def find_name_collisions(lab: Feeds, study: str = rules.DEFAULT_STUDY) -> DataFrame:
    """Find duplicate or null aliquot names that would violate the inventory's primary key.

    The counts show whether duplicates come from multiple aliquots, parents or descriptions.
    """
    key_col = "aliquot_name"
    candidates = materialize(
        extracts.aliquot_candidates(lab, study).select(
            key_col,
            "aliquot_id",
            "parent_aliquot_id",
            "several_parents",
            "full_sample_type_desc",
        )
    )
    is_duplicate = (F.count("*") > 1) | F.bool_or("several_parents")
    names = candidates.groupBy(key_col).agg(is_duplicate.alias("repeated"))
    invalid_names = names.filter(F.col("repeated") | F.col(key_col).isNull())
    collisions = join_null_safe(candidates, invalid_names, [key_col], "left_semi")
    return (
        extracts.expand_parents(collisions, lab)
        .groupBy(key_col)
        .agg(
            F.count("*").alias("candidates"),
            F.count_distinct("aliquot_id").alias("aliquots"),
            F.count_distinct("parent_aliquot_id").alias("parents"),
            F.count_distinct("full_sample_type_desc").alias("descriptions"),
        )
    )


def explain_aliquot_exclusions(
    lab: Feeds, study: str = rules.DEFAULT_STUDY
) -> DataFrame:
    """Return the first matching ``reason`` for each aliquot excluded from the study's inventory."""
    group_rules = {
        "other_study": ~F.col("u_sd_study_name").eqNullSafe(study),
        "inactive_group": ~rules.is_active(F.col("status")),
    }
    groups = extracts.join_group_extensions(lab).select(
        "sdg_id",
        F.lit(True).alias("has_group"),
        first_match(group_rules).alias("group_problem"),
    )
    samples = extracts.join_sample_extensions(lab).select("sample_id", "sdg_id")
    samples = samples.withColumn("has_sample", F.lit(True))
    samples = join_null_safe(samples, groups, ["sdg_id"], "left")
    details = lab["aliquot_user"].select("aliquot_id", F.lit(True).alias("has_details"))
    joined = (
        lab["aliquot"]
        .join(samples, "sample_id", "left")
        .join(details, "aliquot_id", "left")
        .join(_classify_candidates(lab, study), "aliquot_id", "left")
    )
    orphan_rules = {
        "no_sample": F.isnull("has_sample"),
        "no_group": F.isnull("has_group"),
    }
    aliquot_rules = {
        "inactive_aliquot": ~rules.is_active(F.col("status")),
        "no_details": F.isnull("has_details"),
        "no_type": F.isnull("verdict"),
    }
    reason = F.coalesce(
        first_match(orphan_rules),
        "group_problem",
        first_match(aliquot_rules),
        "verdict",
    )
    classified = joined.select("aliquot_id", reason.alias("reason"))
    return classified.filter(F.col("reason") != "staged")


def check_extract_consistency(
    groups: DataFrame, visits: DataFrame, aliquots: DataFrame
) -> DataFrame:
    """List staged rows whose group, visit or parent is unstaged because extract filters differ."""
    # Each entry pairs the referencing rows (row id, foreign key) with the referenced table's ids.
    references = {
        "visit_group": (visits[["visit_id", "sdg_id"]], groups[["sdg_id"]]),
        "aliquot_group": (aliquots[["aliquot_id", "sdg_id"]], groups[["sdg_id"]]),
        "aliquot_visit": (aliquots[["aliquot_id", "visit_id"]], visits[["visit_id"]]),
        "aliquot_parent": (
            aliquots[["aliquot_id", "parent_aliquot_id"]],
            aliquots[["aliquot_id"]],
        ),
    }

    def find_orphans(
        name: str, child_df: DataFrame, parent_ids: DataFrame
    ) -> DataFrame:
        child_keys = child_df.toDF("row_id", "missing_id").dropna(subset="missing_id")
        orphans = join_null_safe(
            child_keys, parent_ids.toDF("missing_id"), ["missing_id"], "left_anti"
        )
        return orphans.select(F.lit(name).alias("reference"), "*")

    return union_all(find_orphans(name, *dfs) for name, dfs in references.items())


def count_orphans(lab: Feeds) -> DataFrame:
    """Count null and dangling values for each foreign key in the lab tables.

    Both sides of every foreign key are unioned and aggregated by value, which avoids join skew.
    """
    dfs = []
    for key_index, (table, column, target_table) in enumerate(FOREIGN_KEYS):
        dfs.append(lab[table].selectExpr(str(key_index), column, "1", "0"))
        dfs.append(
            lab[target_table].selectExpr(
                str(key_index), lab[target_table].columns[0], "0", "1"
            )
        )
    # A zero-count placeholder row keeps each key in the report even if both its tables are empty.
    placeholders = dfs[0].sparkSession.range(len(FOREIGN_KEYS), numPartitions=1)
    dfs.append(placeholders.selectExpr("int(id)", "NULL", "0", "0"))
    value_counts = (
        union_all(df.toDF("key_no", "id", "uses", "defined") for df in dfs)
        .groupBy("key_no", "id")
        .agg(F.sum("uses").alias("uses"), F.max("defined").alias("defined"))
    )
    ref_count = F.col("uses")
    is_null = F.col("id").isNull()
    is_dangling = ~is_null & (F.col("defined") == 0)
    counts = value_counts.groupBy("key_no").agg(
        sum_or_zero(ref_count).alias("row_count"),
        sum_or_zero(F.when(is_null, ref_count)).alias("null_rows"),
        sum_or_zero(F.when(is_dangling, ref_count)).alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_ids"),
    )
    foreign_key = F.lit([list(key) for key in FOREIGN_KEYS])[F.col("key_no")]
    labels = ("table_name", "column_name", "target_table")
    label_cols = (foreign_key[i].alias(label) for i, label in enumerate(labels))
    return counts.select(*label_cols, *counts.columns[1:])


def find_vocabulary_conflicts(
    aliquot_details: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Find type codes in use with no description, only denylisted ones, or multiple allowed ones."""
    denylists = {"primary": rules.PRIMARY_TYPES, "secondary": rules.SECONDARY_TYPES}
    used_codes = (
        aliquot_details.select("u_sample_type", "u_secondary_sample_type")
        .toDF(*denylists)
        .unpivot([], [*denylists], "code_role", "code")
        .filter(F.col("code") != "")
        .groupBy("code_role", "code")
        .agg(F.count("*").alias("aliquots"))
    )
    description = F.col("description")
    allowed_by_role = [
        F.when(F.col("code_role") == role, denylist.allows(description))
        for role, denylist in denylists.items()
    ]
    code_stats = (
        used_codes.join(extracts.vocabulary(phrases), "code", "left")
        .groupBy(*used_codes.columns)
        .agg(
            F.count(description).alias("descriptions"),
            F.count_if(description.isNotNull() & F.coalesce(*allowed_by_role)).alias(
                "allowed"
            ),
        )
    )
    conflict_rules = {
        "undescribed": F.col("descriptions") == 0,
        "denied": F.col("allowed") == 0,
    }
    problem = first_match(conflict_rules, "ambiguous").alias("problem")
    return code_stats.filter(F.col("allowed") != 1).select(
        "code_role", "code", problem, "descriptions", "allowed", "aliquots"
    )


def find_universal_id_collisions(groups: DataFrame) -> DataFrame:
    """Find universal ids shared by staged groups, flagging collisions caused by formatting."""
    id_stats = groups.groupBy("potential_universal_id").agg(
        F.count("*").alias("groups"),
        F.count_distinct("external_reference").alias("distinct_references"),
        F.count_distinct("collection_site").alias("sites"),
        F.min("sdg_id").alias("first_sdg_id"),
    )
    collisions = id_stats.filter(F.col("groups") > 1)
    return collisions.withColumn("by_formatting", F.col("distinct_references") > 1)


def find_volume_anomalies(aliquots: DataFrame) -> DataFrame:
    """Find staged aliquots whose volumes parse but are impossible or contradict their availability.

    ``problem`` is ``negative``, ``more_than_received`` or ``available_but_empty``.
    """
    received = F.col("volume_received")
    remaining = F.col("volume_remaining")
    anomaly_rules = {
        "negative": F.least(received, remaining) < 0,
        "more_than_received": remaining > received,
        "available_but_empty": rules.is_flagged("available_flag") & (remaining == 0),
    }
    problem = first_match(anomaly_rules).alias("problem")
    classified = aliquots.select(
        "aliquot_name", "location_id", received, remaining, problem
    )
    return classified.filter(F.col("problem").isNotNull())


def _classify_candidates(lab: Feeds, study: str) -> DataFrame:
    """Return a ``verdict`` per aliquot with candidate rows: ``staged`` or the rejection reason."""
    key_cols = ["aliquot_name"]
    reason = F.col("reason")
    validated = materialize(
        extracts.ALIQUOTS.checked(lab, study).select("aliquot_id", *key_cols, reason)
    )
    flagged = join_null_safe(
        validated,
        constraints.find_duplicate_keys(validated, key_cols),
        key_cols,
        "left",
    )
    rejection_rules = {
        "unreadable": reason == "unreadable",
        "bad_name": F.col("is_shared")
        | reason.isin("several_parents", "missing_value"),
        "too_long": reason == "too_long",
    }
    return flagged.groupBy("aliquot_id").agg(
        F.min(first_match(rejection_rules, "staged")).alias("verdict")
    )


def _check_extracts(
    check: Callable[[DataFrame, constraints.TableSpec], DataFrame],
    lab: Feeds,
    study: str,
) -> DataFrame:
    return union_all(
        check(extract.candidates(lab, study), extract.spec).select(
            F.lit(extract.spec.name).alias("table_name"), "*"
        )
        for extract in extracts.EXTRACTS
    )
