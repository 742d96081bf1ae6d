"""Extract a study's sample groups, collection visits and aliquots from the lab tables.

The three extracts are filtered independently: only groups require a non-placeholder external
reference, and an aliquot is kept even if its sample is inactive. Empty strings in the lab tables
are treated as null. A ``study`` of ``None`` extracts all studies at once.

Broadcast hints are used only for Bloom filters, whose size is bounded. Spark broadcasts a table
when its runtime size allows, and otherwise splits skewed join keys such as a pooled sample's.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.identifiers import universal_id
from studyflow.functions.parsing import cast_double, is_parse_failure, parse_rr_date
from studyflow.functions.text import concat_null_as_empty, empty_to_null
from studyflow.operators import constraints
from studyflow.operators.joins import (
    build_id_bloom_filter,
    join_null_safe,
    get_source_row_count,
    prefilter_by_ids,
    repartition_for_join,
)
from studyflow.operators.rows import empty_text_to_null
from studyflow.plans import lab_rules as rules
from studyflow.session import Store, materialize
from studyflow.sources.feeds import Feeds

_parse_day = partial(parse_rr_date, current_year=rules.TURN_OF_CENTURY)

# Typed aliquot column -> (manually entered source column, parser).
_MEASURES = {
    "volume_received": ("u_volume_received", cast_double),
    "volume_remaining": ("u_vol_remain", cast_double),
    "concentration": ("u_conc", cast_double),
    "collect_date_time": ("u_collect_date_time", _parse_day),
}

# Join path from each table to its study: table -> (foreign key, parent table, parent key).
_SAMPLE_JOIN_KEYS = {
    "lab_sample": ("sdg_id", "sdg", "sdg_id"),
    "sample_user": ("sample_id", "lab_sample", "sample_id"),
}
_ALIQUOT_JOIN_KEYS = {
    "aliquot": ("sample_id", "lab_sample", "sample_id"),
    "aliquot_user": ("aliquot_id", "aliquot", "aliquot_id"),
    "aliquot_formulation": ("child_aliquot_id", "aliquot", "aliquot_id"),
}


@dataclass(frozen=True)
class Cohort:
    """A study's :func:`study_groups` and :func:`study_samples`, shared by all extracts."""

    groups: DataFrame
    samples: DataFrame


def list_studies(lab: Feeds) -> DataFrame:
    """Return each distinct ``study`` that has a sample group. Names are compared exactly."""
    studies = lab["sdg_user"].select(F.col("u_sd_study_name").alias("study"))
    return studies.filter(F.col("study") != "").distinct()


def join_group_extensions(lab: Feeds) -> DataFrame:
    """Inner join sample groups to their extension rows, dropping unmatched groups."""
    return lab["sdg"].join(lab["sdg_user"], "sdg_id")


def join_sample_extensions(lab: Feeds) -> DataFrame:
    """Inner join samples to their extension rows, dropping unmatched samples."""
    return lab["lab_sample"].join(lab["sample_user"], "sample_id")


def study_groups(lab: Feeds, study: str | None) -> DataFrame:
    """Return the active sample groups of a study."""
    study_name = F.col("u_sd_study_name")
    in_study = (
        (study_name != "")
        if study is None
        else (study_name != "") & (study_name == study)
    )
    groups = join_group_extensions(lab).filter(
        in_study & rules.is_active(F.col("status"))
    )
    return empty_text_to_null(groups).select(
        study_name.alias("study"),
        "sdg_id",
        F.col("name").alias("sample_subject_id"),
        "external_reference",
        F.col("u_collection_site").alias("collection_site"),
        universal_id(F.col("external_reference"), F.col("name")).alias(
            "potential_universal_id"
        ),
    )


def study_samples(
    lab: Feeds, study: str | None, groups: DataFrame | None = None
) -> DataFrame:
    """Return the samples, active or not, of a study's active groups, with the group's columns.

    Pass ``groups`` to reuse a precomputed result of :func:`study_groups`.
    """
    groups = study_groups(lab, study) if groups is None else groups
    return join_null_safe(
        empty_text_to_null(join_sample_extensions(lab)), groups, ["sdg_id"]
    )


def materialize_cohort(lab: Feeds, study: str | None, store: Store) -> Cohort:
    """Materialize a study's groups and samples with ``store`` for reuse across extracts."""
    groups = store(study_groups(lab, study))
    lab, _ = _prefilter_lab_tables(lab, study, _SAMPLE_JOIN_KEYS, sdg=groups)
    return Cohort(
        groups, store(study_samples(lab, study, groups).drop("external_reference"))
    )


def _prefilter_lab_tables(
    lab: Feeds,
    study: str | None,
    ties: Mapping[str, tuple[str, str, str]],
    **root_tables: DataFrame,
) -> tuple[Feeds, dict[str, DataFrame]]:
    """Drop most rows unrelated to the study's active groups before any join shuffles them.

    ``ties`` defines the join path, and ``root_tables`` holds the study's rows of the table where it
    ends. Returns the filtered tables and the materialized Bloom filters, keyed by source table.
    """
    if study is None:
        return lab, {}
    filtered_tables, bloom_filters = {}, {}
    for table, (foreign_key, parent, parent_key) in ties.items():
        if parent not in bloom_filters:
            bloom_filters[parent] = materialize(
                build_id_bloom_filter(
                    (root_tables | filtered_tables)[parent], parent_key
                )
            )
        filtered_tables[table] = prefilter_by_ids(
            lab[table], bloom_filters[parent], foreign_key
        )
    return ChainMap(filtered_tables, lab), bloom_filters


def group_candidates(
    lab: Feeds, study: str | None, cohort: Cohort | None = None
) -> DataFrame:
    """Return active study groups with a non-placeholder external reference, before validation."""
    groups = cohort.groups if cohort else study_groups(lab, study)
    return groups.filter(
        ~F.col("external_reference").isin(*rules.PLACEHOLDER_REFERENCES)
    )


def visit_candidates(
    lab: Feeds, study: str | None, cohort: Cohort | None = None
) -> DataFrame:
    """Return the active samples of the study's active groups, before validation."""
    if cohort:
        samples = cohort.samples
    else:
        lab, _ = _prefilter_lab_tables(
            lab, study, _SAMPLE_JOIN_KEYS, sdg=study_groups(lab, study)
        )
        samples = study_samples(lab, study)
    return samples.filter(rules.is_active(F.col("status"))).select(
        "study",
        F.col("sample_id").alias("visit_id"),
        "sample_subject_id",
        "sdg_id",
        F.col("received_on").cast("date").alias("received_on"),
        F.col("u_sd_group_name").alias("sd_group_name"),
        F.col("u_sd_visit_name").alias("visit_name"),
        F.col("description").alias("visit_description"),
        F.col("u_visit_time_date").cast("date").alias("visit_time_date"),
    )


def vocabulary(phrases: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``code`` and ``description``; a code may have several."""
    pairs = phrases.select("phrase_name", "phrase_description").toDF(
        "code", "description"
    )
    return empty_text_to_null(pairs).filter(F.col("code").isNotNull()).distinct()


def join_type_descriptions(details: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join aliquot details to their two type descriptions, with one row per allowed combination.

    The primary code must have an allowed description. The secondary code may be null or unknown,
    but the row is dropped if all its descriptions are denied, so its denylist runs after the join.
    """
    descriptions = vocabulary(phrases)
    code_columns = {
        "sample_type_code": empty_to_null(F.col("u_sample_type")),
        "secondary_sample_code": empty_to_null(F.col("u_secondary_sample_type")),
    }
    primary = F.col("sample_type")
    secondary = F.col("secondary_sample_type")
    return (
        details.withColumns(code_columns)
        .join(descriptions.toDF("sample_type_code", "sample_type"), "sample_type_code")
        .join(
            descriptions.toDF("secondary_sample_code", "secondary_sample_type"),
            "secondary_sample_code",
            "left",
        )
        .filter(
            rules.PRIMARY_TYPES.allows(primary)
            & rules.SECONDARY_TYPES.allows(secondary)
        )
        .withColumn("full_sample_type_desc", concat_null_as_empty(primary, secondary))
    )


def with_measures(aliquots: DataFrame) -> DataFrame:
    """Add typed volumes, concentration, collection date and flags to aliquots with their details.

    ``unreadable`` is true if any non-empty, manually entered value failed to parse.
    """
    raw_values = {
        name: empty_to_null(F.col(source)) for name, (source, _) in _MEASURES.items()
    }
    parsed_values = {
        name: parser(F.col(source)) for name, (source, parser) in _MEASURES.items()
    }
    location = F.col("location_id")
    return aliquots.withColumns(parsed_values).withColumns(
        {
            "disposed_flag": rules.as_flag(rules.is_disposed(location)),
            "available_flag": rules.as_flag(
                rules.is_available(F.col("u_alq_status"), location)
            ),
            "unreadable": reduce(
                or_,
                (
                    is_parse_failure(raw_values[name], F.col(name))
                    for name in raw_values
                ),
            ),
        }
    )


def summarize_parents(formulations: DataFrame) -> DataFrame:
    """Return each derived aliquot's largest-magnitude parent id and a ``several_parents`` flag.

    A null parent counts as a distinct parent. Aliquots with multiple parents are always rejected,
    so aggregating first avoids unnecessary join fan-out before validation.
    """
    parent_id = F.col("parent_aliquot_id")
    min_id = F.min(parent_id)
    max_id = F.max(parent_id)
    has_multiple_parents = (F.count(parent_id) > 0) & (
        (min_id != max_id) | (F.count(parent_id) < F.count("*"))
    )
    max_magnitude_id = F.when(-min_id.cast("decimal(20)") > max_id, min_id).otherwise(
        max_id
    )
    return formulations.groupBy(F.col("child_aliquot_id").alias("aliquot_id")).agg(
        max_magnitude_id.alias("parent_aliquot_id"),
        has_multiple_parents.alias("several_parents"),
    )


def expand_parents(candidates: DataFrame, lab: Feeds) -> DataFrame:
    """Expand aliquot candidates with multiple parents to one row per parent."""
    has_multiple_parents = F.col("several_parents")
    keyed = candidates.withColumn(
        "_pool", F.when(has_multiple_parents, F.col("aliquot_id"))
    )
    edges = lab["aliquot_formulation"].select("child_aliquot_id", "parent_aliquot_id")
    pool_parents = edges.toDF("_pool", "_parent").join(
        keyed.select("_pool"), "_pool", "left_semi"
    )
    # All other candidates match a single all-null row. This allows an inner join, so Spark can
    # split the skewed partition of an aliquot with many parents.
    null_row = edges.sparkSession.sql("VALUES (NULL, NULL)")
    joined = join_null_safe(keyed, pool_parents.union(null_row).distinct(), ["_pool"])
    parent_id = F.when(has_multiple_parents, F.col("_parent")).otherwise(
        F.col("parent_aliquot_id")
    )
    return joined.withColumn("parent_aliquot_id", parent_id).drop("_pool", "_parent")


def aliquot_candidates(
    lab: Feeds, study: str | None, cohort: Cohort | None = None
) -> DataFrame:
    """Return one row per active study aliquot and type description, before validation."""
    lab = ChainMap(
        {"aliquot": lab["aliquot"].filter(rules.is_active(F.col("status")))}, lab
    )
    if cohort:
        lab, bloom_filters = _prefilter_lab_tables(
            lab, study, _ALIQUOT_JOIN_KEYS, lab_sample=cohort.samples
        )
    else:
        join_keys = _SAMPLE_JOIN_KEYS | _ALIQUOT_JOIN_KEYS
        lab, bloom_filters = _prefilter_lab_tables(
            lab, study, join_keys, sdg=study_groups(lab, study)
        )
    row_count = (
        get_source_row_count(bloom_filters["aliquot"])
        if bloom_filters
        else lab["aliquot"].count()
    )
    repartition = partial(repartition_for_join, key="aliquot_id", row_count=row_count)
    samples = (cohort.samples if cohort else study_samples(lab, study)).select(
        "study",
        "sdg_id",
        F.col("sample_subject_id").alias("sample_subject_name"),
        "collection_site",
        "potential_universal_id",
        F.col("u_sd_visit_name").alias("visit_name"),
        "sample_id",
    )
    units = lab["lab_unit"].select(
        "unit_id", empty_to_null(F.col("name")).alias("vol_units")
    )
    # Join the narrow aliquot table to the samples first so the wide details are shuffled only once.
    aliquots = (
        repartition(empty_text_to_null(lab["aliquot"]).join(samples, "sample_id"))
        .join(repartition(empty_text_to_null(lab["aliquot_user"])), "aliquot_id")
        .join(summarize_parents(lab["aliquot_formulation"]), "aliquot_id", "left")
        .join(units, "unit_id", "left")
    )
    enriched = with_measures(
        join_type_descriptions(aliquots, lab["phrase_entry"])
    ).withColumnsRenamed(
        {
            "name": "aliquot_name",
            "sample_id": "visit_id",
            "u_sd_collect_event_name": "collection_event_name",
            "u_drw_alq_note": "draw_note",
            "u_tissue_type": "tissue_type",
            "u_specimen_category": "specimen_category",
            "u_collect_method": "collect_method",
            "u_received_date_time": "received_date_time",
            "u_units": "conc_units",
            "u_disposed": "disposed",
        }
    )
    return enriched.select(
        "study",
        *(field.name for field in rules.ALIQUOTS.fields),
        "unreadable",
        F.coalesce("several_parents", F.lit(False)).alias("several_parents"),
    )


@dataclass(frozen=True)
class Extract:
    """A staging table's spec, its candidate query, and the boolean columns that reject a row."""

    spec: constraints.TableSpec
    candidates: Callable[..., DataFrame]
    defects: Sequence[str] = ()

    def checked(
        self, lab: Feeds, study: str | None, cohort: Cohort | None = None
    ) -> DataFrame:
        """Return the candidates, with a ``reason`` on those that fail row-level validation."""
        reject_rules = {name: F.col(name) for name in self.defects}
        return constraints.with_reject_reason(
            self.candidates(lab, study, cohort), self.spec, reject_rules
        )

    def rows(self, lab: Feeds, study: str = rules.DEFAULT_STUDY) -> DataFrame:
        """Return the valid rows that would be staged for this study."""
        return constraints.select_valid_rows(self.checked(lab, study), self.spec)

    def split(
        self, validated: DataFrame, lab: Feeds, store: Store = materialize
    ) -> tuple[DataFrame, DataFrame]:
        """Split materialized, validated candidates into accepted and rejected rows per ``study``."""
        flagged = constraints.flag_duplicate_keys(
            validated, self.spec, scope=["study"], store=store
        )
        is_valid = F.col("reason").isNull()
        rejected = flagged.filter(~is_valid)
        if "several_parents" in self.defects:
            rejected = expand_parents(rejected, lab)
        accepted = constraints.conform_to_spec(
            flagged.filter(is_valid), self.spec, keep=["study"]
        )
        return accepted, rejected.drop(*self.defects)


GROUPS = Extract(rules.GROUPS, group_candidates)
VISITS = Extract(rules.VISITS, visit_candidates)
ALIQUOTS = Extract(
    rules.ALIQUOTS, aliquot_candidates, defects=("unreadable", "several_parents")
)
EXTRACTS = (GROUPS, VISITS, ALIQUOTS)
