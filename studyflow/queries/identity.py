"""Queries on the identity feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.jobs import merges, staging, tables, transform
from studyflow.models.linkage import resolve_persons
from studyflow.operators.rows import split_into_batches
from studyflow.plans import identity
from studyflow.quality import links
from studyflow.queries.inputs import open_feeds, open_warehouse
from studyflow.reports import identities
from studyflow.sinks.changes import Replace
from studyflow.sinks.quarantine import quarantine_table_name
from studyflow.sinks.target import Target


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return open_feeds(spark, folder)["portal_responses"]


def protocol_sources_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each protocol's data sources, quarantining listings that cannot be decoded."""
    target = Target.scratch(spark)
    staging.stage_protocol_sources(target, _read_responses(spark, folder))
    return target.read(staging.PROTOCOL_SOURCES)


def source_subjects_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report which listed sources have missing or malformed envelopes, or count mismatches."""
    target = Target.scratch(spark)
    staging.stage_source_outcomes(target, _read_responses(spark, folder))
    return target.read(staging.SOURCE_OUTCOMES)


def link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the crosswalk that maps subjects to their records in external systems."""
    target = Target.scratch(spark)
    staging.stage_links(target, _read_responses(spark, folder))
    return target.read(tables.LINK)


def link_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid crosswalk rows and return them with their rejection reason."""
    rejects = identity.rejected_links(
        identity.build_listed_candidates(_read_responses(spark, folder))
    )
    target = Target.scratch(spark)
    quarantine_table = quarantine_table_name(tables.LINK)
    target.publish({quarantine_table: Replace(rejects)})
    return target.read(quarantine_table).filter(identity.is_row_reject())


def pseudonymized_link(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the crosswalk, then overwrite it with the pseudonymized version."""
    target = Target.scratch(spark)
    staging.stage_links(target, _read_responses(spark, folder))
    transform.transform_identities(target)
    return target.read(tables.LINK)


def portal_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a pseudonym and a research id for each linked subject."""
    link = identity.pseudonymize(
        open_warehouse(spark, folder).staged_link(repeats=False)
    )
    target = Target.scratch(spark)
    target.publish(
        {tables.PORTAL_SUBJECT: Replace(identity.build_portal_subjects(link))}
    )
    return target.read(tables.PORTAL_SUBJECT)


def link_upsert(spark: SparkSession, folder: str, num_batches: int = 2) -> DataFrame:
    """Upsert the links from all responses into a deduplicated crosswalk, one batch at a time."""
    target = Target.scratch(spark)
    for batch in split_into_batches(
        _read_responses(spark, folder), "response_id", num_batches
    ):
        merges.merge_links(target, batch)
    merged = target.read(tables.MERGED_LINK)
    return merged.select(
        *identity.LINK_KEY, *identity.LINK_DETAILS, "first_seen", "last_seen"
    )


def link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List links added, removed or changed between the earliest and latest fetch."""
    return links.find_link_changes(_read_responses(spark, folder))


def link_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List record ids that duplicate form records in joins or link them to the wrong subject."""
    return links.find_link_conflicts(open_warehouse(spark, folder).staged_link())


def stale_portal_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List portal paths whose latest request failed, leaving loads with stale or missing data."""
    return links.find_stale_paths(_read_responses(spark, folder))


def subject_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build validity intervals for each subject's organization, chart number and birth date."""
    return identities.build_subject_history(_read_responses(spark, folder))


def protocol_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """List protocols that share subjects and therefore duplicate them in the crosswalk."""
    return identities.compute_protocol_overlap(_read_responses(spark, folder))


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster subject ids that share a record or chart number, directly or transitively."""
    return identities.cluster_identities(
        open_warehouse(spark, folder).staged_link(repeats=False)
    )


def duplicate_subject_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of subjects with the same birth date and a fuzzy name match."""
    return identities.find_duplicate_candidates(
        open_warehouse(spark, folder).subject_entries()
    )


def probabilistic_subject_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a probabilistic record linkage model and use it to resolve subjects to persons."""
    return resolve_persons(open_warehouse(spark, folder).subject_entries())
