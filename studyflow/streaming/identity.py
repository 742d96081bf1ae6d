"""Streaming job that updates the pseudonymized crosswalk as portal responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from studyflow.functions.identifiers import md5_pseudonym
from studyflow.jobs.tables import SOURCE_LINKS, SOURCE_VERSIONS
from studyflow.plans import identity, portal
from studyflow.sinks.changes import Append, Upsert
from studyflow.sinks.quarantine import quarantine_table_name
from studyflow.sinks.target import Target
from studyflow.streaming.runner import Commit, Schedule, start


def stream_links(
    responses: DataFrame, target: Target, schedule: Schedule = Schedule()
) -> StreamingQuery:
    """Upsert the links from each source's latest successful response.

    A newer response replaces all of the source's links, even if it is empty or undecodable. Older,
    failed and duplicate responses are skipped without being decoded.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        updates_df = _filter_newer_responses(portal.ENVELOPES.latest(batch_df), target)
        candidates_df = identity.build_link_candidates(
            portal.decode_envelopes(updates_df), keep=["source_id"]
        )
        versions_df = updates_df.select("source_id", "fetched_at", "response_id")
        with target.work_table(SOURCE_LINKS, candidates_df) as staged_df:
            links_df = identity.accepted_links(
                staged_df, keep=["source_id", "response_id"]
            ).select(
                "source_id",
                "response_id",
                md5_pseudonym(F.col("ehb_id")).alias("ehb_id"),
                "external_system_id",
                "external_id",
                "created",
            )
            commit(
                {
                    SOURCE_LINKS: Upsert(
                        links_df, ["source_id"], replaced_keys=versions_df
                    ),
                    SOURCE_VERSIONS: Upsert(versions_df, ["source_id"]),
                    quarantine_table_name(SOURCE_LINKS): Append(
                        identity.rejected_links(staged_df)
                    ),
                }
            )

    return start(responses, target, SOURCE_LINKS, process_batch, schedule)


def _filter_newer_responses(latest_df: DataFrame, target: Target) -> DataFrame:
    if not target.exists(SOURCE_VERSIONS):
        return latest_df
    version = F.struct("fetched_at", "response_id")
    stored_versions_df = target.read_keys(SOURCE_VERSIONS, latest_df).select(
        "source_id", version.alias("stored")
    )
    joined_df = latest_df.join(stored_versions_df, "source_id", "left")
    return joined_df.filter(
        F.col("stored").isNull() | (version > F.col("stored"))
    ).drop("stored")
