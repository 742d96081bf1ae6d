"""Crosswalk checks for join fan-out, unmatched form records and changed links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import first_match, sum_or_zero
from studyflow.functions.text import empty_to_null, normalize_key
from studyflow.operators.joins import join_null_safe
from studyflow.plans import identity, portal


def find_link_conflicts(link: DataFrame) -> DataFrame:
    """Find record ids with multiple crosswalk rows and classify each conflict.

    ``conflict`` is ``repeated`` if all rows reference the same subject, ``same_system`` if one
    system maps the id to multiple subjects, and ``cross_system`` otherwise.
    """
    link_counts = link.groupBy(*identity.LINK_KEY).count()
    id_stats = link_counts.groupBy("external_id").agg(
        F.sum("count").alias("link_rows"),
        F.count_distinct("ehb_id").alias("subjects"),
        F.count_distinct("external_system_id").alias("systems"),
        F.count("*").alias("links"),
    )
    conflict_rules = {
        "repeated": F.col("subjects") == 1,
        "same_system": F.col("links") > F.col("systems"),
    }
    conflict = first_match(conflict_rules, "cross_system")
    return (
        id_stats.filter(F.col("link_rows") > 1)
        .withColumn("conflict", conflict)
        .drop("links")
    )


def compute_form_link_coverage(records: DataFrame, link: DataFrame) -> DataFrame:
    """Count each form's records by the number of crosswalk rows they match.

    ``near_misses`` counts unlinked records that would match after trimming spaces and ignoring
    ASCII case. Both sides are pre-aggregated by record id to avoid join fan-out.
    """
    id_counts = records.groupBy(
        "form_name", F.col("cells")[0].alias("study_id")
    ).count()
    exact_counts = link.groupBy(F.col("external_id").alias("study_id")).agg(
        F.count("*").alias("matches")
    )
    normalized_counts = exact_counts.groupBy(
        normalize_key(F.col("study_id")).alias("loose_id")
    ).agg(F.sum("matches").alias("loose_matches"))
    joined = (
        id_counts.join(exact_counts, "study_id", "left")
        .withColumn("loose_id", normalize_key(F.col("study_id")))
        .join(normalized_counts, "loose_id", "left")
    )
    count = F.col("count")
    match_count = F.col("matches")
    is_unlinked = F.col("study_id").isNotNull() & match_count.isNull()
    return joined.groupBy("form_name").agg(
        sum_or_zero(count).alias("records"),
        sum_or_zero(F.when(F.col("study_id").isNull(), count)).alias("no_id"),
        sum_or_zero(F.when(is_unlinked, count)).alias("unlinked"),
        sum_or_zero(F.when(match_count == 1, count)).alias("linked_once"),
        sum_or_zero(F.when(match_count > 1, count)).alias("linked_many"),
        sum_or_zero(count * match_count).alias("joined_rows"),
        sum_or_zero(F.when(is_unlinked & (F.col("loose_matches") > 0), count)).alias(
            "near_misses"
        ),
    )


def find_link_changes(responses: DataFrame) -> DataFrame:
    """Diff the links in the listed sources' earliest and latest envelopes.

    A link is reported as ``added``, ``removed``, or ``changed`` if its set of detail values differs.
    A source with only one successful response is decoded once and included in both snapshots.
    """
    response = F.struct("fetched_at", "response_id", "body")
    snapshots = (
        portal.ENVELOPES.successes(responses)
        .groupBy("source_id")
        .agg(F.min(response).alias("old"), F.max(response).alias("new"))
        .join(portal.count_listings(portal.protocol_sources(responses)), "source_id")
        .withColumn("end", F.explode(F.array_distinct(F.array("old", "new"))))
    )
    weights = {
        f"{side}_rows": F.when(
            F.col("end.response_id") == F.col(f"{side}.response_id"), F.col("listings")
        )
        for side in ("old", "new")
    }
    envelopes = portal.decode_envelopes(
        snapshots.withColumns(weights).select("end.*", *weights)
    )
    link_rows = identity.accepted_links(
        identity.build_link_candidates(envelopes, [*weights]), [*weights]
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in weights]
    old_count = F.col("old_rows")
    new_count = F.col("new_rows")
    variants = link_rows.groupBy(*identity.LINK_KEY, *identity.LINK_DETAILS).agg(
        *sum_exprs
    )
    links = variants.groupBy(*identity.LINK_KEY).agg(
        F.bool_or((old_count == 0) | (new_count == 0)).alias("differs"), *sum_exprs
    )
    change = first_match(
        {"added": old_count == 0, "removed": new_count == 0}, "changed"
    )
    return links.filter("differs").select(
        *identity.LINK_KEY, change.alias("change"), old_count, new_count
    )


def find_stale_paths(responses: DataFrame) -> DataFrame:
    """Find portal paths whose latest request failed, causing loads to fall back on older data.

    ``last_success`` is null if no request succeeded. ``failures`` counts all failures for the path.
    """
    succeeded = F.col("http_status").eqNullSafe(portal.HTTP_OK)
    attempt = F.struct(
        "fetched_at", "response_id", "http_status", succeeded.alias("succeeded")
    )
    path_stats = responses.groupBy("url_path").agg(
        F.max(attempt).alias("last"),
        F.max(F.when(succeeded, F.col("fetched_at"))).alias("last_success"),
        F.count_distinct(F.when(~succeeded, F.col("response_id"))).alias("failures"),
    )
    return path_stats.filter(~F.col("last.succeeded")).select(
        "url_path",
        F.col("last.fetched_at").alias("last_attempt"),
        F.col("last.http_status").alias("last_status"),
        "last_success",
        "failures",
    )


def check_group_ownership(groups: DataFrame, link: DataFrame) -> DataFrame:
    """Validate each staged sample group against the subjects whose record id matches its name.

    A group's external reference should be its donor's chart number, so a mismatch may indicate a
    mislabelled specimen. ``outcome`` is ``no_subject``, ``several_subjects``, ``confirmed``,
    ``no_chart_number`` or ``chart_differs``. Chart numbers are compared after trimming spaces and
    ignoring ASCII case.
    """
    join_key = "sample_subject_id"
    chart_number = empty_to_null(normalize_key(F.col("organization_subject_id"))).alias(
        "chart"
    )
    subject_links = link.select(
        F.col("external_id").alias(join_key), "ehb_id", chart_number
    ).distinct()
    subject_counts = subject_links.groupBy(join_key).agg(
        F.count_distinct("ehb_id").alias("subjects"), F.count("chart").alias("charts")
    )
    chart_counts = subject_links.groupBy(join_key, "chart").agg(
        F.count("ehb_id").alias("agreeing")
    )
    group_charts = groups.select(
        "sdg_id", join_key, normalize_key(F.col("external_reference")).alias("chart")
    )
    joined = join_null_safe(group_charts, subject_counts, [join_key], "left")
    joined = join_null_safe(joined, chart_counts, [join_key, "chart"], "left")
    outcome_rules = {
        "no_subject": F.isnull("subjects"),
        "several_subjects": F.col("subjects") > 1,
        "confirmed": F.col("agreeing") > 0,
        "no_chart_number": F.col("charts") == 0,
    }
    return joined.select(
        "sdg_id",
        join_key,
        F.coalesce("subjects", F.lit(0)).alias("subjects"),
        first_match(outcome_rules, "chart_differs").alias("outcome"),
    )
