"""Identity reports for portal subjects: history, protocol overlap and duplicate registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.parsing import parse_date
from studyflow.operators.graph import cluster_by_shared_keys
from studyflow.operators.joins import join_null_safe
from studyflow.operators.ordered import build_validity_intervals
from studyflow.operators.pairs import count_co_occurrences
from studyflow.operators.similarity import find_similar_texts
from studyflow.plans import portal
from studyflow.session import materialize

_SALT_BUCKETS = 32


def build_subject_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each subject's organization, chart number and birth date."""
    entries = portal.subject_entries(
        portal.decode_envelopes(portal.ENVELOPES.history(responses))
    )
    return build_validity_intervals(
        entries,
        key="subject_id",
        order=["fetched_at", "response_id", "subject_no"],
        values=["organization_id", "organization_subject_id", "dob"],
    )


def compute_protocol_overlap(responses: DataFrame) -> DataFrame:
    """List the pairs of protocols that share subjects, with the Jaccard index of their cohorts."""
    sources = (
        portal.protocol_sources(responses).select("protocol_id", "source_id").distinct()
    )
    entries = portal.subject_entries(
        portal.decode_envelopes(portal.ENVELOPES.latest(responses))
    )
    enrolled = join_null_safe(
        entries.select("source_id", "subject_id"), sources, ["source_id"]
    )
    members = materialize(enrolled.select("subject_id", "protocol_id").distinct())
    cohort_sizes = members.groupBy("protocol_id").count()
    pairs = count_co_occurrences(members, ["subject_id"], "protocol_id")
    pairs = pairs.toDF("protocol_a", "protocol_b", "shared")
    for side in "ab":
        join_key = f"protocol_{side}"
        pairs = join_null_safe(
            pairs, cohort_sizes.toDF(join_key, f"subjects_{side}"), [join_key]
        )
    union_size = F.col("subjects_a") + F.col("subjects_b") - F.col("shared")
    return pairs.withColumn("jaccard", F.col("shared") / union_size)


def cluster_identities(link: DataFrame) -> DataFrame:
    """Cluster staged crosswalk subjects that are transitively linked by record id or chart number.

    Record ids match only within a system, and chart numbers only within an organization.
    """

    def build_scoped_key(kind: str, scope_col: str, value_col: str) -> Column:
        scoped_key = F.concat_ws(
            ":", F.lit(kind), F.col(scope_col).cast("string"), value_col
        )
        return F.when(F.col(value_col) != "", scoped_key)

    keys = F.array(
        build_scoped_key("record", "external_system_id", "external_id"),
        build_scoped_key("chart", "organization_id", "organization_subject_id"),
    )
    node_keys = link.select(F.col("ehb_id").alias("node"), F.explode(keys).alias("key"))
    return cluster_by_shared_keys(node_keys).toDF(
        "ehb_id", "cluster_id", "cluster_size"
    )


def find_duplicate_candidates(entries: DataFrame) -> DataFrame:
    """Find subject pairs whose entries share a birth date and have names within edit distance 2.

    Names are lowercased and deduplicated before comparison, and are never written to a table.
    """
    has_names = (F.col("first_name") != "") & (F.col("last_name") != "")
    valid_entries = entries.filter(has_names & parse_date(F.col("dob")).isNotNull())
    full_name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    subjects = valid_entries.select(
        "dob", full_name.alias("name"), "subject_id"
    ).distinct()
    exact_matches = subjects.groupBy("dob", "name").count().filter(F.col("count") > 1)
    name_pairs = find_similar_texts(subjects, "dob", "name").union(
        exact_matches.select("dob", "name", "name", F.lit(0))
    )
    left_id, right_id = F.col("one"), F.col("other")
    salted_right = (
        subjects.toDF("dob", "text_b", "other")
        .join(name_pairs, ["dob", "text_b"], "left_semi")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))))
    )
    return (
        name_pairs.join(subjects.toDF("dob", "text_a", "one"), ["dob", "text_a"])
        # Salt the join key to spread the pairs for very common names across tasks.
        .withColumn(
            "lane", F.pmod(F.xxhash64(left_id), F.lit(_SALT_BUCKETS)).cast("int")
        )
        .join(salted_right, ["dob", "text_b", "lane"])
        .filter(left_id != right_id)
        .groupBy(
            F.least(left_id, right_id).alias("subject_a"),
            F.greatest(left_id, right_id).alias("subject_b"),
        )
        .agg(F.min("edits").alias("edits"))
    )
