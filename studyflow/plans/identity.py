"""Build and pseudonymize the crosswalk from subjects to their records in external systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import first_match
from studyflow.functions.identifiers import md5_pseudonym, research_id
from studyflow.functions.parsing import parse_date, parse_local_timestamp
from studyflow.functions.text import rtrimmed_length
from studyflow.operators.rows import repeat_rows
from studyflow.plans import portal

# Maximum length, in code points, of a record id or chart number in the crosswalk.
ID_WIDTH = 30

# External system ids. Their record ids are form record ids and sample group names, respectively.
FORM_SYSTEM, LAB_SYSTEM = 1, 2

LINK_KEY = ("ehb_id", "external_system_id", "external_id")
LINK_DETAILS = ("organization_id", "organization_subject_id", "dob", "created")


def build_link_candidates(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten decoded envelopes into one typed row per subject and record.

    ``reason`` names the first validation rule the row fails and is null for valid rows. An
    undecodable envelope produces a single row flagged as undecodable. ``keep`` lists additional
    columns to pass through.
    """
    records = portal.external_records(envelopes).select(
        "undecodable",
        "response_id",
        "subject_id",
        "external_system_id",
        "record_id",
        "organization_id",
        "organization_subject_id",
        parse_date(F.col("dob")).alias("dob"),
        parse_local_timestamp(F.col("created")).alias("created"),
        *keep,
    )
    max_id_length = F.greatest(
        rtrimmed_length(F.col("record_id")),
        rtrimmed_length(F.col("organization_subject_id")),
    )
    reject_rules = {
        portal.UNDECODABLE: F.col("undecodable"),
        "id_range": F.col("subject_id").try_cast("int").isNull()
        | F.col("external_system_id").try_cast("int").isNull(),
        "too_long": max_id_length > ID_WIDTH,
        "bad_dob": F.col("dob").isNull(),
        "bad_created": F.col("created").isNull(),
    }
    return records.withColumn("reason", first_match(reject_rules)).drop("undecodable")


def build_listed_candidates(
    responses: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Return link candidates for all listed sources, repeating a source's rows once per listing.

    Passing materialized ``sources`` avoids decoding listings again and usually avoids a shuffle.
    """
    max_listings = None
    if sources is not None:
        (max_listings,) = portal.count_listings(sources).agg(F.max("listings")).first()
    envelopes = portal.listed_envelopes(responses, sources=sources)
    return repeat_rows(
        build_link_candidates(envelopes, keep=["listings"]), "listings", max_listings
    )


def accepted_links(candidates: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert valid candidates to crosswalk rows, with the ``keep`` columns first."""
    return candidates.filter(F.col("reason").isNull()).select(
        *keep,
        F.col("subject_id").try_cast("int").alias("ehb_id"),
        F.col("external_system_id").try_cast("int").alias("external_system_id"),
        F.substring("record_id", 1, ID_WIDTH).alias("external_id"),
        F.col("organization_id").cast("string").alias("organization_id"),
        F.substring("organization_subject_id", 1, ID_WIDTH).alias(
            "organization_subject_id"
        ),
        "dob",
        "created",
    )


def rejected_links(candidates: DataFrame) -> DataFrame:
    """Return rejected candidates with their reason, omitting birth dates and chart numbers."""
    id_columns = ("subject_id", "external_system_id", "record_id")
    return candidates.filter(F.col("reason").isNotNull()).select(
        "response_id",
        *(F.when(is_row_reject(), F.col(name)).alias(name) for name in id_columns),
        "reason",
    )


def is_row_reject() -> Column:
    """Return whether a reject is row-level rather than an undecodable or missing response body."""
    return ~F.col("reason").isin(portal.UNDECODABLE, portal.UNANSWERED)


def pseudonymize(link: DataFrame) -> DataFrame:
    """Replace ``ehb_id`` with its hash and keep the original subject id in ``ehb_id_int``.

    Idempotent: an already pseudonymized crosswalk is returned unchanged, so no id is hashed twice.
    """
    subject_id = F.col("ehb_id_int" if "ehb_id_int" in link.columns else "ehb_id")
    return link.select(
        *(["id"] if "id" in link.columns else []),
        md5_pseudonym(subject_id).alias("ehb_id"),
        subject_id.alias("ehb_id_int"),
        "external_system_id",
        "external_id",
        "organization_id",
        "organization_subject_id",
        "created",
        "dob",
    )


def build_portal_subjects(link: DataFrame) -> DataFrame:
    """Return the pseudonym and research id of each distinct subject in a pseudonymized crosswalk."""
    subject_id = F.col("ehb_id_int")
    subjects = link.select(subject_id).distinct()
    return subjects.select(
        md5_pseudonym(subject_id).alias("ehb_id"),
        research_id(subject_id).alias("research_id"),
    )
