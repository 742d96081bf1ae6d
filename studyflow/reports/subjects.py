"""Subject-level reports across the clinical and lab tables.

A lab row joins to every subject whose record id, in any system, matches its sample group's name.
Duplicate crosswalk rows and form records do not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyflow.functions.identifiers import research_id
from studyflow.functions.parsing import parse_date
from studyflow.operators.joins import join_null_safe
from studyflow.plans import clinical, identity
from studyflow.plans.lab_rules import is_flagged


@dataclass(frozen=True)
class SpecimenRequest:
    """A researcher's criteria for selecting a cohort and filtering its specimens."""

    medication: str
    prealbumin_below: float
    sample_type: str
    volume_unit: str
    least_volume: float


def get_enrollment_dates(subjects: DataFrame) -> DataFrame:
    """Return the earliest valid enrollment date, ``enrolled_on``, for each subject that has one."""
    enrollment_dates = subjects.groupBy("ehb_id").agg(
        F.min(parse_date(F.col("date_enrolled"))).alias("enrolled_on")
    )
    return enrollment_dates.filter(F.col("enrolled_on").isNotNull())


def compute_reidentification_risk(subjects: DataFrame, k: int = 5) -> DataFrame:
    """Count subjects per quasi-identifier combination; flag counts below ``k`` as ``at_risk``."""
    year = F.year(parse_date(F.col("date_enrolled"))).alias("enrolled_year")
    combinations = subjects.groupBy(
        "sex", "race", "ethnicity", "num_children", year
    ).agg(F.count_distinct("ehb_id").alias("subjects"))
    return combinations.withColumn("at_risk", F.col("subjects") < k)


def compute_enrollment_accrual(subjects: DataFrame, link: DataFrame) -> DataFrame:
    """Count new and cumulative enrollments per organization and month, filling in gap months."""
    memberships = link.select("ehb_id", "organization_id").distinct()
    monthly_counts = (
        join_null_safe(memberships, get_enrollment_dates(subjects), ["ehb_id"])
        .groupBy("organization_id", F.trunc("enrolled_on", "month").alias("month"))
        .count()
    )
    # Window partitions stay small because each organization has at most one row per month.
    window = Window.partitionBy("organization_id").orderBy("month")
    gap_end = F.coalesce(F.add_months(F.lead("month").over(window), -1), "month")
    spans = monthly_counts.withColumns(
        {
            "enrolled_so_far": F.sum("count").over(window),
            "idle_months": F.months_between(gap_end, "month").cast("int"),
        }
    )
    months = spans.withColumn("later", F.explode(F.sequence(F.lit(0), "idle_months")))
    return months.select(
        "organization_id",
        F.add_months("month", F.col("later")).alias("month_start"),
        F.when(F.col("later") == 0, F.col("count")).otherwise(0).alias("enrolled"),
        "enrolled_so_far",
    )


def build_subject_profiles(
    link: DataFrame,
    subjects: DataFrame,
    visits: DataFrame,
    medications: DataFrame,
    aliquots: DataFrame,
) -> DataFrame:
    """Build one row per subject summarizing enrollment, visits, medications and specimens."""
    visit_stats = visits.groupBy("ehb_id").agg(
        F.count_distinct("visit_type").alias("visit_types"),
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
    )
    medication_lists = medications.groupBy("ehb_id").agg(
        F.sort_array(F.collect_set("med_type")).alias("medications")
    )
    stock = aliquots.groupBy("sample_subject_name").agg(
        F.count("*").alias("aliquots"),
        F.count_if(is_flagged("available_flag")).alias("available"),
    )
    subject_stock = (
        join_null_safe(
            _subject_record_pairs(link, "sample_subject_name"),
            stock,
            ["sample_subject_name"],
        )
        .groupBy("ehb_id")
        .agg(F.sum("aliquots").alias("aliquots"), F.sum("available").alias("available"))
    )
    profiles = identity.build_portal_subjects(link)
    for summary in (
        get_enrollment_dates(subjects),
        visit_stats,
        medication_lists,
        subject_stock,
    ):
        profiles = profiles.join(summary, "ehb_id", "left")
    filled = profiles.withColumn("medications", F.coalesce("medications", F.array()))
    return filled.fillna(0, ["visit_types", "aliquots", "available"])


def find_specimens(
    request: SpecimenRequest,
    link: DataFrame,
    visits: DataFrame,
    medications: DataFrame,
    aliquots: DataFrame,
) -> DataFrame:
    """List the available aliquots that match a request, with their subjects' research ids."""
    treated = (
        medications.filter(F.col("med_type") == request.medication)
        .select("ehb_id")
        .distinct()
    )
    cohort = (
        visits.filter(F.col("prealbumin") < request.prealbumin_below)
        .groupBy("ehb_id")
        .agg(F.min("prealbumin").alias("lowest_prealbumin"))
        .join(treated, "ehb_id", "left_semi")
    )
    subject_ids = link.select(
        "ehb_id",
        research_id(F.col("ehb_id_int")).alias("research_id"),
        F.col("external_id").alias("sample_subject_name"),
    )
    eligible_aliquots = aliquots.filter(
        is_flagged("available_flag")
        & (F.col("sample_type") == request.sample_type)
        & (F.col("vol_units") == request.volume_unit)
        & (F.col("volume_remaining") >= request.least_volume)
    )
    cohort_with_ids = join_null_safe(subject_ids.distinct(), cohort, ["ehb_id"])
    return eligible_aliquots.join(cohort_with_ids, "sample_subject_name").select(
        "research_id",
        "aliquot_name",
        "lowest_prealbumin",
        "visit_name",
        "volume_remaining",
        "location_id",
    )


def match_nearest_clinical_visits(
    link: DataFrame, collections: DataFrame, visit_form: DataFrame, max_days: int = 30
) -> DataFrame:
    """Match each collection to the subject's nearest clinical visit within ``max_days``, if any.

    Ties are broken by the earlier date, then by the latest exported record. Visits are deduplicated
    to one per subject and day, and the range join uses date buckets, so a collection has at most
    twice as many candidates as there are days in its search range.
    """
    record = F.struct(
        "export_id", "record_no", F.col("redcap_event_name").alias("visit_type")
    )
    visit_days = (
        clinical.select_entered_records(visit_form, ["visit_date"])
        .groupBy("study_id", F.unix_date(parse_date(F.col("visit_date"))).alias("day"))
        .agg(F.max(record).alias("record"))
        .join(_subject_record_pairs(link, "study_id"), "study_id")
        .groupBy("ehb_id", "day")
        .agg(F.max("record").alias("record"))
    )
    bucket_days = 2 * max_days + 1
    collection_day = F.col("collected")
    bucket_bounds = [
        F.floor((collection_day + offset) / bucket_days)
        for offset in (-max_days, max_days)
    ]
    candidates = (
        collections.join(
            _subject_record_pairs(link, "sample_subject_id"), "sample_subject_id"
        )
        .select("ehb_id", "visit_id", F.unix_date("visit_time_date").alias("collected"))
        .withColumn("stretch", F.explode(F.sequence(*bucket_bounds)))
        .join(
            visit_days.withColumn("stretch", F.floor(F.col("day") / bucket_days)),
            ["ehb_id", "stretch"],
            "left",
        )
    )
    day_diff = F.col("day") - collection_day
    candidate_match = F.when(
        F.abs(day_diff) <= max_days,
        F.struct(F.abs(day_diff), day_diff.alias("days_apart"), "record"),
    )
    nearest = candidates.groupBy("ehb_id", "visit_id").agg(
        F.min(candidate_match).alias("match")
    )
    return nearest.select("ehb_id", "visit_id", "match.record.*", "match.days_apart")


def find_collections_before_enrollment(
    link: DataFrame, subjects: DataFrame, collections: DataFrame, aliquots: DataFrame
) -> DataFrame:
    """List collections that predate the subject's enrollment, with available aliquot counts."""
    enrollments = join_null_safe(
        _subject_record_pairs(link, "sample_subject_id"),
        get_enrollment_dates(subjects),
        ["ehb_id"],
    )
    days_early = F.datediff("enrolled_on", "visit_time_date")
    early_collections = (
        collections.join(enrollments, "sample_subject_id")
        .filter(days_early > 0)
        .select("ehb_id", "visit_id", "enrolled_on", days_early.alias("days_early"))
    )
    available = aliquots.filter(is_flagged("available_flag"))
    stock = available.groupBy("visit_id").agg(F.count("*").alias("available"))
    return join_null_safe(early_collections, stock, ["visit_id"], "left").fillna(
        0, ["available"]
    )


def _subject_record_pairs(link: DataFrame, record_id_col: str) -> DataFrame:
    """Return distinct (subject, record id) pairs, aliasing the record id as ``record_id_col``."""
    return link.select("ehb_id", F.col("external_id").alias(record_id_col)).distinct()
