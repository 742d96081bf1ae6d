"""Reports and models for researchers and data managers, across the three feeds.

Reports that materialize the crosswalk also materialize their result, so that the temporary
crosswalk can be released immediately.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from studyflow.models import classifiers, imputation, phenotypes
from studyflow.plans import clinical
from studyflow.plans.clinical import MEAL_FORM, VISIT_FORM
from studyflow.plans.forms import select_form_columns
from studyflow.plans.warehouse import Warehouse
from studyflow.queries.inputs import open_warehouse
from studyflow.reports import subjects, visits
from studyflow.session import materialize, materialize_temporarily

EXAMPLE_REQUEST = subjects.SpecimenRequest(
    medication="Corticosteroid",
    prealbumin_below=22,
    sample_type="Blood",
    volume_unit="mL",
    least_volume=0.5,
)


def _build_visits(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = open_warehouse(spark, folder)
    return warehouse.visits(warehouse.distinct_link())


@contextmanager
def _materialize_linked_visits(
    warehouse: Warehouse,
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield the crosswalk, the visits and their medications, with each feed decoded only once."""
    link = warehouse.distinct_link()
    form = warehouse.form_table(VISIT_FORM)
    with materialize_temporarily(link) as link, materialize_temporarily(form) as form:
        yield link, clinical.visits(form, link), clinical.build_visit_medications(
            form, link
        )


def reidentification_risk(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Check k-anonymity for each combination of demographic attributes."""
    warehouse = open_warehouse(spark, folder)
    return subjects.compute_reidentification_risk(
        warehouse.subjects(warehouse.distinct_link()), k
    )


def enrollment_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Count new and cumulative enrollments per organization and month."""
    warehouse = open_warehouse(spark, folder)
    with materialize_temporarily(warehouse.distinct_link("organization_id")) as link:
        return materialize(
            subjects.compute_enrollment_accrual(warehouse.subjects(link), link)
        )


def subject_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one row per subject from its identity, forms and specimens, for cohort browsing."""
    warehouse = open_warehouse(spark, folder)
    with _materialize_linked_visits(warehouse) as (link, *visit_dfs):
        enrolled = warehouse.subjects(link)
        aliquots = warehouse.aliquots()
        return materialize(
            subjects.build_subject_profiles(link, enrolled, *visit_dfs, aliquots)
        )


def cohort_specimen_search(
    spark: SparkSession,
    folder: str,
    request: subjects.SpecimenRequest = EXAMPLE_REQUEST,
) -> DataFrame:
    """Find the usable specimens of the subjects who meet a researcher's criteria."""
    warehouse = open_warehouse(spark, folder)
    with _materialize_linked_visits(warehouse) as linked_dfs:
        return materialize(
            subjects.find_specimens(request, *linked_dfs, warehouse.aliquots())
        )


def nearest_clinical_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Match each specimen collection to the subject's nearest clinical visit by date."""
    warehouse = open_warehouse(spark, folder)
    collections = warehouse.collections()
    visit_form = warehouse.form_table(VISIT_FORM)
    with materialize_temporarily(warehouse.distinct_link()) as link:
        return materialize(
            subjects.match_nearest_clinical_visits(link, collections, visit_form)
        )


def specimens_before_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Flag collections that predate the subject's enrollment, for consent review."""
    warehouse = open_warehouse(spark, folder)
    with materialize_temporarily(warehouse.distinct_link()) as link:
        inputs = (
            warehouse.subjects(link),
            warehouse.collections(),
            warehouse.aliquots(),
        )
        return materialize(subjects.find_collections_before_enrollment(link, *inputs))


def change_from_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize changes in weight and blood values from each subject's baseline visit."""
    return visits.compute_change_from_baseline(_build_visits(spark, folder))


def medication_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pairs of medications that co-occur at a visit."""
    warehouse = open_warehouse(spark, folder)
    return visits.count_medication_pairs(
        warehouse.medications(warehouse.distinct_link())
    )


def measure_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers in the visit measurements."""
    return visits.find_measure_outliers(_build_visits(spark, folder))


def approx_frequent_meals(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent free-text meals, as candidates for coded choices."""
    meal_form = open_warehouse(spark, folder).form_table(MEAL_FORM)
    return visits.find_frequent_meals(
        select_form_columns(meal_form, ["meal_description"])
    )


def ibd_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each visit's bowel disease label from its measurements and medications."""
    return classifiers.predict_bowel_disease(
        open_warehouse(spark, folder).form_table(VISIT_FORM)
    )


def meal_health_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether each meal is healthy from its description."""
    return classifiers.predict_healthy_meals(
        open_warehouse(spark, folder).form_table(MEAL_FORM)
    )


def weight_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing visit weights from height and blood values."""
    return imputation.impute_weights(_build_visits(spark, folder))


def subject_phenotypes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the subjects by their blood values into four phenotypes."""
    return phenotypes.cluster_phenotypes(_build_visits(spark, folder))
