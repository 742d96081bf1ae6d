"""The clinical tables: form records joined to their subjects' pseudonyms.

A record matches every crosswalk row whose ``external_id`` equals its ``study_id``, regardless of
the external system. Unmatched records are dropped, and duplicate keys on either side fan out; the
reports in :mod:`studyflow.quality.links` show where that happens.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.parsing import cast_double, cast_integer, is_parse_failure
from studyflow.functions.text import label_to_boolean
from studyflow.operators.constraints import Field, TableSpec
from studyflow.operators.rows import unpivot_non_null
from studyflow.plans.forms import select_form_columns

DEMOGRAPHICS_FORM = "demographics"
MEAL_FORM = "meal_description_form"
VISIT_FORM = "baseline_visit_data"

DEMOGRAPHICS = (
    "date_enrolled",
    "ethnicity",
    "race",
    "sex",
    "given_birth",
    "num_children",
)
MEDICATION_CHECKBOXES = tuple(f"meds___{index}" for index in range(1, 6))

# Maps each published measure to its source form column and parser.
MEASURES = {
    "height": ("height", cast_integer),
    "weight": ("weight", cast_integer),
    "prealbumin": ("prealb_b", cast_double),
    "creatine": ("creat_b", cast_double),
    "total_chol": ("chol_b", cast_double),
    "transferrin": ("transferrin_b", cast_double),
}
MEASURE_SOURCE_COLUMNS = tuple(col for col, _ in MEASURES.values())
BLOOD_VALUES = ("prealbumin", "creatine", "total_chol", "transferrin")

# Schema of the visit table when it is published to a relational database.
VISIT_TABLE = TableSpec(
    "visit",
    row_id="id",
    key="id",
    fields=(
        Field("id", "bigint", required=True),
        Field("visit_id", "string", 30, required=True),
        Field("visit_type", "string"),
        Field("height", "int"),
        Field("weight", "int"),
        *(Field(name, "double") for name in BLOOD_VALUES),
        Field("ibd_flag", "boolean", required=True),
        Field("ehb_id", "string", 32, required=True),
    ),
)


def select_entered_records(form: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns from the records with a non-null status, whether complete or not."""
    records = select_form_columns(
        form, ["study_id", "redcap_event_name", *columns, "form_status"]
    )
    return records.filter(F.col("form_status").isNotNull())


def join_subjects(
    records: DataFrame, link: DataFrame, join_key: str = "study_id"
) -> DataFrame:
    """Join records to the pseudonyms in the crosswalk, excluding its identifying columns."""
    pseudonyms = link.select(
        F.col("external_id").alias(join_key), "ehb_id", "ehb_id_int"
    )
    return records.join(pseudonyms, join_key)


def subjects(demographics: DataFrame, link: DataFrame) -> DataFrame:
    """Return the demographics, as entered, with each subject's pseudonym and id."""
    linked = join_subjects(select_entered_records(demographics, DEMOGRAPHICS), link)
    return linked.select("study_id", *DEMOGRAPHICS, "ehb_id", "ehb_id_int")


def build_meals(meal_form: DataFrame, link: DataFrame) -> DataFrame:
    """Return reported meals, with the record id as ``visit_id`` and the event as ``meal_type``."""
    answer_cols = ("meal_description", "healthy")
    return join_subjects(select_entered_records(meal_form, answer_cols), link).select(
        F.col("study_id").alias("visit_id"),
        F.col("redcap_event_name").alias("meal_type"),
        *answer_cols,
        "ehb_id",
    )


def cast_measures() -> list[Column]:
    """Cast the visit form's measurements to numeric types; unparseable values become null."""
    return [parse(F.col(col)).alias(name) for name, (col, parse) in MEASURES.items()]


def visits(
    visit_form: DataFrame,
    link: DataFrame,
    keep: Sequence[str] = (),
    ibd_label: str = "No",
) -> DataFrame:
    """Return typed visit measurements, excluding records with an unparseable number.

    Note that ``ibd_flag`` is true when the answer is ``ibd_label``, which existing consumers of the
    table expect to be ``No``. Use ``keep`` to prepend ``export_id`` and ``record_no``.
    """
    records = select_entered_records(visit_form, [*MEASURE_SOURCE_COLUMNS, "ibd_flag"])
    typed = records.filter(~reduce(or_, _parse_failure_conditions().values())).select(
        *keep,
        F.col("study_id").alias("visit_id"),
        F.col("redcap_event_name").alias("visit_type"),
        *cast_measures(),
        label_to_boolean(F.col("ibd_flag"), ibd_label).alias("ibd_flag"),
    )
    return join_subjects(typed, link, "visit_id").select(*typed.columns, "ehb_id")


def find_unparseable_measures(visit_form: DataFrame) -> DataFrame:
    """Return the unparseable values that exclude a record, linked or not, from :func:`visits`."""
    invalid_values = {
        col: F.when(failed, F.col(col))
        for col, failed in _parse_failure_conditions().items()
    }
    records = select_entered_records(visit_form, MEASURE_SOURCE_COLUMNS).withColumns(
        invalid_values
    )
    id_cols = ["export_id", "record_no", "study_id"]
    return unpivot_non_null(
        records, id_cols, MEASURE_SOURCE_COLUMNS, "column_name", "cell"
    ).select(
        "export_id",
        "record_no",
        "column_name",
        "study_id",
        "cell",
        F.lit("unreadable_number").alias("reason"),
    )


def unpivot_checked_medications(
    visit_form: DataFrame, checkbox_cols: Sequence[str] = MEDICATION_CHECKBOXES
) -> DataFrame:
    """Return one row per checked medication, regardless of the record's status and measurements."""
    records = select_form_columns(
        visit_form, ["study_id", "redcap_event_name", *checkbox_cols]
    )
    checked = unpivot_non_null(
        records, ["study_id", "redcap_event_name"], checkbox_cols, "box", "med_type"
    )
    return checked.drop("box").toDF("visit_id", "visit_type", "med_type")


def build_visit_medications(visit_form: DataFrame, link: DataFrame) -> DataFrame:
    """Join the output of :func:`unpivot_checked_medications` to each subject's pseudonym."""
    return join_subjects(
        unpivot_checked_medications(visit_form), link, "visit_id"
    ).drop("ehb_id_int")


def _parse_failure_conditions() -> dict[str, Column]:
    return {
        col: is_parse_failure(F.col(col), parse(F.col(col)))
        for col, parse in MEASURES.values()
    }
