"""Business rules for lab data and schemas for the three extracted tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyflow.functions.text import Denylist, empty_to_null
from studyflow.operators.constraints import Field, TableSpec

DEFAULT_STUDY = "7316"

# Status codes of inactive groups, samples and aliquots.
CANCELLED = "X"
INACTIVE_STATUSES = (CANCELLED, "U", "S")

# Placeholder values the lab enters when there is no external reference.
PLACEHOLDER_REFERENCES = ("0", "00")

# Storage location id that marks an aliquot as disposed.
DISPOSED_LOCATION = 426

# Exclude vocabulary descriptions that repeat a code, duplicate another or belong to another site.
PRIMARY_TYPES = Denylist(values=("TISS", "CELN", "CSF", "BLD"), fragments=("PENN",))
SECONDARY_TYPES = Denylist(
    values=("Frozen Media", "FFRZ", "FFZM"),
    beginnings=("EDTA P",),
    fragments=("PENN",),
    allow_null=True,
)

# Two-digit years resolve to within fifty years of this reference year.
TURN_OF_CENTURY = 2000

ID_DIGITS = 16

GROUPS = TableSpec(
    "specimen_groups",
    row_id="sdg_id",
    fields=(
        Field("sdg_id", "bigint", ID_DIGITS, required=True),
        Field("sample_subject_id", "string", 255, required=True),
        Field("external_reference", "string", 255),
        Field("collection_site", "string", 30),
        Field("potential_universal_id", "string", 255, required=True),
    ),
)

VISITS = TableSpec(
    "specimen_visits",
    row_id="visit_id",
    fields=(
        Field("visit_id", "bigint", ID_DIGITS, required=True),
        Field("sample_subject_id", "string", 255, required=True),
        Field("sdg_id", "bigint", ID_DIGITS, required=True),
        Field("received_on", "date", required=True),
        Field("sd_group_name", "string", 2000, required=True),
        Field("visit_name", "string", 2000, required=True),
        Field("visit_description", "string", 4000),
        Field("visit_time_date", "date", required=True),
    ),
)

ALIQUOTS = TableSpec(
    "specimen_aliquots",
    row_id="aliquot_id",
    key="aliquot_name",
    fields=(
        Field("sdg_id", "bigint", ID_DIGITS),
        Field("sample_subject_name", "string", 255),
        Field("collection_site", "string", 30),
        Field("potential_universal_id", "string", 255),
        Field("visit_name", "string", 2000),
        Field("aliquot_id", "bigint", ID_DIGITS, required=True),
        Field("aliquot_name", "string", 255, required=True),
        Field("parent_aliquot_id", "bigint", ID_DIGITS),
        Field("visit_id", "bigint", ID_DIGITS, required=True),
        Field("received_on", "timestamp_ntz"),
        Field("sample_type_code", "string", 2000),
        Field("secondary_sample_code", "string", 2000),
        Field("sample_type", "string", 4000),
        Field("secondary_sample_type", "string", 4000),
        Field("full_sample_type_desc", "string", 4000),
        Field("collection_event_name", "string", 2000),
        Field("draw_note", "string", 2000),
        Field("tissue_type", "string", 30),
        Field("specimen_category", "string", 2000),
        Field("collect_method", "string", 2000),
        Field("received_date_time", "timestamp_ntz"),
        Field("volume_received", "double"),
        Field("volume_remaining", "double"),
        Field("vol_units", "string", 255),
        Field("concentration", "double"),
        Field("conc_units", "string", 30),
        Field("unit_id", "bigint", ID_DIGITS),
        Field("disposed_flag", "string", 1),
        Field("available_flag", "string", 1),
        Field("disposed", "string", 1),
        Field("location_id", "bigint", ID_DIGITS),
        Field("collect_date_time", "timestamp_ntz"),
    ),
)


def is_active(status: Column) -> Column:
    """Return whether a group, sample or aliquot is active. A null or empty status is inactive."""
    return status.isNotNull() & ~status.isin("", *INACTIVE_STATUSES)


def is_disposed(location_id: Column) -> Column:
    """Return whether an aliquot has been disposed of."""
    return location_id.eqNullSafe(DISPOSED_LOCATION)


def is_available(aliquot_status: Column, location_id: Column) -> Column:
    """Return whether an aliquot is neither reserved nor disposed of. Its location may be null."""
    return empty_to_null(aliquot_status).isNull() & ~is_disposed(location_id)


def as_flag(condition: Column) -> Column:
    """Encode a condition as an inventory flag: ``Y`` or null, never ``N``."""
    return F.when(condition, "Y")


def is_flagged(flag_column: str) -> Column:
    """Convert an inventory flag column to a non-null boolean."""
    return F.col(flag_column).eqNullSafe("Y")
