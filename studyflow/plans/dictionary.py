"""Form layouts, derived from the data dictionary."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import first_match, lookup

# Every form starts with the record id and the event, and ends with its status.
LEADING_COLUMNS = ("study_id", "redcap_event_name")
STATUS_COLUMN = "form_status"

# Checkbox columns are named `<field name><separator><choice code>`.
CHECKBOX_SEPARATOR = "___"

# Marks a form as legacy. This is a substring match on the name, so `household` also matches.
LEGACY_MARKER = "old"

# Optional dictionary column holding the name of each project's record id field.
KEY_FIELD = "key_field"

# Field types with implicit choices, which the form service omits from its metadata.
_BUILT_IN_CHOICES = {"yesno": "1, Yes | 0, No", "truefalse": "1, True | 0, False"}


@dataclass(frozen=True)
class Form:
    """A project's form, with its column names in export order."""

    project: str | None
    name: str
    columns: tuple[str, ...]

    @property
    def is_legacy(self) -> bool:
        return LEGACY_MARKER in self.name


def from_metadata(metadata: DataFrame) -> DataFrame:
    """Build the data dictionary from each ``project``'s field metadata, a JSON array in ``body``.

    Choices have the format ``1, Mild | 2, Severe``. The output has no rows for the first field (the
    record id, returned as ``key_field``) or for descriptive fields, which hold no data.
    """
    json_keys = (
        "field_name",
        "form_name",
        "field_type",
        "select_choices_or_calculations",
    )
    schema = f"array<struct<{', '.join(f'{key}: string' for key in json_keys)}>>"
    parsed_fields = F.from_json("body", schema, {"mode": "FAILFAST"})
    key_field = F.get(parsed_fields, 0)["field_name"].alias(KEY_FIELD)
    fields = metadata.select("project", key_field, F.posexplode(parsed_fields)).select(
        "*", "col.*"
    )
    source_type = F.col("field_type")
    raw_choices = F.coalesce(
        lookup(_BUILT_IN_CHOICES, source_type),
        F.when(source_type.isin("radio", "dropdown", "checkbox"), F.col(json_keys[-1])),
    )
    choices = F.transform(
        F.regexp_extract_all(raw_choices, F.lit(r"[^|]*,[^|]*"), 0),
        lambda choice: F.struct(
            F.trim(F.substring_index(choice, ",", 1)).alias("code"),
            F.trim(F.regexp_extract(choice, r"(?s),(.*)", 1)).alias("label"),
        ),
    )
    field_type = first_match(
        {"checkbox": source_type == "checkbox", "text": raw_choices.isNull()}, "choice"
    )
    return fields.filter((F.col("pos") > 0) & (source_type != "descriptive")).select(
        "project",
        "form_name",
        F.col("pos").alias("position"),
        "field_name",
        field_type.alias("field_type"),
        F.coalesce(choices, F.array()).alias("choices"),
        KEY_FIELD,
    )


def is_current(form_name: Column) -> Column:
    """Return whether a form is still in use (not marked as legacy)."""
    return ~form_name.contains(LEGACY_MARKER)


def checkboxes() -> Column:
    """Return an array with a ``column_name`` and ``label`` struct per distinct checkbox code."""
    codes = F.col("choices.code")
    distinct_choices = F.filter(
        "choices", lambda c, i: F.array_position(codes, c["code"]) == i + 1
    )
    return F.transform(
        distinct_choices,
        lambda choice: F.struct(
            F.concat("field_name", F.lit(CHECKBOX_SEPARATOR), choice["code"]).alias(
                "column_name"
            ),
            choice["label"].alias("label"),
        ),
    )


def build_form_layouts(dictionary: DataFrame) -> DataFrame:
    """Build the ordered ``columns`` array for each ``project`` and ``form_name``.

    Each element holds a ``column_name``, its ``field_name`` and ``field_type``, and the allowed
    ``labels`` (null for free text).
    """
    field_cols = (F.col("field_name"), F.col("field_type"))
    checkbox_columns = F.transform(
        checkboxes(),
        lambda checkbox: _column_struct(
            checkbox["column_name"], *field_cols, F.array(checkbox["label"])
        ),
    )
    labels = F.when(F.col("field_type") == "choice", F.col("choices.label"))
    single_column = F.array(_column_struct(F.col("field_name"), *field_cols, labels))
    columns = (
        F.when(F.col("field_type") == "checkbox", checkbox_columns)
        .otherwise(single_column)
        .alias("columns")
    )
    fields = F.sort_array(F.collect_list(F.struct("position", "field_name", columns)))
    record_id, event = map(F.lit, LEADING_COLUMNS)
    if KEY_FIELD in dictionary.columns:
        record_id = F.coalesce(F.max(KEY_FIELD), record_id)
    leading = _system_column_structs([record_id, event])
    trailing = _system_column_structs([F.lit(STATUS_COLUMN)])
    return dictionary.groupBy("project", "form_name").agg(
        F.concat(leading, F.flatten(fields["columns"]), trailing).alias("columns")
    )


def form_columns(dictionary: DataFrame) -> DataFrame:
    """Return one row per column of each form, with a 1-based ``column_no``."""
    columns = build_form_layouts(dictionary).select(
        "project", "form_name", F.posexplode("columns")
    )
    return columns.select(
        "project", "form_name", (F.col("pos") + 1).alias("column_no"), "col.*"
    )


def staged_columns(dictionary: DataFrame) -> DataFrame:
    """Return :func:`form_columns`, keeping only the project that sorts last for each form name."""
    staged_forms = dictionary.groupBy("form_name").agg(
        F.max("project").alias("project")
    )
    return form_columns(dictionary).join(
        staged_forms, ["project", "form_name"], "left_semi"
    )


def collect_all_forms(dictionary: DataFrame) -> list[Form]:
    """Collect all form layouts to the driver, sorted by project and form name.

    Layouts define table schemas. Jobs that need only some forms should filter the dictionary first.
    """
    layouts = build_form_layouts(dictionary).select(
        "project", "form_name", "columns.column_name"
    )
    rows = sorted(layouts.collect())
    return [Form(project, name, tuple(columns)) for project, name, columns in rows]


def collect_staged_forms(dictionary: DataFrame) -> dict[str, Form]:
    """Collect forms deduplicated by name, keeping the last project in code-point order."""
    return {form.name: form for form in collect_all_forms(dictionary)}


def _column_struct(
    name: Column, field_name: Column, field_type: Column, labels: Column
) -> Column:
    return F.struct(
        name.alias("column_name"),
        field_name.alias("field_name"),
        field_type.alias("field_type"),
        labels.alias("labels"),
    )


def _system_column_structs(names: Iterable[Column]) -> Column:
    null_string = F.lit(None).cast("string")
    null_labels = F.lit(None).cast("array<string>")
    return F.array(
        *(_column_struct(name, null_string, null_string, null_labels) for name in names)
    )
