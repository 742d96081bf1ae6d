"""Transform labelled CSV exports into one table of records per form.

Cells map to form columns by position, ignoring header names. An export that is malformed or has
more columns than its form is rejected entirely; one with fewer is padded with trailing nulls.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.csv_bodies import csv_decode, split_csv
from studyflow.functions.expressions import first_match, lookup
from studyflow.functions.sql_text import quote_identifier
from studyflow.functions.text import empty_to_null
from studyflow.operators.rows import compute_once
from studyflow.plans.dictionary import LEADING_COLUMNS, Form

LABELLED = "label"
LOADED_OUTCOMES = ("ok", "narrow")
REJECTED_OUTCOMES = ("malformed", "too_wide")

# Lineage columns appended to every form table to identify each record's source.
EXPORT_ID = "_export_id"
RECORD_NO = "_record_no"

# Exports above this size are split into parts of RECORDS_PER_PART records for parallel decoding.
LARGE_EXPORT_BYTES = 1 << 20
RECORDS_PER_PART = 2000


def split_large_exports(exports: DataFrame) -> DataFrame:
    """Split large exports into one row per part, with its record offset in ``records_before``."""
    if "records_before" in exports.columns:
        return exports
    body = F.col("body")
    is_large = F.octet_length(body) > LARGE_EXPORT_BYTES
    parts = F.when(is_large, _csv_split_expr(RECORDS_PER_PART)).otherwise(F.array(body))
    exploded = exports.select("*", F.posexplode(parts))
    part_columns = {
        "body": F.col("col"),
        "records_before": F.col("pos") * RECORDS_PER_PART,
    }
    return exploded.withColumns(part_columns).drop("pos", "col")


def deduplicate_parts(exports: DataFrame) -> DataFrame:
    """Deduplicate export parts. The same shuffle also distributes them across partitions.

    Export ids are only unique within a form, and parts from different files are never duplicates.
    """
    scope_keys = [
        name for name in ("project", "form_name", "file") if name in exports.columns
    ]
    return split_large_exports(exports).dropDuplicates(
        ["export_id", *scope_keys, "records_before"]
    )


def decode_exports(exports: DataFrame) -> DataFrame:
    """Replace each export's or part's ``body`` with ``header``, ``records`` and ``malformed``."""
    passthrough_columns = [name for name in exports.columns if name != "body"]
    return compute_once(exports, "csv", _csv_decode_expr()).select(
        *passthrough_columns, "csv.*"
    )


def classify_export(labelled: Column) -> Column:
    """Return a decoded export's validation outcome. A null ``form_width`` means an unknown form."""
    header_width = F.array_size("header")
    form_width = F.col("form_width")
    outcome_rules = {
        "malformed": F.col("malformed"),
        "empty": header_width.isNull(),
        "raw": ~labelled,
        "unknown_form": form_width.isNull(),
        "too_wide": header_width > form_width,
        "narrow": header_width < form_width,
    }
    return first_match(outcome_rules, "ok")


def select_form_exports(exports: DataFrame, forms: Iterable[Form]) -> DataFrame:
    """Return the deduplicated parts of labelled exports for the non-legacy ``forms``.

    Form names must be unique. Adds ``form_width``, the column count of each part's form.
    """
    current_forms = [form for form in forms if not form.is_legacy]
    form_name = F.col("form_name")
    matching_exports = exports.filter(
        (F.col("value_mode") == LABELLED)
        & form_name.isin([form.name for form in current_forms])
        & (
            F.col("project")
            == lookup({form.name: form.project for form in current_forms}, form_name)
        )
    )
    widths = {form.name: len(form.columns) for form in current_forms}
    return deduplicate_parts(matching_exports).withColumn(
        "form_width", lookup(widths, form_name).cast("int")
    )


def validate_exports(parts: DataFrame) -> DataFrame:
    """Return one row per record of each valid export, and one ``reason`` row per rejected export.

    Each record has a 1-based ``record_no`` and its raw ``cells``. The export's other columns are
    passed through.
    """
    passthrough_columns = [name for name in parts.columns if name != "body"]
    outcome = classify_export(labelled=F.lit(True))
    offset = F.col("records_before")
    exploded = decode_exports(parts).select(
        *passthrough_columns,
        F.when(outcome.isin(*REJECTED_OUTCOMES) & (offset == 0), outcome).alias(
            "reason"
        ),
        F.posexplode_outer(F.when(outcome.isin(*LOADED_OUTCOMES), F.col("records"))),
    )
    filtered = exploded.filter(F.col("reason").isNotNull() | F.col("pos").isNotNull())
    record_no = (offset + F.col("pos") + 1).alias("record_no")
    numbered = filtered.select(
        *passthrough_columns, "reason", record_no, F.col("col").alias("cells")
    )
    return numbered.drop("records_before")


def normalize_cells(validated: DataFrame) -> DataFrame:
    """Convert empty ``cells`` to null and pad the array with nulls to ``form_width``."""
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("form_width") - F.size("cells")
    )
    return validated.withColumn(
        "cells", F.concat(F.transform("cells", empty_to_null), padding)
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the accepted records from the output of :func:`validate_exports`."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def rejected_exports(validated: DataFrame) -> DataFrame:
    """Return the rejected exports from the output of :func:`validate_exports`."""
    rejected = validated.filter(F.col("reason").isNotNull())
    return rejected.select("export_id", "project", "form_name", "reason")


def form_records(exports: DataFrame, forms: Iterable[Form]) -> DataFrame:
    """Return the records of all ``forms`` in one DataFrame, with their values in ``cells``."""
    records = normalize_cells(
        accepted_records(validate_exports(select_form_exports(exports, forms)))
    )
    return records.select("form_name", "export_id", "record_no", "cells")


def form_table(exports: DataFrame, form: Form) -> DataFrame:
    """Return one form's records as a table with named columns."""
    records = accepted_records(validate_exports(select_form_exports(exports, [form])))
    return to_form_table(records, form.columns)


def to_form_table(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand one form's ``cells`` into named columns. Empty or missing cells become null."""
    cell_exprs = (
        f"nullif(get(cells, {index}), '') AS {quote_identifier(name)}"
        for index, name in enumerate(_disambiguate_names(columns))
    )
    return records.selectExpr(
        *cell_exprs, f"export_id AS {EXPORT_ID}", f"record_no AS {RECORD_NO}"
    )


def from_form_table(table: DataFrame) -> DataFrame:
    """Convert a form table back to ``export_id``, ``record_no`` and a ``cells`` array."""
    return table.select(
        F.col(EXPORT_ID).alias("export_id"),
        F.col(RECORD_NO).alias("record_no"),
        F.array(*map(quote_identifier, data_columns(table))).alias("cells"),
    )


def data_columns(table: DataFrame) -> list[str]:
    """Return a table's column names, excluding the two lineage columns."""
    return [name for name in table.columns if name not in (EXPORT_ID, RECORD_NO)]


def select_form_columns(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select ``export_id``, ``record_no`` and the given columns from a form table.

    Form schemas evolve with the dictionary, so missing columns are returned as null. A staged
    table's first column is its record id, exposed as ``study_id`` regardless of its source name.
    """
    null_string = F.lit(None).cast("string")
    column_map = {name: name for name in data_columns(table)}
    if table.columns[0] in column_map:
        column_map[LEADING_COLUMNS[0]] = table.columns[0]
    selected = {
        name: (
            F.col(quote_identifier(column_map[name]))
            if name in column_map
            else null_string
        )
        for name in names
    }
    return table.select(
        F.col(EXPORT_ID).alias("export_id"),
        F.col(RECORD_NO).alias("record_no"),
        *(column.alias(name) for name, column in selected.items()),
    )


@cache
def _csv_decode_expr() -> Column:
    """Build the large CSV decode expression once for reuse across plans and micro-batches."""
    return csv_decode(F.col("body"))


@cache
def _csv_split_expr(records_per_part: int) -> Column:
    return split_csv(F.col("body"), records_per_part)


def _disambiguate_names(columns: Iterable[str]) -> list[str]:
    """Append underscores to names that would collide under Spark's case-insensitive resolution."""
    used_names = {EXPORT_ID, RECORD_NO, ""}
    unique_names = []
    for name in columns:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
