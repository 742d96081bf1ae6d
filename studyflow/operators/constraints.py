"""Query-based validation of column type, width, not-null and unique key constraints.

Parquet tables enforce none of these, so each load validates its rows before writing them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import first_match
from studyflow.operators.joins import (
    join_null_safe,
    build_key_bloom_filter,
    split_by_bloom_filter,
)
from studyflow.operators.rows import compute_once, keep_unique_key_rows
from studyflow.session import Store, materialize


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` limits a string's code points or an integer's digits."""

    name: str
    type: str
    width: int | None = None
    required: bool = False

    @property
    def length_sql(self) -> str:
        """SQL expression for a value's length in ``width`` units, ignoring trailing spaces."""
        if self.type == "string":
            return f"length(rtrim({self.name}))"
        return f"length(ltrim('-', string({self.name})))"

    @property
    def too_long_sql(self) -> str:
        """SQL predicate that is true when a value exceeds the width."""
        if self.type == "string":
            return f"{self.length_sql} > {self.width}"
        return f"{self.name} NOT BETWEEN {1 - 10**self.width} AND {10**self.width - 1}"

    @property
    def conformed_sql(self) -> str:
        """SQL expression that casts to the column type and trims trailing spaces past the width."""
        expr = f"CAST({self.name} AS {self.type})"
        if self.type == "string" and self.width:
            expr = f"substring({expr}, 1, {self.width})"
        return f"{expr} AS {self.name}"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its schema, integer row id column and unique key."""

    name: str
    row_id: str | None
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def required(self) -> list[Field]:
        return [field for field in self.fields if field.required]

    @property
    def bounded(self) -> list[Field]:
        return [field for field in self.fields if field.width]


def conform_to_spec(
    rows: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform validated rows to the table's column order, types and widths, then append ``keep``."""
    return rows.selectExpr(*(field.conformed_sql for field in spec.fields), *keep)


def find_missing_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``row_id`` and ``column_name`` of each null in a required column."""
    violation_exprs = [
        f"if({field.name} IS NULL, '{field.name}', NULL)" for field in spec.required
    ]
    return (
        _explode_violations(rows, spec, violation_exprs)
        .toDF("row_id", "column_name")
        .distinct()
    )


def find_oversized_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each oversized value's ``row_id``, ``column_name``, and allowed and actual lengths."""
    violation_exprs = [
        f"if({field.too_long_sql}, struct('{field.name}', {field.width}, {field.length_sql}), NULL)"
        for field in spec.bounded
    ]
    return (
        _explode_violations(rows, spec, violation_exprs)
        .select("row_id", "finding.*")
        .toDF("row_id", "column_name", "allowed", "found")
        .groupBy("row_id", "column_name", "allowed")
        .agg(F.max("found").alias("found"))
    )


def with_reject_reason(
    rows: DataFrame, spec: TableSpec, rules: Mapping[str, Column]
) -> DataFrame:
    """Add a ``reason`` column naming the first row-level rule violated, or null if there is none.

    The caller's ``rules`` take precedence over the table's not-null and width constraints.
    """
    schema_rules = {
        "missing_value": _any_of(f"{field.name} IS NULL" for field in spec.required),
        "too_long": _any_of(field.too_long_sql for field in spec.bounded),
    }
    return compute_once(rows, "reason", first_match({**rules, **schema_rules}))


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with an ``is_shared`` flag."""
    return (
        rows.groupBy(*keys)
        .agg((F.count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )


def flag_duplicate_keys(
    checked_rows: DataFrame,
    spec: TableSpec,
    scope: Sequence[str] = (),
    store: Store = materialize,
) -> DataFrame:
    """Set ``reason`` to ``duplicate_key`` on otherwise valid rows whose key is not unique.

    Expects the materialized output of :func:`with_reject_reason`. The key must be unique within
    ``scope``, counting invalid rows too. All rows with a duplicate key are rejected, since none
    takes precedence. Only invalid rows and possible duplicates are shuffled. They are evaluated
    once and persisted with ``store``, so filtering the result for rejected rows scans no others.
    """
    if not spec.key:
        return checked_rows
    keys = [*scope, spec.key]
    duplicate_keys = store(find_duplicate_keys(checked_rows, keys))
    is_invalid = F.col("reason").isNotNull()
    candidates, valid_rows = split_by_bloom_filter(
        checked_rows,
        build_key_bloom_filter(duplicate_keys.select(*keys)),
        keys,
        also=is_invalid,
    )
    joined = join_null_safe(candidates, duplicate_keys, keys, "left")
    reason = F.coalesce("reason", F.when(F.col("is_shared"), "duplicate_key"))
    checked_candidates = store(joined.withColumn("reason", reason).drop("is_shared"))
    return valid_rows.withColumn("reason", F.lit(None).cast("string")).unionByName(
        checked_candidates
    )


def select_valid_rows(checked_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform the valid, uniquely keyed rows from :func:`with_reject_reason` in a single pass."""
    if spec.key:
        checked_rows = keep_unique_key_rows(checked_rows, [spec.key])
    return conform_to_spec(checked_rows.filter(F.col("reason").isNull()), spec)


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")


def _explode_violations(
    rows: DataFrame, spec: TableSpec, violation_exprs: Iterable[str]
) -> DataFrame:
    """Return one (``row_id``, ``finding``) row per non-null violation."""
    explode_expr = f"explode(array_compact(array({', '.join(violation_exprs)})))"
    return rows.selectExpr(f"{spec.row_id} AS row_id", f"{explode_expr} AS finding")
