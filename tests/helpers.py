"""Helpers for building small test DataFrames and comparing results."""

import datetime
import json
import math
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyflow.sources.feeds import SCHEMAS

BASE_TIMESTAMP = datetime.datetime(2024, 1, 1)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples or dicts, filling missing columns with null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def row_multiset(rows, *columns):
    """Convert a DataFrame or list of tuples to a Counter for order-independent comparison."""
    if not isinstance(rows, list):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to the values on the executors and return results in input order."""
    df = make_df(
        spark, f"n int, value {data_type}", list(enumerate(values))
    ).repartition(2)
    return [
        result for _, result in sorted(df.select("n", function(df.value)).collect())
    ]


def list_files(location):
    return {path for path in Path(urlparse(location).path).rglob("*") if path.is_file()}


def make_response(response_id, path, body, hour=0, status=200):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        response_id,
        path,
        status,
        BASE_TIMESTAMP + datetime.timedelta(hours=hour),
        text,
    )


def make_listing_response(response_id, protocol, sources, **kwargs):
    body = (
        [{"id": source} for source in sources] if isinstance(sources, list) else sources
    )
    return make_response(
        response_id, f"protocols/{protocol}/data_sources/", body, **kwargs
    )


def make_envelope_response(response_id, source, subjects, **kwargs):
    is_list = isinstance(subjects, list)
    body = {"count": len(subjects), "subjects": subjects} if is_list else subjects
    return make_response(
        response_id, f"protocoldatasources/{source}/subjects/", body, **kwargs
    )


def make_subject(
    subject_id, *record_ids, system=1, created="2020-01-02 03:04:05", **overrides
):
    # These personal details are synthetic.
    person = {"first_name": "Zedra", "last_name": "Quillon", "dob": "2001-02-03"}
    records = [
        {"record_id": record_id, "external_system_id": system, "created": created}
        for record_id in record_ids
    ]
    return {"id": subject_id, **person, "external_records": records, **overrides}


def make_export(export_id, form, body, project="p", mode="label", hour=0):
    return (
        export_id,
        project,
        form,
        mode,
        BASE_TIMESTAMP + datetime.timedelta(hours=hour),
        body,
    )


def fields(form, *specs, project="p", first=1):
    """Build a form's field metadata rows from text field names or (name, type, [(code, label)])."""
    definitions = [
        (spec, "text", []) if isinstance(spec, str) else spec for spec in specs
    ]
    return [
        (
            project,
            form,
            position,
            name,
            field_type,
            [{"code": c, "label": label} for c, label in choices],
        )
        for position, (name, field_type, choices) in enumerate(definitions, first)
    ]


def run_duckdb(folder, sql):
    """Run DuckDB SQL over a folder of Parquet feeds and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert a DataFrame equals an Arrow table in any row order; an extra ``id`` must be 1 to N."""
    actual = actual.toArrow()
    if "id" in actual.column_names and "id" not in expected.column_names:
        assert sorted(actual["id"].to_pylist()) == list(range(1, actual.num_rows + 1))
        actual = actual.drop_columns("id")
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
