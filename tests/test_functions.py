import datetime
import itertools
import json

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from studyflow.functions import identifiers, parsing, text
from studyflow.functions.csv_bodies import MALFORMED, csv_decode, split_csv
from studyflow.functions.json_bodies import json_decode, json_text
from tests.helpers import apply_column_function


def assert_cases(spark, function, cases, input_type="string"):
    assert (
        dict(
            zip(cases, apply_column_function(spark, function, list(cases), input_type))
        )
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_casts_are_strict(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {" 168 ": 168, "+070": 70, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    invalid = ["170.5", "2147483648", " ", "", None, "1 2", "\t1", "1\n", "١", "1e2"]
    assert_cases(spark, parsing.cast_integer, valid | dict.fromkeys(invalid))
    valid = {".9": 0.9, "5.": 5.0, "1.9e2": 190.0, " -1E-2 ": -0.01, "+3": 3.0}
    invalid = [
        "0,9",
        "1.1f",
        "1.5d",
        "NaN",
        "Infinity",
        "1e999",
        ".",
        "e5",
        "0x10",
        "<0.1",
        "1.2.3",
    ]
    assert_cases(spark, parsing.cast_double, valid | dict.fromkeys(invalid))


def test_parse_date_requires_valid_full_iso_date(spark):
    invalid = [
        "2023-02-29",
        "2020-1-1",
        "2020-01",
        "0000-01-01",
        " 2020-01-01",
        "2020-01-01T00",
        "",
    ]
    valid = {
        "2024-02-29": datetime.date(2024, 2, 29),
        "0001-01-01": datetime.date(1, 1, 1),
    }
    assert_cases(spark, parsing.parse_date, valid | dict.fromkeys(invalid))


def test_parse_local_timestamp_ignores_offsets_and_dst(spark):
    valid = {
        "2015-06-01T10:00:00-04:00": datetime.datetime(2015, 6, 1, 10),
        "2024-03-10 02:30:00.25Z": datetime.datetime(2024, 3, 10, 2, 30, 0, 250_000),
    }
    invalid = ["2015-06-01", "2015-06-31 10:00:00", "2015-06-01 24:00:00"]
    invalid += ["2015-06-01 10:00:00.1234567", "2015-06-01T10:00:00+0400", ""]
    assert_cases(spark, parsing.parse_local_timestamp, valid | dict.fromkeys(invalid))


def test_two_digit_years_resolve_relative_to_current_year(spark):
    dt = datetime.datetime
    valid = {
        "05-MAR-99": dt(1999, 3, 5),
        "01-jan-49": dt(2049, 1, 1),
        " 31-dEc-50 ": dt(1950, 12, 31),
        "7-Apr-2021": dt(2021, 4, 7),
        "29-FEB-00": dt(2000, 2, 29),
    }
    invalid = ["31-FEB-15", "00-JAN-20", "1-March-20", "1-XYZ-20", "1-JAN-020"]
    invalid += ["1-JAN-0000", "2020-01-01", " "]
    assert_cases(
        spark, lambda c: parsing.parse_rr_date(c, 2026), valid | dict.fromkeys(invalid)
    )
    cases_2050 = {"01-JAN-49": dt(2149, 1, 1), "01-JAN-50": dt(2050, 1, 1)}
    assert_cases(spark, lambda c: parsing.parse_rr_date(c, 2050), cases_2050)


def test_identifiers(spark):
    assert_cases(
        spark, identifiers.md5_pseudonym, {1: "c4ca4238a0b923820dcc509a6f75849b"}, "int"
    )
    assert_cases(
        spark, identifiers.research_id, {7: "Z1239", 2**31 - 1: "Z380104605519"}, "int"
    )
    ids = {"0": "name", "00": " " * 14 + "00", "é" * 17: "é" * 16, None: None}
    assert_cases(spark, lambda c: identifiers.universal_id(c, F.lit("name")), ids)


def test_text_functions(spark):
    assert_cases(spark, text.empty_to_null, {"": None, " ": " ", "NULL": "NULL"})
    assert_cases(
        spark,
        lambda c: text.concat_null_as_empty(F.lit("a"), c),
        {None: "a ", "b": "a b"},
    )
    assert_cases(spark, text.normalize_key, {" Ré1 ": "ré1", "É": "É"})
    denylist = text.Denylist(("X",), ("AB",), ("Q",), allow_null=True)
    expected = {
        "X": False,
        "x": True,
        "ABC": False,
        "CAB": True,
        "aQa": False,
        None: True,
    }
    assert_cases(spark, denylist.allows, expected)


def test_json_decode_returns_null_unless_entire_body_is_valid(spark):
    schema = DataType.fromDDL(
        "struct<n: bigint, items: array<struct<name: string, on: boolean>>>"
    )
    valid = [
        "{}",
        ' {"n": 1, "other": [1, {"name": 2}]}\n',
        '{"n": null, "items": [{"name": null}, null]}',
        '{"N": "keys are case-sensitive"}',
    ]
    # Synthetic test bodies, deliberately corrupted.
    invalid = [
        *(
            None,
            "",
            "null",
            "[]",
            "[{}]",
            "7",
            '{"n": 1',
            "{} x",
            "{},{}",
            '{},null],"end":0}',
        ),
        *(
            '{"n": "1"}',
            '{"n": ""}',
            '{"n": 1.0}',
            '{"n": 9223372036854775808}',
            "{'n': 1}",
        ),
        *(
            '{"x": NaN}',
            '{"items": {}}',
            '{"items": [1]}',
            '{"items": [{"on": "true"}]}',
        ),
        *(
            '{"items": [{"name": 5}]}',
            '{"items": [{"name": ["a"]}]}',
            '{"items": [[]]}',
        ),
        r'{"items": [{"name": true}]}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_cases(spark, lambda c: json_decode(c, schema).isNotNull(), expected)


def test_json_text_preserves_string_values(spark):
    schema = DataType.fromDDL("struct<name: string>")
    names = [
        "",
        " a ",
        'quote " and \\',
        "null",
        "12",
        "Łu 😀",
        "line\nbreak",
        "x" * 100_000,
    ]
    bodies = [json.dumps({"name": name}) for name in [*names, None]] + ["{}"]
    actual = apply_column_function(
        spark, lambda c: json_text(json_decode(c, schema)["name"]), bodies
    )
    assert actual == [*names, "", ""]


def reference_parse_csv(body):
    """Parse CSV one character at a time, returning None if it is malformed."""
    rows, row, cell, state = [], [], "", "start"
    for char in body.replace("\r\n", "\n") + "\n":
        if state == "quoted":
            state, cell = ("closed", cell) if char == '"' else (state, cell + char)
        elif char == '"':
            if state == "plain":
                return None
            state, cell = "quoted", cell + ('"' if state == "closed" else "")
        elif char in ",\n":
            if char == "," or row or state != "start":
                row.append(cell)
            if char == "\n" and row:
                rows, row = [*rows, row], []
            state, cell = "start", ""
        elif state == "closed":
            return None
        else:
            state, cell = "plain", cell + char
    return None if state == "quoted" or len(set(map(len, rows))) > 1 else rows


def decode_csv_rows(spark, bodies):
    return [
        None if csv.malformed else [csv.header, *csv.records] if csv.header else []
        for csv in apply_column_function(spark, csv_decode, bodies)
    ]


def test_csv_decode_matches_reference_parser_on_all_short_inputs(spark):
    bodies = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a",\n\r', repeat=n)
    ]
    assert decode_csv_rows(spark, bodies) == [
        reference_parse_csv(body) for body in bodies
    ]


def test_split_csv_preserves_records_or_flags_malformed_input(spark):
    tokens = ["a", "\r", ",", '"', '"\n"', "\n", "\r\n"]
    bodies = [
        "".join(sequence)
        for n in range(6)
        for sequence in itertools.product(tokens, repeat=n)
    ]
    for body, chunks in zip(
        bodies, apply_column_function(spark, lambda c: split_csv(c, 1), bodies)
    ):
        header, *records = reference_parse_csv(body) or [None]
        if records:
            assert [reference_parse_csv(chunk) for chunk in chunks] == [
                [header, row] for row in records
            ]
        elif reference_parse_csv(body) is None:
            assert chunks == [MALFORMED] and reference_parse_csv(MALFORMED) is None
        else:
            assert chunks == [body]


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text('aé😀 ,"\n\\\x00 '), min_size=3, max_size=3), min_size=20)
)
def test_quoted_csv_round_trips(spark, rows):
    lines = (
        ",".join('"' + cell.replace('"', '""') + '"' for cell in row) for row in rows
    )
    assert decode_csv_rows(spark, ["\r\n".join(lines)]) == [rows]


def test_csv_decode_handles_very_long_cells_and_records(spark):
    long_cell_body = 'a\n"' + 'x""\n' * 200_000 + '"'
    wide_body = ",".join(['"c"'] * 50_000)
    assert decode_csv_rows(spark, [long_cell_body, wide_body]) == [
        [["a"], ['x"\n' * 200_000]],
        [["c"] * 50_000],
    ]
