"""Strict parsing of CSV text stored in a column.

Spark's CSV reader repairs stray quotes and validates each record independently. Form exports are
loaded all-or-nothing, so they are parsed with regular expressions that never repair the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyflow.functions.expressions import let

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?+)++'
_CELL_PATTERN = r'(?:"[^"]*+")++|[^",]*+'

# The shortest malformed CSV (an unclosed quote), used as a placeholder for a large malformed body.
MALFORMED = '"'


def csv_decode(body: Column) -> Column:
    """Parse CSV text into a struct of ``header``, ``records`` and ``malformed``.

    CRLF is normalized to LF, empty lines are skipped, and quoted cells may contain commas, line
    breaks and doubled quotes. The text is malformed if it has a stray or unclosed quote, or if a
    record's column count differs from the header's. Null or empty text has a null header and is
    not malformed.
    """
    return let(F.transform(_split_records(body), _parse_cells), _build_csv_struct)


def split_csv(body: Column, records_per_part: int) -> Column:
    """Split CSV text into an array of parts: the header plus up to ``records_per_part`` records.

    Splitting only needs record boundaries, which is much cheaper than decoding. Malformed text
    yields the single part :data:`MALFORMED`, so that none of it is accepted as valid.
    """

    def split_into_parts(records: Column) -> Column:
        header = F.get(records, 0)
        record_count = F.size(records)
        parts = F.transform(
            F.sequence(F.lit(2), record_count, F.lit(records_per_part)),
            lambda start: _join_records(
                header, F.slice(records, start, records_per_part)
            ),
        )
        return (
            F.when(
                (record_count > 0) & _uniform_column_count(records).isNull(),
                F.array(F.lit(MALFORMED)),
            )
            .when(record_count > 1, parts)
            .otherwise(F.array(body))
        )

    return let(_split_records(body), split_into_parts)


def summarize_csv(body: Column) -> Column:
    """Summarize CSV text as a struct of ``first``, ``records`` and ``width``.

    ``first`` is the first record with a line terminator, and ``records`` is the record count.
    ``width`` is the column count shared by all records, or null if the text is malformed.
    """

    def build_summary(records: Column) -> Column:
        first_record = F.when(
            F.size(records) > 0, _join_records(F.get(records, 0), F.array(F.lit("")))
        )
        counts = F.size(records).alias("records"), _uniform_column_count(records).alias(
            "width"
        )
        return F.struct(first_record.alias("first"), *counts)

    return let(_split_records(body), build_summary)


def has_valid_quoting(lines: Column) -> Column:
    """Check that complete CSV lines have no stray quotes. The last quoted cell may be unclosed."""
    cell_pattern = r'(?:"[^"]*+")++|[^",\n]*+'
    return lines.rlike(
        rf'\A(?:(?:{cell_pattern})(?:,|\r?\n))*+(?:(?:"[^"]*+")*+"[^"]*+)?\z'
    )


def extract_record_continuation(lines: Column) -> Column:
    """Return the rest of a record, starting inside a quoted cell, or null if it is incomplete."""
    return F.regexp_substr(lines, F.lit(r'\A[^"]*+"(?:[^"\n]++|"[^"]*+")*+\n'))


def _uniform_column_count(records: Column) -> Column:
    column_count = F.array_size(_parse_cells(F.get(records, 0)))
    is_uniform = let(
        F.format_string(
            rf"\A(?:(?:{_CELL_PATTERN}),){{%d}}+\z", F.coalesce(column_count, F.lit(0))
        ),
        lambda pattern: F.forall(
            records, lambda r: F.regexp_instr(_append_delimiter(r), pattern) > 0
        ),
    )
    return F.when(is_uniform, column_count)


def _split_records(body: Column) -> Column:
    text = F.replace(F.coalesce(body, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _join_records(header: Column, records: Column) -> Column:
    """Invert :func:`_split_records`, writing LF as CRLF so a preceding CR survives reparsing."""
    return F.replace(F.concat_ws("\n", header, records), F.lit("\n"), F.lit("\r\n"))


def _append_delimiter(record: Column) -> Column:
    """Append a comma so that every cell in the record is comma-terminated."""
    return F.concat(record, F.lit(","))


def _parse_cells(record: Column) -> Column:
    """Parse a record into unquoted cells, or return null if its quoting is invalid."""
    terminated = _append_delimiter(record)
    cells = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_CELL_PATTERN}),"), 1), _unquote
    )
    is_well_formed = terminated.rlike(rf"\A(?:(?:{_CELL_PATTERN}),)++\z")
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_well_formed, cells
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)


def _build_csv_struct(rows: Column) -> Column:
    header = F.get(rows, 0)
    is_malformed = F.exists(
        rows, lambda cells: cells.isNull() | (F.size(cells) != F.size(header))
    )
    return F.struct(
        header.alias("header"),
        F.slice(rows, 2, F.size(rows)).alias("records"),
        is_malformed.alias("malformed"),
    )
