"""All-or-nothing JSON decoding against a declared schema.

``from_json`` alone accepts numbers in string fields and ignores anything after the first complete
value. This module decodes string fields as ``VARIANT``, which preserves the JSON type, and appends
an end marker that is only reached if the body is exactly one value.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from studyflow.functions.expressions import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def json_decode(body: Column, schema: DataType) -> Column:
    """Decode ``body``, or return null if it is not a single JSON value matching ``schema``.

    Keys are case-sensitive and unknown keys are ignored. Extract strings from the result with
    :func:`json_text` and integers with :func:`json_integer`.
    """
    checksum = F.crc32(body.cast("binary"))
    wrapped_json = F.concat(
        F.lit('{"values":['),
        body,
        F.lit(',null],"end":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    wrapper_schema = StructType().add("values", ArrayType(_text_as_variant(schema)))
    wrapper_schema = wrapper_schema.add("end", "long").add("corrupt", "string")

    def extract_valid_value(parsed: Column) -> Column:
        value = F.get(parsed["values"], 0)
        is_single_value = (F.size(parsed["values"]) == 2) & (parsed["end"] == checksum)
        has_type_mismatch = F.coalesce(_has_mistyped_text(value, schema), F.lit(False))
        return F.when(
            parsed["corrupt"].isNull() & is_single_value & ~has_type_mismatch, value
        )

    return let(
        F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS),
        extract_valid_value,
    )


def json_text(value: Column) -> Column:
    """Return a decoded string, defaulting to an empty string if it is missing or null."""
    return F.coalesce(value.cast("string"), F.lit(""))


def json_integer(value: Column) -> Column:
    """Return a decoded integer, defaulting to 0 if it is missing or null."""
    return F.coalesce(value, F.lit(0))


def _text_as_variant(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _text_as_variant(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_text_as_variant(schema.elementType))
    return VariantType() if isinstance(schema, StringType) else schema


def _has_mistyped_text(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        fields_with_strings = [
            f for f in schema if _text_as_variant(f.dataType) != f.dataType
        ]
        checks = (
            _has_mistyped_text(value[f.name], f.dataType) for f in fields_with_strings
        )
        return reduce(or_, checks, F.lit(False))
    if isinstance(schema, ArrayType):
        return F.exists(
            value, lambda element: _has_mistyped_text(element, schema.elementType)
        )
    if isinstance(schema, StringType):
        return ~F.schema_of_variant(value).isin("STRING", "VOID")
    return F.lit(False)
