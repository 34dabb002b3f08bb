"""Strict JSON parsing using Spark's variant type.

`from_json` is lenient: it coerces the number 7 into a string field and accepts single quotes and
NaN. A variant preserves each value's type, so type mismatches can be rejected, and it distinguishes
a missing member (SQL null) from an explicit null (variant null).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.schema import SPARK_TYPES

_WIRE_TYPE_CHECKS = {
    "string": "schema_of_variant({value}) = 'STRING'",
    "int64": "schema_of_variant({value}) = 'BIGINT'",
    "boolean": "schema_of_variant({value}) = 'BOOLEAN'",
    "double": (
        "IF(schema_of_variant({value}) = 'DOUBLE',"
        " abs(try_variant_get({value}, '$', 'double')) < double('Infinity'),"
        " schema_of_variant({value}) NOT IN ('STRING', 'BOOLEAN'))"
    ),
}

# JSON literal syntax for each non-string wire type.
_LITERAL_PATTERNS = {
    "int64": r"-?(0|[1-9][0-9]*)",
    "double": r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": r"true|false",
}

_END_SENTINEL = "end of the JSON text"


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    data = F.col(data) if isinstance(data, str) else data
    return F.try_validate_utf8(data.cast("string"))


def parse_json_strict(text: Column | str) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    Spark stops parsing after the first value, so the text is also parsed with a sentinel appended
    to detect trailing content.
    """
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_single_value = (
        F.try_variant_get(with_sentinel, "$[1]", "string") == _END_SENTINEL
    )
    return F.when(is_single_value, F.try_parse_json(text))


def members(document: Column | str, path: str, names: Iterable[str]) -> Column:
    """Extract the named members at `path` as a struct of variants, or null for a non-object."""
    fields = ", ".join(f"`{name}` variant" for name in names)
    return F.try_variant_get(document, path, f"struct<{fields}>")


def get_object_members(document: Column | str, path: str = "$") -> Column:
    """Extract all members at `path` as a map of variants, or null for a non-object."""
    return F.try_variant_get(document, path, "map<string,variant>")


def is_object(document: Column | str, path: str = "$") -> Column:
    """Check whether the value at `path` is a JSON object."""
    return members(document, path, ()).isNotNull()


def json_kind(value: Column | str) -> Column:
    """Return the JSON type (object, array, string, number, boolean, null); SQL null if missing."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_names = F.expr(
        "map('ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return F.when(is_object(value), "object").when(
        F.isnotnull(value),
        F.coalesce(F.try_element_at(type_names, spark_type), F.lit("number")),
    )


def extract_typed_value(col_name: str, wire_type: str) -> Column:
    """Extract the value of a variant column or field, or null if it doesn't match `wire_type`."""
    return F.expr(extract_typed_value_sql(col_name, wire_type))


def extract_typed_value_sql(value_expr: str, wire_type: str) -> str:
    """Return the SQL expression for `extract_typed_value`, for use inside a lambda."""
    type_check = _WIRE_TYPE_CHECKS[wire_type].format(value=value_expr)
    return f"IF({type_check}, try_variant_get({value_expr}, '$', '{SPARK_TYPES[wire_type]}'), NULL)"


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def variant_to_json(value: Column | str) -> Column:
    """Serialize a variant to JSON, preserving its type.

    By default, Spark writes 7.0 as the integer 7, and a number that overflows a double as a string.
    """
    spark_type = F.schema_of_variant(value)
    text = F.to_json(value)
    double_text = F.replace(
        F.btrim(text, F.lit('"')), F.lit("Infinity"), F.lit("1e999")
    )
    decimal_text = F.concat(text, F.lit(".0"))
    return (
        F.when(spark_type == "DOUBLE", double_text)
        .when(spark_type.endswith(",0)"), decimal_text)
        .otherwise(text)
    )


def serialize_members(variants: Column | str) -> Column:
    """Serialize a map of variants to an array of `"name":value` strings."""
    return F.transform(
        F.map_entries(variants),
        lambda m: F.concat(
            F.to_json(m.key.cast("variant")), F.lit(":"), variant_to_json(m.value)
        ),
    )


def build_json_object(*fragments: Column | str) -> Column:
    """Build a JSON object from `"name":value` strings or arrays of them, skipping nulls."""
    return F.concat(F.lit("{"), F.concat_ws(",", *fragments), F.lit("}"))


def parse_json_literal(text: Column, wire_type: str) -> Column:
    """Parse unquoted text as `wire_type`, returning null if it is not valid JSON for that type."""
    if wire_type == "string":
        return text
    value = text.try_cast(SPARK_TYPES[wire_type])
    is_valid = text.rlike(rf"\A(?:{_LITERAL_PATTERNS[wire_type]})\z")
    if wire_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)


def json_number(number: Column, wrap_as: str | None = None) -> Column:
    """A number as JSON without an envelope: `42.5`, or `{"NET_WIN":42.5}` when wrapped."""
    if wrap_as is None:
        return number.cast("string")
    return F.to_json(F.struct(number.alias(wrap_as.upper())))
