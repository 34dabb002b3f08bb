"""Message decoders for batch and streaming DataFrames.

- `decode_envelope` validates the embedded schema and every field.
- `decode_with_schema` reads the requested fields and ignores the rest.
- `decode_schemaless` returns the payload as an untyped map.
- `decode_with_embedded_schema` validates each payload against only its own embedded schema.

Most messages are in canonical form and take a `from_json` fast path. The rest are inspected
value by value as variants, which gives the same results at a third of the speed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.conditions import first_matching_name
from spinledger.functions.json_values import (
    get_object_members,
    is_object,
    members,
    extract_typed_value,
    extract_typed_value_sql,
    decode_utf8,
)
from spinledger.operators.envelope import (
    field_declarations,
    has_standard_prefix,
    parse_message_document,
    extract_canonical_payload,
)
from spinledger.operators.frames import with_columns_computed_once
from spinledger.schema import ROUND_FIELDS, SPARK_TYPES, Field, wire_schema


def decode_key(records: DataFrame) -> DataFrame:
    """Add `key_text`, the key decoded as UTF-8 (null if invalid), regardless of the value."""
    return records.withColumn("key_text", decode_utf8("msg_key"))


def decode_schemaless(records: DataFrame) -> DataFrame:
    """Add `payload` as a map of member names to untyped values, or null if there is no payload."""
    return with_columns_computed_once(
        records, {"payload": get_object_members(parse_message_document(), "$.payload")}
    )


def decode_with_schema(
    records: DataFrame, fields: Sequence[Field] = ROUND_FIELDS
) -> DataFrame:
    """Add `error` and the payload's `fields`. Values that don't match their wire type are null.

    `error` is set only for records without a payload. The embedded schema is ignored, and
    defaults are not applied.
    """
    layout = {field.name: field for field in (*ROUND_FIELDS, *fields)}
    parsed = _parse_message_fields(records, fields, list(layout.values()))
    decoded_cols = {"error": missing_payload_reason(), **_typed_fields(fields)}
    return with_columns_computed_once(parsed, decoded_cols, records.columns)


def decode_envelope(
    records: DataFrame, added_fields: Sequence[Field] = ()
) -> DataFrame:
    """Add `error` and the round fields, which are all null if there is an error.

    Errors are checked in order: tombstone, malformed_json, missing_envelope, schema_mismatch,
    type_mismatch, required_field. Omitted fields take their defaults. `added_fields` are decoded
    and validated like the others, but are not checked against the embedded schema.
    """
    fields = (*ROUND_FIELDS, *added_fields)
    violation = first_matching_name(
        {
            "missing_envelope": ~is_object("document", "$.schema"),
            "schema_mismatch": ~has_standard_prefix()
            & _has_schema_mismatch(ROUND_FIELDS),
            "type_mismatch": F.expr(" OR ".join(map(_type_mismatch_sql, fields))),
            "required_field": F.expr(" OR ".join(map(_missing_value_sql, fields))),
        }
    )
    validated = (
        _parse_message_fields(records, fields, layout=fields)
        .withColumns(_typed_fields(fields))
        .withColumn(
            "error",
            F.when(F.isnull("plain"), F.coalesce(missing_payload_reason(), violation)),
        )
    )
    is_valid = F.isnull("error")
    values = {
        field.name: F.when(is_valid, _value_or_default(field)) for field in fields
    }
    return with_columns_computed_once(
        validated, {"error": F.col("error"), **values}, records.columns
    )


def decode_with_embedded_schema(records: DataFrame) -> DataFrame:
    """Add `declared` (field names and types), `payload` (a map of those fields) and `error`.

    A schema must declare at least one field, each with a unique name and a supported wire type.
    Each value must match its type; only optional fields may be null or omitted. Errors are
    checked in order: tombstone, malformed_json, missing_envelope, bad_schema, bad_value.
    """
    raw_fields_sql = (
        "try_variant_get(document, '$.schema.fields',"
        " 'array<struct<field variant, type variant, optional variant>>')"
    )
    declaration_sql = (
        f"({extract_typed_value_sql('d.field', 'string')} AS field, {extract_typed_value_sql('d.type', 'string')} AS type,"
        f" {extract_typed_value_sql('d.optional', 'boolean')} AS optional)"
    )
    standard_fields = F.transform(
        field_declarations(), lambda field: field.withField("optional", F.lit(False))
    )
    fields = F.when(has_standard_prefix(), standard_fields).otherwise(
        F.expr(f"transform({raw_fields_sql}, d -> {declaration_sql})")
    )
    parsed = with_columns_computed_once(
        records.withColumn("document", parse_message_document()),
        {
            "plain": F.lit(None),
            "payload": get_object_members("document", "$.payload"),
            "fields": fields,
        },
    )

    value_sql = "try_element_at(payload, f.field)"
    cases = (
        f"WHEN '{wire_type}' THEN {extract_typed_value_sql(value_sql, wire_type)} IS NOT NULL"
        for wire_type in SPARK_TYPES
    )
    allowed_null_sql = (
        f"f.optional AND ({value_sql} IS NULL OR is_variant_null({value_sql}))"
    )
    values_valid = F.expr(
        f"forall(fields, f -> CASE f.type {' '.join(cases)} END OR ({allowed_null_sql}))"
    )
    names = F.array_distinct(F.array_compact("fields.field"))
    schema_valid = (
        F.array_size(names) == F.greatest(F.array_size("fields"), F.lit(1))
    ) & F.forall("fields.type", lambda wire_type: wire_type.isin(*SPARK_TYPES))
    violation = first_matching_name(
        {
            "bad_schema": ~schema_valid.eqNullSafe(True),
            "bad_value": ~values_valid.eqNullSafe(True),
        }
    )
    decoded_cols = {
        "payload": F.map_filter(
            "payload", lambda name, _: F.array_contains("fields.field", name)
        ),
        "declared": F.transform("fields", lambda field: field.dropFields("optional")),
        "error": F.coalesce(missing_payload_reason(), violation),
    }
    return with_columns_computed_once(parsed, decoded_cols, records.columns)


def parse_messages(
    records: DataFrame, fast_path: Column, field_names: Sequence[str]
) -> DataFrame:
    """Parse canonical messages into `plain`, and all others into `document` and `payload`.

    `fast_path` is the expression that parses canonical messages. `payload` holds the members in
    `field_names` as variants.
    """
    return (
        records.withColumn("plain", fast_path)
        .withColumn("document", F.when(F.isnull("plain"), parse_message_document()))
        .withColumn("payload", members("document", "$.payload", field_names))
    )


def missing_payload_reason() -> Column:
    """Return the reason a record from `parse_messages` has no payload, or null if it has one."""
    return F.expr(
        "CASE WHEN plain IS NOT NULL THEN NULL WHEN msg_value IS NULL THEN 'tombstone'"
        " WHEN document IS NULL THEN 'malformed_json'"
        " WHEN payload IS NULL THEN 'missing_envelope' END"
    )


def _parse_message_fields(
    records: DataFrame, fields: Sequence[Field], layout: Sequence[Field]
) -> DataFrame:
    fast_path = F.from_json(extract_canonical_payload(layout), wire_schema(fields))
    return parse_messages(records, fast_path, [field.name for field in fields])


def _typed_fields(fields: Sequence[Field]) -> dict[str, Column]:
    return {
        field.name: F.coalesce(
            f"plain.{field.name}",
            extract_typed_value(f"payload.{field.name}", field.wire_type),
        )
        for field in fields
    }


def _has_schema_mismatch(fields: Sequence[Field]) -> Column:
    declared = F.try_variant_get(
        "document", "$.schema.fields", "array<struct<field string, type string>>"
    )
    expected = field_declarations(fields)
    required = field_declarations([field for field in fields if field.default is None])
    has_missing_field = F.array_size(F.array_except(required, declared)) > 0
    has_type_mismatch = F.arrays_overlap(
        F.array_except(declared, expected)["field"], expected["field"]
    ).eqNullSafe(True)
    return F.coalesce(has_missing_field | has_type_mismatch, F.lit(True))


def _type_mismatch_sql(field: Field) -> str:
    member = f"payload.{field.name}"
    return f"({field.name} IS NULL AND {member} IS NOT NULL AND NOT is_variant_null({member}))"


def _missing_value_sql(field: Field) -> str:
    if field.default is None:
        return f"{field.name} IS NULL"
    return f"({field.name} IS NULL AND payload.{field.name} IS NOT NULL)"


def _value_or_default(field: Field) -> Column:
    if field.default is None:
        return F.col(field.name)
    return F.coalesce(field.name, F.lit(field.default).cast(field.spark_type))
