"""Repair messages that contain an intact round but have an invalid envelope or quoted numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.json_values import (
    get_object_members,
    variant_to_json,
    serialize_members,
    members,
    build_json_object,
    extract_typed_value,
)
from spinledger.operators.envelope import parse_message_document, wrap_payload
from spinledger.operators.frames import with_columns_computed_once
from spinledger.schema import ROUND_COLUMNS, ROUND_FIELDS, Field

REPAIRABLE_FAULTS = ("missing_envelope", "schema_mismatch", "type_mismatch")

# Patterns for strings that can safely be parsed as each numeric wire type.
_NUMBER_PATTERNS = {"int64": r"\A-?[0-9]+\z", "double": r"\A-?[0-9]+([.][0-9]+)?\z"}
_LEADING_ZEROS = r"\A(-?)0+(?=[0-9])"


def repair_messages(records: DataFrame) -> DataFrame:
    """Rewrap the body of `msg_value` in the standard envelope and unquote its numeric fields.

    The body is the `payload` member if present, otherwise the whole value. Its other members are
    preserved and no values are inferred, so the result may still be invalid. The original bytes
    are kept in `original_value`.
    """
    body = F.coalesce(F.try_variant_get("document", "$.payload", "variant"), "document")
    parsed = (
        records.withColumn("document", parse_message_document())
        .withColumn("body", body)
        .withColumn("known", members("body", "$", ROUND_COLUMNS))
    )
    extra_members = F.map_filter(
        get_object_members("body"), lambda name, _: ~name.isin(*ROUND_COLUMNS)
    )
    repaired_json = build_json_object(
        *map(_repair_member, ROUND_FIELDS), serialize_members(extra_members)
    )
    payload = F.when(F.isnotnull("known"), repaired_json)
    updates = {
        "original_value": F.col("msg_value"),
        "msg_value": wrap_payload(payload.otherwise(F.to_json("body"))),
    }
    return with_columns_computed_once(parsed, updates, records.columns)


def _repair_member(field: Field) -> Column:
    member_path = f"known.{field.name}"
    value = variant_to_json(member_path)
    if field.wire_type in _NUMBER_PATTERNS:
        quoted = extract_typed_value(member_path, "string")
        number = F.regexp_replace(quoted, _LEADING_ZEROS, "$1")
        value = F.when(
            quoted.rlike(_NUMBER_PATTERNS[field.wire_type]), number
        ).otherwise(value)
    return F.concat(F.lit(f'"{field.name}":'), value)
