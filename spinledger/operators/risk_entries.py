"""Build risk store entries from messages, look them up and parse their values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.conditions import (
    all_matching_names,
    any_of,
    first_matching_name,
)
from spinledger.functions.json_values import (
    variant_to_json,
    members,
    build_json_object,
    parse_json_literal,
    parse_json_strict,
    extract_typed_value,
)
from spinledger.functions.keys import matches_pattern, prefixed_key
from spinledger.functions.times import time_literal
from spinledger.operators.decode import (
    decode_with_schema,
    decode_key,
    missing_payload_reason,
    parse_messages,
)
from spinledger.operators.envelope import (
    extract_canonical_members,
    match_canonical_round,
)
from spinledger.operators.frames import with_columns_computed_once
from spinledger.operators.steps import rejection_reason
from spinledger.operators.transforms import allowed_fields
from spinledger.schema import (
    HASH_TYPE,
    LOG_COLUMNS,
    LOG_ORDER,
    ROUND_COLUMNS,
    Field,
    round_fields,
    wire_schema,
)

RISK_KEYSPACE = "risk:round"

# Round fields exposed to risk control. Hashes omit the id because it is already in the key.
RISK_FIELDS = (
    "round_id",
    "player_id",
    "game_code",
    "bet_amount",
    "net_win",
    "jackpot_win",
    "is_free_spin",
    "round_time",
)
HASH_FIELDS = RISK_FIELDS[1:]


def key_error_reason() -> Column:
    """Return the reason a key decoded by `decode_key` is invalid, or null if it is valid."""
    return first_matching_name(
        {
            "null_key": F.isnull("msg_key"),
            "not_utf8": F.isnull("key_text"),
            "empty_key": F.col("key_text") == "",
        }
    )


def string_entries(
    records: DataFrame,
    keyspace: str = RISK_KEYSPACE,
    allow_list: Sequence[str] = RISK_FIELDS,
) -> DataFrame:
    """Add a string entry to each record, or the `reason` the record is rejected.

    The value is a JSON object of the allow-listed payload fields with their original values.
    """
    names = allowed_fields(allow_list, ROUND_COLUMNS)
    parsed = parse_messages(records, extract_canonical_members(names), names)
    fallback_members = [
        F.concat(F.lit(f'"{name}":'), variant_to_json(f"payload.{name}"))
        for name in names
    ]
    value = build_json_object("plain", *fallback_members)
    decoded = with_columns_computed_once(
        parsed, {"error": missing_payload_reason(), "string_value": value}
    )
    return _to_entries(
        decoded.withColumn("hash_value", F.lit(None).cast(HASH_TYPE)), keyspace
    )


def hash_entries(
    records: DataFrame,
    keyspace: str = RISK_KEYSPACE,
    allow_list: Sequence[str] = HASH_FIELDS,
) -> DataFrame:
    """Add a hash entry to each record, or the `reason` the record is rejected.

    The hash contains the allow-listed fields that match their wire type, cast to strings.
    """
    names = allowed_fields(allow_list, ROUND_COLUMNS)
    elements = ", ".join(
        f"('{name}' AS field_name, string({name}) AS field_text)" for name in names
    )
    no_fields_error = F.when(
        ~any_of(F.isnotnull(name) for name in names), "no_typed_field"
    )
    decoded = decode_with_schema(records, round_fields(*names)).withColumns(
        {
            "hash_value": F.expr(
                f"filter(array({elements}), e -> e.field_text IS NOT NULL)"
            ),
            "string_value": F.lit(None).cast("string"),
            "error": F.coalesce("error", no_fields_error),
        }
    )
    return _to_entries(decoded, keyspace)


def _to_entries(decoded: DataFrame, keyspace: str) -> DataFrame:
    return decode_key(decoded).select(
        *LOG_COLUMNS,
        F.coalesce(key_error_reason(), rejection_reason(decoded), "error").alias(
            "reason"
        ),
        prefixed_key(keyspace, "key_text").alias("store_key"),
        "string_value",
        "hash_value",
        F.col("log_time").alias("written_at"),
        F.struct(*LOG_ORDER).alias("set_by"),
    )


def _with_json_members(entries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    canonical = F.from_json(
        match_canonical_round(F.col("string_value")), wire_schema(fields)
    )
    fallback_members = members(
        parse_json_strict("string_value"), "$", [field.name for field in fields]
    )
    parsed = entries.withColumn("_plain", canonical)
    return parsed.withColumn("_members", F.when(F.isnull("_plain"), fallback_members))


def _parse_string_field(field: Field) -> Column:
    return F.coalesce(
        f"_plain.{field.name}",
        extract_typed_value(f"_members.{field.name}", field.wire_type),
    )


def _parse_hash_field(field: Field) -> Column:
    index_sql = f"int(array_position(hash_value.field_name, '{field.name}')) - 1"
    return parse_json_literal(
        F.expr(f"get(hash_value, {index_sql}).field_text"), field.wire_type
    )


def parse_string_entries(entries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse `fields` from each entry's JSON string; null if missing or of the wrong wire type."""
    values = {field.name: _parse_string_field(field) for field in fields}
    return with_columns_computed_once(
        _with_json_members(entries, fields), values, entries.columns
    )


def parse_hash_entries(entries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse `fields` from each entry's hash; null if missing or not a valid JSON literal."""
    return entries.withColumns(
        {field.name: _parse_hash_field(field) for field in fields}
    )


def parse_entries(entries: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse `fields` into columns from both hash and string entries."""
    is_hash = F.isnotnull("hash_value")
    values = {
        field.name: F.when(is_hash, _parse_hash_field(field)).otherwise(
            _parse_string_field(field)
        )
        for field in fields
    }
    return with_columns_computed_once(
        _with_json_members(entries, fields), values, entries.columns
    )


def scan_keys(entries: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per wildcard pattern and matching key, scanning the store once."""
    matches = {
        pattern: matches_pattern(F.col("store_key"), pattern) for pattern in patterns
    }
    return entries.where(any_of(matches.values())).select(
        F.explode(all_matching_names(matches)).alias("key_pattern"),
        "store_key",
        F.when(F.isnull("hash_value"), "string").otherwise("hash").alias("value_kind"),
        "written_at",
    )


def lookup_hashes(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a row per hash field for each `store_key` in `keys`, or one with the failure reason."""
    stored = entries.select("store_key", "hash_value", F.lit(True).alias("exists"))
    outcome = (
        F.when(F.array_size("hash_value") > 0, "found")
        .when(F.col("exists") & F.isnull("hash_value"), "wrong_type")
        .otherwise("missing")
    )
    return keys.join(stored, "store_key", "left").select(
        "store_key", outcome.alias("outcome"), F.inline_outer("hash_value")
    )


def is_expired(pattern: str, time_to_live: timedelta, as_of: datetime) -> Column:
    """Return whether an entry's key matches the wildcard pattern and its TTL elapsed by `as_of`."""
    ttl_elapsed = F.col("written_at") <= time_literal(as_of - time_to_live)
    return matches_pattern(F.col("store_key"), pattern) & ttl_elapsed
