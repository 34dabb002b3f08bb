"""Pure-Python reference implementation of message validation, used to verify the Spark expressions."""

from __future__ import annotations

import json
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.support.messages import WIRE_TYPES

MALFORMED = object()
DEFAULTS = {"is_free_spin": False, "jackpot_win": 0.0}
MAX_LENGTHS = {"round_id": 64, "game_code": 32, "currency": 10}
AMOUNT_FIELDS = [
    name for name, wire_type in WIRE_TYPES.items() if wire_type == "double"
]


def parse_strict_json(value: bytes | None):
    """Parse a value as strict UTF-8 JSON, returning `MALFORMED` on failure."""
    try:
        return json.loads((value or b"").decode(), parse_constant=int)
    except ValueError:
        return MALFORMED


def extract_payload(value: bytes | None) -> dict | None:
    """Return the message's payload object, or None if it has none."""
    document = parse_strict_json(value)
    payload = document.get("payload") if isinstance(document, dict) else None
    return payload if isinstance(payload, dict) else None


def typed_value(value, wire_type: str):
    """Return the value if it matches the wire type, otherwise None."""
    if wire_type == "double":
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )
    if wire_type == "int64":
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return value if type(value) is {"string": str, "boolean": bool}[wire_type] else None


def to_ledger_amount(amount: float) -> Decimal | None:
    """Convert an amount to the ledger's decimal type, returning None if it can't be represented."""
    if not abs(amount) < 1e16:
        return None
    return Decimal(repr(float(amount))).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def parse_timestamp(text: str) -> datetime | None:
    """Parse a timestamp in strict `YYYY-MM-DD HH:MM:SS` format, returning None if it is invalid."""
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ") == text else None


def to_ledger_values(payload: dict) -> dict:
    """Cast a well-typed payload to ledger types. Values that fail the cast become None."""
    values = {name: (DEFAULTS | payload)[name] for name in WIRE_TYPES}
    amounts = {name: to_ledger_amount(values[name]) for name in AMOUNT_FIELDS}
    return values | amounts | {"round_time": parse_timestamp(values["round_time"])}


def find_first_error(value: bytes | None) -> str | None:
    """Return the first validation error for a message value, or None if it is valid."""
    if value is None:
        return "tombstone"
    document = parse_strict_json(value)
    payload = extract_payload(value)
    if document is MALFORMED:
        return "malformed_json"
    if payload is None or not isinstance(document.get("schema"), dict):
        return "missing_envelope"
    if _has_schema_conflict(document["schema"].get("fields")):
        return "schema_mismatch"
    fields = {name: (DEFAULTS | payload).get(name) for name in WIRE_TYPES}
    if any(
        v is not None and typed_value(v, WIRE_TYPES[name]) is None
        for name, v in fields.items()
    ):
        return "type_mismatch"
    if None in fields.values():
        return "required_field"
    if any(len(fields[name]) > limit for name, limit in MAX_LENGTHS.items()):
        return "too_long"
    return "bad_cast" if None in to_ledger_values(payload).values() else None


def _has_schema_conflict(entries) -> bool:
    schema_fields = (
        [e for e in entries if isinstance(e, dict)] if isinstance(entries, list) else []
    )
    for name, wire_type in WIRE_TYPES.items():
        declared_types = [
            entry.get("type") for entry in schema_fields if entry.get("field") == name
        ]
        if any(declared != wire_type for declared in declared_types) or not (
            declared_types or name in DEFAULTS
        ):
            return True
    return False
