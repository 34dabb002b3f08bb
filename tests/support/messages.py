"""Synthetic rounds, messages and log records for tests, including the corrupted ones."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from spinledger.schema import ROUND_FIELDS, ROUND_TOPIC

# Shortly before a daylight saving time gap in the test session's time zone.
START = datetime(2025, 3, 30, 1, 50)
OMIT = object()
WIRE_TYPES = {field.name: field.wire_type for field in ROUND_FIELDS}


def _apply_overrides(defaults: dict, overrides: dict) -> dict:
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not OMIT
    }


def make_round(**overrides) -> dict:
    """Build a wire-format round from valid defaults and overrides. `OMIT` drops a field."""
    defaults = {
        "round_id": "R-0-1",
        "player_id": 7,
        "agent_id": 1,
        "game_code": "SLOT_OWL",
        "bet_amount": 10,
        "net_win": 0,
        "currency": "CNY",
        "balance_before": 1000,
        "balance_after": 990,
        "is_free_spin": False,
        "jackpot_win": 0,
        "round_time": "2025-03-30 02:30:00",
    }
    return _apply_overrides(defaults, overrides)


def as_json(value, **options) -> bytes:
    """Serialize a value to compact JSON, matching the producers' format."""
    return json.dumps(
        value, **({"separators": (",", ":"), "ensure_ascii": False} | options)
    ).encode()


def make_envelope(payload, **retyped) -> dict:
    """Wrap a payload with the round schema. `retyped` overrides, adds or omits schema fields."""
    fields = [
        {"field": name, "type": wire_type, "optional": False}
        for name, wire_type in _apply_overrides(WIRE_TYPES, retyped).items()
    ]
    schema = {
        "type": "struct",
        "name": "SlotRound",
        "optional": False,
        "fields": fields,
    }
    return {"schema": schema, "payload": payload}


def message(**overrides) -> bytes:
    """Serialize `make_round(**overrides)` in the standard envelope."""
    return as_json(make_envelope(make_round(**overrides)))


def spelled(field: str, raw_json: str) -> bytes:
    """Build a standard message with `raw_json` inserted verbatim as the field's value."""
    return message(**{field: "?"}).replace(b'"?"', raw_json.encode())


def record(offset: int, value: bytes | None, **overrides) -> dict:
    """Build a log record. By default, `log_time` advances one second per offset."""
    return {
        "topic": ROUND_TOPIC,
        "partition_id": 0,
        "log_offset": offset,
        "log_time": START + timedelta(seconds=offset),
        "msg_key": b"R-0-1",
        "msg_value": value,
    } | overrides


def round_records(rounds, first_offset: int = 0) -> list[dict]:
    """Build one log record per round, keyed by `round_id`."""
    return [
        record(
            offset,
            as_json(make_envelope(payload)),
            msg_key=payload["round_id"].encode(),
        )
        for offset, payload in enumerate(rounds, first_offset)
    ]


_OLD_VERSION_OVERRIDES = {"is_free_spin": OMIT, "jackpot_win": OMIT}
_SCHEMA_WITH_NON_OBJECT_FIELDS = {
    "fields": [7, None, *make_envelope({})["schema"]["fields"]]
}

# Maps each case name to (message value, expected fault).
CASES = {
    "sound": (message(), None),
    "old version": (
        as_json(
            make_envelope(
                make_round(**_OLD_VERSION_OVERRIDES), **_OLD_VERSION_OVERRIDES
            )
        ),
        None,
    ),
    "new version": (
        as_json(make_envelope(make_round(device_kind="ios"), device_kind="string")),
        None,
    ),
    "null device": (
        as_json(make_envelope(make_round(device_kind=None), device_kind="string")),
        None,
    ),
    "numeric device": (
        as_json(make_envelope(make_round(device_kind=1.5), device_kind="double")),
        None,
    ),
    "empty undeclared device": (message(device_kind=""), None),
    "nested namesake": (message(debug={"player_id": "x", "flags": [1, 2]}), None),
    "spaced and sorted": (
        as_json(make_envelope(make_round()), indent=1, sort_keys=True),
        None,
    ),
    "escaped name": (message().replace(b'"currency":', b'"\\u0063urrency":'), None),
    "escaped text": (message(game_code='SLOT_"Q"\\\n'), None),
    "text like syntax": (message(game_code="a,b}:{c", currency="NaN"), None),
    "member named payload": (message(currency="]},", payload="]},"), None),
    "text like a name": (message(game_code="player_id"), None),
    "32 wide characters": (message(game_code="🎐" * 32), None),
    "64 characters": (message(round_id="R" * 64), None),
    "empty texts": (message(round_id="", game_code="", currency=""), None),
    "half cents": (
        message(bet_amount=1.005, net_win=-1.005, balance_after=98.999),
        None,
    ),
    "exponent": (spelled("bet_amount", "1.25E1"), None),
    "largest id": (message(player_id=2**63 - 1), None),
    "smallest id": (message(player_id=-(2**63)), None),
    "leap day": (message(round_time="2024-02-29 23:59:59"), None),
    "stray declarations": (
        as_json({"schema": _SCHEMA_WITH_NON_OBJECT_FIELDS, "payload": make_round()}),
        None,
    ),
    "no value": (None, "tombstone"),
    "empty value": (b"", "malformed_json"),
    "cut off": (message()[:-1], "malformed_json"),
    "single quotes": (message().replace(b'"', b"'"), "malformed_json"),
    "not a number": (spelled("net_win", "NaN"), "malformed_json"),
    "leading zero": (spelled("player_id", "07"), "malformed_json"),
    "raw tab": (spelled("currency", '"C\tY"'), "malformed_json"),
    "trailing comma": (message()[:-2] + b",}}", "malformed_json"),
    "not UTF-8": (message().replace(b"CNY", b"C\xffY"), "malformed_json"),
    "bare payload": (as_json(make_round()), "missing_envelope"),
    "no schema": (as_json({"payload": make_round()}), "missing_envelope"),
    "schema as text": (
        as_json({"schema": "v1", "payload": make_round()}),
        "missing_envelope",
    ),
    "null payload": (as_json(make_envelope(None)), "missing_envelope"),
    "array": (as_json([make_envelope(make_round())]), "missing_envelope"),
    "null": (b"null", "missing_envelope"),
    "number": (b"7", "missing_envelope"),
    "empty schema": (
        as_json({"schema": {}, "payload": make_round()}),
        "schema_mismatch",
    ),
    "no declarations": (
        as_json({"schema": {"fields": []}, "payload": {}}),
        "schema_mismatch",
    ),
    "retyped": (
        as_json(make_envelope(make_round(player_id="7"), player_id="string")),
        "schema_mismatch",
    ),
    "retyped default": (
        as_json(make_envelope(make_round(), jackpot_win="int64")),
        "schema_mismatch",
    ),
    "undeclared": (
        as_json(make_envelope(make_round(), agent_id=OMIT)),
        "schema_mismatch",
    ),
    "quoted id": (message(player_id="007"), "type_mismatch"),
    "quoted huge id": (message(player_id="9" * 20), "type_mismatch"),
    "quoted amount": (message(bet_amount="-00.50", note={"a": [1]}), "type_mismatch"),
    "quoted exponent": (message(bet_amount="1e2"), "type_mismatch"),
    "quoted with newline": (message(bet_amount="5\n"), "type_mismatch"),
    "quoted and null": (message(bet_amount="5", currency=None), "type_mismatch"),
    "number for text": (message(round_id=7), "type_mismatch"),
    "number for flag": (message(is_free_spin=0), "type_mismatch"),
    "flag for amount": (message(net_win=True), "type_mismatch"),
    "object for amount": (message(net_win={"a": 1}), "type_mismatch"),
    "id with fraction": (spelled("player_id", "7.0"), "type_mismatch"),
    "id with exponent": (spelled("player_id", "7e0"), "type_mismatch"),
    "id over 64 bits": (message(player_id=2**63), "type_mismatch"),
    "null field": (message(game_code=None), "required_field"),
    "null default": (message(jackpot_win=None), "required_field"),
    "omitted field": (message(player_id=OMIT), "required_field"),
    "other case": (message(game_code=OMIT, GAME_CODE="SLOT_OWL"), "required_field"),
    "empty payload": (as_json(make_envelope({})), "required_field"),
    "65 characters": (message(round_id="R" * 65), "too_long"),
    "trailing spaces": (message(currency="CNY" + " " * 8), "too_long"),
    "huge balance": (message(balance_before=1e16), "bad_cast"),
    "no such day": (message(round_time="2025-02-29 00:00:00"), "bad_cast"),
    "hour 24": (message(round_time="2025-03-30 24:00:00"), "bad_cast"),
    "date alone": (message(round_time="2025-03-30"), "bad_cast"),
    "time with newline": (message(round_time="2025-03-30 02:30:00\n"), "bad_cast"),
}
