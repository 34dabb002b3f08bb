"""Self-describing message envelopes: `{"schema": {...}, "payload": {...}}` as UTF-8 JSON."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.functions.json_values import decode_utf8
from spinledger.schema import ROUND_FIELDS, ROUND_SCHEMA_NAME, Field

# JSON literals guaranteed to be valid for each wire type: no escapes, exponents or very long
# numbers.
_PLAIN_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*"',
    "int64": r"-?(?:0|[1-9][0-9]{0,17})",
    "double": r"-?(?:0|[1-9][0-9]{0,17})(?:[.][0-9]{1,30})?",
    "boolean": r"(?:true|false)",
}


def build_envelope_prefix(
    fields: Sequence[Field] = ROUND_FIELDS,
    name: str = ROUND_SCHEMA_NAME,
    optional: bool = False,
) -> str:
    """Build the part of a message that precedes the payload object."""
    declarations = [
        {"field": field.name, "type": field.wire_type, "optional": optional}
        for field in fields
    ]
    schema = {"type": "struct", "name": name, "optional": False, "fields": declarations}
    return f'{{"schema":{json.dumps(schema, separators=(",", ":"))},"payload":'


STANDARD_PREFIX = build_envelope_prefix()


def wrap_payload(
    payload_json: Column, prefix: Column | str = STANDARD_PREFIX
) -> Column:
    """Wrap a JSON payload in an envelope and return the message as bytes."""
    return F.concat(F.lit(prefix), payload_json, F.lit("}")).cast("binary")


def encode_envelope(
    fields: Sequence[Field] = ROUND_FIELDS,
    name: str = ROUND_SCHEMA_NAME,
    optional: bool = False,
) -> Column:
    """Serialize the row's `fields` to message bytes, including null fields."""
    payload = F.to_json(
        F.struct(*(field.name for field in fields)), {"ignoreNullFields": "false"}
    )
    return wrap_payload(payload, build_envelope_prefix(fields, name, optional))


def field_declarations(fields: Sequence[Field] = ROUND_FIELDS) -> Column:
    """Return the schema declarations for `fields` as an array of (`field`, `type`) structs."""
    entries = ", ".join(
        f"('{f.name}' AS field, '{f.wire_type}' AS type)" for f in fields
    )
    return F.expr(f"array({entries})")


def has_standard_prefix() -> Column:
    """Check whether the message value starts with the exact default prefix of `encode_envelope`.

    The schema makes up three quarters of a message and is nearly always the standard one, so a
    byte comparison avoids most of the parsing.
    """
    return F.startswith("msg_value", F.lit(STANDARD_PREFIX.encode()))


def _strip_standard_prefix() -> Column:
    return F.expr(f"substr(msg_value, {len(STANDARD_PREFIX) + 1})")


def parse_message_document() -> Column:
    """Parse the message value as a variant, replacing the standard schema with an empty object.

    Returns null unless the value is strict UTF-8 JSON. Trailing text after the JSON value is
    ignored, and duplicate keys make a value malformed.
    """
    without_schema = F.concat(
        F.lit(b'{"schema":{},"payload":'), _strip_standard_prefix()
    )
    value = F.when(has_standard_prefix(), without_schema).otherwise(F.col("msg_value"))
    return F.try_parse_json(decode_utf8(value))


def is_canonical_envelope(fields: Sequence[Field] = ROUND_FIELDS) -> Column:
    """Check whether the entire message value is an envelope in canonical form.

    This is the form publishers write: no whitespace or escapes, and both schema and payload list
    `fields` in order with their wire types. Fields with a default may be omitted, and one extra
    field may follow. Canonical messages need no further validation.
    """
    bool_pattern = _PLAIN_VALUE_PATTERNS["boolean"]

    def declaration_pattern(name: str, wire_type: str) -> str:
        return rf'\{{"field":"{name}","type":"{wire_type}","optional":{bool_pattern}\}}'

    prefix_pattern = (
        rf'\{{"schema":\{{"type":"struct","name":"\w*","optional":{bool_pattern},'
        rf'"fields":\[{_listed(fields, declaration_pattern)}\]\}},"payload":'
    )
    payload_pattern = rf"\{{{_listed(fields, _canonical_member_pattern)}\}}\}}\z"
    matches = F.when(
        has_standard_prefix(),
        decode_utf8(_strip_standard_prefix()).rlike(rf"\A{payload_pattern}"),
    )
    return matches.otherwise(
        decode_utf8("msg_value").rlike(rf"\A{prefix_pattern}{payload_pattern}")
    ).eqNullSafe(True)


def extract_canonical_payload(fields: Sequence[Field] = ROUND_FIELDS) -> Column:
    """Return the message text from the payload object onward, or null if it isn't canonical."""
    payload_text = F.substring_index(
        F.col("msg_value").cast("string"), ']},"payload":', -1
    )
    return F.when(is_canonical_envelope(fields), payload_text)


def extract_canonical_members(field_names: Sequence[str]) -> Column:
    """Extract the named payload members of a canonical message as `"name":value` strings."""
    member_pattern = (
        rf'"(?:{"|".join(map(re.escape, field_names))})":(?:"[^"]*"|[^,}}]+)'
    )
    return F.regexp_extract_all(extract_canonical_payload(), F.lit(member_pattern), 0)


def match_canonical_round(text: Column) -> Column:
    """Return `text` if it is a JSON object of canonical round fields in any order, else null."""
    member_pattern = "|".join(
        _canonical_member_pattern(field.name, field.wire_type) for field in ROUND_FIELDS
    )
    tail_pattern = f"(?:,(?:{member_pattern})){{0,{len(ROUND_FIELDS) - 1}}}+"
    return F.when(text.rlike(rf"\A\{{(?:{member_pattern}){tail_pattern}\}}\z"), text)


def _canonical_member_pattern(name: str, wire_type: str) -> str:
    """Build the regex for a JSON member. Unknown types match any canonical value or null."""
    any_value = f"(?:null|{'|'.join(_PLAIN_VALUE_PATTERNS.values())})"
    return f'"{name}":{_PLAIN_VALUE_PATTERNS.get(wire_type, any_value)}'


def _listed(fields: Sequence[Field], build_pattern: Callable[[str, str], str]) -> str:
    """Build the regex for a comma-separated list with one item per field and one optional extra."""
    names = [re.escape(field.name) for field in fields]
    first, *rest = (
        build_pattern(name, field.wire_type)
        for name, field in zip(names, fields, strict=True)
    )
    known_patterns = (
        f",{pattern}" if field.default is None else f"(?:,{pattern})?"
        for pattern, field in zip(rest, fields[1:], strict=True)
    )
    extra_pattern = build_pattern(rf'(?!(?:{"|".join(names)})")\w+', r"\w+")
    return f"{first}{''.join(known_patterns)}(?:,{extra_pattern})?"
