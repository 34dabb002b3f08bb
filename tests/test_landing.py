"""Compare landing tables built from embedded schemas with a Python reference implementation."""

from collections import defaultdict

import pytest

from spinledger.plans.sinks.jobs import schema_built_tables
from spinledger.schema import LOG_ORDER, SPARK_TYPES
from spinledger.streaming.landing import LandingTables
from tests.support.by_hand import parse_strict_json, extract_payload, typed_value
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.crashes import run_with_crash
from tests.support.messages import as_json, record
from tests.support.tables import read_rows, write_data_dir


def parse_valid_fields(value):
    """Return the wire type and value of each declared field, or a falsy result if invalid."""
    payload = extract_payload(value)
    schema = None if payload is None else parse_strict_json(value).get("schema")
    fields = schema.get("fields") if isinstance(schema, dict) else None
    parsed_fields = {}
    for field in fields if isinstance(fields, list) else ():
        name, wire_type = (
            map(field.get, ("field", "type"))
            if isinstance(field, dict)
            else (None, None)
        )
        if (
            not isinstance(name, str)
            or name in parsed_fields
            or wire_type not in list(SPARK_TYPES)
        ):
            return None
        parsed_fields[name] = wire_type, typed_value(payload.get(name), wire_type)
        is_allowed_null = payload.get(name) is None and field.get("optional") is True
        if parsed_fields[name][1] is None and not is_allowed_null:
            return None
    return parsed_fields


def reference_profile(records):
    schemas = defaultdict(dict)
    rows = defaultdict(list)
    for row in sorted(records, key=lambda row: [row[name] for name in LOG_ORDER]):
        if values := parse_valid_fields(row["msg_value"]):
            schema = schemas[row["topic"]]
            type_matches = [
                schema.setdefault(name, wire_type) == wire_type
                for name, (wire_type, _) in values.items()
            ]
            rows[row["topic"]] += [values] * all(type_matches)
    for topic, schema in schemas.items():
        for name, wire_type in schema.items():
            values = [row[name][1] for row in rows[topic] if name in row]
            values = [value for value in values if value is not None]
            yield topic, name, wire_type, len(rows[topic]), len(values), len(
                set(values)
            )


def make_record_with_schema(offset, payload, *fields):
    schema_fields = [
        dict(zip(("field", "type", "optional"), field)) for field in fields
    ]
    return record(
        offset,
        as_json({"schema": {"fields": schema_fields}, "payload": payload}),
        topic="t",
    )


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_profile_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = reference_profile(read_rows(data_dir, "round_log"))
    assert_same_rows(schema_built_tables(spark, data_dir).collect(), expected)


def test_empty_log_produces_no_tables(spark, tmp_path):
    assert schema_built_tables(spark, write_data_dir(tmp_path)).isEmpty()


def test_schema_evolution_adds_columns_and_preserves_types_after_crash(
    spark, tmp_path, inbox
):
    first_batch = [
        make_record_with_schema(0, {"n": 1, "undeclared": 2}, ("n", "int64")),
        make_record_with_schema(
            1, {"n": 1.5, "unseen": 1}, ("n", "int64"), ("unseen", "int64")
        ),
        make_record_with_schema(2, {"n": 1}, ("n", "int64"), ("n", "int64")),
        make_record_with_schema(3, {}),
    ]
    second_batch = [
        make_record_with_schema(
            4, {"n": "1", "size": 1}, ("n", "string"), ("size", "double")
        ),
        make_record_with_schema(
            5,
            {"size": -0.0, "N .`": True, "n": 5},
            ("size", "double"),
            ("N .`", "boolean"),
        ),
        make_record_with_schema(
            6, {"size": 0}, ("size", "double"), ("n", "int64", True)
        ),
        make_record_with_schema(7, {}, ("n", "int64", "true")),
        make_record_with_schema(8, {"n": 1}, ("n", "int32")),
    ]
    tables = LandingTables(spark, inbox.source, str(tmp_path))
    for batch in (first_batch, second_batch):
        inbox.add(batch)
        run_with_crash(tables.start, "tables/t")

    assert_same_rows(
        tables.profile().collect(), reference_profile(first_batch + second_batch)
    )
    assert tables.read("t").dtypes[:2] == [("n", "bigint"), ("size", "double")]
    reasons = {1: "bad_value", 2: "bad_schema", 3: "bad_schema", 4: "type_conflict"}
    reasons |= {7: "bad_value", 8: "bad_schema"}
    expected = [
        (offset, reason, (first_batch + second_batch)[offset]["msg_value"])
        for offset, reason in reasons.items()
    ]
    assert (
        collect_sorted_rows(
            tables.dead_letters.read(), "log_offset", "reason", "msg_value"
        )
        == expected
    )
