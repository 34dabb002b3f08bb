"""Tests for message encoding, decoding, validation and repair."""

import json
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.operators.constraints import validate_records
from spinledger.operators.decode import decode_with_schema, decode_envelope
from spinledger.operators.envelope import encode_envelope, is_canonical_envelope
from spinledger.operators.repair import REPAIRABLE_FAULTS
from spinledger.plans.messages.jobs import dead_letter_redrive
from spinledger.schema import ROUND_TOPIC
from spinledger.sources.topics import FileTopic
from spinledger.streaming.ledger_sink import get_invalid_records
from spinledger.streaming.redrive import redrive
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.messages import (
    CASES,
    WIRE_TYPES,
    make_round,
    as_json,
    make_envelope,
    record,
    spelled,
)
from tests.support.tables import make_table_df, read_rows

WIRE_VALUE_STRATEGIES = {
    "string": st.text(),
    "int64": st.integers(-(2**63), 2**63 - 1),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "boolean": st.booleans(),
}
ROUND_STRATEGY = st.fixed_dictionaries(
    {name: WIRE_VALUE_STRATEGIES[wire_type] for name, wire_type in WIRE_TYPES.items()}
)


def make_log_df(spark, values):
    return make_table_df(
        spark,
        "round_log",
        [record(offset, value) for offset, value in enumerate(values)],
    )


def collect_in_log_order(df, *columns):
    return [tuple(row) for row in df.orderBy("log_offset").select(*columns).collect()]


@pytest.fixture(scope="module")
def faults(spark):
    validated_df = validate_records(
        make_log_df(spark, [value for value, _ in CASES.values()])
    )
    return dict(zip(CASES, collect_in_log_order(validated_df, "fault"), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_reports_first_validation_fault(faults, case):
    value, expected_fault = CASES[case]
    assert faults[case] == (expected_fault,)
    assert by_hand.find_first_error(value) == expected_fault


def test_double_overflow_is_type_mismatch(spark):
    validated_df = validate_records(make_log_df(spark, [spelled("net_win", "1e999")]))
    assert collect_sorted_rows(validated_df, "fault") == [("type_mismatch",)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ROUND_STRATEGY, min_size=5, max_size=20))
def test_encode_decode_round_trip(spark, rounds):
    input_rows = [
        values | {"row_seq": row_seq} for row_seq, values in enumerate(rounds)
    ]
    source_df = make_table_df(spark, "settled_rounds", input_rows)
    decoded_df = decode_envelope(
        source_df.select("row_seq", encode_envelope().alias("msg_value"))
    )
    actual = [
        row.asDict()
        for row in decoded_df.drop("msg_value").orderBy("row_seq").collect()
    ]
    assert actual == [values | {"error": None} for values in input_rows]


def make_corrupted_messages(count):
    """Mutate up to two bytes of valid messages, skipping results that only have trailing data."""
    rng = Random(0)
    valid_messages = [value for value, fault in CASES.values() if fault is None]
    for _ in range(count):
        value = bytearray(rng.choice(valid_messages))
        pos = rng.randrange(rng.choice([0, len(value) - 250]), len(value))
        value[pos : pos + rng.randrange(3)] = rng.choices(
            b'0159.eE-"\\,:{}[] xn\xff', k=rng.randrange(3)
        )
        try:
            json.loads(value)
        except ValueError as error:
            if "Extra data" in str(error):
                continue
        yield bytes(value)


def test_fuzzed_messages_match_reference_decoder(spark):
    values = list(make_corrupted_messages(6000))
    log_df = make_log_df(spark, values).repartition(4)
    actual = collect_in_log_order(validate_records(log_df), "msg_value", "fault")
    assert actual == [(value, by_hand.find_first_error(value)) for value in values]

    payloads = [by_hand.extract_payload(value) or {} for value in values]
    assert collect_in_log_order(decode_with_schema(log_df), *WIRE_TYPES) == [
        tuple(
            by_hand.typed_value(payload.get(name), wire_type)
            for name, wire_type in WIRE_TYPES.items()
        )
        for payload in payloads
    ]


def test_all_published_versions_use_fast_path(spark):
    versions = ["sound", "old version", "new version", "null device", "numeric device"]
    log_df = make_log_df(spark, [CASES[name][0] for name in versions])
    assert log_df.where(~is_canonical_envelope()).isEmpty()


def reference_repair(value):
    document = by_hand.parse_strict_json(value)
    payload = (
        document.get("payload", document) if isinstance(document, dict) else document
    )
    numeric_parsers = {
        "int64": (r"-?[0-9]+", int),
        "double": (r"-?[0-9]+([.][0-9]+)?", float),
    }
    for name, raw_value in payload.items() if isinstance(payload, dict) else ():
        pattern, convert = numeric_parsers.get(WIRE_TYPES.get(name), (None, None))
        if pattern and isinstance(raw_value, str) and re.fullmatch(pattern, raw_value):
            payload[name] = convert(raw_value)
    return as_json(make_envelope(payload))


@pytest.mark.parametrize("folder", ["sample_data", "awkward_data"])
def test_redrive_report_matches_reference_repair(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for row in read_rows(data_dir, "round_log"):
        original_fault = by_hand.find_first_error(row["msg_value"])
        if row["topic"] == ROUND_TOPIC and original_fault in REPAIRABLE_FAULTS:
            repaired = reference_repair(row["msg_value"])
            fault = by_hand.find_first_error(repaired)
            values = (
                {}
                if fault
                else by_hand.to_ledger_values(by_hand.extract_payload(repaired))
            )
            report_values = map(
                values.get, ("round_id", "player_id", "bet_amount", "net_win")
            )
            expected.append(
                (
                    row["partition_id"],
                    row["log_offset"],
                    original_fault,
                    fault,
                    *report_values,
                )
            )
    assert_same_rows(dead_letter_redrive(spark, data_dir).collect(), expected)


def test_redrive_publishes_repaired_records_and_preserves_failures(
    spark, tmp_path, dead_letters
):
    values = [
        CASES[name][0] for name in ("quoted amount", "quoted and null", "cut off")
    ]
    invalid_df = get_invalid_records(validate_records(make_log_df(spark, values)))
    retry_topic = FileTopic(spark, str(tmp_path), "retry")
    for _ in range(2):
        redrive(invalid_df, retry_topic, dead_letters, "redrive")

    ((key, value),) = collect_sorted_rows(retry_topic.read(), "msg_key", "msg_value")
    assert key == b"R-0-1"
    assert json.loads(value) == make_envelope(
        make_round(bet_amount=-0.5, note={"a": [1]})
    )
    assert collect_in_log_order(dead_letters.read(), "msg_value") == [
        (values[1],),
        (values[2],),
    ]
