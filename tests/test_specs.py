"""Tests for config-driven ledger and risk sinks, and for the cast step."""

import json

import pytest

from spinledger.operators.steps import SpecError, build_steps, transform_messages
from spinledger.schema import ROUND_TOPIC
from spinledger.sources.jdbc import JdbcLedger
from spinledger.streaming.connectors import ConfiguredSinks
from spinledger.streaming.fan_out import RoundSinks
from spinledger.streaming.specs import SinkSpec
from tests.support.by_hand import extract_payload
from tests.support.compare import collect_sorted_rows
from tests.support.messages import OMIT, make_round, message, record, round_records
from tests.support.tables import make_table_df

REJECTED = object()
CAST_TO_DOUBLE_STEP = {"kind": "cast", "field_name": "bet_amount", "arg": "double"}


def config(name, **settings):
    return {"spec_name": name, "topics": ROUND_TOPIC, **settings}


def run(spark, inbox, base_dir, *configs):
    sinks = ConfiguredSinks.from_json(
        spark, inbox.source, json.dumps(configs), str(base_dir)
    )
    sinks.jobs.start().wait()
    return sinks


def test_configured_sinks_match_round_sinks_and_resume_with_new_task_count(
    spark, tmp_path, inbox, ledger, database
):
    JdbcLedger.create(database, "rounds")
    ledger_config = config(
        "books", sink="ledger", table="rounds", jdbc_url=database.url, on_error="divert"
    )
    risk_config = config("risk", sink="risk", on_error="divert")
    records = round_records(
        make_round(round_id=round_id, net_win=n) for n, round_id in enumerate("abac")
    )
    for num_tasks, batch in ((6, records[:2]), (2, [*records[2:], record(4, None)])):
        inbox.add(batch)
        sinks = run(
            spark,
            inbox,
            tmp_path / "specs",
            ledger_config | {"tasks": num_tasks},
            risk_config,
        )
    reference_sinks = RoundSinks(spark, inbox.source, ledger, str(tmp_path / "coded"))
    reference_sinks.jobs.start("ledger", "risk").wait()

    assert (
        collect_sorted_rows(sinks.jobs.status(), "last_error", "n_rows")
        == [(None, 5)] * 2
    )
    assert sinks.target("books").database.connections == 2
    assert collect_sorted_rows(sinks.target("books").read()) == collect_sorted_rows(
        reference_sinks.ledger.read()
    )
    assert collect_sorted_rows(sinks.target("risk").read()) == collect_sorted_rows(
        reference_sinks.risk_store.read()
    )
    assert collect_sorted_rows(
        sinks.dead_letters("books").read()
    ) == collect_sorted_rows(reference_sinks.dead_letters.read())


@pytest.mark.parametrize("sink", ["files", "ledger", "risk"])
def test_rejected_record_fails_sink_unless_dead_lettering_is_enabled(
    spark, tmp_path, inbox, ledger, sink
):
    castable_record, invalid_record = round_records(
        [make_round(bet_amount="7"), make_round(bet_amount="seven")]
    )
    inbox.add([castable_record, invalid_record])
    table = ledger.name if sink == "ledger" else None
    strict = config("strict", sink=sink, table=table, transforms=[CAST_TO_DOUBLE_STEP])
    sinks = run(
        spark, inbox, tmp_path, strict, strict | config("lenient", on_error="divert")
    )

    lenient, strict = sinks.jobs.status().orderBy("sink").collect()
    assert lenient.last_error is None
    assert "bad_cast in slot_rounds/0 at offset 1" in strict.last_error
    assert sinks.target("lenient").read().count() == 1
    dead_letter_rows = collect_sorted_rows(
        sinks.dead_letters("lenient").read(), "reason", "msg_value"
    )
    assert dead_letter_rows == [("bad_cast", invalid_record["msg_value"])]
    assert all('"bet_amount":7.0' in row.payload_json for row in sinks.read().collect())


@pytest.mark.parametrize(
    ("wire_type", "cases"),
    [
        (
            "double",
            [
                ("007.50", 7.5),
                ("-3", -3.0),
                (4, 4),
                ("1e3", REJECTED),
                ("1\n", REJECTED),
            ],
        ),
        (
            "double",
            [
                (None, None),
                (OMIT, OMIT),
                (True, REJECTED),
                ([1], REJECTED),
                ("", REJECTED),
            ],
        ),
        ("int64", [("12", 12), (7.0, 7), (7.5, REJECTED), ("9" * 20, REJECTED)]),
        ("boolean", [("true", True), (False, False), ("yes", REJECTED), (1, REJECTED)]),
        ("string", [(12, "12"), (True, "true"), ("a\nb", "a\nb"), ({}, REJECTED)]),
    ],
)
def test_cast_step_converts_preserves_or_rejects_values(spark, wire_type, cases):
    records = [
        record(offset, message(extra=value)) for offset, (value, _) in enumerate(cases)
    ]
    steps = build_steps([{"kind": "cast", "field_name": "extra", "arg": wire_type}])
    transformed_df = transform_messages(
        make_table_df(spark, "round_log", records), steps
    ).orderBy("log_offset")
    for row, (_, expected) in zip(transformed_df.collect(), cases, strict=True):
        actual = (
            REJECTED
            if row.refusal
            else extract_payload(row.msg_value).get("extra", OMIT)
        )
        assert (actual, type(actual)) == (expected, type(expected))


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"sink": "queue"}, "sink must be one of"),
        ({"sink": "ledger"}, "a table"),
        ({"sink": "ledger", "table": "t", "key_field": "player_id"}, "key_field"),
        ({"sink": "risk", "table": "t"}, "takes no table"),
        ({"sink": "risk", "key_prefix": "risk"}, "colon"),
        ({"on_eror": "divert"}, "takes no on_eror"),
        ({"on_error": "ignore"}, "on_error"),
        ({"tasks": 0}, "tasks"),
        ({"retries": "10"}, "retries"),
        ({"topics": None}, "needs topics"),
        ({"transforms": [CAST_TO_DOUBLE_STEP | {"arg": "money"}]}, "cast step needs"),
        ({"transforms": "cast"}, "unknown kind"),
    ],
)
def test_rejects_invalid_spec(settings, complaint):
    with pytest.raises(SpecError, match=complaint):
        SinkSpec.from_config(config("faulty", **settings))


@pytest.mark.parametrize(
    "text", ["[", "{}", "[1]", "[{}]", json.dumps([config("twice")] * 2)]
)
def test_from_json_requires_list_of_uniquely_named_specs(spark, inbox, tmp_path, text):
    with pytest.raises(SpecError):
        ConfiguredSinks.from_json(spark, inbox.source, text, str(tmp_path))
