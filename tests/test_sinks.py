"""Tests for sink fan-out from a single log, config-driven sinks, and resets."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spinledger.operators.steps import build_steps, transform_messages
from spinledger.plans.sinks.jobs import connector_spec_run, sink_status_report
from spinledger.schema import ROUND_TOPIC
from spinledger.sources.base import Batching
from spinledger.sources.ledger import MissingLedgerError
from spinledger.sources.replay import Replay
from spinledger.streaming.connectors import ConfiguredSinks
from spinledger.streaming.fan_out import RoundPipeline, RoundSinks
from spinledger.streaming.ledger_sink import start_routing_sink
from spinledger.streaming.mirror import LogMirror
from spinledger.workspace import unique_name
from tests.support.awkward import make_sink_spec
from tests.support.by_hand import find_first_error, extract_payload
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.crashes import crash_after_writing, run_with_crash
from tests.support.messages import CASES, START, make_round, record, round_records
from tests.support.tables import make_table_df, read_rows, write_data_dir

RECORDS = round_records(
    [make_round(round_id=round_id, net_win=15) for round_id in "aab"]
)


def test_failed_sink_does_not_block_other_sinks(spark, tmp_path, inbox, ledger):
    inbox.add(RECORDS)
    sinks = RoundSinks(spark, inbox.source, ledger, str(tmp_path))
    with crash_after_writing("rounds"):
        sinks.jobs.start().wait().raise_on_failure()
    assert sinks.jobs.states() == {
        "ledger": "FAILED",
        "risk": "STOPPED",
        "netwin": "STOPPED",
    }

    sinks.jobs.restart("ledger").wait().raise_on_failure()
    assert collect_sorted_rows(sinks.by_player()) == [
        ("ledger", 7, 2, 10),
        ("netwin", 7, 1, 15),
        ("risk", 7, 2, 10),
    ]
    status_rows = collect_sorted_rows(
        sinks.jobs.status(), "sink", "n_rows", "n_restarts", F.isnull("last_error")
    )
    assert status_rows == [
        ("ledger", 3, 1, False),
        ("netwin", 3, 0, True),
        ("risk", 3, 0, True),
    ]


def test_lagging_ledger_sink_catches_up_in_bounded_batches(spark, tmp_path, ledger):
    records_df = make_table_df(
        spark,
        "round_log",
        round_records(make_round(round_id=round_id) for round_id in "abcdef"),
    )
    replay = Replay(
        records_df.coalesce(1),
        F.col("log_offset"),
        str(tmp_path / "log"),
        segment_rows=2,
    )
    assert len(list(replay.deliveries())) == 3
    status_df = (
        RoundSinks(spark, replay, ledger, str(tmp_path))
        .jobs.start("ledger")
        .wait()
        .status()
    )
    assert collect_sorted_rows(
        status_df.where("sink = 'ledger'"), "n_batches", "n_written"
    ) == [(3, 6)]


def test_routing_sink_uses_topic_list_and_table_name_template(
    inbox, ledger, progress, dead_letters
):
    def start_query(topics=(ROUND_TOPIC,)):
        ledgers = {f"copy_{ROUND_TOPIC}": ledger}
        return start_routing_sink(
            inbox.source, topics, ledgers, progress, "copy_${topic}", dead_letters
        )

    inbox.add([RECORDS[0], RECORDS[2] | {"topic": "other"}, record(3, None)])
    run_with_crash(start_query, "rounds")
    assert collect_sorted_rows(ledger.read(), "round_id") == [("a",)]
    assert collect_sorted_rows(dead_letters.read(), "log_offset", "reason") == [
        (3, "tombstone")
    ]
    with pytest.raises(MissingLedgerError, match="copy_other"):
        start_query([ROUND_TOPIC, "other"])


def reference_transform(steps, topic, payload):
    for kind, field_name, arg in steps:
        if kind == "include":
            payload = {
                key: value for key, value in payload.items() if key in arg.split(",")
            }
        elif kind == "filter" and payload.get(field_name) != arg:
            return topic, {}
        elif kind == "route":
            topic = arg
        elif kind != "filter" and field_name in payload:
            value = payload.pop(field_name)
            payload |= {"drop": {}, "rename": {arg: value}, "mask": {field_name: arg}}[
                kind
            ]
    return topic, payload


def reference_field_stats(data_dir, rejected_specs):
    values_by_field = defaultdict(list)
    for config in read_rows(data_dir, "connector_specs"):
        if config["spec_name"] in rejected_specs:
            continue
        steps = [tuple(step.values()) for step in config["transforms"] or ()]
        topics = {topic.strip() for topic in config["topics"].split(",")}
        target_format = (
            "${topic}" if config["target_format"] is None else config["target_format"]
        )
        for row in read_rows(data_dir, "round_log"):
            if row["topic"] in topics and (
                payload := extract_payload(row["msg_value"])
            ):
                topic, payload = reference_transform(steps, row["topic"], payload)
                target = target_format.replace("${topic}", topic)
                for field_name, value in payload.items():
                    values_by_field[config["spec_name"], target, field_name].append(
                        value
                    )
    for key, values in values_by_field.items():
        numbers = [float(value) for value in values if type(value) in (int, float)]
        distinct_strings = {value for value in values if isinstance(value, str)}
        total = sum(numbers) if numbers else None
        yield *key, len(values) - values.count(None), len(distinct_strings), total


@pytest.mark.parametrize(
    ("folder", "refused"),
    [
        ("sample_data", {"mistyped_step"}),
        ("awkward_data", {"misspelt", "incomplete", "null step"}),
    ],
)
def test_configured_sink_output_matches_python_reference(
    spark, request, folder, refused
):
    data_dir = request.getfixturevalue(folder)
    expected = reference_field_stats(data_dir, refused)
    assert_same_rows(connector_spec_run(spark, data_dir).collect(), expected)


def test_status_report_shows_throughput_for_running_jobs_and_errors_for_failed_jobs(
    spark, tmp_path
):
    specs = [
        make_sink_spec("copy", ROUND_TOPIC, None),
        make_sink_spec("bad", ROUND_TOPIC, None, ("route", None, None)),
    ]
    data_dir = write_data_dir(tmp_path, round_log=RECORDS, connector_specs=specs)
    bad_status, copy_status = (
        sink_status_report(spark, data_dir).orderBy("sink").collect()
    )
    assert (bad_status.state, bad_status.rows_per_second) == (
        "FAILED",
        None,
    ) and "needs arg" in bad_status.last_error
    assert (
        copy_status.state,
        copy_status.n_batches,
        copy_status.n_rows,
        copy_status.last_error,
    ) == ("RUNNING", 2, 3, None)
    assert copy_status.rows_per_second == pytest.approx(
        3000 / (2 * copy_status.mean_batch_ms)
    )
    assert copy_status.meets_target is False


def test_job_with_custom_step_can_be_stopped_and_restarted_by_name(
    spark, tmp_path, inbox
):
    def keep_even_offsets(df):
        return df.where("log_offset % 2 = 0")

    configs = [
        make_sink_spec("all", ROUND_TOPIC, None),
        make_sink_spec("even", ROUND_TOPIC, None),
    ]
    configs[1]["transforms"] = [keep_even_offsets]
    batching = Batching(flush_interval=timedelta(milliseconds=100))
    sinks = ConfiguredSinks(spark, inbox.source, configs, str(tmp_path), batching)

    def ingest_and_count(records):
        inbox.add(records)
        for query in spark.streams.active:
            query.processAllAvailable()
        return dict(sinks.read().groupBy("spec_name").count().collect())

    try:
        sinks.jobs.start()
        assert ingest_and_count(RECORDS[:2]) == {"all": 2, "even": 1}
        assert sinks.jobs.stop("even").states() == {"all": "RUNNING", "even": "STOPPED"}
        assert ingest_and_count(RECORDS[2:]) == {"all": 3, "even": 1}
        sinks.jobs.restart("even")
        assert ingest_and_count([]) == {"all": 3, "even": 2}
    finally:
        sinks.jobs.stop()


def test_transform_steps_modify_payloads_and_preserve_validation_errors(spark):
    records = [
        record(offset, value) for offset, (value, _) in enumerate(CASES.values())
    ]
    steps = build_steps(
        [{"kind": "mask", "field_name": "device_kind", "arg": 'a "mask"'}]
    )
    transformed_df = transform_messages(
        make_table_df(spark, "round_log", records), steps
    ).orderBy("log_offset")
    for row, (value, expected_error) in zip(
        transformed_df.collect(), CASES.values(), strict=True
    ):
        expected_payload = extract_payload(value)
        if expected_payload and "device_kind" in expected_payload:
            expected_payload["device_kind"] = 'a "mask"'
        assert (extract_payload(row.msg_value), find_first_error(row.msg_value)) == (
            expected_payload,
            expected_error,
        )


def test_mirror_reset_stops_query_and_replays_from_timestamp_or_earliest(
    spark, tmp_path, inbox
):
    out_of_order = record(3, None, log_time=START)
    inbox.add([*RECORDS, out_of_order, record(0, None, partition_id=1)])
    mirror = LogMirror(spark, inbox.source, str(tmp_path / "mirror"))
    query = mirror.start(Batching(flush_interval=timedelta(seconds=1)))
    query.processAllAvailable()

    mirror.reset(start_at=RECORDS[2]["log_time"])
    assert not query.isActive and mirror.read().isEmpty()
    assert [path.name for path in (tmp_path / "mirror").glob("*/*")] == ["starts"]
    mirror.start().awaitTermination()
    assert collect_sorted_rows(mirror.read(), "partition_id", "log_offset") == [
        (0, 2),
        (0, 3),
    ]

    mirror.reset()
    mirror.start().awaitTermination()
    assert collect_sorted_rows(mirror.read()) == collect_sorted_rows(
        inbox.source.read()
    )


def test_pipeline_reset_clears_topic_checkpoints_totals_and_optionally_targets(
    spark, tmp_path
):
    pipeline = RoundPipeline(spark, str(tmp_path), unique_name("flow"))
    pipeline.topic.refill(make_table_df(spark, "round_log", RECORDS[1:]), "first")
    pipeline.catch_up()
    assert collect_sorted_rows(pipeline.topic.read(), "log_offset", "msg_key") == [
        (0, b"a"),
        (1, b"b"),
    ]

    assert pipeline.reset() == pipeline.reset() == []
    assert not [path for path in (tmp_path / "stream").rglob("*") if path.is_file()]
    assert collect_sorted_rows(pipeline.sinks.by_player(), "sink", "n_entries") == [
        ("ledger", 2),
        ("risk", 2),
    ]

    assert pipeline.reset(empty_targets=True) == []
    assert pipeline.sinks.by_player().isEmpty()
    pipeline.topic.refill(make_table_df(spark, "round_log", RECORDS[:1]), "second")
    pipeline.catch_up()
    assert (
        collect_sorted_rows(pipeline.sinks.by_player(), "n_entries", "net")
        == [(1, 5)] * 3
    )
