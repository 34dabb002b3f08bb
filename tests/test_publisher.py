"""Tests for publishing, table polling, file ingestion and retry deduplication."""

import json
import os
import time
import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spinledger.operators.constraints import filter_valid_rounds
from spinledger.schema import ROUND_COLUMNS
from spinledger.sources.dataset import read_ledger
from spinledger.sources.kafka import KafkaTopic
from spinledger.sources.topics import SOURCE_POSITION_COLUMNS, FileTopic
from spinledger.streaming.publisher import (
    POLL_COLUMNS,
    PublishReport,
    backfill_topic,
    poll_table,
    publish_rounds,
    start_folder_ingest,
    open_publish_dead_letters,
)
from spinledger.streaming.retry_filter import RetryDeduplicator
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crash_after_writing, run_with_crash
from tests.support.messages import (
    START,
    make_round,
    as_json,
    make_envelope,
    message,
    record,
)
from tests.support.tables import make_table_df


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "log"), "topic")


def make_source_df(spark, *rounds):
    return make_table_df(
        spark, "settled_rounds", [r | {"row_seq": i * 10} for i, r in enumerate(rounds)]
    )


def test_invalid_rows_are_dead_lettered_and_counted(spark, tmp_path, topic):
    source = make_source_df(
        spark, make_round(), make_round(currency=None), make_round(net_win=math.inf)
    )
    dead_letters = open_publish_dead_letters(spark, str(tmp_path / "unsent"))
    assert publish_rounds(source, topic, dead_letters, "1") == PublishReport(
        sent=3, acked=1, failed=2
    )
    assert collect_sorted_rows(dead_letters.read(), "row_seq", "reason") == [
        (10, "null_field"),
        (20, "not_finite"),
    ]
    assert json.loads(topic.read().first().msg_value) == make_envelope(make_round())


def test_backfilled_topic_decodes_to_original_ledger(spark, sample_data, topic):
    rounds = read_ledger(spark, sample_data)
    backfill_topic(rounds, topic)
    assert collect_sorted_rows(
        filter_valid_rounds(topic.read()), *ROUND_COLUMNS
    ) == collect_sorted_rows(rounds)
    sizes = [
        row["count"] for row in topic.read().groupBy("partition_id").count().collect()
    ]
    assert len(sizes) == 6 and max(sizes) < 1.15 * min(sizes)


def test_polling_publishes_each_row_once_after_crash(spark, tmp_path):
    topic = FileTopic(spark, str(tmp_path), "polled", extra_columns=POLL_COLUMNS)
    rounds = [make_round()] * 5
    with crash_after_writing("polled"):
        poll_table(make_source_df(spark, *rounds[:2]), topic)
    full_source = make_source_df(spark, *rounds)
    assert [poll_table(full_source, topic, max_rows=2) for _ in range(3)] == [2, 1, 0]
    polls = collect_sorted_rows(topic.read(), "msg_key", "poll_no")
    assert polls == [(b"0", 1), (b"10", 1), (b"20", 2), (b"30", 2), (b"40", 3)]
    assert len(topic.writes()) == 3


def test_kafka_topic_persists_poll_cursor_in_journal(spark, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(
        KafkaTopic, "_send", lambda _, records: sent.extend(records.collect())
    )
    topic = KafkaTopic(spark, "broker.example:9092", "polled", journal=str(tmp_path))
    source = make_source_df(spark, *[make_round()] * 3)
    assert [poll_table(source, topic, max_rows=2) for _ in range(3)] == [2, 1, 0]
    assert sorted(row.key for row in sent) == [b"0", b"10", b"20"]
    with pytest.raises(ValueError, match="needs a journal"):
        poll_table(source, KafkaTopic(spark, "broker.example:9092", "polled"))


def test_database_rows_above_cursor_are_read_in_parallel(spark, database, topic):
    df = make_source_df(spark, *[make_round()] * 12)
    database.insert(df.toDF(*map(str.upper, df.columns)), "settled")
    source = database.read("settled", split_by="row_seq")
    incremental_df = database.read("settled", split_by="row_seq", above=70)
    assert (
        incremental_df.count()
        == incremental_df.select(F.spark_partition_id()).distinct().count()
        == 4
    )
    assert [poll_table(source, topic, max_rows=6) for _ in range(3)] == [6, 6, 0]


def test_ingest_publishes_each_file_once_and_fails_on_malformed_file(
    spark, tmp_path, topic, progress
):
    folder = tmp_path / "arrivals"
    folder.mkdir()

    def start():
        return start_folder_ingest(spark, str(folder), topic, progress)

    lines = [
        make_round(row_seq=1, game_code=' "é" '),
        make_round(row_seq=2, round_id=None, currency=""),
    ]
    for line in lines:
        (folder / f"{line['row_seq']}.jsonl").write_bytes(as_json(line))
        run_with_crash(start, "topic")
    # Simulate a truncated JSON line.
    (folder / "3.jsonl").write_text('{"row_seq": 3, "round')
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()

    records = topic.read().orderBy("log_time").collect()
    assert [json.loads(row.msg_value)["payload"] for row in records] == lines
    assert [row.msg_key for row in records] == [b"R-0-1", None]


def test_retry_extends_deduplication_window_across_batches(spark, tmp_path, inbox):
    def record_at(offset, minutes, round_id="a", micros=0):
        log_time = START + timedelta(minutes=minutes, microseconds=micros)
        return record(
            offset, message(round_id=round_id, net_win=offset), log_time=log_time
        )

    output_topic = FileTopic(
        spark, str(tmp_path), "clean", extra_columns=SOURCE_POSITION_COLUMNS
    )
    deduplicator = RetryDeduplicator(spark, inbox.source, output_topic, str(tmp_path))
    batches = [
        ([record_at(0, 0), record_at(1, 0), record_at(2, 9)], "clean"),
        ([record(3, None)], "recent"),
        (
            [record_at(4, 19), record_at(5, 20, "b"), record_at(6, 29, micros=1)],
            "recent",
        ),
    ]
    for records, crash_after in batches:
        inbox.add(records)
        run_with_crash(deduplicator.start, crash_after)
    retained_records = [record_at(0, 0), record_at(5, 20, "b"), record_at(6, 29)]
    expected = [
        (row["log_offset"], row["msg_key"], row["msg_value"])
        for row in retained_records
    ]
    assert (
        collect_sorted_rows(
            output_topic.read(), "source_offset", "msg_key", "msg_value"
        )
        == expected
    )


def test_file_with_old_modification_time_is_published(spark, tmp_path, topic, progress):
    (folder := tmp_path / "arrivals").mkdir()
    for row_seq, age in enumerate([timedelta(0), timedelta(days=30)]):
        (file := folder / f"{row_seq}.jsonl").write_bytes(
            as_json(make_round(row_seq=row_seq))
        )
        os.utime(file, (time.time() - age.total_seconds(),) * 2)
        start_folder_ingest(spark, str(folder), topic, progress).awaitTermination()
    assert topic.read().count() == 2
