"""Tests for batch ordering, size- and time-based flushing, and streaming job metrics."""

import time
from datetime import timedelta
from functools import partial
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spinledger.schema import ROUND_TOPIC
from spinledger.sources.base import Batching
from spinledger.sources.topics import SOURCE_POSITION_COLUMNS, FileTopic
from spinledger.streaming.connectors import ConfiguredSinks
from spinledger.streaming.figures import observe_metrics
from spinledger.streaming.flushing import FlushedCopy, FlushRule, FlushWatcher
from spinledger.streaming.in_order import start_ordered_sink
from spinledger.streaming.jobs import JobGroup
from spinledger.streaming.per_record import NetwinAlerts
from spinledger.streaming.retry import RetryPolicy
from spinledger.streaming.retry_filter import RetryDeduplicator
from spinledger.streaming.risk_sink import start_risk_sink
from spinledger.streaming.runner import start_sink
from tests.support.awkward import make_sink_spec
from tests.support.compare import collect_sorted_rows
from tests.support.messages import START, message, record
from tests.support.tables import InputFolder


def records(*offsets, **overrides):
    return [record(offset, message(), **overrides) for offset in offsets]


def test_ordered_sink_writes_backlog_in_log_order_and_resumes_after_crash(
    spark, tmp_path
):
    inbox = InputFolder(spark, tmp_path / "a log 100%")
    offsets_by_batch = {}
    inbox.add(records(*range(31, 60, 2)))
    inbox.add(records(*range(30, 60, 2)) + records(*range(30), log_time=START))

    def write_batch(batch_df, label):
        is_replay = label in offsets_by_batch
        offsets_by_batch[label] = sorted(row.log_offset for row in batch_df.collect())
        if len(offsets_by_batch) == 3 and not is_replay:
            raise RuntimeError("staged crash")
        assert label == list(offsets_by_batch)[-1]

    def run_sink(max_rows):
        batching = Batching(max_rows=max_rows)
        start_ordered_sink(
            inbox.source, write_batch, str(tmp_path / "p"), batching
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="staged crash"):
        run_sink(max_rows=10)
    run_sink(max_rows=25)
    assert list(offsets_by_batch.values()) == [
        list(range(start, start + 10)) for start in range(0, 60, 10)
    ]


@pytest.mark.parametrize("job", ["alerts", "retry filter"])
def test_out_of_order_record_fails_query(spark, tmp_path, inbox, job):
    clean_topic = FileTopic(
        spark, str(tmp_path), "clean", extra_columns=SOURCE_POSITION_COLUMNS
    )
    start_query = {
        "alerts": NetwinAlerts(spark, inbox.source, str(tmp_path)),
        "retry filter": RetryDeduplicator(
            spark, inbox.source, clean_topic, str(tmp_path)
        ),
    }[job].start
    inbox.add(records(5))
    start_query().awaitTermination()
    inbox.add(records(4, 6))
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        start_query().awaitTermination()


def test_flush_waits_for_size_or_time_threshold(spark, tmp_path, inbox):
    def make_copy_job(max_delay):
        return FlushedCopy(spark, str(tmp_path / "copy"), FlushRule(3, max_delay))

    long_delay_job = make_copy_job(timedelta(hours=1))
    progress = str(tmp_path / "progress")
    with long_delay_job.watch(inbox.source, progress) as sink:
        inbox.add(records(0, 1))
        time.sleep(2)
        assert not long_delay_job.writes()
        inbox.add(records(2))
        sink.await_flushed()

    inbox.add(records(3))
    inbox.add(records(4))
    with make_copy_job(timedelta(seconds=0.1)).watch(
        inbox.source, progress, Batching(max_bytes=1)
    ) as sink:
        sink.await_flushed()
    assert collect_sorted_rows(
        long_delay_job.read(), "log_offset", "flush_no", "flush_reason"
    ) == [
        (0, 1, "size"),
        (1, 1, "size"),
        (2, 1, "size"),
        (3, 2, "time"),
        (4, 3, "time"),
    ]


def test_stop_waits_for_in_flight_flush_to_commit(inbox, progress):
    write_started, batch_counts = Event(), []

    def write_slowly(batch_df, label):
        write_started.set()
        time.sleep(0.5)
        batch_counts.append(batch_df.count())

    start_query = partial(start_sink, inbox.source.stream(), write_slowly, progress)
    inbox.add(records(0))
    with FlushWatcher(inbox.source, start_query, FlushRule(min_rows=1)):
        assert write_started.wait(60)
    start_query().awaitTermination()
    assert batch_counts == [1]


def test_metrics_persist_beyond_progress_retention_and_across_restarts(
    spark, inbox, progress
):
    for offset in range(110):
        inbox.add(records(offset))
    observed_df = observe_metrics(
        inbox.source.stream(Batching(max_bytes=1)), n_rows=F.count("*")
    )
    start_query = partial(
        start_sink, observed_df, lambda batch_df, _: batch_df.collect(), progress
    )
    for _ in range(2):
        status = JobGroup(spark, {"copy": start_query}).start().wait().status()
        assert collect_sorted_rows(status, "n_batches", "n_rows") == [(110, 110)]


def test_running_sinks_report_metrics_for_subscribed_topics(spark, tmp_path, inbox):
    inbox.add([*records(0, 1, 2, 3), record(4, None), *records(0, topic="small")])
    configs = [
        make_sink_spec("large", ROUND_TOPIC, None),
        make_sink_spec("small", "small", None),
    ]
    batching = Batching(flush_interval=timedelta(milliseconds=100))
    jobs = ConfiguredSinks(spark, inbox.source, configs, str(tmp_path), batching).jobs
    try:
        status = collect_sorted_rows(
            jobs.start().catch_up().status(), "sink", "state", "n_rows", "n_written"
        )
    finally:
        jobs.stop()
    assert status == [("large", "RUNNING", 5, 4), ("small", "RUNNING", 1, 1)]


def test_write_retries_are_counted(spark, inbox, progress):
    store = Mock(**{"upsert.side_effect": [ConnectionError("staged failure"), True]})
    inbox.add(records(0, 1))
    start_query = partial(
        start_risk_sink, inbox.source, store, None, progress, retry=RetryPolicy(1, 0)
    )
    status = JobGroup(spark, {"risk": start_query}).start().wait().status()
    assert collect_sorted_rows(
        status, "state", "n_rows", "n_retries", "n_restarts"
    ) == [("STOPPED", 2, 1, 0)]
