"""Monitoring jobs for the publisher, the log and its consumers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from spinledger.models.forecast import backtest_last_week
from spinledger.plans.run import JobRun
from spinledger.reports import capacity, consumers, delivery, log_health
from spinledger.reports.flush_batches import FlushPolicy, flush_batches
from spinledger.sources.dataset import read_ledger, read_round_topic, read_table
from spinledger.streaming.hourly import ERROR_RATE_KEY, hourly_error_rates
from spinledger.streaming.live_table import LiveTable
from spinledger.streaming.regrouping import SEND_EVENT_SCHEMA, send_outcome_table

# One policy tuned for throughput and one for low latency.
FLUSH_POLICIES = (
    FlushPolicy(max_rows=2000, delay=timedelta(seconds=60)),
    FlushPolicy(max_rows=20, delay=timedelta(milliseconds=100)),
)


def _read_log_and_commits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "round_log"), read_table(
        spark, data_dir, "offset_commits"
    )


def topic_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start offset, end offset and size of each topic partition.

    Use this as a first check that messages are arriving. `end_offset` is the next offset to be
    written; offset gaps make `n_records` smaller than the offset range.
    """
    return log_health.end_offsets(read_table(spark, data_dir, "round_log"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the hot keys that cause it.

    Adding sink tasks doesn't help a partition that is overloaded by hot keys. `ratio_to_mean`
    compares each partition with the mean for its topic.
    """
    return log_health.partition_skew(read_table(spark, data_dir, "round_log"))


def topic_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak throughput that sinks must sustain, per topic and hour.

    Sinks fall behind in the busiest second, which an hourly mean hides. Use the maximum record size
    to set buffer sizes and packet limits.
    """
    return capacity.peak_rates(read_table(spark, data_dir, "round_log"))


def partition_key_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how evenly each candidate message key would distribute rounds over more partitions.

    Run this before re-keying a topic or adding partitions, to check whether the most frequent key
    would cancel out the benefit.
    """
    return capacity.evaluate_partition_keys(read_round_topic(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, where records were deleted or never copied.

    Returns one row per gap, with the surrounding timestamps to help identify the outage or cleanup
    that caused it.
    """
    return log_health.offset_gaps(read_table(spark, data_dir, "round_log"))


def round_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how late rounds arrive in the log, per topic and hour.

    This shows how long late data keeps changing hourly aggregates. The `ahead` bucket indicates
    clock skew on a game server.
    """
    return log_health.lateness_profile(read_table(spark, data_dir, "round_log"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot player-game keys that could overload a partition after re-keying.

    Every key with at least 0.2% of the counted records is reported, with an approximate record
    count.
    """
    return log_health.hot_keys(read_round_topic(spark, data_dir))


def sink_flush_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each partition's write batches under two flush policies.

    This shows whether the size limit or the time limit triggers flushes under real traffic, and
    therefore which one is worth tuning.
    """
    return flush_batches(read_table(spark, data_dir, "round_log"), FLUSH_POLICIES)


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each topic's hourly error rate in a streaming query and return the final table.

    Dead-lettering keeps the sinks running when a publisher breaks, which can hide the failure. It
    shows up here as a spike, along with the most frequent error.
    """
    run = JobRun(spark, data_dir, "error_rates")
    log = run.log(topics=None)
    table = LiveTable(hourly_error_rates(log.stream()), ERROR_RATE_KEY, run.home)
    run.drain(log, table.start)
    return table.read()


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's current lag for every partition of the topics it reads.

    Uses the latest commit, even if it is an offset rewind. `n_unread` counts actual records, so
    offset gaps make it smaller than `offset_lag`.
    """
    return consumers.current_lag(*_read_log_and_commits(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag at every commit and flag offset rewinds.

    This shows when a consumer fell behind and whether it caught up. A rewind means that records
    were reprocessed.
    """
    return consumers.lag_history(*_read_log_and_commits(spark, data_dir))


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a consumer made no progress despite having a backlog.

    A hung consumer can still keep committing. A stall is 30 minutes at the same offset with a
    record pending; an idle partition is not a stall.
    """
    return consumers.find_stalls(*_read_log_and_commits(spark, data_dir))


def consumer_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between a record's arrival and its commit, per consumer and hour.

    This measures the staleness of each sink's target in seconds rather than offsets. Records that
    are not yet committed count as pending.
    """
    return consumers.commit_delays(*_read_log_and_commits(spark, data_dir))


def delivery_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publisher's acknowledgements per second, with running totals per outcome.

    A widening gap between sends and responses means that the publisher's buffer is filling up.
    Duplicate events are counted once.
    """
    return delivery.throughput(read_table(spark, data_dir, "delivery_log"))


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail acknowledgement latency for each publisher worker.

    One slow worker suggests a problem with its host; if all are slow, suspect the log. Percentiles
    are approximate, while the count and the maximum are exact.
    """
    return delivery.ack_latency(read_table(spark, data_dir, "delivery_log"))


def delivery_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rounds that were lost, duplicated or logged without an acknowledgement.

    The publisher trades delivery guarantees for speed. This audit measures the impact by listing
    rounds whose record count in the log differs from their number of acknowledged sends.
    """
    deliveries = read_table(spark, data_dir, "delivery_log")
    return delivery.loss_audit(deliveries, read_round_topic(spark, data_dir))


def stream_ack_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sends to their responses in a streaming query and return the final outcomes.

    A send with no response within a minute is marked `unanswered`, and its round may be lost.
    Late-arriving events correct the outcome.
    """
    run = JobRun(spark, data_dir, "ack_matching")
    deliveries = run.feed("delivery_log", schema=SEND_EVENT_SCHEMA)
    outcomes = send_outcome_table(deliveries.stream(), run.home)
    run.drain(deliveries, outcomes.start)
    return outcomes.read()


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of rounds per game and hour against the last week's actuals.

    The forecast supports capacity planning for the sinks. It uses only earlier weeks, so the
    comparison measures out-of-sample accuracy.
    """
    return backtest_last_week(read_ledger(spark, data_dir))
