"""Jobs that publish rounds to topics and route records between topics."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.times import time_literal, utc_now
from spinledger.operators.decode import (
    decode_with_schema,
    decode_key,
    decode_schemaless,
)
from spinledger.operators.positions import compact_log
from spinledger.operators.transforms import route_records
from spinledger.plans.run import JobRun
from spinledger.reports.consumers import latest_commits
from spinledger.reports.messages import with_embedded_schema
from spinledger.schema import PARTITION_COLUMNS, ROUND_COLUMNS, ROUND_KEY, round_fields
from spinledger.sources.dataset import read_table
from spinledger.sources.retention import RetainedLog
from spinledger.sources.topics import SOURCE_POSITION_COLUMNS
from spinledger.streaming import publisher
from spinledger.streaming.retry_filter import RetryDeduplicator

SIDE_TOPIC_PATTERN = "(?:partner|trial)_(.+)"
SIDE_TOPIC_NAME = "side_$1"
RETENTION = timedelta(hours=24)


def round_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish settled rounds as self-describing messages and read them back.

    Messages are keyed by round id and embed their schema, so no schema registry is needed. Rows
    with a null or a non-finite amount go to a dead-letter table with the rejection reason.
    """
    run = JobRun(spark, data_dir, "round_publish")
    topic = run.topic()
    dead_letters = publisher.open_publish_dead_letters(spark, run.path("unsent"))
    publisher.publish_rounds(
        run.table("settled_rounds"), topic, dead_letters, "publish"
    )
    messages = decode_with_schema(with_embedded_schema(decode_key(topic.read())))
    return messages.select(
        "partition_id",
        "log_offset",
        "key_text",
        "schema_name",
        "declared",
        *ROUND_COLUMNS,
    )


def ledger_backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the ledger and read its messages back.

    This allows the other sinks to be rebuilt after a topic is reset or its records expire. The job
    fails unless the topic's record count matches the ledger's row count.
    """
    run = JobRun(spark, data_dir, "ledger_backfill")
    topic = run.topic()
    publisher.backfill_topic(run.table("ledger_rounds"), topic)
    return decode_with_schema(decode_key(topic.read())).select(
        "key_text", *ROUND_COLUMNS
    )


def source_table_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source table to a topic in two cursor-based polls and return the records.

    This suits servers that can only write to their database. Every row is published once, even if
    it is incomplete, leaving validation to the sinks.
    """
    run = JobRun(spark, data_dir, "table_poll")
    source = run.table("settled_rounds")
    topic = run.topic(extra_columns=publisher.POLL_COLUMNS)
    first_poll_size = math.ceil(source.count() / 2)
    for max_rows in (first_poll_size, None):
        publisher.poll_table(source, topic, max_rows)
    records = decode_schemaless(decode_with_schema(decode_key(topic.read())))
    return records.select(
        F.col("key_text").cast("bigint").alias("row_seq"),
        "poll_no",
        F.size("payload").alias("n_members"),
        *ROUND_COLUMNS,
    )


def topic_pattern_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the partner and trial topics to side topics, leaving keys and values unchanged.

    This allows several topics to be merged without deserializing. Each record keeps its source
    position, and the SHA-256 digests let callers verify that its bytes are unchanged.
    """
    run = JobRun(spark, data_dir, "topic_reroute")
    routed = route_records(run.table("round_log"), SIDE_TOPIC_PATTERN, SIDE_TOPIC_NAME)
    return run.export(routed, "log", folder_by=["topic"]).select(
        F.col("source_topic").alias("topic"),
        "partition_id",
        "log_offset",
        F.col("topic").alias("new_topic"),
        F.sha2("msg_key", 256).alias("key_sha256"),
        F.sha2("msg_value", 256).alias("value_sha256"),
    )


def topic_compacted_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate log compaction: return the latest record per key, unless it is a tombstone.

    A new consumer of a compacted topic sees only these records. Keys are compared as bytes within
    each partition, and records with a null key are excluded.
    """
    hashed_records = read_table(spark, data_dir, "round_log").withColumns(
        {name: F.sha2(name, 256) for name in ("msg_key", "msg_value")}
    )
    return compact_log(hashed_records).withColumnsRenamed(
        {"msg_key": "key_sha256", "msg_value": "value_sha256"}
    )


def stream_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate publisher retries into a new topic and return its records' source positions.

    A record is a retry if its round was seen in the previous ten minutes. Downstream consumers,
    such as the net win totals, then count each round once.
    """
    run = JobRun(spark, data_dir, "retry_dedup")
    log = run.log(in_order=True)
    deduped_topic = run.topic("slot_rounds_clean", SOURCE_POSITION_COLUMNS)
    run.drain(log, RetryDeduplicator(spark, log, deduped_topic, run.home).start)
    return decode_with_schema(deduped_topic.read(), round_fields(ROUND_KEY)).select(
        F.col("source_partition").alias("partition_id"),
        F.col("source_offset").alias("log_offset"),
        ROUND_KEY,
        F.col("source_time").alias("log_time"),
    )


def log_retention_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a stored copy of the log and return a summary per partition.

    Recent and unread records are retained, so space is reclaimed without any consumer losing data.
    A partition is trimmed only below its slowest consumer's committed offset, and not at all if
    any of its consumers has no committed offset.
    """
    run = JobRun(spark, data_dir, "log_retention")
    records = run.table("round_log")
    log_copy = RetainedLog(spark, run.path("log"))
    as_of = records.agg(F.max("log_time")).first()[0] or utc_now()
    is_recent = F.col("log_time") > time_literal(as_of - RETENTION)
    log_copy.append(records.where(~is_recent), "earlier_days")
    log_copy.append(records.where(is_recent), "last_day")
    removed_counts = log_copy.trim(
        latest_commits(run.table("offset_commits")), RETENTION, as_of
    )
    retained_stats = log_copy.partitions()
    return retained_stats.join(removed_counts, list(PARTITION_COLUMNS), "left").select(
        *PARTITION_COLUMNS,
        F.zeroifnull("n_removed").alias("n_removed"),
        *retained_stats.drop(*PARTITION_COLUMNS).columns,
    )
