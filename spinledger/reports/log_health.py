"""Log health reports: offset ranges, partition skew, offset gaps and late arrivals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.conditions import first_matching_name
from spinledger.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    truncate_time,
    parse_round_time,
    second_index,
)
from spinledger.operators.decode import decode_with_schema
from spinledger.operators.netwin import KEY, keyed_rounds
from spinledger.operators.ordered import OrderedGroups, previous_row
from spinledger.schema import PARTITION_COLUMNS, POSITION_COLUMNS, round_fields
from spinledger.workspace import reliable_checkpoint

_SKETCH_SHARDS = 64


def end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's start offset, exclusive end offset, counts and latest log time."""
    return records.groupBy(*PARTITION_COLUMNS).agg(
        F.min("log_offset").alias("start_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
        F.count("*").alias("n_records"),
        F.count_if(F.isnull("msg_value")).alias("n_tombstones"),
        F.max("log_time").alias("last_time"),
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Return each partition's record count relative to the topic mean, and its key cardinality."""
    key_counts = records.groupBy(*PARTITION_COLUMNS, "msg_key").count()
    keyed_count = F.when(F.isnotnull("msg_key"), F.col("count")).otherwise(0)
    partition_stats = key_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("n_records"),
        F.count("msg_key").alias("n_keys"),
        F.sum(F.col("count") - keyed_count).alias("n_null_keys"),
        F.max(keyed_count).alias("top_key_records"),
    )
    topic_mean = F.avg("n_records").over(Window.partitionBy("topic"))
    return partition_stats.withColumn("ratio_to_mean", F.col("n_records") / topic_mean)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return one row per offset gap in a partition, with the timestamps of the adjacent records."""
    order = ["log_offset"]
    history = OrderedGroups.of(
        records.select(*POSITION_COLUMNS, "log_time"), PARTITION_COLUMNS, order
    )
    lagged_df = history.with_running(before=previous_row(order, "log_time")).rows
    return lagged_df.select(
        *PARTITION_COLUMNS,
        (F.col("before.log_offset") + 1).alias("first_missing"),
        (F.col("log_offset") - 1).alias("last_missing"),
        (F.col("log_offset") - F.col("before.log_offset") - 1).alias("n_missing"),
        F.col("before.log_time").alias("time_before"),
        F.col("log_time").alias("time_after"),
    ).where(F.col("n_missing") > 0)


def lateness_profile(records: DataFrame) -> DataFrame:
    """Count rounds in each arrival delay bucket, per topic and log hour."""
    event_time = parse_round_time(F.col("round_time"))
    delays = decode_with_schema(records, round_fields("round_time")).select(
        "topic",
        truncate_time(F.col("log_time"), HOUR).alias("log_hour"),
        (second_index(F.col("log_time")) - second_index(event_time)).alias("delay"),
    )
    delay = F.col("delay")
    delay_bucket = first_matching_name(
        {
            "ahead": delay < 0,
            "under_minute": delay < MINUTE,
            "under_hour": delay < HOUR,
            "under_day": delay < DAY,
            "older": delay >= DAY,
        }
    )
    bucket_stats = (
        delays.where(delay.isNotNull())
        .groupBy("topic", "log_hour", delay_bucket.alias("band"))
        .agg(F.count("*").alias("n_records"), F.max(delay).alias("max_delay_s"))
    )
    hourly_total = F.sum("n_records").over(Window.partitionBy("topic", "log_hour"))
    return bucket_stats.withColumn("hour_share", F.col("n_records") / hourly_total)


def hot_keys(records: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all player-game keys with at least `share` of the rounds, and none below `share / 2`.

    Each task builds a frequent-items sketch to avoid shuffling the keys themselves. The sketches
    are sized to keep the error below `share / 4`.
    """
    top_k = math.ceil(8 / share)
    shards = reliable_checkpoint(
        keyed_rounds(records)
        .groupBy((F.spark_partition_id() % _SKETCH_SHARDS).alias("shard"))
        .agg(
            F.count("*").alias("n_records"),
            F.expr(f"approx_top_k({KEY}, {top_k}, {5 * top_k})").alias("heavy"),
        )
    )
    return (
        shards.select(F.inline("heavy").alias(KEY, "estimate"))
        .groupBy(KEY)
        .agg(F.sum("estimate").alias("est_records"))
        .withColumn("n_total", shards.agg(F.sum("n_records")).scalar())
        .where(F.col("est_records") >= 0.75 * share * F.col("n_total"))
    )
