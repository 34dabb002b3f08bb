"""Capacity planning metrics for topics and sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import HOUR, SECOND, truncate_time
from spinledger.operators.netwin import KEY, keyed_rounds

CANDIDATE_KEYS = ("round_id", "player_id", KEY, "agent_id", "game_code")


def peak_rates(records: DataFrame) -> DataFrame:
    """Return mean and peak throughput per topic and hour, in messages and bytes per second."""
    size = F.zeroifnull(F.octet_length("msg_key")) + F.zeroifnull(
        F.octet_length("msg_value")
    )
    per_second_df = records.groupBy(
        "topic", truncate_time(F.col("log_time"), SECOND).alias("second")
    ).agg(
        F.count("*").alias("records"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("largest"),
    )
    return per_second_df.groupBy(
        "topic", truncate_time(F.col("second"), HOUR).alias("log_hour")
    ).agg(
        F.sum("records").alias("n_records"),
        (F.sum("records") / HOUR).alias("mean_per_second"),
        F.max("records").alias("peak_per_second"),
        (F.sum("bytes") / HOUR).alias("mean_bytes_per_second"),
        F.max("bytes").alias("peak_bytes_per_second"),
        F.max("largest").cast("bigint").alias("largest_record_bytes"),
    )


def evaluate_partition_keys(
    records: DataFrame,
    keys: Sequence[str] = CANDIDATE_KEYS,
    partition_counts: Sequence[int] = (6, 12, 24),
) -> DataFrame:
    """Return the best-case skew for each candidate message key and partition count.

    Records with the same key share a partition, so with any hash function the most frequent key's
    record count is a lower bound on the largest partition. `least_skew` is that bound as a multiple
    of the mean, and `useful_partitions` is the count beyond which more partitions no longer help.
    """
    rounds = keyed_rounds(records, "round_id", "agent_id")
    keys_df = rounds.select(*(F.col(key).cast("string") for key in keys))
    unpivoted_df = keys_df.unpivot([], list(keys), "key_field", "value").dropna()
    key_stats = (
        unpivoted_df.groupBy("key_field", "value")
        .count()
        .groupBy("key_field")
        .agg(
            F.sum("count").alias("n_records"),
            F.count("*").alias("n_keys"),
            F.max("count").alias("top_key_records"),
        )
        .withColumn(
            "useful_partitions", F.ceil(F.col("n_records") / F.col("top_key_records"))
        )
        .withColumn("n_partitions", F.explode(F.lit(list(partition_counts))))
    )
    top_key_load = F.col("top_key_records") * F.col("n_partitions") / F.col("n_records")
    return key_stats.withColumn("least_skew", F.greatest(top_key_load, F.lit(1.0)))
