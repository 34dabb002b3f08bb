"""Hourly aggregations over a log, designed to be materialized as a `LiveTable`.

They use no watermark. Their state is one row per hour and game or topic, so late-arriving records
can always update their hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.conditions import first_matching_name
from spinledger.functions.times import HOUR, truncate_time
from spinledger.operators.constraints import (
    FAULTS,
    filter_valid_rounds,
    validate_records,
)
from spinledger.reports.payouts import rtp_drift

RTP_KEY = ("game_code", "hour_start")
ERROR_RATE_KEY = ("topic", "log_hour")


def hourly_rtp(records: DataFrame) -> DataFrame:
    """Compute return to player (RTP) over valid rounds, per game and hour of `round_time`."""
    rounds = filter_valid_rounds(records).withColumn(
        "hour_start", truncate_time(F.col("round_time"), HOUR)
    )
    return rtp_drift(rounds, RTP_KEY)


def hourly_error_rates(records: DataFrame) -> DataFrame:
    """Compute the error rate and most frequent error per topic and hour of `log_time`."""
    counts = (
        validate_records(records)
        .groupBy("topic", truncate_time(F.col("log_time"), HOUR).alias("log_hour"))
        .agg(
            F.count("*").alias("n_records"),
            F.count("fault").alias("n_faulty"),
            *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        )
    )
    max_fault_count = F.greatest(*FAULTS, F.lit(1))
    return counts.select(
        *ERROR_RATE_KEY,
        "n_records",
        "n_faulty",
        (F.col("n_faulty") / F.col("n_records")).alias("fault_share"),
        first_matching_name(
            {fault: F.col(fault) == max_fault_count for fault in sorted(FAULTS)}
        ).alias("top_fault"),
    )
