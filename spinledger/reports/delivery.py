"""Producer-side delivery metrics: throughput, latency and message loss."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import (
    SECOND,
    truncate_time,
    interval_literal,
    micros_between,
)
from spinledger.operators.decode import decode_with_schema, decode_key
from spinledger.operators.joins import join_lookup
from spinledger.operators.ordered import OrderedGroups, running_sum
from spinledger.schema import round_fields

STATUSES = ("sent", "acked", "failed")
LATENCY_PERCENTILES = (50, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def filter_timestamped_events(deliveries: DataFrame) -> DataFrame:
    """Return sent, acked and failed events with a non-null `event_time`."""
    return deliveries.where(F.isnotnull("event_time") & F.col("status").isin(*STATUSES))


def _first_event_time(status: str) -> Column:
    return F.min(F.when(F.col("status") == status, F.col("event_time")))


def throughput(deliveries: DataFrame) -> DataFrame:
    """Return the ack count and running totals by status for each second that has an event."""
    events = (
        filter_timestamped_events(deliveries)
        .groupBy("send_id", "status")
        .agg(F.min("event_time").alias("at"))
    )
    per_second_df = events.groupBy(
        truncate_time(F.col("at"), SECOND).alias("second_start")
    ).agg(*(F.count_if(F.col("status") == status).alias(status) for status in STATUSES))
    totals = {f"{status}_total": running_sum(status) for status in STATUSES}
    history = OrderedGroups.of(per_second_df, [], ["second_start"]).with_running(
        **totals
    )
    return history.rows.select(
        "second_start", F.col("acked").alias("acks_per_second"), *totals
    )


def ack_latency(deliveries: DataFrame) -> DataFrame:
    """Return the approximate median and tail send-to-ack latency per worker."""
    latencies = (
        filter_timestamped_events(deliveries)
        .where(F.isnotnull("worker_id"))
        .groupBy("worker_id", "send_id")
        .agg(
            micros_between(_first_event_time("sent"), _first_event_time("acked")).alias(
                "latency"
            )
        )
        .where(F.col("latency") >= 0)
    )
    quantiles = [percent / 100 for percent in LATENCY_PERCENTILES]
    estimates = F.percentile_approx("latency", quantiles, _PERCENTILE_ACCURACY)
    return latencies.groupBy("worker_id").agg(
        F.count("*").alias("n_sends"),
        F.max("latency").alias("max_us"),
        *(
            estimates[i].alias(f"p{percent}_us")
            for i, percent in enumerate(LATENCY_PERCENTILES)
        ),
    )


def match_answers(
    events: DataFrame, timeout: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Match each send to its first outcome within `timeout`, preferring `acked` on ties.

    Expects `events` to be the output of `filter_timestamped_events`.
    """
    is_send = F.col("status") == "sent"
    sends = (
        events.where(is_send)
        .groupBy("send_id")
        .agg(F.min("event_time").alias("sent_at"))
    )
    sent_at = F.col("sent_at")
    within_timeout = F.col("event_time").between(
        sent_at, sent_at + interval_literal(timeout)
    )
    responded_at = F.least(_first_event_time("acked"), _first_event_time("failed"))
    outcome = F.when(responded_at.isNull(), "unanswered").when(
        responded_at == _first_event_time("acked"), "acked"
    )
    return (
        join_lookup(events, sends, ["send_id"])
        .where(within_timeout)
        .groupBy("send_id", "sent_at")
        .agg(
            outcome.otherwise("failed").alias("outcome"),
            micros_between(sent_at, responded_at).alias("latency_us"),
        )
    )


def loss_audit(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return rounds whose log record count differs from their acknowledged send count."""
    send_counts = (
        deliveries.where(F.isnotnull("round_id"))
        .groupBy("round_id", "send_id")
        .agg(F.bool_or(F.col("status") == "acked").alias("is_acked"))
        .groupBy("round_id")
        .agg(F.count("*").alias("n_sends"), F.count_if("is_acked").alias("n_acked"))
    )
    log_counts = (
        decode_key(decode_with_schema(records, round_fields("round_id")))
        .groupBy(F.coalesce("round_id", "key_text").alias("round_id"))
        .agg(F.count("*").alias("n_logged"))
    )
    n_logged = F.col("n_logged")
    finding = (
        F.when(n_logged < F.col("n_acked"), "lost")
        .when(n_logged > F.col("n_sends"), "doubled")
        .otherwise("unconfirmed")
    )
    return (
        send_counts.join(log_counts, "round_id", "left")
        .withColumn("n_logged", F.zeroifnull(n_logged))
        .where(n_logged != F.col("n_acked"))
        .withColumn("finding", finding)
    )
