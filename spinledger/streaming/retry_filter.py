"""Deduplicate publisher retries in a topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.times import truncate_time, interval_literal
from spinledger.operators.decode import decode_with_schema
from spinledger.operators.frames import union_all
from spinledger.operators.joins import join_lookup
from spinledger.schema import LOG_COLUMNS, LOG_ORDER, ROUND_KEY, round_fields
from spinledger.sources.base import CATCH_UP, Batching, Source, Topic
from spinledger.sources.tables import AppendTable
from spinledger.sources.topics import with_source_position
from spinledger.streaming.in_order import validate_batch_order, start_ordered_sink
from spinledger.workspace import reliable_checkpoint


class RetryDeduplicator:
    """Drops records logged within `dedup_window` of the previous record for the same round.

    Each retry resets the window, and the first record in log order is the one kept.
    `dropDuplicatesWithinWatermark` guarantees neither. State carried between batches covers only
    rounds seen in the last `dedup_window`, so a record from before the end of the previous batch
    fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: Source,
        output_topic: Topic,
        home: str,
        dedup_window: timedelta = timedelta(minutes=10),
    ):
        self._log = log
        self._topic = output_topic
        self._silence = dedup_window
        self._progress = f"{home}/progress"
        self._recent = AppendTable(
            spark, f"{home}/recent", "round_id string, log_time timestamp_ntz"
        )

    def start(self, batching: Batching = CATCH_UP) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        return start_ordered_sink(self._log, self._write, self._progress, batching)

    def _write(self, batch_df: DataFrame, label: str) -> None:
        if self._recent.holds(label):
            return
        decoded_df = decode_with_schema(batch_df, round_fields(ROUND_KEY))
        rounds_df = reliable_checkpoint(
            decoded_df.where(F.isnotnull(ROUND_KEY)).select(*LOG_COLUMNS, ROUND_KEY)
        )
        commit_metadata = validate_batch_order(rounds_df, self._recent.last_note())
        period = truncate_time(F.col("log_time"), int(self._silence.total_seconds()))
        records_df = rounds_df.withColumns(
            {"period": period, "place": F.struct(*LOG_ORDER)}
        )
        state_df = self._recent.read().withColumn("period", period)
        periods_df = reliable_checkpoint(
            self._find_passing(union_all([records_df, state_df]))
        )

        retry_periods_df = periods_df.where("copies > 1 OR passing IS NULL")
        deduplicated_df = (
            join_lookup(records_df, retry_periods_df, [ROUND_KEY, "period"], "left")
            .where("copies IS NULL OR place = passing")
            .select(*LOG_COLUMNS)
            .transform(with_source_position)
        )
        self._topic.publish(
            deduplicated_df, F.col("msg_key"), F.col("msg_value"), LOG_ORDER, label
        )

        retention_cutoff = periods_df.agg(
            F.max("last_time")
        ).scalar() - interval_literal(self._silence)
        new_state_df = periods_df.where(F.col("last_time") >= retention_cutoff)
        new_state_df = new_state_df.withColumnRenamed("last_time", "log_time")
        self._recent.replace(
            self._recent.writes(), new_state_df, label, commit_metadata
        )

    def _find_passing(self, occurrences_df: DataFrame) -> DataFrame:
        """Return the log position of the record to keep, if any, for each round and period.

        A period is as long as the deduplication window, so only its first record can be kept and
        any number of duplicates reduces to one row per period. State rows have no log position,
        so they are never emitted again.
        """
        periods_df = occurrences_df.groupBy(ROUND_KEY, "period").agg(
            F.min(F.struct("log_time", "place")).alias("first"),
            F.max("log_time").alias("last_time"),
            F.count("*").alias("copies"),
        )
        previous_time = F.lag("last_time").over(
            Window.partitionBy(ROUND_KEY).orderBy("period")
        )
        is_retry = F.col("first.log_time") <= previous_time + interval_literal(
            self._silence
        )
        retained_position = F.when(~is_retry.eqNullSafe(True), F.col("first.place"))
        return periods_df.withColumn("passing", retained_position).drop("first")
