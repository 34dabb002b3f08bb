"""Incrementally maintained aggregate tables that accept arbitrarily late events.

Their groups cannot be finalized by a watermark, and their results cannot be updated from a running
total. Instead, each batch is reduced to the relevant facts and stored, and the affected groups are
recomputed from their full history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.times import day_index, parse_round_time
from spinledger.operators.decode import decode_with_schema
from spinledger.operators.joins import semi_join_keys
from spinledger.reports.delivery import match_answers, filter_timestamped_events
from spinledger.schema import round_fields
from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.tables import (
    MAX_COMMITS,
    AppendTable,
    KeyedTable,
    get_bucket_ids,
)
from spinledger.streaming.runner import start_sink
from spinledger.workspace import reliable_checkpoint

# Rounds per minute at which play is considered too fast for a human.
FAST_PLAY_ROUNDS = 15

SEND_EVENT_SCHEMA = "send_id bigint, status string, event_time timestamp_ntz"

_BUCKET_ID_BITS = 26


class IncrementalAggregateTable:
    """Materializes `aggregate_fn` over all distinct facts as a table with one row per `key`.

    New facts must never remove a group's existing row. Facts are bucketed by `shelve_by`, a number
    derived from the key, such as its day. Each batch reads only the buckets it affects.
    """

    def __init__(
        self,
        facts_df: DataFrame,
        key: Sequence[str],
        shelve_by: Column,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        schema: str,
        home: str,
    ):
        spark = facts_df.sparkSession
        self._stream = facts_df
        self._key = key
        self._summarise = aggregate_fn
        self._progress = f"{home}/progress"
        self._shelve_by = shelve_by
        fact_schema = facts_df.schema.toNullable().toDDL()
        self._facts = AppendTable(
            spark, f"{home}/facts", fact_schema, MAX_COMMITS, shelve_by
        )
        self._table = KeyedTable(spark, f"{home}/table", schema, key)

    def start(self, batching: Batching = CATCH_UP) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        return start_sink(self._stream, self._write, self._progress, batching)

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self._table.read()

    def _write(self, batch_df: DataFrame, label: str) -> None:
        """Recompute affected groups. Facts are committed last so a replay never reads its own."""
        if self._facts.holds(label):
            return
        facts_df = reliable_checkpoint(batch_df.distinct())
        candidates_df = self._facts.read(
            shelves=get_bucket_ids(facts_df, self._shelve_by)
        )
        history_df = reliable_checkpoint(
            semi_join_keys(candidates_df, facts_df.select(*self._key))
        )
        self._table.upsert(self._summarise(facts_df.unionByName(history_df)), label)
        self._facts.append(facts_df, label)


def fast_play_table(
    records_df: DataFrame, home: str, min_rounds: int = FAST_PLAY_ROUNDS
) -> IncrementalAggregateTable:
    """Build a table of 60s windows, sliding every 30s, in which a player reached `min_rounds`."""
    key = ["player_id", "window_start"]
    fields = ["player_id", "round_id", "round_time"]
    plays_df = (
        decode_with_schema(records_df, round_fields(*fields))
        .withColumn("round_time", parse_round_time(F.col("round_time")))
        .dropna(subset=fields)
        .select(
            *fields,
            F.window("round_time", "60 seconds", "30 seconds").start.alias(
                "window_start"
            ),
        )
    )

    def aggregate_windows(facts_df: DataFrame) -> DataFrame:
        windows_df = facts_df.groupBy(*key).agg(
            F.count_distinct("round_id").alias("n_rounds"),
            F.min("round_time").alias("first_time"),
            F.max("round_time").alias("last_time"),
        )
        return windows_df.where(F.col("n_rounds") >= min_rounds)

    schema = (
        "player_id bigint, window_start timestamp_ntz, n_rounds bigint, "
        "first_time timestamp_ntz, last_time timestamp_ntz"
    )
    return IncrementalAggregateTable(
        plays_df, key, day_index(F.col("window_start")), aggregate_windows, schema, home
    )


def send_outcome_table(
    deliveries_df: DataFrame, home: str
) -> IncrementalAggregateTable:
    """Build a table of each send's outcome: acknowledged, failed or still unanswered."""
    events_df = filter_timestamped_events(deliveries_df).select(
        "send_id", "status", "event_time"
    )
    schema = "send_id bigint, sent_at timestamp_ntz, outcome string, latency_us bigint"
    # Send ids are sequential, so an id range corresponds to a time range.
    id_bucket = F.shiftright("send_id", _BUCKET_ID_BITS)
    return IncrementalAggregateTable(
        events_df, ["send_id"], id_bucket, match_answers, schema, home
    )
