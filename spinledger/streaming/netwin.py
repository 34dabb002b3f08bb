"""Streaming net win totals per player and game: changelog, keyed topic and store sinks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.json_values import json_number
from spinledger.functions.keys import prefixed_key
from spinledger.functions.times import time_literal, utc_now
from spinledger.operators.frames import collect_bounded, create_literal_df, union_all
from spinledger.operators.netwin import (
    KEY,
    WRAPPED_MEMBER,
    parse_bare_total,
    with_netwin_key,
    keyed_rounds,
    netwin_totals,
    parse_changelog,
    sum_by_key,
    get_skipped_records,
)
from spinledger.operators.positions import (
    MAX_PARTITIONS,
    NEXT_OFFSET_SCHEMA,
    records_before,
    records_from,
)
from spinledger.schema import CHANGE_SCHEMA, HASH_TYPE, LOG_ORDER, PARTITION_COLUMNS
from spinledger.sources.base import CATCH_UP, Batching, Source, Topic
from spinledger.sources.files import FileSource
from spinledger.sources.key_value import KeyValueServer
from spinledger.sources.tables import (
    MAX_COMMITS,
    AppendTable,
    DeadLetters,
    KeyedTable,
    Commit,
)
from spinledger.sources.topics import with_source_position
from spinledger.streaming.figures import observe_row_counts
from spinledger.streaming.rejects import with_dead_letter_routing
from spinledger.streaming.runner import start_aggregate_sink, start_sink
from spinledger.workspace import reliable_checkpoint, unique_name

TOTALS_KEYSPACE = "player_game_netwin"


class Changelog(AppendTable):
    """Changelog of totals as bare JSON numbers. The highest `change_seq` per key is current.

    As in a compacted topic, a key's older changes are reduced to the latest one plus a change
    count. Consumers may therefore see a change more than once, or miss intermediate changes.
    """

    def __init__(self, spark: SparkSession, path: str, most_writes: int = MAX_COMMITS):
        super().__init__(spark, path, f"{CHANGE_SCHEMA}, n_changes bigint", most_writes)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        latest = F.max(F.struct("change_seq", "total_json", "changed_at")).alias("last")
        compacted_df = (
            self.read(commits)
            .groupBy(KEY)
            .agg(latest, F.sum("n_changes").alias("n_changes"))
        )
        return compacted_df.select(KEY, "last.*", "n_changes")

    def files(self) -> FileSource:
        """Return a file source that ignores missing files, since a later commit replaces them."""
        return replace(super().files(), options={"ignoreMissingFiles": "true"})

    def record(self, totals: DataFrame, label: str) -> bool:
        """Append updated `net_win` totals under a single `change_seq`. Idempotent per `label`."""
        changes_df = totals.select(
            F.lit(self.next_sequence()).cast("bigint").alias("change_seq"),
            KEY,
            json_number(F.col("net_win")).alias("total_json"),
            time_literal(utc_now()).alias("changed_at"),
            F.lit(1).cast("bigint").alias("n_changes"),
        )
        return self.append(changes_df, label)

    def totals(self) -> DataFrame:
        """Return the latest `net_win` and the change count for each key."""
        latest_total = F.max_by(parse_bare_total("total_json"), "change_seq").alias(
            "net_win"
        )
        return (
            self.read()
            .groupBy(KEY)
            .agg(latest_total, F.sum("n_changes").alias("n_changes"))
        )


def start_netwin_changelog(
    log: Source,
    changelog: Changelog,
    progress: str,
    skipped: DeadLetters | None = None,
    batching: Batching = CATCH_UP,
) -> StreamingQuery:
    """Append the totals updated by each micro-batch to the changelog.

    The aggregation has no window or watermark, so late rounds are always included. Records
    excluded from the totals go to the `skipped` dead-letter table, if provided.
    """
    records_df = log.stream(batching)
    keyed_df = with_netwin_key(records_df).select(KEY, "round_net", "reason")
    totals_df = sum_by_key(observe_row_counts(keyed_df))
    if skipped is None:
        return start_aggregate_sink(totals_df, changelog.record, progress, batching)
    combined_df = totals_df.unionByName(
        get_skipped_records(records_df), allowMissingColumns=True
    )
    return start_aggregate_sink(
        combined_df,
        with_dead_letter_routing(changelog.record, skipped),
        progress,
        batching,
    )


def start_netwin_topic(
    log: Source, topic: Topic, progress: str, batching: Batching = CATCH_UP
) -> StreamingQuery:
    """Publish each updated total to a compacted topic as a bare JSON number under its key."""

    def write_batch(batch_df: DataFrame, label: str) -> bool:
        topic.publish(
            reliable_checkpoint(batch_df),
            F.col(KEY),
            json_number(F.col("net_win")),
            [KEY],
            label,
        )
        return True

    return start_aggregate_sink(
        netwin_totals(log.stream(batching)), write_batch, progress, batching
    )


def start_rekeying(
    log: Source, topic: Topic, progress: str, batching: Batching = CATCH_UP
) -> StreamingQuery:
    """Publish each round's net win as `{"NET_WIN": ...}` to a topic keyed by player and game."""
    rounds_df = keyed_rounds(log.stream(batching)).select(*LOG_ORDER, KEY, "round_net")
    value = json_number(F.col("round_net"), wrap_as=WRAPPED_MEMBER)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        topic.publish(
            with_source_position(reliable_checkpoint(batch_df)),
            F.col(KEY),
            value,
            LOG_ORDER,
            label,
        )

    return start_sink(rounds_df, write_batch, progress, batching)


def open_totals_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open a key-value table of bare JSON totals that keeps the highest `change_seq` per key."""
    schema = f"{KEY} string, total_json string, change_seq bigint"
    return KeyedTable(spark, path, schema, [KEY], version=["change_seq"])


@dataclass(frozen=True)
class ServerTotals:
    """Totals store backed by a key-value server, with each total under `<keyspace>:<key>`."""

    server: KeyValueServer
    keyspace: str = TOTALS_KEYSPACE

    def upsert(
        self, changes: DataFrame, label: str, delete_if: Column | None = None
    ) -> bool:
        """Upsert or delete totals, skipping keys for which the server has a newer version."""
        entry_columns = {
            "store_key": prefixed_key(self.keyspace, KEY),
            "string_value": F.col("total_json"),
            "hash_value": F.lit(None).cast(HASH_TYPE),
            "set_by": F.struct("change_seq"),
        }
        return self.server.upsert(changes.withColumns(entry_columns), label, delete_if)


def open_changelog_dead_letters(spark: SparkSession, path: str) -> DeadLetters:
    """Open the dead-letter table for changes that cannot be applied to a store."""
    return DeadLetters(spark, path, f"{CHANGE_SCHEMA}, reason string", ["change_seq"])


def start_store_sync(
    changes: Source,
    store: KeyedTable | ServerTotals,
    skipped: DeadLetters,
    progress: str,
    batching: Batching = CATCH_UP,
) -> StreamingQuery:
    """Apply a changelog of totals to a store or server. Changes may arrive out of order."""

    def apply_changes(valid_df: DataFrame, label: str) -> None:
        serialized_df = valid_df.withColumn("total_json", json_number(F.col("net_win")))
        store.upsert(serialized_df, label, delete_if=F.isnull("net_win"))

    parsed_df = observe_row_counts(parse_changelog(changes.stream(batching)))
    return start_sink(
        parsed_df, with_dead_letter_routing(apply_changes, skipped), progress, batching
    )


class IncrementalTotals(KeyedTable):
    """Table of totals updated incrementally by batch runs.

    Processed offsets are committed atomically with the totals, so each record is counted
    exactly once.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{KEY} string, opening double, n_rounds bigint, net_win double"
        super().__init__(spark, path, schema, [KEY])

    def open_with(self, totals: DataFrame) -> None:
        """Seed the table with opening totals (`net_win` per key), unless it already has data."""
        self.seed(
            totals.selectExpr(KEY, "net_win AS opening", "0L AS n_rounds", "net_win")
        )

    def merge(self, records_df: DataFrame) -> None:
        """Add the rounds from unprocessed log records to the totals."""
        committed_offsets = self.last_note().get("offsets", [])
        start_offsets_df = create_literal_df(
            records_df.sparkSession, committed_offsets, NEXT_OFFSET_SCHEMA
        )
        new_records_df = records_from(records_df, start_offsets_df)
        end_offsets_df = new_records_df.groupBy(*PARTITION_COLUMNS).agg(
            (F.max("log_offset") + 1).alias("next_offset")
        )
        end_offsets = [
            row.asDict()
            for row in collect_bounded(end_offsets_df, MAX_PARTITIONS, "partitions")
        ]
        if end_offsets:
            latest_offsets = {
                (pos["topic"], pos["partition_id"]): pos
                for pos in committed_offsets + end_offsets
            }
            commit_metadata = {"offsets": list(latest_offsets.values())}
            # Records that arrived after the end offsets were read are left for the next merge.
            upper_bounds_df = create_literal_df(
                records_df.sparkSession, end_offsets, NEXT_OFFSET_SCHEMA
            )
            totals_df = self._totals_with(
                records_before(new_records_df, upper_bounds_df)
            )
            self.upsert(totals_df, unique_name("merge"), note=commit_metadata)

    def _totals_with(self, records_df: DataFrame) -> DataFrame:
        increments_df = reliable_checkpoint(
            keyed_rounds(records_df)
            .groupBy(KEY)
            .agg(F.count("*").alias("n_rounds"), F.sum("round_net").alias("net_win"))
        )
        return (
            union_all([self.read(only=increments_df.select(KEY)), increments_df])
            .groupBy(KEY)
            .agg(
                F.max("opening").alias("opening"),
                F.sum("n_rounds").alias("n_rounds"),
                F.sum("net_win").alias("net_win"),
            )
        )
