"""Streaming jobs that need a per-key running total after every record.

A streaming aggregation emits only one total per micro-batch, and a stateful function would process
all of a key's records in one task. Instead, per-key state is stored in a table and each batch is
summed in blocks starting from that state. A record that arrives after later records have been
written fails the job.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.json_values import json_number
from spinledger.functions.keys import player_game_key
from spinledger.functions.money import exact_sum, round_net
from spinledger.operators.constraints import filter_valid_rounds
from spinledger.operators.frames import union_all
from spinledger.operators.netwin import KEY, keyed_rounds
from spinledger.operators.ordered import OrderedGroups, running_sum
from spinledger.schema import LOG_ORDER, MONEY_TOTAL
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.tables import MAX_COMMITS, AppendTable, KeyedTable
from spinledger.streaming.in_order import validate_batch_order, start_ordered_sink
from spinledger.workspace import reliable_checkpoint

RISK_LIMIT = Decimal(500)

_SOURCE_SCHEMA = f"topic string, partition_id bigint, log_offset bigint, {KEY} string"


class _PerRecordJob(ABC):
    """Base class for jobs that append each batch's output and then update per-key state."""

    output_schema: str
    standing_schema: str

    def __init__(self, spark: SparkSession, log: Source, home: str):
        self._log = log
        self._progress = f"{home}/progress"
        self._output = AppendTable(
            spark, f"{home}/output", self.output_schema, MAX_COMMITS
        )
        self._standings = KeyedTable(
            spark, f"{home}/standings", self.standing_schema, [KEY]
        )

    def start(self, batching: Batching = CATCH_UP) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        return start_ordered_sink(self._log, self._write, self._progress, batching)

    def read(self) -> DataFrame:
        """Return all output written so far."""
        return self._output.read()

    def _write(self, batch_df: DataFrame, label: str) -> None:
        """Process a batch, committing state last so that a replay starts from the same state."""
        if self._standings.holds(label):
            return
        rounds_df = reliable_checkpoint(self._rounds(batch_df))
        commit_metadata = validate_batch_order(rounds_df, self._standings.last_note())
        state_df = reliable_checkpoint(self._standings.read(only=rounds_df.select(KEY)))
        # State rows have a null log position, so they sort before their key's rounds.
        history = OrderedGroups.of(
            union_all([rounds_df, state_df]), [KEY], LOG_ORDER, many_groups=True
        )
        output_df, new_state_df = self._advance(history)
        self._output.append(output_df, label)
        self._standings.upsert(new_state_df, label, note=commit_metadata)

    @abstractmethod
    def _rounds(self, records_df: DataFrame) -> DataFrame:
        """Return the records to aggregate, with their log position, key and `net`."""

    @abstractmethod
    def _advance(self, history: OrderedGroups) -> tuple[DataFrame, DataFrame]:
        """Return the batch's output and the updated state for its keys."""


class RecordChangelog(_PerRecordJob):
    """Changelog with one entry per aggregated record: its key's total as a bare JSON number."""

    output_schema = f"{_SOURCE_SCHEMA}, total_json string"
    standing_schema = f"{KEY} string, net double"

    def _rounds(self, records_df: DataFrame) -> DataFrame:
        return keyed_rounds(records_df).select(
            *LOG_ORDER, KEY, F.col("round_net").alias("net")
        )

    def _advance(self, history: OrderedGroups) -> tuple[DataFrame, DataFrame]:
        totals_df = history.with_running(total=running_sum("net")).rows
        changes_df = totals_df.withColumn("total_json", json_number(F.col("total")))
        new_state_df = history.rows.groupBy(KEY).agg(F.sum("net").alias("net"))
        return changes_df.where(F.isnotnull("log_offset")), new_state_df


class NetwinAlerts(_PerRecordJob):
    """Alerts when a valid round takes its key's total, exact to the cent, up to or past `limit`."""

    output_schema = (
        f"{_SOURCE_SCHEMA}, round_id string, running_net {MONEY_TOTAL}, alert_no bigint"
    )
    standing_schema = f"{KEY} string, net {MONEY_TOTAL}, n_alerts bigint"

    def __init__(
        self, spark: SparkSession, log: Source, home: str, limit: Decimal = RISK_LIMIT
    ):
        super().__init__(spark, log, home)
        self._limit = limit

    def _rounds(self, records_df: DataFrame) -> DataFrame:
        return filter_valid_rounds(records_df).select(
            *LOG_ORDER,
            player_game_key().alias(KEY),
            "round_id",
            round_net().alias("net"),
        )

    def _advance(self, history: OrderedGroups) -> tuple[DataFrame, DataFrame]:
        total = F.col("running_net")
        is_round = F.isnotnull("log_offset")
        crosses_limit = (total >= self._limit) & (total - F.col("net") < self._limit)
        crossings = history.with_running(running_net=running_sum("net")).keep(
            crosses_limit | ~is_round
        )
        numbered_alerts = crossings.with_running(
            alert_no=running_sum(F.coalesce("n_alerts", F.lit(1)))
        )

        new_alerts_df = crossings.rows.where(is_round).select(
            KEY, F.lit(1).alias("n_alerts")
        )
        new_state_df = (
            union_all([history.rows, new_alerts_df])
            .groupBy(KEY)
            .agg(
                exact_sum("net").alias("net"),
                F.zeroifnull(F.sum("n_alerts")).alias("n_alerts"),
            )
        )
        return numbered_alerts.rows.where(is_round), new_state_df
