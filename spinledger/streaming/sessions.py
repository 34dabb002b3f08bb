"""Incremental sessionization of rounds that may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.money import exact_sum, round_net
from spinledger.functions.times import truncate_time, day_index, interval_literal
from spinledger.operators.frames import union_all
from spinledger.operators.ordered import rows_before_current, rows_through_current
from spinledger.schema import MONEY_TOTAL
from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.tables import NUM_BUCKETS, KeyedTable, get_bucket_ids
from spinledger.streaming.runner import start_sink
from spinledger.workspace import reliable_checkpoint

SESSION_INPUTS = ("player_id", "round_time", "game_code", "bet_amount", "net_win")

_SESSION_SCHEMA = (
    "player_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_rounds bigint, "
    f"games array<string>, bet_total {MONEY_TOTAL}, net_total {MONEY_TOTAL}, filed_under bigint"
)
_LONG_SESSION_BUCKET = NUM_BUCKETS - 1


def _session_bucket() -> Column:
    """Bucket a session by start day, or as a long session if it extends beyond the next day."""
    start_day = day_index(F.col("session_start"))
    end_day = day_index(F.col("session_end"))
    return F.when(end_day > start_day + 1, _LONG_SESSION_BUCKET).otherwise(
        F.pmod(start_day, _LONG_SESSION_BUCKET)
    )


class PlaySessions:
    """Maintains a table of player sessions, split on inactivity gaps longer than `pause`.

    A streaming `session_window` emits a session only after the watermark closes it, and drops late
    rounds. Here open sessions are visible, and a late round can extend a session or merge two.
    Each batch reads only the long-session bucket and the buckets for its own and adjacent days.
    """

    def __init__(
        self, rounds_df: DataFrame, home: str, pause: timedelta = timedelta(minutes=30)
    ):
        self._rounds = rounds_df.select(*SESSION_INPUTS)
        self._pause = pause
        self._progress = f"{home}/progress"
        self._table = KeyedTable(
            rounds_df.sparkSession,
            f"{home}/table",
            _SESSION_SCHEMA,
            key=["player_id", "session_start", "filed_under"],
            shelve_by=F.col("filed_under"),
        )

    def start(self, batching: Batching = CATCH_UP) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        return start_sink(self._rounds, self._write, self._progress, batching)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        sessions_df = self._table.read().withColumn(
            "games", F.size("games").cast("bigint")
        )
        return sessions_df.withColumnRenamed("games", "n_games").drop("filed_under")

    def _write(self, batch_df: DataFrame, label: str) -> None:
        partial_sessions_df = reliable_checkpoint(self._pieces(batch_df))
        existing_df = self._table.read(
            partial_sessions_df.select("player_id"),
            self._shelves_near(partial_sessions_df),
        )
        session_key = F.struct("session_start", "filed_under")
        merged_df = self._merge(
            union_all(
                [partial_sessions_df, existing_df.withColumn("stored_as", session_key)]
            )
        )
        changes_df = (
            merged_df.withColumn("filed_under", _session_bucket())
            .withColumn(
                "stored_as", F.explode(F.array_union(F.array(session_key), "replaces"))
            )
            .withColumn("is_absorbed", F.col("stored_as") != session_key)
            .drop("session_start", "filed_under")
            .select("*", "stored_as.*")
        )
        self._table.upsert(changes_df, label, delete_if=F.col("is_absorbed"))

    def _shelves_near(self, partial_sessions_df: DataFrame) -> set[int]:
        """Return the bucket ids of all stored sessions that a partial session could merge with."""
        first_day = (
            day_index(F.col("session_start") - interval_literal(self._pause)) - 1
        )
        last_day = day_index(F.col("session_end") + interval_literal(self._pause))
        days_df = partial_sessions_df.select(
            F.explode(F.sequence(first_day, last_day)).alias("day")
        )
        return get_bucket_ids(days_df, F.pmod("day", _LONG_SESSION_BUCKET)) | {
            _LONG_SESSION_BUCKET
        }

    def _pieces(self, rounds_df: DataFrame) -> DataFrame:
        """Pre-aggregate rounds into partial sessions, using tumbling windows of length `pause`.

        Such a window cannot span two sessions. This bounds the number of rows per player per day,
        regardless of how many rounds are played.
        """
        period = truncate_time(
            F.col("round_time"), int(self._pause.total_seconds())
        ).alias("period")
        return rounds_df.groupBy("player_id", period).agg(
            F.min("round_time").alias("session_start"),
            F.max("round_time").alias("session_end"),
            F.count("*").alias("n_rounds"),
            F.collect_set("game_code").alias("games"),
            exact_sum("bet_amount").alias("bet_total"),
            exact_sum(round_net()).alias("net_total"),
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals and return new or updated sessions, with the keys each one `replaces`."""
        player_window = Window.partitionBy("player_id").orderBy(
            "session_start", "stored_as"
        )
        gap_cutoff = F.max("session_end").over(
            rows_before_current(player_window)
        ) + interval_literal(self._pause)
        is_new_session = ~(F.col("session_start") <= gap_cutoff).eqNullSafe(True)
        return (
            intervals_df.withColumn("opens", is_new_session)
            .withColumn(
                "session_no",
                F.count_if("opens").over(rows_through_current(player_window)),
            )
            .groupBy("player_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("n_rounds").alias("n_rounds"),
                F.array_distinct(F.flatten(F.collect_list("games"))).alias("games"),
                exact_sum("bet_total").alias("bet_total"),
                exact_sum("net_total").alias("net_total"),
                F.collect_list("stored_as").alias("replaces"),
                F.bool_or(F.isnull("stored_as")).alias("has_changed"),
            )
            .where("has_changed")
        )
