"""Batch and streaming jobs for all-time and running net win per player and game."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.json_values import (
    get_object_members,
    extract_typed_value,
    decode_utf8,
)
from spinledger.functions.money import round_for_report
from spinledger.operators import netwin
from spinledger.operators.netwin import KEY
from spinledger.plans.run import JobRun
from spinledger.reports.players import daily_exposure
from spinledger.sources.dataset import read_round_topic, read_table
from spinledger.sources.topics import SOURCE_POSITION_COLUMNS
from spinledger.streaming.live_table import LiveTable
from spinledger.streaming.netwin import (
    IncrementalTotals,
    Changelog,
    open_changelog_dead_letters,
    start_netwin_changelog,
    start_rekeying,
    start_store_sync,
    open_totals_store,
)
from spinledger.streaming.per_record import NetwinAlerts, RecordChangelog
from spinledger.streaming.sql_views import register_derived_stream, register_raw_stream

logger = logging.getLogger(__name__)

KEYED_STREAM_SQL = """
    SELECT * FROM (
        SELECT player_id || '_' || game_code AS player_game_key, net_win - bet_amount AS net_win
        FROM (SELECT payload.* FROM slot_rounds_raw)
    )
    WHERE player_game_key IS NOT NULL AND net_win IS NOT NULL
"""

BEST_AND_WORST_SQL = """
    SELECT player_game_key, count(*) AS n_rounds, count_if(net_win > 0) AS n_ahead,
           max(net_win) AS best_round, min(net_win) AS worst_round
    FROM slot_rounds_keyed
    GROUP BY player_game_key
"""


def player_game_netwin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time net win per player and game directly from the raw messages.

    Risk control monitors this metric: a positive value means the player is in profit. A message
    only needs a player, game, bet and payout to be included, and messages are not deduplicated.
    The number of skipped records is logged.
    """
    totals, skipped_count = netwin.totals_with_skipped_count(
        read_round_topic(spark, data_dir)
    )
    if skipped_count:
        logger.warning(
            "%d records lack a player, game, bet or payout and did not count",
            skipped_count,
        )
    return totals.withColumn("net_win", round_for_report("net_win"))


def running_netwin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running net win per player and game, in log order.

    This provides an audit trail for disputes and investigations. Returns one row per counted
    record; the last row for each key holds its all-time net win.
    """
    history = netwin.running_totals(read_round_topic(spark, data_dir))
    amount_cols = (
        round_for_report(name).alias(name) for name in ("round_net", "running_net")
    )
    return history.select("partition_id", "log_offset", KEY, *amount_cols)


def netwin_in_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net win in exact cents using the ledger's rounding, alongside the unrounded total.

    The stream sums doubles while the ledger rounds each amount first. This shows, per key, whether
    rounding alone explains a difference between the two.
    """
    return netwin.totals_in_cents(read_round_topic(spark, data_dir))


def netwin_repeat_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate deliveries distort the net win totals.

    The publisher can send a round twice, and the totals are not deduplicated. Returns only keys
    with duplicates, showing the current total and the total from first deliveries only.
    """
    return netwin.duplicate_overcount(read_round_topic(spark, data_dir))


def netwin_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream updated totals to a changelog and return the latest value per key.

    Each updated total is published as a plain number, so consumers don't need to aggregate.
    `n_changes` is the number of micro-batches that updated the key.
    """
    run = JobRun(spark, data_dir, "netwin_changelog")
    log = run.log()
    changelog = Changelog(spark, run.path("changelog"))
    run.drain(
        log,
        lambda: start_netwin_changelog(
            log, changelog, run.progress, run.dead_letters()
        ),
    )
    return changelog.totals().withColumn("net_win", round_for_report("net_win"))


def netwin_record_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the key's updated total for every input record and return the changelog.

    A per-batch total can hide a peak that is reversed within the same micro-batch. This changelog
    includes every intermediate total.
    """
    run = JobRun(spark, data_dir, "record_changelog")
    log = run.log(in_order=True)
    changelog = RecordChangelog(spark, log, run.home)
    run.drain(log, changelog.start)
    total_col = round_for_report(netwin.parse_bare_total("total_json")).alias("net_win")
    return changelog.read().select("partition_id", "log_offset", KEY, total_col)


def netwin_store_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two streaming queries (log to changelog to key-value store) and return the store.

    Services can then look up any player's total by key. Each query has its own checkpoint, so a
    slow store doesn't block the aggregation.
    """
    run = JobRun(spark, data_dir, "store_feed")
    log = run.log()
    changelog = Changelog(spark, run.path("changelog"))
    store = open_totals_store(spark, run.path("store"))
    dead_letters = open_changelog_dead_letters(spark, run.path("skips"))
    run.drain(
        log,
        lambda: start_netwin_changelog(log, changelog, f"{run.progress}/totals"),
        lambda: start_store_sync(
            changelog, store, dead_letters, f"{run.progress}/store"
        ),
    )
    return store.read().select(
        KEY, round_for_report(netwin.parse_bare_total("total_json")).alias("net_win")
    )


def rekeyed_round_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each round's net win to a topic keyed by player and game, and return its records.

    The source topic is keyed by round id, which spreads a player's rounds across partitions. The
    new topic puts all rounds for a key in one partition, each with its source position.
    """
    run = JobRun(spark, data_dir, "rekeyed_rounds")
    log = run.log()
    keyed_topic = run.topic("slot_rounds_keyed", SOURCE_POSITION_COLUMNS)
    run.drain(log, lambda: start_rekeying(log, keyed_topic, run.progress))
    member = F.explode(get_object_members(F.parse_json(decode_utf8("msg_value"))))
    return (
        keyed_topic.read()
        .select("*", member.alias("member_name", "member"))
        .select(
            "source_partition",
            "source_offset",
            decode_utf8("msg_key").alias(KEY),
            "member_name",
            extract_typed_value("member", "double").alias("net_win"),
            F.col("partition_id").alias("new_partition"),
        )
    )


def stream_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's best and worst round with SQL over the raw and re-keyed streams.

    This lets analysts maintain a continuously updated table using only SQL. Use the two statements
    at the top of this module as templates.
    """
    run = JobRun(spark, data_dir, "sql_views")
    log = run.log()
    register_raw_stream(log, "slot_rounds_raw")
    register_derived_stream(spark, "slot_rounds_keyed", KEYED_STREAM_SQL)
    table = LiveTable.from_sql(spark, BEST_AND_WORST_SQL, [KEY], run.home)
    run.drain(log, table.start)
    return table.read()


def netwin_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the totals changelog to a key-value store and return the store's contents.

    The highest `change_seq` per key takes precedence regardless of arrival order, and a null total
    is a tombstone that deletes the key. Malformed changes go to a dead-letter table.
    """
    run = JobRun(spark, data_dir, "netwin_store")
    changes = run.feed("netwin_changes")
    store = open_totals_store(spark, run.path("store"))
    dead_letters = open_changelog_dead_letters(spark, run.path("skipped"))
    run.drain(
        changes, lambda: start_store_sync(changes, store, dead_letters, run.progress)
    )
    return store.read().select(
        KEY, netwin.parse_bare_total("total_json").alias("net_win"), "change_seq"
    )


def netwin_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly logged rounds into the changelog's latest totals.

    The log doesn't hold the full history, so totals must persist beyond its retention.
    `merge_action` indicates whether a key was inserted, was updated or had no new rounds.
    """
    run = JobRun(spark, data_dir, "netwin_merge")
    totals = IncrementalTotals(spark, run.path("totals"))
    totals.open_with(netwin.latest_totals(run.table("netwin_changes")))
    totals.merge(read_round_topic(spark, data_dir))
    action = F.when(F.isnull("opening"), "inserted").when(
        F.col("n_rounds") == 0, "kept"
    )
    return totals.read().withColumns(
        {
            "net_win": round_for_report("net_win"),
            "merge_action": action.otherwise("updated"),
        }
    )


def game_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the players' end-of-day totals per game for each day in the changelog.

    This shows the house's exposure in each game and the number of players involved. Totals are
    forward-filled over days with no change.
    """
    return daily_exposure(read_table(spark, data_dir, "netwin_changes"))


def stream_netwin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a running total reaches the risk threshold, and return the alerts.

    Totals are computed in exact cents from valid rounds. A key alerts again only after dropping
    below the threshold, so the risk team isn't notified of every subsequent win.
    """
    run = JobRun(spark, data_dir, "netwin_alerts")
    log = run.log(in_order=True)
    alerts = NetwinAlerts(spark, log, run.home)
    run.drain(log, alerts.start)
    return alerts.read().drop("topic")
