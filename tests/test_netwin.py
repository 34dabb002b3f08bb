"""Tests for net win per player and game, using rounds that can be checked by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Row

from spinledger.operators.frames import create_literal_df
from spinledger.operators.netwin import totals_with_skipped_count, totals_in_cents
from spinledger.operators.positions import compact_log
from spinledger.schema import ROUND_TOPIC
from spinledger.sources.base import Batching
from spinledger.sources.topics import FileTopic
from spinledger.streaming.netwin import (
    IncrementalTotals,
    Changelog,
    open_changelog_dead_letters,
    start_netwin_changelog,
    start_netwin_topic,
    start_rekeying,
    start_store_sync,
    open_totals_store,
)
from spinledger.streaming.per_record import NetwinAlerts, RecordChangelog
from spinledger.streaming.runner import STATE_SETTINGS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.crashes import run_with_crash
from tests.support.messages import START, make_round, message, record, round_records
from tests.support.tables import InputFolder, make_table_df

# Free-spin bets are still deducted, the payout includes the jackpot, and the sixth round is late.
ROUNDS = [
    make_round(round_id="1", bet_amount=10, net_win=0),
    make_round(round_id="2", bet_amount=20, net_win=30),
    make_round(
        round_id="3", game_code="SLOT_ELK", bet_amount=5, net_win=15, is_free_spin=True
    ),
    make_round(round_id="4", player_id=0, bet_amount=2.5, net_win=50),
    make_round(
        round_id="5", player_id=9, bet_amount=50, net_win=5000, jackpot_win=5000
    ),
    make_round(
        round_id="6", bet_amount=50, net_win=92.5, round_time="2019-12-31 23:00:00"
    ),
    make_round(round_id="7", player_id=0, bet_amount=1.005, net_win=0),
]
RECORDS = [*round_records(ROUNDS), record(7, message(bet_amount="1")), record(8, None)]
TOTAL_COLUMNS = "player_game_key string, net_win double"
TOTALS = [
    ("7_SLOT_OWL", 42.5),
    ("7_SLOT_ELK", 10.0),
    ("0_SLOT_OWL", 46.495),
    ("9_SLOT_OWL", 4950.0),
]


def test_returns_totals_and_skipped_record_count(spark):
    totals, skipped_count = totals_with_skipped_count(
        make_table_df(spark, "round_log", RECORDS)
    )
    assert_same_rows(totals.collect(), TOTALS)
    assert skipped_count == 2


def test_amounts_are_rounded_to_cents_before_summing(spark):
    totals = totals_in_cents(make_table_df(spark, "round_log", RECORDS)).where(
        "n_rounded > 0"
    )
    assert collect_sorted_rows(totals) == [
        ("0_SLOT_OWL", 2, Decimal("46.49"), 46.495, 1)
    ]


@pytest.mark.parametrize("keeps_skipped", [False, True])
def test_changelog_emits_each_key_once_per_batch_after_crash(
    spark, tmp_path, inbox, progress, dead_letters, keeps_skipped
):
    changelog = Changelog(spark, str(tmp_path / "changelog"))
    dead_letter_sink = dead_letters if keeps_skipped else None
    for batch in (RECORDS[:4], RECORDS[4:]):
        inbox.add(batch)
        run_with_crash(
            lambda: start_netwin_changelog(
                inbox.source, changelog, progress, dead_letter_sink
            ),
            "changelog",
        )

    assert collect_sorted_rows(
        changelog.read(), "change_seq", "player_game_key", "total_json"
    ) == [
        (1, "0_SLOT_OWL", "47.5"),
        (1, "7_SLOT_ELK", "10.0"),
        (1, "7_SLOT_OWL", "0.0"),
        (2, "0_SLOT_OWL", "46.495"),
        (2, "7_SLOT_OWL", "42.5"),
        (2, "9_SLOT_OWL", "4950.0"),
    ]
    reasons = [(7, "untyped_field"), (8, "tombstone")] if keeps_skipped else []
    assert collect_sorted_rows(dead_letters.read(), "log_offset", "reason") == reasons


def test_flush_interval_keeps_query_active_with_rocksdb_state(
    spark, tmp_path, inbox, progress
):
    changelog = Changelog(spark, str(tmp_path / "changelog"))
    inbox.add(RECORDS[:4])
    batching = Batching(flush_interval=timedelta(milliseconds=100))
    query = start_netwin_changelog(inbox.source, changelog, progress, batching=batching)
    try:
        query.processAllAvailable()
        inbox.add(RECORDS[4:])
        query.processAllAvailable()
        assert query.isActive
        assert "rocksdb" in str(query.recentProgress[0].stateOperators[0].customMetrics)
    finally:
        query.stop()
    assert_same_rows(changelog.totals().drop("n_changes").collect(), TOTALS)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_compacted_topic_contains_latest_totals(spark, tmp_path, inbox, progress):
    topic = FileTopic(spark, str(tmp_path), "totals")
    for batch in (RECORDS[:4], RECORDS[4:]):
        inbox.add(batch)
        run_with_crash(
            lambda: start_netwin_topic(inbox.source, topic, progress), "totals"
        )
    latest = collect_sorted_rows(compact_log(topic.read()), "msg_key", "msg_value")
    assert latest == sorted(
        (key.encode(), str(total).encode()) for key, total in TOTALS
    )


def test_per_record_changelog_recovers_from_crash(spark, tmp_path, inbox):
    changelog = RecordChangelog(spark, inbox.source, str(tmp_path))
    for batch, crash_after in ((RECORDS[:4], "standings"), (RECORDS[4:], "output")):
        inbox.add(batch)
        run_with_crash(changelog.start, crash_after)
    totals = [
        float(total)
        for _, total in collect_sorted_rows(
            changelog.read(), "log_offset", "total_json"
        )
    ]
    assert totals == [-10, 0, 10, 47.5, 4950, 42.5, 46.495]


def test_key_alerts_again_only_after_falling_below_threshold(spark, tmp_path, inbox):
    deltas = [499.99, 0.01, 5, -5, 1, -1.01, 0.01]
    records = round_records(
        make_round(bet_amount=10, net_win=round(10 + delta, 2)) for delta in deltas
    )
    alerts = NetwinAlerts(spark, inbox.source, str(tmp_path))
    inbox.add(records[:4])
    alerts.start().awaitTermination()
    inbox.add(records[4:])
    run_with_crash(alerts.start, "output")
    assert collect_sorted_rows(
        alerts.read(), "log_offset", "running_net", "alert_no"
    ) == [(1, 500, 1), (6, 500, 2)]


def test_rekeying_routes_same_key_to_same_partition_across_batches(
    spark, tmp_path, inbox, progress
):
    keyed_topic = FileTopic(spark, str(tmp_path), "keyed")
    for batch in (RECORDS[:4], RECORDS[4:]):
        inbox.add(batch)
        run_with_crash(
            lambda: start_rekeying(inbox.source, keyed_topic, progress), "keyed"
        )
    records = keyed_topic.read().orderBy("log_offset").collect()
    assert (
        len(records) == 7
        and len({(row.msg_key, row.partition_id) for row in records}) == 4
    )
    values = [row.msg_value for row in records if row.msg_key == b"7_SLOT_OWL"]
    assert values == [b'{"NET_WIN":-10.0}', b'{"NET_WIN":10.0}', b'{"NET_WIN":42.5}']


def test_store_keeps_highest_change_seq_regardless_of_arrival_order(
    spark, tmp_path, progress
):
    def make_changes(*rows):
        columns = ("change_seq", "player_game_key", "total_json")
        return [dict(zip(columns, row, strict=True), changed_at=START) for row in rows]

    feed = InputFolder(spark, tmp_path / "changes", "netwin_changes")
    store = open_totals_store(spark, str(tmp_path / "store"))
    dead_letters = open_changelog_dead_letters(spark, str(tmp_path / "skipped"))
    first_batch = make_changes(
        (5, "a", '{"NET_WIN":1.25E3}'),
        (6, "gone", None),
        (7, "back", None),
        (8, "a", "NaN"),
    )
    for batch in (
        first_batch,
        make_changes((1, "a", "1"), (2, "gone", "2"), (9, "back", "3")),
    ):
        feed.add(batch)
        run_with_crash(
            lambda: start_store_sync(feed.source, store, dead_letters, progress),
            "store",
        )
    assert collect_sorted_rows(store.read()) == [("a", "1250.0", 5), ("back", "3.0", 9)]
    assert collect_sorted_rows(dead_letters.read(), "change_seq", "reason") == [
        (8, "unreadable_total")
    ]


def test_repeated_merge_adds_only_new_records(spark, tmp_path):
    initial_totals = [
        {"player_game_key": "7_SLOT_OWL", "net_win": 100},
        {"player_game_key": "x", "net_win": 1},
    ]
    for records in (RECORDS[:4], RECORDS, RECORDS):
        totals = IncrementalTotals(spark, str(tmp_path))
        totals.open_with(create_literal_df(spark, initial_totals, TOTAL_COLUMNS))
        totals.merge(make_table_df(spark, "round_log", records))
    expected = [("7_SLOT_OWL", 142.5), ("x", 1.0), *TOTALS[1:]]
    assert_same_rows(
        collect_sorted_rows(totals.read(), "player_game_key", "net_win"), expected
    )


def test_records_arriving_during_merge_are_counted_once(spark, tmp_path, monkeypatch):
    records = make_table_df(spark, "round_log", RECORDS)
    totals = IncrementalTotals(spark, str(tmp_path))
    stale_end_offsets = [Row(topic=ROUND_TOPIC, partition_id=0, next_offset=4)]
    with monkeypatch.context() as patch:
        patch.setattr(
            "spinledger.streaming.netwin.collect_bounded", lambda *_: stale_end_offsets
        )
        totals.merge(records)
    totals.merge(records)
    assert_same_rows(
        collect_sorted_rows(totals.read(), "player_game_key", "net_win"), TOTALS
    )


def test_store_stays_in_sync_after_changelog_compaction(spark, tmp_path, progress):
    changelog = Changelog(spark, str(tmp_path / "changelog"), most_writes=2)
    store = open_totals_store(spark, str(tmp_path / "store"))
    dead_letters = open_changelog_dead_letters(spark, str(tmp_path / "skipped"))
    for batch_id, key in enumerate("abaca"):
        total = [{"player_game_key": key, "net_win": batch_id}]
        changelog.record(
            create_literal_df(spark, total, TOTAL_COLUMNS), f"run.{batch_id}"
        )
        if batch_id in (0, 4):
            start_store_sync(
                changelog, store, dead_letters, progress
            ).awaitTermination()
    assert changelog.read().count() == 3
    assert collect_sorted_rows(changelog.totals()) == [
        ("a", 4, 3),
        ("b", 1, 1),
        ("c", 3, 1),
    ]
    assert collect_sorted_rows(store.read(), "total_json") == [
        ("1.0",),
        ("3.0",),
        ("4.0",),
    ]
