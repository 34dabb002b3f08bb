"""Tests for incrementally updated streaming tables with late events and job crashes."""

from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from spinledger.plans.catalog import result_sql
from spinledger.plans.netwin.jobs import netwin_changelog_stream, stream_sql_views
from spinledger.plans.run import JobRun
from spinledger.sources.dataset import read_table, table_path
from spinledger.sources.files import FileSource
from spinledger.streaming.hourly import RTP_KEY, hourly_rtp
from spinledger.streaming.live_table import LiveTable
from spinledger.streaming.regrouping import fast_play_table, send_outcome_table
from spinledger.streaming.sessions import PlaySessions
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.crashes import run_with_crash
from tests.support.messages import START, make_round, round_records
from tests.support.tables import InputFolder, ledger_row


def test_late_round_updates_only_its_hourly_window(tmp_path, inbox):
    table = LiveTable(hourly_rtp(inbox.source.stream()), RTP_KEY, str(tmp_path))
    early = "2025-03-30 02:00:00"
    later = "2025-04-05 09:59:59"
    inbox.add(
        round_records(
            [make_round(round_time=early), make_round(round_time=later, bet_amount=0)]
        )
    )
    table.start().awaitTermination()
    inbox.add(round_records([make_round(round_time=early, net_win=30)], first_offset=2))
    run_with_crash(table.start, "table")
    assert collect_sorted_rows(table.read(), "hour_start", "n_rounds", "rtp") == [
        (datetime(2025, 3, 30, 2), 2, 1.5),
        (datetime(2025, 4, 5, 9), 1, None),
    ]


def test_late_round_merges_two_sessions(spark, tmp_path):
    def round_at(minutes, game="A", micros=0):
        round_time = START + timedelta(minutes=minutes, microseconds=micros)
        return ledger_row(round_time=round_time, game_code=game)

    rounds = InputFolder(spark, tmp_path / "rounds", "ledger_rounds")
    sessions = PlaySessions(rounds.source.stream(), str(tmp_path))
    rounds.add([round_at(0), round_at(60, "B"), round_at(90, micros=1)])
    sessions.start().awaitTermination()
    assert sessions.read().count() == 3

    rounds.add([round_at(30), round_at(-5)])
    run_with_crash(sessions.start, "table")
    assert collect_sorted_rows(
        sessions.read(), "session_start", "n_rounds", "n_games", "net_total"
    ) == [
        (round_at(-5)["round_time"], 4, 2, Decimal(-40)),
        (round_at(90, micros=1)["round_time"], 1, 1, Decimal(-10)),
    ]


def test_fast_play_deduplicates_rounds_across_batches(tmp_path, inbox):
    def make_records(round_ids, second):
        round_time = f"2025-03-30 02:30:{second}"
        return round_records(
            make_round(round_id=round_id, round_time=round_time)
            for round_id in round_ids
        )

    windows = fast_play_table(inbox.source.stream(), str(tmp_path), min_rounds=3)
    for batch, crash_after in (
        (make_records("ab", 40), "table"),
        (make_records("aabc", 10), "facts"),
    ):
        inbox.add(batch)
        run_with_crash(windows.start, crash_after)
    minute = datetime(2025, 3, 30, 2, 30)
    first = minute.replace(second=10)
    last = minute.replace(second=40)
    assert collect_sorted_rows(windows.read()) == [
        (7, minute - timedelta(seconds=30), 3, first, first),
        (7, minute, 3, first, last),
    ]


def test_late_event_updates_send_outcome(spark, tmp_path):
    def make_events(*rows):
        return [
            {
                "send_id": send_id,
                "status": status,
                "event_time": START + timedelta(seconds=second),
            }
            for send_id, status, second in rows
        ]

    feed = InputFolder(spark, tmp_path / "deliveries", "delivery_log")
    outcomes = send_outcome_table(feed.source.stream(), str(tmp_path))
    feed.add(
        make_events(
            (1, "sent", 0), (2, "failed", 60), (3, "sent", 70), (3, "acked", 71)
        )
    )
    outcomes.start().awaitTermination()
    assert collect_sorted_rows(outcomes.read(), "send_id", "outcome") == [
        (1, "unanswered"),
        (3, "acked"),
    ]

    feed.add(
        make_events((1, "failed", 0), (1, "acked", 0), (2, "sent", 0), (3, "sent", 0))
    )
    run_with_crash(outcomes.start, "table")
    assert collect_sorted_rows(outcomes.read(), "send_id", "outcome", "latency_us") == [
        (1, "acked", 0),
        (2, "failed", 60_000_000),
        (3, "unanswered", None),
    ]


def test_directory_table_is_streamed_in_place(spark, tmp_path, sample_data):
    read_table(spark, sample_data, "round_log").repartition(3).write.parquet(
        table_path(tmp_path, "round_log")
    )
    assert isinstance(JobRun(spark, str(tmp_path), "test").log(), FileSource)
    assert_matches_sql(
        stream_sql_views(spark, str(tmp_path)), result_sql(stream_sql_views), tmp_path
    )
    assert (
        not netwin_changelog_stream(spark, str(tmp_path))
        .where("n_changes > 1")
        .isEmpty()
    )


def corrupt_unneeded_files(folder, is_needed):
    """Corrupt files that should be pruned so that reading them fails, and return their count."""
    unneeded = [
        f for f in folder.rglob("*.parquet") if not is_needed(pq.ParquetFile(f).read())
    ]
    for file in unneeded:
        file.write_bytes(b"damaged")
    return len(unneeded)


def test_late_round_reads_only_same_day_fact_partition(tmp_path, inbox):
    def make_records(round_id, *days):
        times = (f"2025-03-{day:02d} 12:00:00" for day in days)
        return round_records(
            make_round(round_id=round_id, round_time=time) for time in times
        )

    windows = fast_play_table(inbox.source.stream(), str(tmp_path), min_rounds=2)
    inbox.add(make_records("a", *range(1, 10)))
    windows.start().awaitTermination()
    assert (
        corrupt_unneeded_files(
            tmp_path / "facts", lambda f: f["round_time"][0].as_py().day in (2, 9)
        )
        == 7
    )
    inbox.add(make_records("b", 2, 9))
    windows.start().awaitTermination()
    assert sorted(row.first_time.day for row in windows.read().collect()) == [
        2,
        2,
        9,
        9,
    ]


def test_late_round_reads_only_nearby_session_partitions(spark, tmp_path):
    rounds = InputFolder(spark, tmp_path / "rounds", "ledger_rounds")
    sessions = PlaySessions(rounds.source.stream(), str(tmp_path))
    rounds.add(
        ledger_row(round_time=datetime(2025, 3, day, 12)) for day in range(1, 10)
    )
    sessions.start().awaitTermination()
    table_dir = tmp_path / "table"
    assert (
        corrupt_unneeded_files(
            table_dir, lambda f: f["session_start"][0].as_py().day in (3, 4)
        )
        == 7
    )
    rounds.add([ledger_row(round_time=datetime(2025, 3, 4, 12, 10))])
    sessions.start().awaitTermination()
    (change_file,) = table_dir.glob("0000000002-*/*/*.parquet")
    assert pq.ParquetFile(change_file).read()["n_rounds"].to_pylist() == [2]


def test_new_round_extends_multi_day_session(spark, tmp_path):
    rounds = InputFolder(spark, tmp_path / "rounds", "ledger_rounds")
    sessions = PlaySessions(
        rounds.source.stream(), str(tmp_path), pause=timedelta(hours=12)
    )
    for hours in (range(0, 30, 10), range(30, 130, 10), [130]):
        rounds.add(
            ledger_row(round_time=START + timedelta(hours=hour)) for hour in hours
        )
        sessions.start().awaitTermination()
    assert collect_sorted_rows(sessions.read(), "session_start", "n_rounds") == [
        (START, 14)
    ]
