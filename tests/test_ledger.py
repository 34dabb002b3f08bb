"""Tests for the ledger and its ingestion jobs."""

import os
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from spinledger.schema import LOG_COLUMNS, ROUND_FIELDS, ROUND_TOPIC, Field
from spinledger.session import session_settings
from spinledger.sources.base import Batching
from spinledger.sources.jdbc import JdbcLedger
from spinledger.sources.ledger import MissingLedgerError, TableLedger
from spinledger.streaming import ledger_offsets
from spinledger.streaming.jobs import JobGroup
from spinledger.streaming.ledger_sink import (
    LedgerWriter,
    insert_rounds,
    start_ledger_sink,
)
from spinledger.streaming.rejects import BadRecordError
from spinledger.streaming.retry import RetryPolicy, is_transient
from spinledger.workspace import reliable_checkpoint, unique_name
from tests.support.by_hand import parse_timestamp
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crash_after_writing, run_with_crash
from tests.support.messages import START, make_round, record, round_records
from tests.support.session import LARGE_SCALE_CONF
from tests.support.tables import make_table_df, ledger_row

NO_BACKOFF_RETRY = RetryPolicy(retries=2, backoff_seconds=0)


@pytest.fixture(params=["catalog", "database"])
def any_ledger(request):
    if request.param == "catalog":
        return request.getfixturevalue("ledger")
    return JdbcLedger.create(request.getfixturevalue("database"), "rounds")


class FlakyLedger:
    """A ledger wrapper whose first `failures` appends each write one row and then raise."""

    def __init__(self, ledger, failures, error=ConnectionError):
        self._ledger = ledger
        self._failures = failures
        self._error = error
        self.attempts = 0

    def __getattr__(self, name):
        return getattr(self._ledger, name)

    def append(self, rounds_df):
        self.attempts += 1
        if self.attempts > self._failures:
            return self._ledger.append(rounds_df)
        self._ledger.append(rounds_df.limit(1))
        raise self._error("staged failure")


def bets(*pairs, first_offset=0):
    rounds = [make_round(round_id=round_id, bet_amount=bet) for round_id, bet in pairs]
    return round_records(rounds, first_offset)


def stored_bets(ledger):
    return collect_sorted_rows(ledger.read(), "round_id", "bet_amount")


def test_stores_first_valid_record_per_round(
    spark, any_ledger, inbox, progress, dead_letters
):
    inbox.add(bets(("a", None), ("a", 1.005), ("a", 1.01), ("a", 2)))
    inbox.add(
        [
            *bets(("a", 1.005), ("a", 3), ("b", 4), first_offset=4),
            record(7, None, msg_key=b"a"),
        ]
    )
    start_query = partial(
        start_ledger_sink,
        inbox.source,
        any_ledger,
        progress,
        dead_letters,
        Batching(max_rows=4),
    )
    status = JobGroup(spark, {"ledger": start_query}).start().wait().status()

    assert collect_sorted_rows(
        status, "last_error", "n_batches", "n_rows", "n_written"
    ) == [(None, 2, 8, 2)]
    expected = [
        ledger_row(round_id="a", bet_amount=1.01),
        ledger_row(round_id="b", bet_amount=4),
    ]
    time_override = {"round_time": parse_timestamp(make_round()["round_time"])}
    assert collect_sorted_rows(any_ledger.read()) == [
        tuple((row | time_override).values()) for row in expected
    ]
    assert collect_sorted_rows(dead_letters.read(), "log_offset", "reason") == [
        (0, "required_field"),
        (3, "duplicate_key"),
        (5, "duplicate_key"),
        (7, "tombstone"),
    ]


@pytest.mark.parametrize("crash_after", ["dead_letters", "rounds"])
def test_sink_is_idempotent_across_crash_and_replay(
    ledger, inbox, progress, dead_letters, crash_after
):
    records = bets(("a", 1), ("a", 2), ("b", "3"))
    inbox.add(records)
    run_with_crash(
        lambda: start_ledger_sink(inbox.source, ledger, progress, dead_letters),
        crash_after,
    )
    start_ledger_sink(
        inbox.source, ledger, f"{progress}_anew", dead_letters
    ).awaitTermination()

    assert stored_bets(ledger) == [("a", Decimal(1))]
    assert collect_sorted_rows(dead_letters.read(), *LOG_COLUMNS) == [
        tuple(r.values()) for r in records[1:]
    ]


def test_bad_record_fails_batch_without_dead_letter_queue(ledger, inbox, progress):
    inbox.add(bets(("a", 1), ("b", "2")))
    with pytest.raises(
        StreamingQueryException, match="type_mismatch in slot_rounds/0 at offset 1"
    ):
        start_ledger_sink(inbox.source, ledger, progress).awaitTermination()
    assert stored_bets(ledger) == []


def test_exact_duplicates_raise_when_skip_identical_is_disabled(spark, ledger):
    log_df = make_table_df(spark, "round_log", bets(("a", 1), ("a", 1)))
    with pytest.raises(BadRecordError, match="duplicate_key"):
        LedgerWriter(ledger, skip_identical=False).write(log_df, "load")


def test_missing_table_is_not_auto_created(spark, database, inbox, progress):
    rounds_df = make_table_df(spark, "ledger_rounds", [ledger_row()])
    for missing_ledger in (
        TableLedger(spark, "default.missing"),
        JdbcLedger(database, "missing"),
    ):
        with pytest.raises(MissingLedgerError):
            start_ledger_sink(inbox.source, missing_ledger, progress)
        with pytest.raises(MissingLedgerError):
            missing_ledger.append(rounds_df)


def three_rounds(spark):
    return make_table_df(
        spark, "ledger_rounds", [ledger_row(round_id=round_id) for round_id in "abc"]
    )


def test_retry_completes_partial_writes(spark, any_ledger):
    insert_rounds(
        three_rounds(spark), FlakyLedger(any_ledger, failures=2), NO_BACKOFF_RETRY
    )
    assert collect_sorted_rows(any_ledger.read()) == collect_sorted_rows(
        three_rounds(spark)
    )


@pytest.mark.parametrize(("error", "attempts"), [(ConnectionError, 3), (ValueError, 1)])
def test_retries_only_transient_errors_up_to_limit(spark, ledger, error, attempts):
    flaky_ledger = FlakyLedger(ledger, failures=99, error=error)
    with pytest.raises(error):
        insert_rounds(three_rounds(spark), flaky_ledger, NO_BACKOFF_RETRY)
    assert flaky_ledger.attempts == attempts


@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [
        ("round_id", "same", "duplicate_key: same occurs 3 times"),
        ("currency", None, "required_field in round"),
        ("currency", "x" * 11, "too_long in round"),
    ],
)
def test_bulk_load_enforces_ledger_constraints(spark, ledger, column, value, complaint):
    rounds_df = three_rounds(spark).withColumn(column, F.lit(value).cast("string"))
    with pytest.raises((ValueError, SparkRuntimeException), match=complaint):
        insert_rounds(reliable_checkpoint(rounds_df), ledger)
    assert ledger.read().isEmpty()


def test_jdbc_key_violation_is_not_transient(spark, database):
    ledger = JdbcLedger.create(database, "rounds")
    ledger.append(three_rounds(spark))
    with pytest.raises(Exception, match="duplicate key") as exc_info:
        ledger.append(three_rounds(spark))
    assert not is_transient(exc_info.value)


def test_create_and_add_column_are_idempotent(spark, ledger, tmp_path):
    insert_rounds(three_rounds(spark).drop("jackpot_win"), ledger)
    note_field = Field("note", "string", "string", default="it's \\ new")
    for _ in range(2):
        ledger.add_column(note_field, after="round_id")
        TableLedger.create(spark, ledger.name, str(tmp_path / "ledger"))

    assert ledger.read().columns[:3] == ["round_id", "note", "player_id"]
    assert (
        collect_sorted_rows(spark.table(ledger.name), "note", "jackpot_win")
        == [(note_field.default, 0)] * 3
    )
    with pytest.raises(ValueError, match="needs a default"):
        ledger.add_column(Field("other", "string", "string"), after="note")
    with pytest.raises(ValueError, match="another column"):
        ledger.add_column(Field("note", "int64", "bigint", default=0), after="round_id")


def test_ledger_supports_relative_path(spark, tmp_path):
    ledger = TableLedger.create(
        spark, f"{unique_name('test')}.rounds", os.path.relpath(tmp_path)
    )
    ledger.append(three_rounds(spark))
    assert ledger.read().count() == 3


def test_strict_load_halts_only_bad_partition_at_same_offset_on_rerun(
    spark, ledger, progress
):
    valid_records = [row | {"partition_id": 1} for row in bets(("x", 1), ("y", 1))]
    log_df = make_table_df(
        spark, "round_log", bets(("a", 1), ("a", 1), ("b", 1)) + valid_records
    )
    offset_store = ledger_offsets.open_strict_progress(spark, progress)
    for _ in range(2):
        with pytest.raises(
            BadRecordError, match="duplicate_key in slot_rounds/0 at offset 1"
        ):
            ledger_offsets.load_until_first_error(log_df, ledger, offset_store)
        assert collect_sorted_rows(ledger.read(), "round_id") == [
            ("a",),
            ("x",),
            ("y",),
        ]
        assert collect_sorted_rows(
            offset_store.read(), "partition_id", "next_offset"
        ) == [(0, 1), (1, 2)]
        assert offset_store.last_note()["state"] == "FAILED"


def test_resume_from_committed_offsets_skips_existing_rounds_and_recovers_from_crash(
    spark, ledger, progress, dead_letters
):
    ledger.append(make_table_df(spark, "ledger_rounds", [ledger_row(round_id="b")]))
    log_df = make_table_df(
        spark, "round_log", bets(("a", 1), ("b", 1), ("c", 1), ("d", None))
    )
    commit = {
        "commit_seq": 1,
        "consumer": "old",
        "topic": ROUND_TOPIC,
        "partition_id": 0,
    }
    commits_df = make_table_df(
        spark, "offset_commits", [commit | {"committed_offset": 1}]
    )
    offset_store = ledger_offsets.open_takeover_progress(spark, progress)

    def resume_load():
        ledger_offsets.resume_from_committed_offsets(
            log_df, commits_df, "old", ledger, dead_letters, offset_store
        )
        return collect_sorted_rows(
            offset_store.read(), "resume_offset", "n_inserted", "next_offset"
        )

    with crash_after_writing("rounds"):
        resume_load()
    assert offset_store.read().isEmpty()
    assert resume_load() == [(1, 0, 4)]
    assert resume_load() == [(4, 0, 4)]
    assert stored_bets(ledger) == [("b", Decimal(10)), ("c", Decimal(1))]
    assert dead_letters.read().count() == 1


@pytest.mark.parametrize("stored_before_the_crash", ["one round", "all rounds"])
def test_strict_load_recovers_from_crash_without_duplicate_key_error(
    spark, ledger, progress, stored_before_the_crash
):
    log_df = make_table_df(spark, "round_log", bets(("a", 1), ("b", 1), ("c", 1)))
    offset_store = ledger_offsets.open_strict_progress(spark, progress)
    if stored_before_the_crash == "all rounds":
        with crash_after_writing("rounds"):
            ledger_offsets.load_until_first_error(log_df, ledger, offset_store)
    else:
        with pytest.raises(ConnectionError):
            ledger_offsets.load_until_first_error(
                log_df, FlakyLedger(ledger, failures=1), offset_store
            )
    ledger_offsets.load_until_first_error(log_df, ledger, offset_store)
    assert collect_sorted_rows(
        offset_store.read(), "halt_offset", "n_loaded", "next_offset"
    ) == [(None, 3, 3)]
    assert collect_sorted_rows(ledger.read(), "round_id") == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_CONF], ids=["few keys", "many keys"]
)
def test_key_lookup_scans_only_inserts_with_matching_keys(spark, tmp_path, settings):
    history_rows = [
        ledger_row(round_id=f"old {n}", round_time=START + timedelta(days=n))
        for n in range(3)
    ]
    make_table_df(spark, "ledger_rounds", history_rows).write.parquet(
        history_path := str(tmp_path / "history")
    )
    ledger = TableLedger.create(
        spark, f"{unique_name('test')}.rounds", str(tmp_path), history_path
    )
    for round_id in "ab":
        ledger.append(
            make_table_df(spark, "ledger_rounds", [ledger_row(round_id=round_id)])
        )

    def find_existing_ids(*round_ids):
        keys_df = make_table_df(
            spark, "ledger_rounds", [{"round_id": round_id} for round_id in round_ids]
        )
        with session_settings(spark, settings):
            return collect_sorted_rows(
                ledger.stored_among(keys_df.select("round_id")), "round_id"
            )

    assert find_existing_ids("old 0", "old 2", "a", "new") == [
        ("a",),
        ("old 0",),
        ("old 2",),
    ]
    # Deliberately corrupt these files so that any lookup that reads them fails.
    for file in [
        *tmp_path.glob("history/*.parquet"),
        *tmp_path.glob("rounds/2*/*1-*/*.parquet"),
    ]:
        file.write_bytes(b"damaged")
    assert find_existing_ids("b", "new") == [("b",)]
    assert find_existing_ids("new", "newer") == []


def test_jdbc_ledger_create_describe_and_add_column(spark, database):
    ledger = JdbcLedger.create(database, "rounds")
    insert_rounds(three_rounds(spark), ledger)
    assert tuple(ledger.fields()) == ROUND_FIELDS
    device_field = Field(
        "device_kind", "string", "string", max_length=9, default="it's new"
    )
    for _ in range(2):
        JdbcLedger.create(database, "rounds").add_column(
            device_field, after="game_code"
        )

    records = round_records(
        [make_round(round_id="d", device_kind="phone"), make_round(round_id="e")]
    )
    LedgerWriter(JdbcLedger(database, "rounds")).write(
        make_table_df(spark, "round_log", records), "1"
    )
    assert collect_sorted_rows(ledger.read(), "device_kind") == [("it's new",)] * 4 + [
        ("phone",)
    ]
    first_column, *_, last_column = sorted(ledger.describe().collect())
    assert first_column == (1, "round_id", "string", 64, True, True, None, 5)
    assert last_column == (13, "device_kind", "string", 9, True, False, "it's new", 5)
