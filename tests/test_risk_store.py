"""Tests for the risk sink's string and hash layouts, and for key expiration."""

import json
import shutil
from datetime import timedelta
from uuid import uuid4

import pytest

from spinledger.functions.times import utc_now
from spinledger.operators.risk_entries import RISK_FIELDS, hash_entries, string_entries
from spinledger.sources.key_value import KeyValueServer, KeyValueTable
from spinledger.sources.storage import Location
from spinledger.sources.tables import AppendTable
from spinledger.streaming.risk_sink import (
    expire_keys,
    open_expiring_store,
    start_risk_sink,
)
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crash_after_writing, run_with_crash
from tests.support.messages import (
    OMIT,
    START,
    make_round,
    as_json,
    message,
    record,
    round_records,
    spelled,
)
from tests.support.tables import make_table_df


@pytest.fixture
def store(spark, tmp_path):
    return KeyValueTable(spark, str(tmp_path / "store"))


def test_string_entries_preserve_allowed_fields_unchanged(spark):
    malformed_round = make_round(
        player_id=7.0, net_win=None, bet_amount="1", game_code=OMIT, jackpot_win=[1]
    )
    entries_df = string_entries(
        make_table_df(
            spark, "round_log", round_records([make_round(), malformed_round])
        )
    )
    for (_, entry_json), payload in zip(
        collect_sorted_rows(entries_df, "log_offset", "string_value"),
        [make_round(), malformed_round],
    ):
        expected = {name: payload[name] for name in RISK_FIELDS if name in payload}
        assert as_json(json.loads(entry_json), sort_keys=True) == as_json(
            expected, sort_keys=True
        )


@pytest.mark.parametrize(
    ("layout", "expected"),
    [("string", ('{"net_win":2}', None)), ("hash", (None, [("net_win", "2.0")]))],
)
def test_sink_keeps_latest_offset_when_records_arrive_out_of_order(
    store, inbox, progress, dead_letters, layout, expected
):
    earlier, later = round_records([make_round(net_win=1), make_round(net_win=2)])
    invalid_records = [
        record(2, None),
        record(3, message(), msg_key=b""),
        record(4, b"{", msg_key=b"\xff"),
    ]

    def start_query():
        return start_risk_sink(
            inbox.source, store, dead_letters, progress, layout, "desk", ["net_win"]
        )

    for batch in ([later, *invalid_records], [earlier]):
        inbox.add(batch)
        run_with_crash(start_query, "store")
    assert collect_sorted_rows(store.read().drop("set_by")) == [
        ("desk:R-0-1", *expected, later["log_time"])
    ]
    assert collect_sorted_rows(
        dead_letters.read(), "log_offset", "reason", "msg_value"
    ) == [
        (2, "tombstone", None),
        (3, "empty_key", message()),
        (4, "not_utf8", b"{"),
    ]


@pytest.mark.parametrize("allow_list", [["schema", "payload"], []])
def test_rejects_allow_list_without_round_fields(
    store, inbox, progress, dead_letters, allow_list
):
    with pytest.raises(ValueError, match="matches none"):
        start_risk_sink(
            inbox.source, store, dead_letters, progress, allow_list=allow_list
        )


def test_expire_keys_deletes_matching_expired_keys_idempotently(spark, store):
    ttl = timedelta(days=1)
    write_times = {
        "r:old": START - ttl,
        "r:young": START - ttl + timedelta(microseconds=1),
        "R:other": START - ttl,
    }
    entries = [
        {"store_key": key, "written_at": written_at}
        for key, written_at in write_times.items()
    ]
    store.restore(make_table_df(spark, "risk_store", entries))
    assert expire_keys(store, "r:*", ttl, START) == 1
    assert expire_keys(store, "r:*", ttl, START) == 0
    assert collect_sorted_rows(store.read(), "store_key") == [
        ("R:other",),
        ("r:young",),
    ]


def test_expire_keys_preserves_concurrent_sink_writes(spark, store, monkeypatch):
    store.restore(
        make_table_df(spark, "risk_store", [{"store_key": "old", "written_at": START}])
    )

    def inject_concurrent_write(table, staged, label):
        monkeypatch.undo()
        entries_df = string_entries(
            make_table_df(spark, "round_log", round_records([make_round()]))
        )
        store.upsert(entries_df, "sink.0")

    monkeypatch.setattr(AppendTable, "_before_commit", inject_concurrent_write)
    assert expire_keys(store, "old", timedelta(0), START) == 1
    assert collect_sorted_rows(store.read(), "store_key") == [("risk:round:R-0-1",)]


def test_server_upsert_sends_latest_entry_per_key_in_bounded_batches(spark, tmp_path):
    class RecordingClient:
        """Fake key-value client that appends each batch of commands to a file."""

        def __init__(self):
            self.commands = []

        def pipeline(self):
            return RecordingClient()

        def __getattr__(self, name):
            return lambda *args, **kwargs: self.commands.append(
                [name, *args, *kwargs.values()]
            )

        def execute(self):
            with (tmp_path / "commands").open("a") as file:
                print(json.dumps(self.commands), file=file)
            return [None] * len(self.commands)

    def make_entries_df(build_entries, *rounds):
        return build_entries(
            make_table_df(spark, "round_log", round_records(rounds)), "k", ["net_win"]
        )

    string_entries_df = make_entries_df(
        string_entries,
        make_round(round_id="a", net_win=1),
        make_round(round_id="a", net_win=2),
    )
    server = KeyValueServer(
        RecordingClient, timedelta(minutes=1), batch_rows=1, connections=1
    )
    server.upsert(
        string_entries_df.union(
            make_entries_df(hash_entries, make_round(round_id="b"))
        ),
        "batch",
    )

    batches = map(json.loads, (tmp_path / "commands").read_text().splitlines())
    entry_commands = [
        [command for command in batch if command[1][0] == "k"] for batch in batches
    ]
    assert sorted(filter(None, entry_commands)) == [
        [["delete", "k:b"], ["hset", "k:b", {"net_win": "0.0"}], ["expire", "k:b", 60]],
        [["set", "k:a", '{"net_win":2}'], ["expire", "k:a", 60]],
    ]


def test_string_entries_preserve_overflowing_values_as_json_numbers(spark):
    records = [
        record(offset, spelled("net_win", literal))
        for offset, literal in enumerate(["1e999", "-1e999"])
    ]
    entries_df = string_entries(
        make_table_df(spark, "round_log", records), allow_list=["net_win"]
    )
    assert collect_sorted_rows(entries_df, "string_value") == [
        ('{"net_win":-1e999}',),
        ('{"net_win":1e999}',),
    ]


def aged_entries(spark):
    rows = [
        {
            "store_key": f"r:{n}",
            "string_value": uuid4().hex,
            "written_at": START - timedelta(n % 2),
        }
        for n in range(2000)
    ]
    return make_table_df(spark, "risk_store", rows).coalesce(1)


def test_expire_keys_reclaims_space_without_data_loss_after_crash(
    spark, store, tmp_path
):
    store_dir = Location(spark, str(tmp_path / "store"))
    ttl = timedelta(days=1)
    store.restore(aged_entries(spark))
    initial_size = store_dir.size()
    with crash_after_writing("store"):
        expire_keys(store, "r:*", ttl, START)
    assert store.read().count() == 1000 and store_dir.size() > initial_size
    assert expire_keys(store, "r:*", ttl, START) == 0
    assert store.read().count() == 1000 and store_dir.size() < 0.6 * initial_size


def test_expiring_store_drops_expired_entries_during_compaction(spark, tmp_path):
    ttl = utc_now() - START + timedelta(hours=12)
    store = open_expiring_store(spark, str(tmp_path), "r:*", ttl, most_writes=1)
    store.restore(aged_entries(spark))
    store.upsert(
        string_entries(
            make_table_df(spark, "round_log", round_records([make_round()]))
        ),
        "sink.0",
    )
    assert store.read().count() == 1001 and len(list(tmp_path.glob("0*"))) == 1


def test_superseded_files_from_another_run_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    store.restore(aged_entries(spark))
    copied_store = KeyValueTable(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    )
    assert expire_keys(copied_store, "r:*", timedelta(days=1), START) == 1000
    (superseded_path,) = copied_store.superseded()
    assert (
        Location(spark, superseded_path).exists()
        and copied_store.read().count() == 1000
    )
