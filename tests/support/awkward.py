"""A small synthetic dataset covering the edge cases that the table constraints allow.

It includes skewed keys, ties, out-of-order timestamps, boundary values for every threshold, nulls
wherever allowed, names that differ only in case or whitespace, and every kind of malformed message.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta
from random import Random

from spinledger.schema import ROUND_TOPIC
from tests.support.by_hand import to_ledger_values
from tests.support.messages import (
    CASES,
    START,
    WIRE_TYPES,
    make_round,
    as_json,
    make_envelope,
    message,
    record,
)
from tests.support.tables import ledger_row

GAMES = ["SLOT_OWL"] * 5 + [
    "slot_owl",
    "SLOT_OWL ",
    "7_SLOT_é",
    "7_SLOT_é",
    "🎐",
    "￯",
    "",
]
TOPICS = [ROUND_TOPIC] * 12 + ["Slot_Rounds", "partner_", "trial_a/b=c"]
PLAYERS = [7] * 4 + [-3, 0, 8, 9, 2**40]
AMOUNT_CHOICES = [0, 0, 0, 1, 1.005, 3.5, 5, 10, 10, 35, 100, 100.01, 510, -2]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(seconds=1),
    timedelta(seconds=30),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    ledger = _ledger(rng)
    log = _log(rng)
    return {
        "round_log": log,
        "ledger_rounds": ledger,
        "settled_rounds": _random_settled_rounds(rng),
        "risk_store": _store(rng, ledger),
        "netwin_changes": _changes(rng),
        "offset_commits": _random_commits(rng, log),
        "delivery_log": _random_deliveries(rng),
        "player_reviews": _random_reviews(rng),
        "connector_specs": _specs(),
    }


def _random_time(
    rng: Random, interval: timedelta = timedelta(minutes=10), spots: int = 18
):
    return START + rng.randrange(spots) * interval + rng.choice(TIME_OFFSETS)


def _random_round(rng: Random, round_id: str) -> dict:
    bet, payout = rng.choices(AMOUNT_CHOICES, k=2)
    return make_round(
        round_id=round_id,
        player_id=rng.choice(PLAYERS),
        agent_id=rng.choice([1, 1, 2]),
        game_code=rng.choice(GAMES),
        bet_amount=bet,
        net_win=payout,
        currency=rng.choice(["CNY", "CNY", "cny", "EUR"]),
        balance_after=1000 - bet + payout + rng.choice([0, 0, 0.02, -0.03, 2e-6]),
        is_free_spin=rng.random() < 0.1,
        jackpot_win=rng.choice([0] * 8 + [payout, 1, -1]),
        round_time=f"{_random_time(rng, spots=rng.choice([1, 30, 900])):%Y-%m-%d %H:%M:%S}",
    )


def _deterministic_round(seed: int) -> dict:
    """Generate a reproducible round so that the ledger and the log can contain matching records."""
    return _random_round(Random(seed), f"R-{seed % 24}-{seed}")


def _log(rng: Random) -> list[dict]:
    keyed_values = [(f"C-{name}", value) for name, (value, _) in CASES.items()]
    keyed_values += [
        (f"D-{i}", value.replace(b"R-0-1", f"D-{i}".encode()))
        for i, (value, _) in enumerate(CASES.values())
        if value
    ]
    for _ in range(500):
        payload = _deterministic_round(
            rng.choice([200, *rng.sample(range(150, 450), 2)])
        )
        if rng.random() < 0.2:
            payload = _random_round(rng, payload["round_id"])
        keyed_values.append((payload["round_id"], as_json(make_envelope(payload))))
    rng.shuffle(keyed_values)

    records, offset = [], 2**32 - 300
    for key, value in keyed_values:
        offset += rng.choice([1, 1, 1, 2, 900])
        topic_partition = {
            "topic": rng.choice(TOPICS),
            "partition_id": rng.choice([0, 0, 1, 5]),
        }
        msg_key = rng.choice([key.encode()] * 12 + [None, b"", b"\xff", b" R-0-1"])
        records.append(
            record(
                0,
                value,
                log_offset=offset,
                log_time=_random_time(rng),
                msg_key=msg_key,
                **topic_partition,
            )
        )
    old_record = record(
        0, message(round_id="old"), partition_id=9, log_time=START - timedelta(days=3)
    )
    return rng.sample([*records, old_record], len(records) + 1)


def _ledger(rng: Random) -> list[dict]:
    rows = [to_ledger_values(_deterministic_round(i)) for i in range(300)]
    for i in range(500):
        values = _random_round(rng, f"{rng.choice(GAMES)}{i}")
        round_time = _random_time(
            rng, rng.choice([timedelta(minutes=30), timedelta(days=-1)])
        )
        rows.append(ledger_row(**values | {"round_time": round_time}))
    extreme_win = {"player_id": 99, "net_win": 9e15, "bet_amount": 1}
    rows += [ledger_row(round_id=f"lucky-{i}", **extreme_win) for i in range(40)]
    return rng.sample(rows, len(rows))


def _random_settled_rounds(rng: Random) -> list[dict]:
    edge_case_values = {
        "string": [None, "", "x" * 65, ' "é\\\n🎐 \x00', "2025-02-30 00:00:00"],
        "int64": [None, -(2**63)],
        "double": [None, math.nan, math.inf, -math.inf, 1e-7],
        "boolean": [None],
    }
    rows = []
    for i in range(300):
        values = _random_round(rng, rng.choice(["R-hot", f"R-{i}", f"R-{i // 2}"]))
        for name in rng.sample(list(WIRE_TYPES), rng.choice([0, 0, 0, 1, 2])):
            values[name] = rng.choice(edge_case_values[WIRE_TYPES[name]])
        if rng.random() < 0.03:
            values["balance_before"] = rng.choice([1e16, -9999999999999998.0])
        rows.append(values | {"row_seq": i**2 - 50, "saved_at": _random_time(rng)})
    return rng.sample(rows, len(rows))


def _store(rng: Random, ledger: list[dict]) -> list[dict]:
    keys = [
        "",
        "plain",
        ":",
        "a:player_",
        "Risk:round:1",
        "risk:round:",
        "risk:round:R-🎐-\n",
    ]
    entries = [
        {"store_key": key, "string_value": rng.choice([None, "", "é"])} for key in keys
    ]
    for row in rng.sample(ledger, 400):
        values = {name: row[name] for name in ("player_id", "game_code")}
        values |= {name: float(row[name]) for name in ("bet_amount", "net_win")}
        if rng.random() < 0.4:
            values[rng.choice(list(values))] = rng.choice(
                [None, "+1", 1.0, 1e17, 7, " 7"]
            )
        hash_fields = [
            {"field_name": k, "field_text": v if v is None else str(v)}
            for k, v in values.items()
        ]
        json_text = json.dumps(values)
        hashes = [
            hash_fields,
            hash_fields,
            hash_fields[1:],
            [],
            [None, *hash_fields, {"field_name": "net_win"}],
        ]
        value = rng.choice(
            [{"hash_value": h} for h in hashes]
            + [
                {"string_value": s}
                for s in (
                    json_text,
                    json_text,
                    json_text[:-1],
                    json_text + "x",
                    "{}",
                    None,
                )
            ]
        )
        entries.append(value | {"store_key": f"risk:round:{row['round_id']}"})
    return [
        entry | {"written_at": _random_time(rng, timedelta(hours=6), 8)}
        for entry in entries
    ]


def _changes(rng: Random) -> list[dict]:
    keys = [
        None,
        "plain",
        "_",
        *(f"{player}_{game}" for player in (7, 8) for game in GAMES),
    ]
    valid_totals = [
        None,
        "0",
        "-12.5",
        "1.25E3",
        " 3 ",
        "1e15",
        '{"NET_WIN":4.5}',
        '{"NET_WIN":-1,"a":2}',
    ]
    malformed_totals = [
        "",
        "NaN",
        "12,50",
        "12 50",
        '"1"',
        "null",
        "true",
        "[1]",
        '{"net_win":1}',
    ]
    rows = [
        {
            "change_seq": i * 3,
            "player_game_key": rng.choice(keys),
            "total_json": rng.choice(valid_totals * 2 + malformed_totals),
            "changed_at": _random_time(rng, timedelta(days=2), 6),
        }
        for i in range(150)
    ]
    return rows + rng.sample(rows, 20)


def _random_commits(rng: Random, log: list[dict]) -> list[dict]:
    offsets = [None, 0, 2**33, *(row["log_offset"] for row in rng.sample(log, 20))]
    committed_offsets, rows = {}, []
    for i in range(400):
        consumer = rng.choice(["ledger_sink", "ledger_sink", "Ledger_Sink"])
        commit_key = (
            consumer,
            rng.choice([*TOPICS[4:], "gone"]),
            rng.choice([0, 0, 1, 77]),
        )
        if commit_key not in committed_offsets or rng.random() < 0.3:
            committed_offsets[commit_key] = rng.choice(offsets)
        commit = dict(
            zip(("consumer", "topic", "partition_id"), commit_key, strict=True)
        )
        metadata = {"commit_seq": i * 2, "committed_at": _random_time(rng)}
        rows.append(
            commit | metadata | {"committed_offset": committed_offsets[commit_key]}
        )
    return rng.sample(rows, len(rows))


def _random_deliveries(rng: Random) -> list[dict]:
    rows = [
        {
            "send_id": rng.choice([1, *rng.sample(range(90), 2)]),
            "round_id": rng.choice(
                [None, "C-cut off", _deterministic_round(i // 2 + 150)["round_id"]]
            ),
            "worker_id": rng.choice([None, 1, 1, 1, 2]),
            "status": rng.choice(["sent", "acked", "failed"] * 3 + [None, "ACKED"]),
            "event_time": rng.choice(
                [None, *[_random_time(rng, timedelta(seconds=60), 3)] * 9]
            ),
        }
        for i in range(500)
    ]
    return rows + rng.sample(rows, 50)


def _random_reviews(rng: Random) -> list[dict]:
    return [
        {
            "review_id": i,
            "player_id": rng.choice([*PLAYERS, 12345]),
            "is_abuse": rng.choice([None, True, False]),
            "reviewed_at": _random_time(rng, timedelta(days=7), 3),
        }
        for i in range(12)
    ]


def make_sink_spec(name: str, topics: str, target_format: str | None, *steps) -> dict:
    """Build a sink configuration from (kind, field_name, arg) transform steps."""
    transforms = [
        s and dict(zip(("kind", "field_name", "arg"), s, strict=True)) for s in steps
    ]
    return {
        "spec_name": name,
        "topics": topics,
        "target_format": target_format,
        "transforms": transforms or None,
    }


def _specs() -> list[dict]:
    return [
        make_sink_spec(
            "copy all",
            " Slot_Rounds,slot_rounds ,trial_a/b=c,Slot_Rounds,",
            "${topic}.${topic}",
        ),
        make_sink_spec(
            "../moves",
            ROUND_TOPIC,
            "",
            ("rename", "device_kind", "currency"),
            ("rename", "net_win", "net_win"),
            ("rename", "player_id", "a.b"),
            ("mask", "game_code", "7"),
            ("mask", "absent", "x"),
            ("include", None, "currency,net_win,a.b,game_code, bet_amount,debug"),
        ),
        make_sink_spec(
            "routes",
            ROUND_TOPIC,
            None,
            ("filter", "currency", "CNY"),
            ("drop", "currency", None),
            ("route", None, "$1"),
        ),
        make_sink_spec("no text", ROUND_TOPIC, None, ("filter", "player_id", "7")),
        make_sink_spec("no topic", "gone", None),
        make_sink_spec("misspelt", ROUND_TOPIC, None, ("Drop", "currency", None)),
        make_sink_spec("incomplete", ROUND_TOPIC, None, ("mask", "currency", None)),
        make_sink_spec("null step", ROUND_TOPIC, None, None),
    ]
