"""Tests for the money, timestamp, key and JSON column expressions."""

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spinledger.functions import json_values, keys, money, times


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        array_col = F.array(*(F.lit(value).cast(data_type) for value in values))
        df = spark.range(1).select(F.explode(array_col).alias("value"))
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_in_cents_rounds_half_away_from_zero(apply):
    amounts = [1.005, -1.005, 2.675, 0.004, 9999999999999998.0]
    expected = ["1.01", "-1.01", "2.68", "0.00", "9999999999999998.00"]
    assert apply(money.in_cents, amounts, "double") == list(map(Decimal, expected))


def test_in_cents_returns_null_for_unrepresentable_amounts(apply):
    assert (
        apply(money.in_cents, [1e16, -1e16, math.nan, math.inf, None], "double")
        == [None] * 5
    )


def test_parse_round_time_accepts_only_canonical_format(apply):
    invalid_timestamps = [
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2025-3-30 02:30:00",
        "2025-03-30T02:30:00",
        "2025-03-30 02:30:00.5",
        "2025-03-30 02:30:60",
        " 2025-03-30 02:30:00",
        "２０２５-03-30 02:30:00",
    ]
    parsed = apply(times.parse_round_time, ["2025-03-30 02:30:00", *invalid_timestamps])
    assert parsed == [datetime(2025, 3, 30, 2, 30), *[None] * len(invalid_timestamps)]


def test_wall_clock_time_is_preserved_in_dst_gap_and_before_epoch(apply):
    timestamps = ["2025-03-30 02:30:11.75", "1969-12-31 23:59:59.5"]
    truncated = apply(
        lambda ts: times.truncate_time(ts, times.HOUR), timestamps, "timestamp_ntz"
    )
    assert truncated == [datetime(2025, 3, 30, 2), datetime(1969, 12, 31, 23)]
    formatted = apply(times.format_round_time, timestamps, "timestamp_ntz")
    assert formatted == ["2025-03-30 02:30:11", "1969-12-31 23:59:59"]


def test_composite_key_splits_on_first_underscore(apply):
    composite_keys = ["7_SLOT_OWL_2", "-3_7_X", "8_"]
    assert apply(keys.player_of_key, composite_keys) == [7, -3, 8]
    assert apply(keys.game_of_key, composite_keys) == ["SLOT_OWL_2", "7_X", ""]


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        ("a:*", ["a:", "a:\nb"], ["A:1", "xa:1"]),
        ("a?c", ["a🎐c", "a_c"], ["ac", "abbc", "abc\n"]),
        ("[a-c]*", ["a", "-x"], ["b"]),
        ("[^a]", ["^", "a"], ["b"]),
        ("a.b_%(*", ["a.b_%("], ["axb_%(", "a.bx%("]),
        ("a[b", ["a[b"], ["ab"]),
    ],
)
def test_wildcard_patterns(apply, pattern, matching, others):
    actual = apply(lambda key: keys.matches_pattern(key, pattern), matching + others)
    assert actual == [True] * len(matching) + [False] * len(others)


def test_parse_json_strict_requires_exactly_one_value(apply):
    texts = [
        "12.5",
        ' {"a":1} ',
        "12 50",
        "12,50",
        '{"a":1}x',
        '{"a":1}]',
        "",
        "NaN",
        None,
    ]
    is_valid = apply(
        lambda text: json_values.parse_json_strict(text).isNotNull(), texts
    )
    assert is_valid == [True, True] + [False] * 7


def test_json_number_serializes_as_scalar_or_object(apply):
    assert apply(json_values.json_number, [42.5], "double") == ["42.5"]
    wrapped = apply(
        lambda number: json_values.json_number(number, "net_win"), [42.5], "double"
    )
    assert wrapped == ['{"NET_WIN":42.5}']
