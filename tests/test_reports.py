"""Tests that check reports against reference implementations and estimates against error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from spinledger.operators.envelope import encode_envelope
from spinledger.plans.catalog import result_sql, with_view_definitions
from spinledger.plans.monitoring import jobs as monitoring
from spinledger.plans.payouts import jobs as payouts
from spinledger.plans.players import jobs as players
from spinledger.reports.drift import rtp_intervals
from spinledger.reports.flush_batches import FlushPolicy, flush_batches
from spinledger.reports.log_health import hot_keys
from spinledger.reports.rings import find_lockstep_rings
from spinledger.schema import round_fields
from spinledger.sources.dataset import read_ledger
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    collect_sorted_rows,
)
from tests.support.messages import START, record
from tests.support.tables import make_table_df, ledger_row, read_rows, write_data_dir


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_rows(data_dir, sql):
    """Run a query in DuckDB and return lists of the remaining values, keyed by the first column."""
    groups = defaultdict(list)
    with open_duckdb(data_dir) as connection:
        for key, *values in connection.sql(with_view_definitions(sql)).fetchall():
            groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def reference_batches(records, policy):
    partitions = defaultdict(list)
    for row in sorted(records, key=lambda row: row["log_offset"]):
        partitions[row["topic"], row["partition_id"]].append(row)
    for partition, rows in partitions.items():
        batches = []
        max_log_time = rows[0]["log_time"]
        batch_start = None
        for row in rows:
            max_log_time = max(max_log_time, row["log_time"])
            if (
                not batches
                or len(batches[-1]) == policy.max_rows
                or max_log_time >= batch_start + policy.delay
            ):
                batches.append([])
                batch_start = max_log_time
            batches[-1].append(row)
        for batch in batches:
            fallback_reason = "end" if batch is batches[-1] else "time"
            reason = "size" if len(batch) == policy.max_rows else fallback_reason
            size = sum(len(row["msg_value"] or b"") for row in batch)
            offsets = batch[0]["log_offset"], batch[-1]["log_offset"]
            yield policy.max_rows, *partition, *offsets, len(batch), size, reason


def test_flush_batches_match_reference(spark, data_dir):
    records = read_rows(data_dir, "round_log")
    expected = [
        b
        for policy in monitoring.FLUSH_POLICIES
        for b in reference_batches(records, policy)
    ]
    assert_same_rows(monitoring.sink_flush_batches(spark, data_dir).collect(), expected)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("chunk_rows", [7, 10])
def test_flush_batches_are_independent_of_chunk_size(spark, chunk_rows):
    rng = Random(chunk_rows)
    records = [
        record(
            offset,
            b"x" * (offset % 3),
            partition_id=size,
            log_time=START + timedelta(seconds=offset + rng.randrange(9)),
        )
        for size in (1, 70, 71, 76, 300)
        for offset in range(size)
    ]
    policies = [
        FlushPolicy(max_rows, timedelta(seconds=delay))
        for max_rows, delay in ((7, 6), (3, 99), (1, 1))
    ]
    actual = flush_batches(
        make_table_df(spark, "round_log", records),
        policies,
        chunk_rows,
        chunks_per_span=4,
    )
    assert_same_rows(
        actual.collect(), [b for p in policies for b in reference_batches(records, p)]
    )


def reference_periods(days):
    def sum_columns(period):
        return [sum(column) for column in list(zip(*period, strict=True))[1:]]

    def score_split(split):
        (n1, hits1, *_), (n2, hits2, *_) = sum_columns(days[:split]), sum_columns(
            days[split:]
        )
        pooled_rate = (hits1 + hits2) / (n1 + n2)
        variance = pooled_rate * (1 - pooled_rate) * (1 / n1 + 1 / n2)
        return variance and (hits1 / n1 - hits2 / n2) ** 2 / variance

    split = max(range(1, len(days)), key=score_split, default=None)
    if split and score_split(split) > 15:
        return reference_periods(days[:split]) + reference_periods(days[split:])
    rounds, hits, total_bet, total_payout = sum_columns(days)
    return [
        (
            days[0][0],
            days[-1][0],
            rounds,
            hits / rounds,
            float(total_payout / total_bet) if total_bet else None,
        )
    ]


def check_change_points(spark, data_dir):
    daily_stats = query_grouped_rows(
        data_dir,
        """SELECT game_code, round_time::DATE, count(*), count(*) FILTER (net_win > 0),
                  sum(bet_amount), sum(net_win)
           FROM ledger_rounds GROUP BY ALL""",
    )
    expected = [
        (game, *period)
        for game in daily_stats
        for period in reference_periods(sorted(daily_stats[game]))
    ]
    assert_same_rows(
        payouts.hit_rate_change_points(spark, data_dir).collect(), expected
    )
    return expected


def test_change_points_match_reference(spark, data_dir):
    check_change_points(spark, data_dir)


def test_change_points_are_detected_on_both_sides_of_split(spark, tmp_path):
    hits_by_day = [5, 5, 45, 45, 45, 5, 5, 50, 0]
    rounds = [
        ledger_row(round_time=START + timedelta(days=2 * day), net_win=int(i < hits))
        for day, hits in enumerate(hits_by_day)
        for i in range(50)
    ]
    assert (
        len(check_change_points(spark, write_data_dir(tmp_path, ledger_rounds=rounds)))
        == 5
    )


@pytest.mark.parametrize("quiet_rounds", [2, 32])
def test_ring_detection_handles_chains_bot_farm_and_skewed_time_slots(
    spark, tmp_path, quiet_rounds
):
    rng = Random(3)
    slots = [
        [player, player + 1]
        for player in range(100, 112)
        for _ in range(5 - (player == 106))
    ]
    slots += [
        [*range(200, 240), *range(300, 300 + n_others)]
        for n_others in (300, 290, 280, 30, 0)
    ]
    slots += [[300, 301], [305, 200], [400, 401], [400, 401], [402, 403, 403]]
    slots += [rng.sample(range(24), rng.choice([2, 3, 7])) for _ in range(60)]
    rounds = [
        ledger_row(
            player_id=player,
            round_time=START + timedelta(seconds=i, microseconds=player),
        )
        for i, slot in enumerate(slots)
        for player in slot
    ]
    data_dir = write_data_dir(tmp_path, ledger_rounds=rounds)
    rings = find_lockstep_rings(read_ledger(spark, data_dir), quiet_rounds=quiet_rounds)
    assert_matches_sql(rings, result_sql(players.lockstep_player_rings), data_dir)
    assert set(collect_sorted_rows(rings, "ring_id", "ring_size")) >= {
        (100, 7),
        (107, 6),
        (200, 41),
        (400, 2),
    }


def assert_rank_within(values, estimate, quantile, relative_error):
    values, margin = sorted(values), relative_error * len(values) + 1
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    assert (
        min_rank <= max_rank
        and min_rank - margin <= quantile * len(values) <= max_rank + margin
    )


def test_payout_quantiles_are_within_error_bounds(spark, data_dir):
    multiples = query_grouped_rows(
        data_dir,
        """SELECT game_code, net_win::DOUBLE / bet_amount::DOUBLE
           FROM ledger_rounds WHERE net_win > 0 AND bet_amount > 0""",
    )
    for row in payouts.approx_payout_quantiles(spark, data_dir).collect():
        assert_rank_within(
            multiples[row.game_code], row.multiple, row.permille / 1000, 0.001
        )


def test_latency_percentiles_are_within_error_bounds(spark, data_dir):
    latencies = query_grouped_rows(data_dir, "SELECT * FROM ack_latencies")
    for row in monitoring.approx_ack_latency(spark, data_dir).collect():
        for percent in (50, 95, 99):
            assert_rank_within(
                latencies[row.worker_id], row[f"p{percent}_us"], percent / 100, 0.005
            )


def test_active_player_counts_are_within_error_bounds(spark, data_dir):
    visits = query_grouped_rows(
        data_dir,
        "SELECT DISTINCT game_code, round_time::DATE, player_id FROM ledger_rounds",
    )
    for row in players.approx_active_players(spark, data_dir).collect():
        for estimate, window_days in (
            (row.day_players, 1),
            (row.week_players, 7),
            (row.total_players, math.inf),
        ):
            active_players = {
                player
                for day, player in visits[row.game_code]
                if 0 <= (row.round_day - day).days < window_days
            }
            assert abs(estimate - len(active_players)) <= max(
                0.05 * len(active_players), 2
            )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    player_expr = "IF(id % 3 = 0, -1, IF(id % 40 < 3, -2, IF(id % 500 = 7, -3, id)))"
    rounds = spark.range(90_000).selectExpr(
        f"{player_expr} AS player_id",
        "'G' AS game_code",
        "1D AS bet_amount",
        "0D AS net_win",
    )
    records = rounds.select(
        encode_envelope(round_fields(*rounds.columns)).alias("msg_value")
    )
    exact_counts = Counter(f"{row.player_id}_G" for row in rounds.collect())
    actual = hot_keys(records, share=0.02).collect()
    assert {row.player_game_key for row in actual} == {"-1_G", "-2_G"}
    for key, estimate, total in actual:
        assert total == 90_000 and abs(estimate - exact_counts[key]) <= 0.005 * total


def test_hot_key_counts_are_within_error_bounds(spark, data_dir):
    records = query_grouped_rows(
        data_dir, "SELECT player_game_key, log_offset FROM keyed_rounds"
    )
    total = sum(map(len, records.values()))
    actual = {
        row.player_game_key: row
        for row in monitoring.approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, rows in records.items() if len(rows) >= 0.002 * total} <= set(
        actual
    )
    for key, row in actual.items():
        assert row.n_total == total and len(records[key]) >= 0.001 * total
        assert abs(row.est_records - len(records[key])) <= 0.001 * total


def test_rtp_intervals_match_row_level_bootstrap(spark, data_dir):
    rounds_by_game = query_grouped_rows(
        data_dir,
        """SELECT game_code, net_win::DOUBLE, bet_amount::DOUBLE
           FROM ledger_rounds WHERE bet_amount > 0""",
    )
    intervals = payouts.rtp_bootstrap_interval(spark, data_dir)
    assert collect_sorted_rows(intervals) == collect_sorted_rows(
        rtp_intervals(read_ledger(spark, data_dir).repartition(5))
    )
    rng = np.random.default_rng(1)
    for row in intervals.collect():
        assert row.rtp_low <= row.rtp_high and row.drifted != (
            row.rtp_low <= 0.96 <= row.rtp_high
        )
        if row.n_rounds >= 200:
            rounds = np.array(rounds_by_game[row.game_code])
            ratios = [
                np.divide(*rng.choice(rounds, len(rounds)).sum(axis=0))
                for _ in range(3000)
            ]
            bounds = np.quantile(ratios, [0.005, 0.06, 0.94, 0.995])
            assert (
                bounds[0] <= row.rtp_low <= bounds[1]
                and bounds[2] <= row.rtp_high <= bounds[3]
            )
