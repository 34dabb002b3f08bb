"""Tests that evaluate the models against brute-force fits and on held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinledger.functions.times import time_literal
from spinledger.models import abuse
from spinledger.models.anomalies import RoundProfile
from spinledger.models.features import (
    HABIT_FEATURES,
    build_conduct_features,
    build_habit_features,
)
from spinledger.models.forecast import WEEK, backtest_last_week
from spinledger.models.segments import Segmentation
from spinledger.plans.monitoring.jobs import traffic_forecast
from spinledger.plans.players.jobs import player_abuse_scores, player_segments
from spinledger.sources.dataset import read_ledger, read_table
from spinledger.workspace import reliable_checkpoint
from tests.support.compare import collect_sorted_rows
from tests.support.messages import START
from tests.support.tables import make_table_df, ledger_row, write_data_dir


@pytest.fixture(scope="module")
def large_data(data_root):
    return str(data_root / "sf0.1")


def assign_nearest_centres(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)


def means_and_cost(points, segments):
    clusters = [points[segments == segment] for segment in np.unique(segments)]
    cost = sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
    return np.array([cluster.mean(axis=0) for cluster in clusters]), cost


def converged_cost(points, seed):
    centres = np.random.default_rng(seed).choice(points, 6, replace=False)
    cost = np.inf
    while (step := means_and_cost(points, assign_nearest_centres(points, centres)))[
        1
    ] < cost:
        centres, cost = step
    return cost


def test_segmentation_cost_is_close_to_best_of_ten_fits(spark, sample_data):
    players = player_segments(spark, sample_data).toPandas()
    features = players[list(HABIT_FEATURES)].to_numpy()
    segments = players["segment"].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    means, cost = means_and_cost(points, segments)
    assert set(segments) == set(range(6))
    assert (assign_nearest_centres(points, means) == segments).mean() >= 0.95
    assert cost <= 1.2 * min(converged_cost(points, seed) for seed in range(10))


def test_segmentation_is_independent_of_partitioning(spark, sample_data):
    features = build_habit_features(read_ledger(spark, sample_data))
    fits = [
        Segmentation.fit(features.repartition(n_partitions), starts=1)
        for n_partitions in (1, 7)
    ]
    assert fits[0] == fits[1]


@pytest.mark.parametrize(
    ("bets", "expected"), [([5], [0]), ([0.1] * 7, [0] * 7), ([1, 50, 1], [0, 1, 0])]
)
def test_segmentation_handles_fewer_distinct_points_than_segments(
    spark, tmp_path, bets, expected
):
    rounds = [
        ledger_row(player_id=player, bet_amount=bet) for player, bet in enumerate(bets)
    ]
    segments = player_segments(spark, write_data_dir(tmp_path, ledger_rounds=rounds))
    assert collect_sorted_rows(segments, "player_id", "segment") == list(
        enumerate(expected)
    )


def test_abuse_scores_meet_held_out_auc_threshold(spark, large_data):
    scored = player_abuse_scores(spark, large_data)
    players = scored.toPandas()
    assert players["score"].between(0, 1).all()
    test_set = players[players["fold"] == "test"].astype({"label": bool})
    positive_scores, negative_scores = (
        test_set.loc[test_set["label"] == label, "score"].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert abuse.held_out_auc(scored) == pytest.approx(auc, abs=1e-3)


def test_held_out_labels_and_player_ids_do_not_leak_into_scores(
    spark, sample_data, tmp_path
):
    features = build_conduct_features(read_ledger(spark, sample_data))
    players = reliable_checkpoint(
        abuse.label_players(features, read_table(spark, sample_data, "player_reviews"))
    )
    perturbed = players.repartition(3).withColumns(
        {
            "label": F.expr("IF(fold = 'test', NOT label, label)"),
            "player_id": -F.col("player_id"),
        }
    )

    def train_and_score(df, model_name):
        abuse.train_model(df, str(tmp_path / model_name))
        return collect_sorted_rows(
            abuse.score_players(df, str(tmp_path / model_name)),
            F.abs("player_id"),
            "score",
        )

    assert train_and_score(players, "plain") == train_and_score(perturbed, "disguised")


@pytest.mark.parametrize("verdicts", [[], [True, True, None]], ids=["none", "one kind"])
def test_abuse_scoring_handles_missing_or_single_class_labels(
    spark, tmp_path, verdicts
):
    reviews = [
        {
            "review_id": i,
            "player_id": i,
            "is_abuse": verdict,
            "reviewed_at": START + i * 2 * WEEK,
        }
        for i, verdict in enumerate(verdicts)
    ]
    rounds = [ledger_row(player_id=player, bet_amount=player) for player in range(4)]
    data_dir = write_data_dir(tmp_path, ledger_rounds=rounds, player_reviews=reviews)
    scores = [row.score for row in player_abuse_scores(spark, data_dir).collect()]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)


def test_forecast_beats_mean_baseline_on_held_out_week(spark, large_data):
    forecast = traffic_forecast(spark, large_data).toPandas()
    hourly = forecast.groupby("hour_start").sum(numeric_only=True)
    start = hourly.index.min().to_pydatetime()
    history = read_ledger(spark, large_data).where(
        F.col("round_time") < time_literal(start)
    )
    count, first_time = history.agg(F.count("*"), F.min("round_time")).first()
    baseline = count / ((start.date() - first_time.date()).days * 24)
    squared_error = ((hourly["forecast_rounds"] - hourly["actual_rounds"]) ** 2).sum()
    assert squared_error <= 0.8 * ((baseline - hourly["actual_rounds"]) ** 2).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_held_out_week(spark):
    monday = datetime(2025, 3, 10, 2)
    daily_counts = [(day, 4 if day % 7 == 5 else 2) for day in range(14)]
    rounds = [
        ledger_row(round_time=monday + timedelta(days=day))
        for day, count in [*daily_counts, (20, 50)]
        for _ in range(count)
    ]
    forecast = sorted(
        backtest_last_week(make_table_df(spark, "ledger_rounds", rounds)).collect()
    )
    nonzero_hours = [
        (row.hour_start.hour, row.forecast_rounds)
        for row in forecast
        if row.forecast_rounds
    ]
    assert len(forecast) == 168 and nonzero_hours == [
        (2, count) for _, count in daily_counts[:7]
    ]


def test_injected_anomalies_score_higher_than_held_out_rounds(
    spark, sample_data, tmp_path
):
    rounds = read_ledger(spark, sample_data)
    is_held_out = F.hash("player_id") > 2**30
    profile = RoundProfile(spark, str(tmp_path)).learn(rounds.where(~is_held_out))
    (game,) = rounds.agg(F.mode("game_code")).first()
    injected = [
        ledger_row(round_id="stake", player_id=-1, game_code=game, bet_amount=90_000),
        ledger_row(round_id="payout", player_id=-2, game_code="SLOT_NEW", net_win=1e7),
        *(
            ledger_row(round_id=f"pace {n}", player_id=-3, game_code=game)
            for n in range(500)
        ),
    ]
    test_rounds = rounds.where(is_held_out).union(
        make_table_df(spark, "ledger_rounds", injected)
    )
    scored = profile.score(test_rounds).toPandas()

    normal = scored[scored["player_id"] >= 0]
    anomalous = scored[scored["player_id"] < 0]
    assert (anomalous["main_cause"] == anomalous["round_id"].str.split().str[0]).all()
    assert anomalous["anomaly_score"].min() > normal["anomaly_score"].quantile(0.9)


def test_forecast_uses_history_before_long_gap(spark):
    monday = datetime(2025, 1, 6, 2)
    days = [*range(14), *range(14), *range(14), 14 + 9 * 7 + 6]
    rounds = [ledger_row(round_time=monday + timedelta(days=day)) for day in days]
    forecast = backtest_last_week(
        make_table_df(spark, "ledger_rounds", rounds)
    ).collect()
    assert [row.forecast_rounds for row in forecast if row.forecast_rounds] == [3] * 7


def test_anomaly_scores_are_stable_with_one_extra_training_round(spark, tmp_path):
    games = {"small": (499, 10), "larger": (500, 10), "other": (2000, 90)}
    rounds = [
        ledger_row(round_id=f"{game} {n}", player_id=n, game_code=game, bet_amount=bet)
        for game, (count, bet) in games.items()
        for n in range(count)
    ]
    profile = RoundProfile(spark, str(tmp_path)).learn(
        make_table_df(spark, "ledger_rounds", rounds)
    )
    test_rounds = [ledger_row(game_code=game, bet_amount=90) for game in games]
    scores = profile.score(make_table_df(spark, "ledger_rounds", test_rounds))
    by_game = dict(collect_sorted_rows(scores, "game_code", "anomaly_score"))
    assert by_game["small"] == pytest.approx(by_game["larger"], abs=0.01)
    assert by_game["small"] > by_game["other"] + 0.5

    duplicate_scores = profile.score(
        make_table_df(spark, "ledger_rounds", test_rounds * 33)
    ).distinct()
    assert collect_sorted_rows(duplicate_scores) == collect_sorted_rows(scores)
