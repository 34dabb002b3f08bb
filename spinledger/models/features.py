"""Per-player behavioral features used to train the models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import safe_divide
from spinledger.functions.times import MINUTE, truncate_time, round_day
from spinledger.reports.payouts import EXPECTED_SHARES, is_hit
from spinledger.workspace import reliable_checkpoint

HABIT_FEATURES = ("log_rounds", "log_stake", "hit_rate", "log_days")
CONDUCT_FEATURES = (
    "log_rounds",
    "log_stake",
    "log_days",
    "steady_hit_rate",
    "log_return",
    "log_pace",
    "log_agents",
)

# Small samples are noisy, so smooth the hit rate with this many rounds at the expected rate.
_PRIOR_ROUNDS = 20
_PRIOR_HIT_RATE = 1 - EXPECTED_SHARES["loss"]

_TRAINING_ROWS_PER_TASK = 200_000
_MIN_TRAINING_TASKS = 4


def build_habit_features(rounds: DataFrame) -> DataFrame:
    """Compute `HABIT_FEATURES` per player: round count, average stake, hit rate and active days."""
    return rounds.groupBy("player_id").agg(
        F.log(F.count("*")).alias("log_rounds"),
        F.log1p(safe_divide(F.sum(F.abs("bet_amount")), F.count("*"))).alias(
            "log_stake"
        ),
        (F.count_if(is_hit()) / F.count("*")).alias("hit_rate"),
        F.log(F.count_distinct(round_day())).alias("log_days"),
    )


def build_conduct_features(rounds: DataFrame) -> DataFrame:
    """Compute `CONDUCT_FEATURES` per player: habits plus pace, return ratio and agent count."""
    minute = truncate_time(F.col("round_time"), MINUTE).alias("minute")
    minute_totals = rounds.groupBy("player_id", "agent_id", minute).agg(
        F.count("*").alias("rounds"),
        F.count_if(is_hit()).alias("hits"),
        F.sum(F.abs("bet_amount")).alias("staked"),
        F.sum(F.abs("net_win")).alias("paid"),
    )
    num_rounds, num_hits, total_stake, total_payout = map(
        F.sum, ("rounds", "hits", "staked", "paid")
    )
    smoothed_hit_rate = (num_hits + _PRIOR_ROUNDS * _PRIOR_HIT_RATE) / (
        num_rounds + _PRIOR_ROUNDS
    )
    return minute_totals.groupBy("player_id").agg(
        F.log(num_rounds).alias("log_rounds"),
        F.log1p(safe_divide(total_stake, num_rounds)).alias("log_stake"),
        F.log(F.count_distinct(F.col("minute").cast("date"))).alias("log_days"),
        smoothed_hit_rate.alias("steady_hit_rate"),
        F.log1p(safe_divide(total_payout, total_stake + 1)).alias("log_return"),
        F.log(num_rounds / F.count("*")).alias("log_pace"),
        F.log(F.count_distinct("agent_id")).alias("log_agents"),
    )


def repartition_for_training(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort by `keys`, then checkpoint, so training is reproducible on any cluster."""
    num_partitions = max(
        _MIN_TRAINING_TASKS, math.ceil(row_count / _TRAINING_ROWS_PER_TASK)
    )
    return reliable_checkpoint(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
