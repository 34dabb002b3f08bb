"""Payout reports: return to player (RTP), payout tiers and jackpots."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spinledger.functions.money import exact_sum, safe_divide
from spinledger.functions.times import round_day, second_index
from spinledger.operators.ordered import (
    OrderedGroups,
    previous_row,
    running_count,
    running_sum,
)
from spinledger.schema import MONEY_TOTAL

TARGET_RTP = 0.96

# Expected share of rounds in each payout tier, according to the game design.
EXPECTED_SHARES = {
    "loss": 0.65,
    "small": 0.25,
    "free_spin": 0.07,
    "big": 0.029,
    "jackpot": 0.001,
}

# Small wins pay under 2x the bet and big wins at least 5x; this threshold is safely in between.
_BIG_WIN_MULTIPLE = Decimal("3.5")

PLAY_ORDER = ("round_time", "round_id")

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def payout_tier() -> Column:
    """Classify a ledger round into a payout tier."""
    payout = F.col("net_win")
    return (
        F.when(F.col("jackpot_win") > 0, "jackpot")
        .when(F.col("is_free_spin"), "free_spin")
        .when(payout == 0, "loss")
        .when(payout < F.col("bet_amount") * _BIG_WIN_MULTIPLE, "small")
        .otherwise("big")
    )


def is_hit() -> Column:
    """Return whether a round has a positive payout."""
    return F.col("net_win") > 0


def turnover_aggregates() -> list[Column]:
    """Return aggregate expressions for the round count and exact bet and payout totals."""
    return [
        F.count("*").alias("n_rounds"),
        exact_sum("bet_amount").alias("bet_total"),
        exact_sum("net_win").alias("payout_total"),
    ]


def trailing_days_window(back: int | None = None) -> WindowSpec:
    """Return a per-game window over the current day and `back` preceding days (all if None).

    Expects one row per game and `round_day`.
    """
    day_window = Window.partitionBy("game_code").orderBy(F.unix_date("round_day"))
    return day_window.rangeBetween(
        Window.unboundedPreceding if back is None else -back, Window.currentRow
    )


def rtp_drift(
    rounds: DataFrame, by: Sequence[str], target: float = TARGET_RTP
) -> DataFrame:
    """Compute RTP (payouts / bets) and its drift from `target` per group. Supports streaming."""
    rtp = safe_divide(F.col("payout_total"), F.col("bet_total"))
    return (
        rounds.groupBy(*by)
        .agg(*turnover_aggregates())
        .withColumns({"rtp": rtp, "drift": rtp - target})
    )


def rolling_rtp(rounds: DataFrame, target: float = TARGET_RTP) -> DataFrame:
    """Compute daily and rolling 7-day RTP for each game."""
    week_window = trailing_days_window(back=6)
    week_rtp = safe_divide(
        F.sum("payout_total").over(week_window), F.sum("bet_total").over(week_window)
    )
    return (
        rounds.groupBy("game_code", round_day())
        .agg(*turnover_aggregates())
        .select(
            "game_code",
            "round_day",
            "n_rounds",
            safe_divide(F.col("payout_total"), F.col("bet_total")).alias("day_rtp"),
            week_rtp.alias("week_rtp"),
        )
        .withColumn("week_drift", F.col("week_rtp") - target)
    )


def tier_profile(rounds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare observed and expected shares of rounds per group and tier, including empty tiers."""
    tier_totals = rounds.groupBy(*by, payout_tier().alias("tier")).agg(
        *turnover_aggregates()
    )

    def build_tier_stats(tier: str, expected_share: float) -> Column:
        def sum_for_tier(col_name: str) -> Column:
            return F.sum(F.when(F.col("tier") == tier, F.col(col_name)).otherwise(0))

        return F.struct(
            F.lit(tier).alias("tier"),
            sum_for_tier("n_rounds").alias("n_rounds"),
            sum_for_tier("payout_total").alias("payout_total"),
            (sum_for_tier("n_rounds") / F.sum("n_rounds")).alias("observed_share"),
            F.lit(expected_share).alias("expected_share"),
        )

    tiers = F.array(
        *(build_tier_stats(tier, share) for tier, share in EXPECTED_SHARES.items())
    )
    return (
        tier_totals.groupBy(*by)
        .agg(tiers.alias("tiers"))
        .select(*by, F.inline("tiers"))
    )


def payout_multiple_quantiles(
    rounds: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate payout-to-bet ratio quantiles per game, over rounds with a payout."""
    multiple = safe_divide(F.col("net_win"), F.col("bet_amount"))
    probabilities = [permille / 1000 for permille in permilles]
    return (
        rounds.where(is_hit() & (F.col("bet_amount") > 0))
        .groupBy("game_code")
        .agg(
            F.count("*").alias("n_rounds"),
            F.lit(list(permilles)).alias("permille"),
            F.percentile_approx(multiple, probabilities, _QUANTILE_ACCURACY).alias(
                "multiple"
            ),
        )
        .select("game_code", "n_rounds", F.inline(F.arrays_zip("permille", "multiple")))
        .select("game_code", "permille", "n_rounds", "multiple")
    )


def play_between_jackpots(rounds: DataFrame) -> DataFrame:
    """For each jackpot, compute the rounds, bets and seconds since the game's previous jackpot."""
    plays = rounds.select(
        "game_code", *PLAY_ORDER, "player_id", "bet_amount", "jackpot_win"
    )
    jackpots = (
        OrderedGroups.of(plays, ["game_code"], PLAY_ORDER)
        .with_running(
            rounds_so_far=running_count(), bets_so_far=running_sum("bet_amount")
        )
        .keep(F.col("jackpot_win") > 0)
        .with_running(last=previous_row(PLAY_ORDER, "rounds_so_far", "bets_so_far"))
        .rows
    )

    def delta_from_previous(col_name: str) -> Column:
        return F.col(col_name) - F.zeroifnull(f"last.{col_name}")

    elapsed_seconds = second_index(F.col("round_time")) - second_index(
        F.col("last.round_time")
    )
    return jackpots.select(
        "round_id",
        "game_code",
        "player_id",
        "jackpot_win",
        delta_from_previous("rounds_so_far").alias("n_rounds"),
        delta_from_previous("bets_so_far").cast(MONEY_TOTAL).alias("bet_total"),
        elapsed_seconds.alias("seconds_since"),
    )


def agent_settlement(rounds: DataFrame) -> DataFrame:
    """Roll up bets, payouts and house win by currency, agent and day, with two subtotal levels."""
    keys = ["currency", "agent_id", "round_day"]
    total_cols = ["bet_total", "payout_total", "jackpot_total"]
    player_totals = rounds.groupBy(
        "currency", "agent_id", round_day(), "player_id"
    ).agg(*turnover_aggregates(), exact_sum("jackpot_win").alias("jackpot_total"))
    rollup_level = (
        F.when(F.grouping("agent_id") == 1, "currency")
        .when(F.grouping("round_day") == 1, "agent")
        .otherwise("day")
    )
    return (
        player_totals.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("n_rounds").alias("n_rounds"),
            F.count_distinct("player_id").alias("n_players"),
            *(exact_sum(name).alias(name) for name in total_cols),
        )
        .select("rollup_level", *keys, "n_rounds", "n_players", *total_cols)
        .withColumn("house_win", F.col("bet_total") - F.col("payout_total"))
    )
