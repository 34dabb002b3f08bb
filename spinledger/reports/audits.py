"""Audit checks that validate individual rounds against the game rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.conditions import all_matching_names, any_of
from spinledger.functions.money import finite_or_null
from spinledger.reports.payouts import is_hit, payout_tier

# Allowed ranges for the bet, each tier's payout (as a multiple of the bet) and the jackpot
# (independent of the bet).
BET_RANGE = (1, 100)
PAYOUT_MULTIPLES = {"small": (Decimal("0.2"), 2), "free_spin": (1, 4), "big": (5, 50)}
JACKPOT_RANGE = (500, 10_000)

# Tolerances for the error that rounding to cents can introduce in payouts and balances.
PAYOUT_TOLERANCE = Decimal("0.30")
LEDGER_BALANCE_TOLERANCE = Decimal("0.02")
WIRE_BALANCE_TOLERANCE = 1e-6

_BALANCE_COLUMNS = ("balance_before", "bet_amount", "net_win", "balance_after")


def find_unbalanced_rounds(rounds: DataFrame) -> DataFrame:
    """Return rounds whose balances don't reconcile, with the difference as `residual`.

    Ledger rows use exact decimal arithmetic. Wire-format rows use doubles and are only checked if
    all four amounts are finite.
    """
    is_wire_format = dict(rounds.dtypes)["bet_amount"] == "double"
    before, bet, payout, after = map(
        finite_or_null if is_wire_format else F.col, _BALANCE_COLUMNS
    )
    residual = after - ((before - bet) + payout)
    tolerance = WIRE_BALANCE_TOLERANCE if is_wire_format else LEDGER_BALANCE_TOLERANCE
    return rounds.where(F.abs(residual) > tolerance).withColumn(
        "residual", residual.cast("double")
    )


def is_big_win() -> Column:
    """Return a predicate for wire-format rounds that won a jackpot or a big-tier payout."""
    bet, payout, jackpot = map(finite_or_null, ("bet_amount", "net_win", "jackpot_win"))
    min_multiple, _ = PAYOUT_MULTIPLES["big"]
    return (jackpot > 0) | ((bet > 0) & (payout >= bet * min_multiple))


def find_rule_violations(rounds: DataFrame) -> DataFrame:
    """Return one row per ledger round and violated rule."""
    bet = F.col("bet_amount")
    payout = F.col("net_win")
    tier = F.col("tier")
    ranges = {
        name: (bet * low, bet * high) for name, (low, high) in PAYOUT_MULTIPLES.items()
    }
    ranges["jackpot"] = tuple(map(F.lit, JACKPOT_RANGE))
    out_of_range = any_of(
        (tier == name)
        & ~payout.between(low - PAYOUT_TOLERANCE, high + PAYOUT_TOLERANCE)
        for name, (low, high) in ranges.items()
    )
    rules = {
        "bet_range": ~bet.between(*BET_RANGE),
        "jackpot_amount": (F.col("jackpot_win") != 0)
        & (F.col("jackpot_win") != payout),
        "payout_range": (bet > 0) & out_of_range,
    }
    return (
        rounds.withColumn("tier", payout_tier())
        .where(any_of(rules.values()))
        .select(
            "round_id",
            F.explode(all_matching_names(rules)).alias("rule_name"),
            tier,
            bet,
            payout,
        )
    )


def stratified_sample(rounds: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample the rounds with the lowest ID hashes per game and outcome, with sampling weights."""
    strata = ["game_code", "outcome"]
    outcome = (
        F.when(F.col("jackpot_win") > 0, "jackpot")
        .when(is_hit(), "paid")
        .otherwise("unpaid")
    )
    labeled_df = rounds.select("round_id", "game_code", outcome.alias("outcome"))
    stratum_sizes = labeled_df.groupBy(*strata).agg(
        F.count("*").alias("stratum_rounds")
    )
    # Spark pushes the row_number limit down to each task before the shuffle.
    sample_rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy(F.sha2("round_id", 256))
    )
    sampled_df = labeled_df.withColumn("draw", sample_rank).where(
        F.col("draw") <= per_stratum
    )
    weight = F.col("stratum_rounds") / F.least("stratum_rounds", F.lit(per_stratum))
    return (
        sampled_df.join(stratum_sizes, strata)
        .withColumn("weight", weight)
        .select(*labeled_df.columns, "stratum_rounds", "weight")
    )
