"""Detect statistically significant drift in game payouts.

Spark pre-aggregates each game to a bounded number of rows, and a pandas UDF computes the statistics.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.money import safe_divide
from spinledger.functions.times import round_day
from spinledger.reports.payouts import TARGET_RTP, is_hit, turnover_aggregates

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rtp_intervals(
    rounds: DataFrame,
    target: float = TARGET_RTP,
    confidence: float = 0.95,
    replicates: int = 2000,
    n_buckets: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return a bootstrap confidence interval for each game's RTP and whether it excludes `target`.

    Rounds are hashed by ID into `n_buckets` buckets, which are resampled with replacement. Because
    bucket assignment is random, this gives the same variance as resampling individual rounds, but
    reads each round once instead of once per replicate.
    """
    bucket = F.pmod(F.xxhash64("round_id"), F.lit(n_buckets)).alias("lot")
    bucket_totals = (
        rounds.where(F.col("bet_amount") > 0)
        .groupBy("game_code", bucket)
        .agg(*turnover_aggregates())
    )
    tail_prob = (1 - confidence) / 2

    def compute_interval(key, game_pdf):
        sorted_pdf = game_pdf.sort_values("lot")
        bets = sorted_pdf["bet_total"]
        payouts = sorted_pdf["payout_total"]
        rtp_samples = _bootstrap_ratios(
            payouts.to_numpy(float), bets.to_numpy(float), replicates, seed
        )
        rtp = float(payouts.sum()) / float(bets.sum())
        low, high = np.quantile(rtp_samples, [tail_prob, 1 - tail_prob])
        return pd.DataFrame([(*key, game_pdf["n_rounds"].sum(), rtp, low, high)])

    schema = (
        "game_code string, n_rounds bigint, rtp double, rtp_low double, rtp_high double"
    )
    drifted = ~F.lit(target).between(F.col("rtp_low"), F.col("rtp_high"))
    return (
        bucket_totals.groupBy("game_code")
        .applyInPandas(compute_interval, schema)
        .withColumn("drifted", drifted)
    )


def _bootstrap_ratios(
    numerators: np.ndarray, denominators: np.ndarray, replicates: int, seed: int
) -> list[float]:
    rng = np.random.default_rng(seed)
    resamples = (
        rng.integers(len(numerators), size=len(numerators)) for _ in range(replicates)
    )
    return [
        numerators[indices].sum() / denominators[indices].sum() for indices in resamples
    ]


def segment_by_hit_rate(rounds: DataFrame, min_score: float = 15) -> DataFrame:
    """Split each game's days into periods with a stable hit rate using binary segmentation.

    A change point's score is the squared two-proportion z-statistic of the rates on either side.
    """
    daily_totals = rounds.groupBy("game_code", round_day()).agg(
        *turnover_aggregates(),
        F.count_if(is_hit()).alias("n_hits"),
        F.lit(0).alias("period"),
    )

    def assign_periods(game_pdf):
        sorted_pdf = game_pdf.sort_values("round_day")
        change_points = _find_change_points(
            sorted_pdf["n_rounds"].to_numpy(),
            sorted_pdf["n_hits"].to_numpy(),
            min_score,
        )
        return sorted_pdf.assign(
            period=np.searchsorted(
                change_points, np.arange(len(sorted_pdf)), side="right"
            )
        )

    return (
        daily_totals.groupBy("game_code")
        .applyInPandas(assign_periods, daily_totals.schema)
        .groupBy("game_code", "period")
        .agg(
            F.min("round_day").alias("first_day"),
            F.max("round_day").alias("last_day"),
            F.sum("n_rounds").alias("n_rounds"),
            safe_divide(F.sum("n_hits"), F.sum("n_rounds")).alias("hit_rate"),
            safe_divide(F.sum("payout_total"), F.sum("bet_total")).alias("rtp"),
        )
        .drop("period")
    )


def _find_change_points(
    trials: np.ndarray, hits: np.ndarray, min_score: float
) -> list[int]:
    """Return the sorted indices of the days that start a new period."""
    change_points, segments = [], [(0, len(trials))]
    while segments:
        start, end = segments.pop()
        total_trials = trials[start:end].sum()
        total_hits = hits[start:end].sum()
        if end - start < 2 or total_hits in (0, total_trials):
            continue
        trials_before = trials[start : end - 1].cumsum()
        hits_before = hits[start : end - 1].cumsum()
        trials_after = total_trials - trials_before
        pooled_rate = total_hits / total_trials
        rate_diffs = (
            hits_before / trials_before - (total_hits - hits_before) / trials_after
        )
        scores = rate_diffs**2 / (
            pooled_rate * (1 - pooled_rate) * (1 / trials_before + 1 / trials_after)
        )
        if scores.max() > min_score:
            change_point = start + 1 + int(scores.argmax())
            change_points.append(change_point)
            segments += [(start, change_point), (change_point, end)]
    return sorted(change_points)
