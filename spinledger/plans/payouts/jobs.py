"""Jobs for game payout analysis and compliance audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.models.anomalies import RoundProfile
from spinledger.operators.constraints import filter_valid_rounds
from spinledger.operators.frames import union_all
from spinledger.plans.run import JobRun
from spinledger.reports import audits, drift, payouts
from spinledger.sources.dataset import read_ledger, read_round_topic, read_table
from spinledger.streaming.hourly import RTP_KEY, hourly_rtp
from spinledger.streaming.live_table import LiveTable


def rtp_drift_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's return to player (RTP) with the target.

    RTP is total payouts divided by total bets. A game far from its 96% target is misconfigured or
    being exploited.
    """
    return payouts.rtp_drift(read_ledger(spark, data_dir), by=["game_code"])


def rtp_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's daily and rolling 7-day RTP.

    All-time RTP hides recent changes, and a single day is mostly noise. The window covers the
    current day and the six preceding calendar days.
    """
    return payouts.rolling_rtp(read_ledger(spark, data_dir))


def rtp_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each game's RTP to distinguish drift from noise.

    Rare jackpots give RTP a high variance. A game is marked `drifted` only if the target lies
    outside its interval.
    """
    return drift.rtp_intervals(read_ledger(spark, data_dir))


def stream_rtp_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each game's hourly RTP in a streaming query and return the final table.

    A game that starts overpaying shows up within the hour. Rounds are aggregated by event time,
    however late they arrive.
    """
    run = JobRun(spark, data_dir, "rtp_hourly")
    log = run.log()
    table = LiveTable(hourly_rtp(log.stream()), RTP_KEY, run.home)
    run.drain(log, table.start)
    return table.read()


def hit_rate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each game's history at the change points in its daily hit rate.

    Hit rate is far more stable than RTP, so it pinpoints when a game's configuration changed.
    Returns one row per stable period.
    """
    return drift.segment_by_hit_rate(read_ledger(spark, data_dir))


def payout_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's actual and expected share of rounds per payout tier.

    When a game drifts, this shows which tier is the cause. Tiers with no rounds are included.
    """
    return payouts.tier_profile(read_ledger(spark, data_dir), by=["game_code"])


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of each game's payout multiple.

    The house's risk is concentrated in the tail. The multiple is payout divided by bet, for rounds
    with a payout. Quantiles are approximate.
    """
    return payouts.payout_multiple_quantiles(read_ledger(spark, data_dir))


def jackpot_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the play volume between consecutive jackpots in each game.

    Jackpots with little play between them are worth investigating. A game's first jackpot is
    measured from its first round.
    """
    return payouts.play_between_jackpots(read_ledger(spark, data_dir))


def agent_settlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stakes, payouts and house win by currency, agent and day, with subtotals.

    Agents are settled on these totals, so they are exact and never summed across currencies.
    """
    return payouts.agent_settlement(read_ledger(spark, data_dir))


def payout_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rounds whose bet, payout or jackpot amount violates the game limits.

    A correctly working game server can't produce such a round. Returns one row per round and
    violated rule. Payout checks allow a rounding tolerance.
    """
    return audits.find_rule_violations(read_ledger(spark, data_dir))


def balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored or not yet published rounds whose balances don't reconcile.

    The closing balance must equal the opening balance minus the bet plus the payout. `residual` is
    the unexplained difference.
    """
    return union_all(
        audits.find_unbalanced_rounds(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("source_table"),
            F.col(key).cast("string").alias("row_ref"),
            "player_id",
            "residual",
        )
        for table, key in {
            "ledger_rounds": "round_id",
            "settled_rounds": "row_seq",
        }.items()
    )


def round_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of rounds, stratified by game and outcome.

    Rare games and jackpots get the same audit coverage as common losses. Use the weights to
    extrapolate findings to the full ledger.
    """
    return audits.stratified_sample(read_ledger(spark, data_dir))


def round_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log's valid rounds against the ledger's baseline for stake, payout and pace.

    The model is unsupervised, so it also detects new kinds of abuse. A higher score means a more
    anomalous round, and `main_cause` names the feature that contributed most.
    """
    run = JobRun(spark, data_dir, "anomaly_scores")
    profile = RoundProfile(spark, run.path("profile")).learn(run.table("ledger_rounds"))
    round_cols = (
        "round_id",
        "player_id",
        "game_code",
        "round_time",
        "bet_amount",
        "net_win",
    )
    valid_rounds = filter_valid_rounds(read_round_topic(spark, data_dir))
    return profile.score(valid_rounds.select("partition_id", "log_offset", *round_cols))
