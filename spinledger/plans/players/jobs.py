"""Jobs for player outlier detection and segmentation."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.models import abuse
from spinledger.models.features import build_conduct_features, build_habit_features
from spinledger.models.segments import Segmentation
from spinledger.plans.run import JobRun
from spinledger.reports import players
from spinledger.reports.rings import find_lockstep_rings
from spinledger.schema import ledger_schema, round_fields
from spinledger.sources.dataset import read_ledger
from spinledger.sources.storage import Location
from spinledger.streaming.regrouping import fast_play_table
from spinledger.streaming.sessions import SESSION_INPUTS, PlaySessions
from spinledger.workspace import reliable_checkpoint

logger = logging.getLogger(__name__)


def top_winners_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten players by net win in each game.

    This is the first list the risk team reviews. `best_payout` distinguishes a single lucky jackpot
    from consistent winning.
    """
    return players.top_winners(read_ledger(spark, data_dir))


def player_win_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose hit rate is far higher than expected for the games they play.

    Counting hits rather than amounts prevents a single jackpot from flagging a player. Returns
    players with at least 20 rounds who are more than three standard deviations above expectation.
    """
    return players.win_outliers(read_ledger(spark, data_dir))


def player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest winning and losing streaks and maximum drawdown.

    Long winning streaks suggest an exploit, and large drawdowns suggest harmful play. A player's
    rounds are ordered chronologically across all games.
    """
    return players.streaks(read_ledger(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and all-time distinct players per game.

    The counts also indicate the state size of the net win totals. They come from sketches that are
    merged across days and are accurate to within a few percent.
    """
    return players.active_players(read_ledger(spark, data_dir))


def lockstep_player_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly play one game through one agent in the same second.

    Accounts that co-occur at least five times are probably controlled by one script. A ring is a
    connected component of the graph formed by these links.
    """
    return find_lockstep_rings(read_ledger(spark, data_dir))


def stream_play_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-minute windows with an implausibly high play rate in a streaming query.

    Fifteen distinct rounds in a minute suggest a bot. Windows slide every 30 seconds, and
    late-arriving rounds still count in their event-time windows.
    """
    run = JobRun(spark, data_dir, "play_velocity")
    log = run.log()
    windows = fast_play_table(log.stream(), run.home)
    run.drain(log, windows.start)
    return windows.read()


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ledger rounds in a streaming query and return the final sessions.

    Each session includes its stakes and result, and ends after an inactivity gap of more than 30
    minutes. A late-arriving round can merge two sessions.
    """
    run = JobRun(spark, data_dir, "player_sessions")
    rounds = run.feed(
        "ledger_rounds", schema=ledger_schema(round_fields(*SESSION_INPUTS))
    )
    sessions = PlaySessions(rounds.stream(), run.home)
    run.drain(rounds, sessions.start)
    return sessions.read()


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into six segments by play volume, stake size and results.

    Outliers are only meaningful relative to a peer group. The scaling parameters and centroids are
    saved so that new players can be assigned later.
    """
    run = JobRun(spark, data_dir, "player_segments")
    features = reliable_checkpoint(build_habit_features(run.table("ledger_rounds")))
    model_file = Location(spark, run.path("segmentation.json"))
    Segmentation.fit(features).save(model_file)
    return Segmentation.load(model_file).assign(features)


def player_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every player for abuse with a model trained on the risk team's past reviews.

    The scores prioritize players for review. The last week's labels are held out as a test set,
    and the test AUC is saved alongside the model.
    """
    run = JobRun(spark, data_dir, "abuse_scores")
    features = build_conduct_features(run.table("ledger_rounds"))
    labelled = reliable_checkpoint(
        abuse.label_players(features, run.table("player_reviews"))
    )
    if abuse.train_model(labelled, run.path("model")):
        scored = abuse.score_players(labelled, run.path("model"))
    else:
        scored = labelled.withColumn("score", F.lit(abuse.DEFAULT_SCORE))
    metrics = {"test_auc": abuse.held_out_auc(scored)}
    Location(spark, run.path("quality.json")).write_text(json.dumps(metrics))
    logger.info("abuse model in %s: %s", run.home, metrics)
    return scored.select("player_id", "label", "fold", "score")
