"""Abuse scoring for all players, trained on the subset labeled by risk reviews."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import interval_literal
from spinledger.models.features import CONDUCT_FEATURES, repartition_for_training

# Score assigned to every player when there are no training labels.
DEFAULT_SCORE = 0.5

_SCORE_DECIMALS = 6
_L2_PENALTY = 0.01


def label_players(
    players: DataFrame,
    reviews: DataFrame,
    holdout_period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Add each player's latest review outcome as `label`, and `fold`: train, test or unlabelled.

    The split is time-based to mirror production: labels from the final `holdout_period` form
    the test fold.
    """
    cutoff = reviews.agg(F.max("reviewed_at")).scalar() - interval_literal(
        holdout_period
    )
    latest_reviews = (
        reviews.where(F.isnotnull("is_abuse"))
        .groupBy("player_id")
        .agg(F.max(F.struct("reviewed_at", "review_id", "is_abuse")).alias("last"))
    )
    fold = F.when(F.isnull("last"), "unlabelled").when(
        F.col("last.reviewed_at") > cutoff, "test"
    )
    return players.join(latest_reviews, "player_id", "left").select(
        *players.columns,
        F.col("last.is_abuse").alias("label"),
        fold.otherwise("train").alias("fold"),
    )


def train_model(
    players: DataFrame, path: str, features: Sequence[str] = CONDUCT_FEATURES
) -> bool:
    """Fit and save a logistic regression on the train fold. Return False if the fold is empty."""
    train_df = players.where(F.col("fold") == "train").select(
        *features, F.col("label").cast("double")
    )
    row_count = train_df.count()
    if not row_count:
        return False
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(regParam=_L2_PENALTY, family="binomial"),
    ]
    Pipeline(stages=stages).fit(
        repartition_for_training(train_df, row_count, train_df.columns)
    ).save(path)
    return True


def score_players(players: DataFrame, path: str) -> DataFrame:
    """Add `score`, the abuse probability predicted by the model saved at `path`."""
    score = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DECIMALS).alias(
        "score"
    )
    return PipelineModel.load(path).transform(players).select(*players.columns, score)


def held_out_auc(scored_df: DataFrame) -> float | None:
    """Return the ROC AUC on the test fold, or None unless the fold contains both classes."""
    test_df = scored_df.where(F.col("fold") == "test").select(
        "score", F.col("label").cast("double")
    )
    if test_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
