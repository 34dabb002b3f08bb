"""Week-ahead forecast of rounds per game and hour, used for sink capacity planning.

The forecast multiplies three factors estimated from all historical rounds: the weekday's typical
volume, the hour's share of a day and the game's share of all rounds. Each factor is pooled over
far more rounds than a single game-hour contains, which reduces variance.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import (
    HOUR,
    truncate_time,
    interval_literal,
    time_literal,
)
from spinledger.operators.frames import create_empty_df
from spinledger.workspace import reliable_checkpoint

WEEK = timedelta(days=7)

_ONE_HOUR = timedelta(hours=1)
_FORECAST_SCHEMA = "game_code string, hour_start timestamp_ntz, forecast_rounds double"


def aggregate_hourly_traffic(rounds: DataFrame) -> DataFrame:
    """Count rounds per game and hour as `actual_rounds`. Hours with no rounds are omitted."""
    hour_start = truncate_time(F.col("round_time"), HOUR).alias("hour_start")
    return rounds.groupBy("game_code", hour_start).agg(
        F.count("*").alias("actual_rounds")
    )


def forecast_week(traffic: DataFrame, first_day: date) -> DataFrame:
    """Predict `forecast_rounds` for the 168 hours from `first_day`, using only earlier traffic."""
    start = datetime.combine(first_day, time.min)
    hour_start = F.col("hour_start")
    day = hour_start.cast("date")
    history = traffic.where(hour_start < time_literal(start)).withColumnRenamed(
        "actual_rounds", "n"
    )
    rounds_by_hour = dict(history.groupBy(F.hour(hour_start)).sum("n").collect())
    if not rounds_by_hour:
        return create_empty_df(traffic.sparkSession, _FORECAST_SCHEMA)

    total_rounds = sum(rounds_by_hour.values())
    weekday_volumes = F.lit(
        _estimate_weekday_volumes(
            history.groupBy(day.alias("day")).agg(F.sum("n").alias("n"))
        )
    )
    hour_shares = F.lit(
        [rounds_by_hour.get(hour, 0) / total_rounds for hour in range(24)]
    )
    forecast = (
        F.col("share")
        * weekday_volumes[F.weekday(day)]
        * hour_shares[F.hour(hour_start)]
    )
    last_hour = start + WEEK - _ONE_HOUR
    forecast_hours = F.sequence(
        time_literal(start), time_literal(last_hour), interval_literal(_ONE_HOUR)
    )
    return (
        history.groupBy("game_code")
        .agg((F.sum("n") / total_rounds).alias("share"))
        .withColumn("hour_start", F.explode(forecast_hours))
        .select("game_code", hour_start, forecast.alias("forecast_rounds"))
    )


def _estimate_weekday_volumes(daily_counts: DataFrame) -> list[float]:
    """Estimate rounds per weekday, falling back to the overall estimate for unseen weekdays.

    Days are weighted by their round count so that outages and outlier dates don't lower the mean.
    """
    weighted_mean = F.sum(F.pow("n", 2)) / F.sum("n")
    volumes = dict(daily_counts.rollup(F.weekday("day")).agg(weighted_mean).collect())
    return [volumes.get(weekday, volumes[None]) for weekday in range(7)]


def backtest_last_week(rounds: DataFrame) -> DataFrame:
    """Return forecast and actual round counts for the ledger's last seven days."""
    traffic = reliable_checkpoint(aggregate_hourly_traffic(rounds))
    (last_day,) = traffic.agg(F.max(F.col("hour_start").cast("date"))).first()
    first_day = (last_day or date.today()) + timedelta(days=1) - WEEK
    joined_df = forecast_week(traffic, first_day).join(
        traffic, ["game_code", "hour_start"], "left"
    )
    actual = F.zeroifnull("actual_rounds").alias("actual_rounds")
    return joined_df.select("game_code", "hour_start", actual, "forecast_rounds")
