"""Player activity and winnings reports for the risk team."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.functions.keys import game_of_key
from spinledger.functions.money import exact_sum, round_for_report, round_net
from spinledger.functions.times import round_day
from spinledger.operators.frames import collect_bounded, create_literal_df
from spinledger.operators.joins import join_lookup
from spinledger.operators.netwin import KEY, get_valid_changes
from spinledger.operators.ordered import (
    BLOCK,
    rows_before_current,
    assign_blocks,
    repartition_by_block,
    rows_through_current,
)
from spinledger.reports.payouts import PLAY_ORDER, trailing_days_window, is_hit
from spinledger.schema import MONEY_TOTAL
from spinledger.workspace import reliable_checkpoint

# HyperLogLog sketches with 2 ** 14 buckets estimate distinct counts with a standard error under 1%.
_SKETCH_BITS = 14

_MAX_DAYS = 100_000


def top_winners(rounds: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` players with the highest positive net winnings in each game."""
    totals = rounds.groupBy("game_code", "player_id").agg(
        exact_sum(round_net()).alias("net_total"),
        F.count("*").alias("n_rounds"),
        F.max("net_win").alias("best_payout"),
    )
    # Spark pushes the row_number limit down to each task before the shuffle.
    rank_window = Window.partitionBy("game_code").orderBy(
        F.desc("net_total"), "player_id"
    )
    return (
        totals.where(F.col("net_total") > 0)
        .select(
            "game_code",
            F.row_number().over(rank_window).alias("place"),
            *totals.columns[1:],
        )
        .where(F.col("place") <= top_n)
    )


def excess_hits(rounds: DataFrame) -> DataFrame:
    """Compare each player's hit count with the count expected from their games' hit rates."""
    hit_counts = reliable_checkpoint(
        rounds.groupBy("player_id", "game_code").agg(
            F.count("*").alias("n_rounds"), F.count_if(is_hit()).alias("n_hits")
        )
    )
    rates = hit_counts.groupBy("game_code").agg(
        (F.sum("n_hits") / F.sum("n_rounds")).alias("rate")
    )
    expected_hits = F.col("n_rounds") * F.col("rate")
    stddev = F.sqrt(F.sum(expected_hits * (1 - F.col("rate"))))
    return (
        join_lookup(hit_counts, rates, ["game_code"])
        .groupBy("player_id")
        .agg(
            F.sum("n_rounds").alias("n_rounds"),
            F.sum("n_hits").alias("n_hits"),
            F.sum(expected_hits).alias("expected_hits"),
            F.try_divide(F.sum("n_hits") - F.sum(expected_hits), stddev).alias(
                "z_score"
            ),
        )
    )


def win_outliers(
    rounds: DataFrame, min_rounds: int = 20, min_z: float = 3
) -> DataFrame:
    """Return players with at least `min_rounds` rounds and a hit count z-score above `min_z`."""
    return excess_hits(rounds).where(
        (F.col("n_rounds") >= min_rounds) & (F.col("z_score") > min_z)
    )


def streaks(rounds: DataFrame) -> DataFrame:
    """Compute each player's longest win and loss streaks, peak net winnings and maximum drawdown.

    Each block of a player's rounds is aggregated independently, and the summaries are then merged
    in order, so no task has to process more than a block.
    """
    preceding_window = rows_before_current(
        Window.partitionBy("player_id").orderBy(BLOCK)
    )

    def over_preceding(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(preceding_window), F.lit(0))

    def cross_block_streak(kind: str) -> Column:
        last_break = over_preceding(
            F.max(F.col("rounds_before") + F.col(f"last_break_{kind}"))
        )
        prefix_length = F.coalesce(F.col(f"first_break_{kind}") - 1, "n_rounds")
        return F.col("rounds_before") + prefix_length - last_break

    peak, trough = (F.col("net_before") + F.col(name) for name in ("high", "low"))
    block_stats = (
        _block_summaries(rounds)
        .withColumns(
            {
                "rounds_before": over_preceding(F.sum("n_rounds")),
                "net_before": over_preceding(F.sum("net")),
            }
        )
        .withColumns(
            {
                "wins": F.greatest("wins", cross_block_streak("wins")),
                "losses": F.greatest("losses", cross_block_streak("losses")),
                "fall": F.greatest("fall", over_preceding(F.max(peak)) - trough),
            }
        )
    )
    return block_stats.groupBy("player_id").agg(
        F.sum("n_rounds").alias("n_rounds"),
        F.max("wins").alias("longest_wins"),
        F.max("losses").alias("longest_losses"),
        exact_sum("net").alias("net_total"),
        F.max(peak).cast(MONEY_TOTAL).alias("peak_net"),
        F.max("fall").cast(MONEY_TOTAL).alias("max_drawdown"),
    )


def _block_summaries(rounds: DataFrame) -> DataFrame:
    """Summarise streaks and cumulative net per player and block, relative to the block's start."""
    plays = rounds.select("player_id", *PLAY_ORDER, round_net().alias("net"))
    block_window = Window.partitionBy("player_id", BLOCK).orderBy(*PLAY_ORDER)
    running_window = rows_through_current(block_window)
    row_num, net = F.col("place"), F.col("net")
    streak_breaks = {
        "wins": F.when(net <= 0, row_num),
        "losses": F.when(net >= 0, row_num),
    }
    streak_lengths = {
        kind: row_num - F.coalesce(F.max(pos).over(running_window), F.lit(0))
        for kind, pos in streak_breaks.items()
    }
    return (
        repartition_by_block(assign_blocks(plays, ["player_id"], PLAY_ORDER))
        .withColumns(
            {
                "place": F.row_number().over(block_window),
                "total": F.sum(net).over(running_window),
            }
        )
        .withColumns(
            {
                "high": F.greatest(F.max("total").over(running_window), F.lit(0)),
                **streak_lengths,
            }
        )
        .groupBy("player_id", BLOCK)
        .agg(
            F.count("*").alias("n_rounds"),
            F.sum(net).alias("net"),
            F.max("high").alias("high"),
            F.min("total").alias("low"),
            F.max(F.col("high") - F.col("total")).alias("fall"),
            *(F.max(kind).alias(kind) for kind in streak_breaks),
            *(
                F.min(pos).alias(f"first_break_{kind}")
                for kind, pos in streak_breaks.items()
            ),
            *(
                F.max(pos).alias(f"last_break_{kind}")
                for kind, pos in streak_breaks.items()
            ),
        )
    )


def active_players(rounds: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct player counts for each game.

    Builds one HLL sketch per game and day. Longer periods merge those sketches instead of
    rescanning the rounds.
    """
    daily_sketches = rounds.groupBy("game_code", round_day()).agg(
        F.count("*").alias("n_rounds"),
        F.hll_sketch_agg("player_id", _SKETCH_BITS).alias("players"),
    )
    merged = F.hll_union_agg("players")
    return daily_sketches.select(
        "game_code",
        "round_day",
        "n_rounds",
        F.hll_sketch_estimate("players").alias("day_players"),
        F.hll_sketch_estimate(merged.over(trailing_days_window(back=6))).alias(
            "week_players"
        ),
        F.hll_sketch_estimate(merged.over(trailing_days_window())).alias(
            "total_players"
        ),
    )


def daily_exposure(changes: DataFrame) -> DataFrame:
    """Sum the players' end-of-day totals per game for each day in the changelog.

    Each total is valid for an interval of days. Totals are aggregated per interval before the
    intervals are exploded into days, which avoids producing a row for every key and day.
    """
    daily_totals = reliable_checkpoint(
        get_valid_changes(changes.where(F.col(KEY).contains("_")))
        .groupBy(KEY, F.col("changed_at").cast("date").alias("as_of_day"))
        .agg(
            F.max("change_seq").alias("seq"),
            F.max_by("net_win", "change_seq").alias("total"),
        )
    )
    dates = sorted(
        collect_bounded(daily_totals.select("as_of_day").distinct(), _MAX_DAYS, "days")
    )
    calendar_rows = [
        {"as_of_day": str(day), "day_no": i} for i, (day,) in enumerate(dates)
    ]
    calendar = F.broadcast(
        create_literal_df(
            changes.sparkSession, calendar_rows, "as_of_day date, day_no int"
        )
    )

    day_window = Window.partitionBy(KEY).orderBy("day_no")
    effective_totals = daily_totals.join(calendar, "as_of_day").select(
        game_of_key(KEY).alias("game_code"),
        F.max_by("total", "seq").over(rows_through_current(day_window)).alias("total"),
        F.col("day_no").alias("from_day"),
        F.lead("day_no", default=len(dates)).over(day_window).alias("until_day"),
    )
    intervals = (
        effective_totals.where(F.isnotnull("total"))
        .groupBy("game_code", "from_day", "until_day")
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if(F.col("total") > 0).alias("n_ahead"),
            F.sum("total").alias("net_total"),
        )
    )
    return (
        intervals.withColumn(
            "day_no", F.explode(F.sequence("from_day", F.col("until_day") - 1))
        )
        .join(calendar, "day_no")
        .groupBy("as_of_day", "game_code")
        .agg(
            F.sum("n_keys").alias("n_keys"),
            F.sum("n_ahead").alias("n_ahead"),
            round_for_report(F.sum("net_total")).alias("net_total"),
        )
    )
