"""Per-game anomaly scores for a round's stake, payout and pace.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature is
binned on a log scale. Its surprise is the log2 ratio of the most frequent bin's count in the
ledger to the count of the round's bin. The anomaly score is the sum over the three features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.conditions import first_matching_name
from spinledger.functions.money import safe_divide
from spinledger.functions.times import MINUTE, truncate_time
from spinledger.operators.joins import join_lookup
from spinledger.sources.tables import AppendTable
from spinledger.workspace import reliable_checkpoint, unique_name

ANOMALY_FEATURES = ("stake", "payout", "pace")

# Weight, in rounds, of the all-games prior added to each histogram to smooth low-volume games.
POOLED_ROUNDS = 500

_BINS_PER_DOUBLING = 2
_BURST_KEYS = ["player_id", "game_code", "minute"]

# Sentinel bins: one for payouts without a bet, and a fallback for bins not seen in training.
_NO_BET, _UNSEEN = 1000, 1001

_PROFILE_SCHEMA = "game_code string, surprises map<string, map<int, double>>"


def _bin_index(value: Column) -> Column:
    """Return the log-scale bin. Amounts in cents span under 250 bins, bounding histogram size."""
    magnitude = F.ceil(F.log2(1 + F.abs(value.cast("double"))) * _BINS_PER_DOUBLING)
    return F.coalesce((F.signum(value) * magnitude).cast("int"), F.lit(_NO_BET))


def _with_bins(rounds: DataFrame) -> DataFrame:
    return rounds.withColumns(
        {
            "stake": _bin_index(F.col("bet_amount")),
            "payout": _bin_index(safe_divide(F.col("net_win"), F.col("bet_amount"))),
            "minute": truncate_time(F.col("round_time"), MINUTE),
        }
    )


def _count_rounds_per_minute(binned_df: DataFrame) -> DataFrame:
    """Count rounds per player, game and minute, and bin the count as `pace`.

    Uses distinct round IDs so that redelivered rounds are counted once.
    """
    minute_counts = binned_df.groupBy(*_BURST_KEYS).agg(
        F.count_distinct("round_id").alias("count")
    )
    return minute_counts.withColumn("pace", _bin_index(F.col("count")))


def _collect_map(key: str, value: Column | str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


class RoundProfile:
    """Baseline distributions of round features, stored as one row per game plus a global row."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = AppendTable(spark, path, _PROFILE_SCHEMA)

    def learn(
        self, rounds: DataFrame, pooled_rounds: int = POOLED_ROUNDS
    ) -> RoundProfile:
        """Fit histograms on ledger rounds and overwrite the stored profile."""
        binned_df = _with_bins(rounds)
        observations = binned_df.selectExpr(
            "game_code",
            "stack(2, 'stake', stake, 'payout', payout) AS (aspect, bin)",
            "1L AS count",
        ).union(
            _count_rounds_per_minute(binned_df).selectExpr(
                "game_code", "'pace'", "pace", "count"
            )
        )
        group_keys = ["game_code", "aspect", "bin"]
        histograms = reliable_checkpoint(
            observations.groupBy(*group_keys)
            .agg(F.sum("count").alias("count"))
            .groupingSets([group_keys, group_keys[1:]], *group_keys)
            .agg(F.sum("count").alias("count"))
            .groupBy("game_code", "aspect")
            .agg(
                _collect_map("bin", "count").alias("counts"),
                F.sum("count").alias("total"),
            )
        )
        shares = F.transform_values("counts", lambda _, count: count / F.col("total"))
        global_shares = histograms.where(F.isnull("game_code")).select(
            "aspect", shares.alias("shares")
        )
        smoothed_counts = F.map_zip_with(
            "counts",
            "shares",
            lambda _, count, share: F.zeroifnull(count) + pooled_rounds * share,
        )
        max_count = F.col("commonest") + 1
        surprise_by_bin = F.map_concat(
            F.transform_values(
                "blend", lambda _, count: F.log2(max_count / (count + 1))
            ),
            F.create_map(F.lit(_UNSEEN), F.log2(max_count)),
        )
        profiles = (
            histograms.join(F.broadcast(global_shares), "aspect")
            .withColumn("blend", smoothed_counts)
            .withColumn("commonest", F.array_max(F.map_values("blend")))
            .groupBy("game_code")
            .agg(_collect_map("aspect", surprise_by_bin).alias("surprises"))
        )
        self._versions.replace(self._versions.writes(), profiles, unique_name("learn"))
        return self

    def score(self, rounds: DataFrame) -> DataFrame:
        """Add a surprise column per feature, their sum as `anomaly_score`, and `main_cause`."""
        profiles = self._versions.read()
        global_profile = (
            profiles.where(F.isnull("game_code")).select("surprises").scalar()
        )
        binned_df = reliable_checkpoint(_with_bins(rounds))
        # Most minutes contain a single round, so only multi-round minutes need to be joined back.
        bursts = (
            _count_rounds_per_minute(binned_df).where(F.col("count") > 1).drop("count")
        )
        enriched_df = (
            join_lookup(
                join_lookup(binned_df, bursts, _BURST_KEYS, "left"),
                profiles,
                ["game_code"],
                "left",
            )
            .withColumn("pace", F.coalesce("pace", _bin_index(F.lit(1))))
            .withColumn("surprises", F.coalesce("surprises", global_profile))
        )

        def get_surprise(feature: str) -> Column:
            surprise_by_bin = F.col("surprises")[feature]
            return F.coalesce(
                surprise_by_bin[F.col(feature)], surprise_by_bin[_UNSEEN], F.lit(0.0)
            )

        scored_df = enriched_df.select(
            *rounds.columns,
            *(
                get_surprise(name).alias(f"{name}_surprise")
                for name in ANOMALY_FEATURES
            ),
        )
        scores = {name: F.col(f"{name}_surprise") for name in ANOMALY_FEATURES}
        max_score = F.greatest(*scores.values())
        cause = first_matching_name(
            {
                name: (score == max_score) & (max_score > 0)
                for name, score in scores.items()
            }
        )
        return scored_df.withColumns(
            {"anomaly_score": sum(scores.values()), "main_cause": cause}
        )
