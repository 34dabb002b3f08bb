"""The ledger archive, partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.money import exact_sum
from spinledger.functions.times import interval_literal, round_day, time_literal
from spinledger.schema import ledger_schema
from spinledger.sources.storage import Location


@dataclass(frozen=True)
class DailyArchive:
    """Rounds stored as Parquet in `round_day=<date>` partitions."""

    spark: SparkSession
    path: str

    def write(self, rounds: DataFrame) -> None:
        """Overwrite the partitions for the days present in `rounds`."""
        # Rebalance to avoid small files and split oversized daily partitions.
        rebalanced = rounds.select("*", round_day()).hint("rebalance", "round_day")
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("round_day").parquet(self.path)

    def write_day(self, rounds: DataFrame, day: date) -> None:
        """Overwrite the partition for `day` from `rounds`, leaving other partitions unchanged."""
        start = time_literal(datetime.combine(day, time.min))
        round_time = F.col("round_time")
        self.write(
            rounds.where(
                (round_time >= start)
                & (round_time < start + interval_literal(timedelta(days=1)))
            )
        )

    def days(self) -> list[date]:
        """List the archived days, oldest first."""
        partition_dirs = Location(self.spark, self.path).names()
        return [
            date.fromisoformat(name.removeprefix("round_day="))
            for name in partition_dirs
        ]

    def read(self) -> DataFrame:
        """Read all archived rounds, including the `round_day` partition column."""
        return self.spark.read.schema(f"{ledger_schema()}, round_day date").parquet(
            self.path
        )

    def control_totals(self) -> DataFrame:
        """Compute daily control totals for verifying that the archive is complete."""
        return (
            self.read()
            .groupBy("round_day")
            .agg(
                F.count("*").alias("n_rounds"),
                F.count_distinct("player_id").alias("n_players"),
                exact_sum("bet_amount").alias("bet_total"),
                exact_sum("net_win").alias("payout_total"),
                F.min("round_time").alias("first_time"),
                F.max("round_time").alias("last_time"),
            )
        )
