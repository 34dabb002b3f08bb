"""A persisted copy of a log that deletes records once they are both expired and consumed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.times import interval_literal, time_literal
from spinledger.operators.frames import collect_bounded, create_literal_df, union_all
from spinledger.operators.joins import join_lookup
from spinledger.operators.positions import MAX_PARTITIONS, records_from
from spinledger.schema import LOG_SCHEMA, PARTITION_COLUMNS
from spinledger.sources.tables import AppendTable
from spinledger.workspace import reliable_checkpoint, unique_name

_END_SCHEMA = "topic string, partition_id bigint, end_offset bigint"


class RetainedLog(AppendTable):
    """Log records stored with their original offsets, appended one time period at a time.

    Trimming rewrites only the oldest writes, up to the last one that has a record to delete.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LOG_SCHEMA)

    def partitions(self) -> DataFrame:
        """Return `n_kept`, `kept_bytes`, `start_offset` and `end_offset` for each partition.

        Partitions emptied by trimming are included.
        """
        end_offsets_df = create_literal_df(
            self.spark, self.last_note().get("ends", []), _END_SCHEMA
        )
        end_offset = F.greatest(F.max("end_offset"), F.max("log_offset") + 1)
        return (
            union_all([self.read(), end_offsets_df])
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.count("log_offset").alias("n_kept"),
                F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("kept_bytes"),
                F.coalesce(F.min("log_offset"), end_offset).alias("start_offset"),
                end_offset.alias("end_offset"),
            )
        )

    def trim(
        self, positions_df: DataFrame, retention: timedelta, as_of: datetime
    ) -> DataFrame:
        """Delete records below each partition's minimum required offset and return `n_removed`.

        A record is required while it is within `retention`, or until every consumer of its topic
        has a higher `committed_offset` in `positions_df`. The retained records and each partition's
        end offset replace the old writes atomically, so an interrupted trim has no effect.
        """
        writes = self.writes()
        records_df = self.read(writes)
        within_retention = F.col("log_time") > time_literal(as_of) - interval_literal(
            retention
        )
        bounds_df = records_df.groupBy(*PARTITION_COLUMNS).agg(
            F.min("log_offset").alias("start_offset"),
            F.min(F.when(within_retention, F.col("log_offset"))).alias("first_young"),
            (F.max("log_offset") + 1).alias("end_offset"),
        )
        cutoffs_df = reliable_checkpoint(_min_required_offsets(bounds_df, positions_df))

        file_path = F.col("_metadata.file_path") if writes else F.lit("")
        sequence = F.regexp_extract(file_path, r"/([0-9]+)[^/]*/[^/]*\z", 1).try_cast(
            "bigint"
        )
        offsets_df = records_df.select(
            *PARTITION_COLUMNS, "log_offset", sequence.alias("sequence")
        )
        expired_df = join_lookup(offsets_df, cutoffs_df, PARTITION_COLUMNS).where(
            "log_offset < next_offset"
        )
        delete_counts_df = reliable_checkpoint(
            expired_df.groupBy(*PARTITION_COLUMNS, "sequence").count()
        )
        affected_sequences = {
            row.sequence
            for row in delete_counts_df.select("sequence").distinct().collect()
        }
        if indices := [
            i for i, write in enumerate(writes) if write.sequence in affected_sequences
        ]:
            old_writes = writes[: indices[-1] + 1]
            retained_df = records_from(self.read(old_writes), cutoffs_df)
            self.replace(
                old_writes,
                retained_df,
                unique_name("trim"),
                {"ends": self._ends(cutoffs_df)},
            )
        self.tidy()
        return delete_counts_df.groupBy(*PARTITION_COLUMNS).agg(
            F.sum("count").alias("n_removed")
        )

    def _ends(self, offsets_df: DataFrame) -> list[dict]:
        offsets_df = offsets_df.select(*PARTITION_COLUMNS, "end_offset")
        rows = collect_bounded(offsets_df, MAX_PARTITIONS, "partitions")
        end_offsets = self.last_note().get("ends", []) + [row.asDict() for row in rows]
        return list(
            {(end["topic"], end["partition_id"]): end for end in end_offsets}.values()
        )


def _min_required_offsets(bounds_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Return each partition's minimum required offset as `next_offset`.

    A consumer with no committed offset for a partition still requires all of its records.
    """
    consumers_df = positions_df.select("consumer", "topic").distinct()
    first_unread = F.when(
        F.isnotnull("consumer"), F.coalesce("committed_offset", "start_offset")
    )
    return (
        bounds_df.join(consumers_df, "topic", "left")
        .join(positions_df, ["consumer", *PARTITION_COLUMNS], "left")
        .groupBy(*PARTITION_COLUMNS, "end_offset")
        .agg(
            F.min(F.least(first_unread, "first_young", "end_offset")).alias(
                "next_offset"
            )
        )
    )
