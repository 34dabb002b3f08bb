"""Parquet-backed topics, stored as one directory per topic under a shared log directory."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.functions.times import time_literal, utc_now
from spinledger.operators.ordered import (
    OrderedGroups,
    assign_row_numbers,
    running_count,
)
from spinledger.schema import LOG_SCHEMA
from spinledger.sources.files import FileSource
from spinledger.sources.storage import Location
from spinledger.sources.tables import AppendTable

DEFAULT_PARTITIONS = 6
SOURCE_POSITION_COLUMNS = (
    "source_partition bigint, source_offset bigint, source_time timestamp_ntz"
)


def with_source_position(records: DataFrame) -> DataFrame:
    """Copy each record's partition, offset and timestamp to lineage columns for a derived topic."""
    return records.withColumns(
        {
            "source_partition": F.col("partition_id"),
            "source_offset": F.col("log_offset"),
            "source_time": F.col("log_time"),
        }
    )


def open_log(
    spark: SparkSession, path: str, topics: Sequence[str] | None = None
) -> FileSource:
    """Open a log directory or log dump as a source, optionally filtered to `topics`."""
    condition = None if topics is None else F.col("topic").isin(*topics)
    return FileSource(spark, path, LOG_SCHEMA, condition=condition)


class FileTopic(AppendTable):
    """A topic whose writer assigns partitions and offsets, as a broker would.

    `extra_columns` is DDL for additional columns stored with each record, such as the position
    of its source record.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        name: str,
        partitions: int = DEFAULT_PARTITIONS,
        extra_columns: str | None = None,
    ):
        schema = f"{LOG_SCHEMA}, {extra_columns}" if extra_columns else LOG_SCHEMA
        super().__init__(spark, f"{log_path}/{name}", schema)
        self.name = name
        self.partitions = partitions

    def publish(
        self,
        df: DataFrame,
        key: Column,
        value: Column,
        order_by: Sequence[str],
        label: str,
        metadata: Mapping[str, Any] | None = None,
    ) -> int:
        """Append one record per row, once per `label`, and return the number appended.

        Records with the same key go to the same partition, sorted by `order_by`, which must be
        unique. Offsets continue from the previous commit. `value` is computed after the shuffle,
        so narrow rows are shuffled instead of serialized messages. `metadata` is stored in the
        same commit and carried forward until overwritten.
        """
        if self.holds(label):
            return 0
        prev_metadata = self.last_note()
        start_offsets = prev_metadata.get("end_offsets", [0] * self.partitions)
        if len(start_offsets) != self.partitions:
            raise ValueError(
                f"{self.name} has {len(start_offsets)} partitions, not {self.partitions}"
            )
        log_time = max(
            utc_now(),
            datetime.fromisoformat(prev_metadata.get("log_time", "1970-01-01")),
        )

        key_bytes = key.cast("binary")
        partition_hash = F.when(key_bytes.isNull(), F.xxhash64(*order_by)).otherwise(
            F.xxhash64(key_bytes)
        )
        partitioned_df = df.withColumn(
            "_partition", F.pmod(partition_hash, F.lit(self.partitions))
        )
        numbered_df, end_offsets = assign_row_numbers(
            partitioned_df, "_partition", order_by, start_offsets, "_offset"
        )
        records = numbered_df.withColumns(
            {
                "topic": F.lit(self.name),
                "partition_id": F.col("_partition"),
                "log_offset": F.col("_offset"),
                "log_time": time_literal(log_time),
                "msg_key": key_bytes,
                "msg_value": value.cast("binary"),
            }
        )
        end_position = {"end_offsets": end_offsets, "log_time": log_time.isoformat()}
        self.append(
            records, label, {**prev_metadata, **(metadata or {}), **end_position}
        )
        return sum(end_offsets) - sum(start_offsets)

    def refill(self, records: DataFrame, label: str) -> None:
        """Backfill an empty topic from another topic, restarting each partition at offset 0.

        Each record's partition, order, timestamp, key and value are preserved.
        """
        if self.holds(label):
            return
        if self.writes():
            raise ValueError(f"{self.name} is not empty")
        history = OrderedGroups.of(records, ["partition_id"], ["log_offset"])
        in_range_df = history.rows.where(
            F.col("partition_id").between(0, self.partitions - 1)
        )
        counts = dict(in_range_df.groupBy("partition_id").count().collect())
        renumbered_df = history.with_running(place=running_count()).rows.withColumns(
            {"topic": F.lit(self.name), "log_offset": F.col("place") - 1}
        )
        end_offsets = [counts.get(partition, 0) for partition in range(self.partitions)]
        self.append(renumbered_df, label, {"end_offsets": end_offsets})

    def _before_commit(self, staging_dir: Location, label: str) -> None:
        """Set modification times in file name order so that streams read in offset order."""
        mtime_ms = 0
        for name in staging_dir.names():
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            (staging_dir / name).stamp(mtime_ms)
