"""Filter log records by offset. A position is a partition's `next_offset`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.functions.conditions import any_of
from spinledger.functions.times import time_literal
from spinledger.operators.frames import latest_by_key
from spinledger.operators.joins import fits_broadcast
from spinledger.schema import PARTITION_COLUMNS, POSITION_COLUMNS

NEXT_OFFSET_SCHEMA = "topic string, partition_id bigint, next_offset bigint"
MAX_PARTITIONS = 100_000

_MAX_FILTER_TERMS = 64


def records_from(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the batch or streaming records at or after their partition's `next_offset`.

    Partitions without a position are read from the beginning. Up to `_MAX_FILTER_TERMS` positions
    are applied as a filter predicate, which lets the scan skip files of older records.
    """
    return _filter_by_position(records, positions, before=False)


def records_before(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Return records before their partition's `next_offset`, the complement of `records_from`."""
    return _filter_by_position(records, positions, before=True)


def _filter_by_position(
    records: DataFrame, positions: DataFrame, before: bool
) -> DataFrame:
    start_offsets = positions.select(*PARTITION_COLUMNS, "next_offset").dropna()
    offset_rows = start_offsets.take(_MAX_FILTER_TERMS + 1)
    topic, partition, offset = map(F.col, POSITION_COLUMNS)
    if len(offset_rows) <= _MAX_FILTER_TERMS:
        is_before = any_of(
            (topic == t) & (partition == p) & (offset < start)
            for t, p, start in offset_rows
        )
    else:
        start_offsets = (
            F.broadcast(start_offsets)
            if fits_broadcast(start_offsets)
            else start_offsets
        )
        records = records.join(start_offsets, list(PARTITION_COLUMNS), "left")
        is_before = (offset < F.col("next_offset")).eqNullSafe(True)
    return records.where(is_before if before else ~is_before).drop("next_offset")


def positions_at(records: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's first offset at or after `timestamp`, or its end offset if none."""
    first_offset = F.min(
        F.when(F.col("log_time") >= time_literal(timestamp), F.col("log_offset"))
    )
    next_offset = F.coalesce(first_offset, F.max("log_offset") + 1).alias("next_offset")
    return records.groupBy(*PARTITION_COLUMNS).agg(next_offset)


def compact_log(records: DataFrame) -> DataFrame:
    """Keep the latest record per partition and key, dropping tombstoned keys and null keys."""
    keyed = records.where(F.isnotnull("msg_key"))
    latest = latest_by_key(keyed, [*PARTITION_COLUMNS, "msg_key"], ["log_offset"])
    return latest.where(F.isnotnull("msg_value"))
