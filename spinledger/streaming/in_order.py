"""Ordered backlog processing for sinks whose result depends on log order.

Spark's file source picks up whole files by modification time, so limiting its batch size would
change which record of a round comes first. Here it is only used to discover pending files. Their
records are split into ranges by log order, and each range is read directly from the source files,
with its bounds pushed down to the scan.
"""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinledger.functions.conditions import any_of
from spinledger.schema import LOG_ORDER, POSITION_COLUMNS, TIMESTAMP_NTZ
from spinledger.sources.base import CATCH_UP, Batching, Source
from spinledger.sources.files import FileBacked, FileSource
from spinledger.sources.storage import Location
from spinledger.sources.transformed import TransformedLog
from spinledger.streaming.figures import build_batch_metrics, record_metrics
from spinledger.streaming.runner import WriteBatch, start_sink
from spinledger.workspace import short_lived_pins

_SAMPLES_PER_BATCH = 256

# A record's log time as a string (which sorts chronologically), followed by its position columns.
SortKey = list[Any]


class OutOfOrderError(ValueError):
    """A record arrived after later records were processed, which would give an incorrect result."""


def start_ordered_sink(
    log: Source, write_batch: WriteBatch, progress: str, batching: Batching = CATCH_UP
) -> StreamingQuery:
    """Start a sink like `start_sink`, but write each backlog of pending records in log order.

    Batches stay roughly within the size limits, and progress is checkpointed after each one. A
    broker only guarantees order within a partition, so it is consumed without reordering.
    """
    if isinstance(log, TransformedLog):
        return start_ordered_sink(
            log.log,
            lambda records, label: write_batch(log.apply(records), label),
            progress,
            batching,
        )
    if not isinstance(log, FileBacked):
        return start_sink(log.stream(batching), write_batch, progress, batching)
    files = log.files()
    backlog = _Backlog(
        files, write_batch, Location(files.spark, progress), files.caps(batching)
    )
    return start_sink(files.arrivals(LOG_ORDER), backlog.work_off, progress, batching)


@dataclass(frozen=True)
class _Backlog:
    files: FileSource
    write: WriteBatch
    progress: Location
    caps: Batching

    def work_off(self, pending_df: DataFrame, label: str) -> None:
        """Write the records of the pending files, resuming from the first unfinished range."""
        file_stats = _collect_pending_file_stats(pending_df)
        boundaries = self._recorded("cuts", label)
        if boundaries is None:
            boundaries = self._cuts(pending_df, file_stats)
            self._record("cuts", label, boundaries)
        ranges = list(pairwise([None, *boundaries, None])) if file_stats else []
        for range_index in range(self._recorded("done", label) or 0, len(ranges)):
            (start, end), started_at = ranges[range_index], time.monotonic()
            paths = {
                stats.file_path
                for stats in file_stats
                if _may_overlap_range(stats, start, end)
            }
            records = self.files.read(only=sorted(paths))
            batch = records if start is None else records.where(~_is_before(start))
            batch = batch if end is None else batch.where(_is_before(end))
            with short_lived_pins(self.files.spark):
                self.write(batch, f"{label}.{range_index}")
            if end is not None:
                self._record("done", label, range_index + 1)
            record_metrics(
                n_pieces=1,
                **build_batch_metrics(round(1000 * (time.monotonic() - started_at))),
            )

    def _cuts(self, pending_df: DataFrame, file_stats: list[Row]) -> list[SortKey]:
        """Estimate the lower bound of each range after the first by sampling the sort keys."""
        total_bytes = sum(
            {stats.file_path: stats.file_size for stats in file_stats}.values()
        )
        total_rows = sum(stats.n_records for stats in file_stats)
        batches_by_rows = total_rows / self.caps.max_rows if self.caps.max_rows else 0
        n_batches = min(
            total_rows,
            math.ceil(max(total_bytes / self.caps.max_bytes, batches_by_rows)),
        )
        if n_batches <= 1:
            return []
        stride = math.ceil(total_rows / (_SAMPLES_PER_BATCH * n_batches))
        sample = pending_df.dropna().where(
            F.pmod(F.xxhash64(*POSITION_COLUMNS), stride) == 0
        )
        sort_keys = sorted(map(list, set(sample.select(_sort_key_columns()).collect())))
        start_indices = {
            len(sort_keys) * batch_index // n_batches
            for batch_index in range(n_batches)
        }
        return [sort_keys[index] for index in sorted(start_indices - {0})]

    def _recorded(self, name: str, label: str) -> Any:
        state_file = self.progress / f"{name}.json"
        return (
            json.loads(state_file.read_text()).get(label)
            if state_file.exists()
            else None
        )

    def _record(self, name: str, label: str, value: Any) -> None:
        (self.progress / f"{name}.json").replace_text(json.dumps({label: value}))


def _collect_pending_file_stats(pending_df: DataFrame) -> list[Row]:
    """Collect `n_records` and the `low` and `high` sort key bounds per file and topic.

    The bounds are null if any sort key in the group contains a null.
    """
    has_no_nulls = ~F.bool_or(any_of(map(F.isnull, LOG_ORDER)))

    def build_bound(agg_func: Callable[[str], Column]) -> Column:
        log_time = agg_func("log_time").cast("string")
        sort_key = F.struct(
            log_time, "topic", agg_func("partition_id"), agg_func("log_offset")
        )
        return F.when(has_no_nulls, sort_key)

    grouped = pending_df.groupBy("file_path", "file_size", "topic")
    bounds = build_bound(F.min).alias("low"), build_bound(F.max).alias("high")
    return grouped.agg(F.count("*").alias("n_records"), *bounds).collect()


def _may_overlap_range(stats: Row, start: SortKey | None, end: SortKey | None) -> bool:
    """Return whether a file may contain records in `[start, end)`. Used for file pruning."""
    if stats.low is None:
        return True
    return (start is None or list(stats.high) >= start) and (
        end is None or list(stats.low) < end
    )


def _sort_key_columns() -> list[Column | str]:
    return [F.col("log_time").cast("string").alias("log_time"), *POSITION_COLUMNS]


def _is_before(sort_key: SortKey) -> Column:
    """Build a pushdown-compatible predicate for records before `sort_key`. Nulls sort first."""
    bounds = [F.lit(sort_key[0]).cast(TIMESTAMP_NTZ), *sort_key[1:]]
    is_before = F.lit(False)
    for column, bound in reversed(
        list(zip(map(F.col, LOG_ORDER), bounds, strict=True))
    ):
        is_before = column.isNull() | (column < bound) | ((column == bound) & is_before)
    return is_before


def validate_batch_order(
    batch: DataFrame, metadata: Mapping[str, Any]
) -> dict[str, SortKey]:
    """Check that the entire batch sorts after the high-water mark in the previous `metadata`.

    Return the commit metadata to store with this batch, or raise `OutOfOrderError`.
    """
    sort_key = F.struct(*_sort_key_columns())
    min_key, max_key = batch.agg(F.min(sort_key), F.max(sort_key)).first()
    if min_key is None:
        return dict(metadata)
    if "reached" in metadata and list(min_key) <= metadata["reached"]:
        raise OutOfOrderError(
            f"the record at {list(min_key)} came after that at {metadata['reached']}"
        )
    return {"reached": list(max_key)}
