"""Simulate the write batches a sink would produce under a flush policy.

Within a partition, each batch starts where the previous one ended, and a single partition can
hold much of the log. Partitions are therefore split into chunks of bounded size. The first pass
builds an exit table for each chunk, mapping every possible start row of its first batch (the
entry row) to the next chunk's entry row. Chaining these small tables resolves each chunk's actual
entry row, and a second pass splits all chunks into batches in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.times import micros_between, time_literal
from spinledger.operators.ordered import OrderedGroups, running_count, running_max
from spinledger.schema import PARTITION_COLUMNS, POSITION_COLUMNS
from spinledger.workspace import reliable_checkpoint

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_KEY = (*PARTITION_COLUMNS, "chunk")
_CHAIN_KEY = (*PARTITION_COLUMNS, "policy")
_EXITS_SCHEMA = (
    "topic string, partition_id bigint, chunk bigint, policy int, exits array<int>"
)
_BATCHES_SCHEMA = (
    "max_rows int, topic string, partition_id bigint, first_offset bigint, last_offset bigint, "
    "n_records bigint, value_bytes bigint, closed_by string"
)


@dataclass(frozen=True)
class FlushPolicy:
    """Flush a batch once it has `max_rows` records or is `delay` old, whichever comes first."""

    max_rows: int
    delay: timedelta

    def __post_init__(self) -> None:
        if self.max_rows < 1 or self.delay <= timedelta(0):
            raise ValueError(
                "a flush policy needs a positive size and a positive delay"
            )

    def successors(self, chunk: pd.DataFrame) -> np.ndarray:
        """Return the next batch's start index for a batch starting at each row."""
        timestamps = chunk["clock"].to_numpy()
        timeout_indices = np.searchsorted(
            timestamps, timestamps + self.delay // timedelta(microseconds=1)
        )
        return np.minimum(timeout_indices, np.arange(len(timestamps)) + self.max_rows)


def flush_batches(
    records: DataFrame,
    policies: Sequence[FlushPolicy],
    chunk_rows: int = 65_536,
    chunks_per_span: int = 1024,
) -> DataFrame:
    """Return one row per policy and batch, with `closed_by` set to size, time or end (of the log).

    Batch age is measured on `clock`, the running max of `log_time` within the partition.
    """
    overlap = max(policy.max_rows for policy in policies)
    chunk_rows = max(chunk_rows, overlap)
    chunks = reliable_checkpoint(_overlapping_chunks(records, chunk_rows, overlap))

    def build_exit_tables(key, records_pdf):
        chunk = records_pdf.sort_values("log_offset")
        tables = [_build_exit_table(policy, chunk, chunk_rows) for policy in policies]
        return pd.DataFrame(
            [(*key, policy_idx, table) for policy_idx, table in enumerate(tables)]
        )

    def split_chunk(records_pdf, entries_pdf):
        chunk = records_pdf.sort_values("log_offset")
        starts = zip(entries_pdf["policy"], entries_pdf["entry"], strict=True)
        return pd.concat(
            _split_into_batches(policies[policy_idx], chunk, chunk_rows, entry)
            for policy_idx, entry in starts
        )

    exit_tables = chunks.groupBy(*_CHUNK_KEY).applyInPandas(
        build_exit_tables, _EXITS_SCHEMA
    )
    entry_rows = _resolve_entry_rows(exit_tables, chunks_per_span)
    cogrouped = chunks.groupBy(*_CHUNK_KEY).cogroup(entry_rows.groupBy(*_CHUNK_KEY))
    return cogrouped.applyInPandas(split_chunk, _BATCHES_SCHEMA)


def _overlapping_chunks(records: DataFrame, chunk_rows: int, overlap: int) -> DataFrame:
    """Assign records to chunks, extending each by the `overlap` rows its last batch may include."""
    sized_df = records.select(
        *POSITION_COLUMNS,
        micros_between(time_literal(datetime(1970, 1, 1)), F.col("log_time")).alias(
            "micros"
        ),
        F.zeroifnull(F.octet_length("msg_value")).cast("bigint").alias("n_bytes"),
    )
    history = OrderedGroups.of(sized_df, PARTITION_COLUMNS, ["log_offset"])
    numbered_df = history.with_running(
        place=running_count(), clock=running_max("micros")
    ).rows
    lookback_sql = f"greatest(place - 1 - {overlap}, 0)"
    row_index_sql = "(place - 1)"
    chunk_ids = F.expr(
        f"sequence({lookback_sql} div {chunk_rows}, {row_index_sql} div {chunk_rows})"
    )
    return numbered_df.select(
        *POSITION_COLUMNS, "clock", "n_bytes", F.explode(chunk_ids).alias("chunk")
    )


def _build_exit_table(
    policy: FlushPolicy, chunk: pd.DataFrame, chunk_rows: int
) -> np.ndarray:
    """Map each possible entry row to the next chunk's entry row using pointer jumping."""
    n_owned_rows = min(chunk_rows, len(chunk))
    jump_table = np.arange(n_owned_rows + policy.max_rows)
    jump_table[:n_owned_rows] = policy.successors(chunk)[:n_owned_rows]
    while jump_table.min() < n_owned_rows:
        jump_table = jump_table[jump_table]
    return (jump_table[: policy.max_rows] - n_owned_rows).astype(np.int32)


def _resolve_entry_rows(exit_tables: DataFrame, chunks_per_span: int) -> DataFrame:
    """Resolve entry rows by chaining exit tables across spans of chunks, then within each span."""

    def collect_sorted(order_by: str, table: Column) -> Column:
        indexed_tables = F.collect_list(F.struct(order_by, table.alias("exits")))
        return F.sort_array(indexed_tables)["exits"].alias("tables")

    def append_next_entry(entries: Column, table: Column) -> Column:
        return F.array_append(entries, table[F.element_at(entries, -1)])

    def explode_entries(entry: Column) -> Column:
        entries = F.aggregate("tables", F.array(entry), append_next_entry)
        return F.posexplode(F.slice(entries, 1, F.size("tables")))

    def resolve_exit(entry: Column) -> Column:
        return F.aggregate("tables", entry, lambda row_idx, table: table[row_idx])

    span = F.expr(f"chunk div {chunks_per_span}").alias("span")
    spans = reliable_checkpoint(
        exit_tables.groupBy(*_CHAIN_KEY, span).agg(
            collect_sorted("chunk", F.col("exits"))
        )
    )
    span_exit_table = F.transform(
        F.col("tables")[0], lambda _, entry: resolve_exit(entry)
    )
    span_entries = (
        spans.groupBy(*_CHAIN_KEY)
        .agg(collect_sorted("span", span_exit_table))
        .select(*_CHAIN_KEY, explode_entries(F.lit(0)).alias("span", "span_entry"))
    )
    return (
        spans.join(span_entries, [*_CHAIN_KEY, "span"])
        .select(
            *_CHAIN_KEY,
            "span",
            explode_entries(F.col("span_entry")).alias("place", "entry"),
        )
        .select(
            *_CHAIN_KEY,
            (F.col("span") * chunks_per_span + F.col("place")).alias("chunk"),
            "entry",
        )
    )


def _split_into_batches(
    policy: FlushPolicy, chunk: pd.DataFrame, chunk_rows: int, entry: int
) -> pd.DataFrame:
    """Return a chunk's batches from row `entry` onward, excluding any that start in the overlap."""
    n_owned_rows = min(chunk_rows, len(chunk))
    successors = policy.successors(chunk).tolist()
    boundaries = [entry]
    while boundaries[-1] < n_owned_rows:
        boundaries.append(successors[boundaries[-1]])
    starts = np.array(boundaries[:-1], dtype=int)
    ends = np.array(boundaries[1:], dtype=int)
    offsets = chunk["log_offset"].to_numpy()
    cumulative_bytes = np.concatenate([[0], chunk["n_bytes"].cumsum()])
    flush_conditions = [ends - starts == policy.max_rows, ends == len(chunk)]
    return pd.DataFrame(
        {
            "max_rows": policy.max_rows,
            "topic": chunk["topic"].iloc[0],
            "partition_id": chunk["partition_id"].iloc[0],
            "first_offset": offsets[starts],
            "last_offset": offsets[ends - 1],
            "n_records": ends - starts,
            "value_bytes": cumulative_bytes[ends] - cumulative_bytes[starts],
            "closed_by": np.select(flush_conditions, ["size", "end"], "time"),
        }
    )
