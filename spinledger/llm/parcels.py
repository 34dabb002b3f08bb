"""Shuffle large numbers of small records as packed binary blocks instead of individual rows.

Each task packs all its records for a group into one binary value. Spark shuffles these blocks, and
each group is then unpacked and processed as one NumPy array. Callers must size groups to fit in
memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spinledger.llm.arrays import to_binary_array, find_run_offsets, hash_integers
from spinledger.session import shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "group int, records binary"


def compute_num_groups(spark: SparkSession, n_records: int, per_group: int) -> int:
    """Return the group count for `per_group` records each, rounded up to fill partitions evenly."""
    n_partitions = shuffle_partitions(spark)
    return n_partitions * max(math.ceil(n_records / (per_group * n_partitions)), 1)


def pack_shuffle_blocks(
    records: np.ndarray, keys: np.ndarray, n_groups: int
) -> pa.RecordBatch:
    """Hash-partition records by key and pack each group into one `SHUFFLE_BLOCK_SCHEMA` row."""
    group_ids = (hash_integers(keys) % np.uint64(n_groups)).astype(
        np.min_scalar_type(n_groups)
    )
    order = group_ids.argsort(kind="stable")
    group_ids = group_ids[order]
    offsets = find_run_offsets(group_ids)
    blocks = to_binary_array(records.take(order), offsets)
    return pa.record_batch(
        {"group": group_ids[offsets[:-1]].astype(np.int32), "records": blocks}
    )


def map_groups(
    blocks: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle the blocks and apply `func` to each group's records. Record order is not guaranteed."""

    def process_group(group: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(group["records"].to_pylist()), record_dtype)
        return pa.Table.from_batches([func(records)])

    # Partition by group id to avoid skew: hashing would leave some partitions empty and overload others.
    partitioned = blocks.repartitionById(
        shuffle_partitions(blocks.sparkSession), blocks["group"]
    )
    return partitioned.groupBy("group").applyInArrow(process_group, schema)
