"""Utilities for shuffling word spans by document and merging them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinledger.llm.arrays import (
    to_list_array,
    factorize,
    find_run_offsets,
    hash_integers,
)
from spinledger.llm.documents import KEY, KEY_SCHEMA
from spinledger.llm.parcels import map_groups, pack_shuffle_blocks

KEY_FIELDS = [("doc_id", "<i8"), ("text_hash", "<i8")]
SPAN_DTYPE = np.dtype([*KEY_FIELDS, ("start", "<i4"), ("end", "<i4")])


def hash_doc_keys(records: np.ndarray) -> np.ndarray:
    """Hash the document key of each record."""
    return hash_integers(records["doc_id"]) ^ records["text_hash"].astype(np.uint64)


def pack_spans(
    records: np.ndarray, ends: np.ndarray, num_groups: int
) -> pa.RecordBatch:
    """Pair each record's `start` with its end and pack the spans into shuffle blocks by document."""
    spans = np.empty(len(records), SPAN_DTYPE)
    for name in (*KEY, "start"):
        spans[name] = records[name]
    spans["end"] = ends
    return pack_shuffle_blocks(spans, hash_doc_keys(spans), num_groups)


def merge_spans_by_document(blocks: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return their sorted `starts` and `ends` per `KEY`."""
    schema = f"{KEY_SCHEMA}, starts array<int>, ends array<int>"
    return map_groups(blocks, SPAN_DTYPE, _merge, schema)


def _merge(spans: np.ndarray) -> pa.RecordBatch:
    id_codes, text_codes = (factorize(spans[name])[0] for name in KEY)
    doc_codes, first_indices = factorize(id_codes << 32 | text_codes)
    # Packing the document code into the high bits lets starts and ends be sorted independently.
    starts, ends = (
        np.sort(doc_codes << 32 | spans[endpoint]) for endpoint in ("start", "end")
    )
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    doc_offsets = find_run_offsets(starts >> 32)
    return pa.record_batch(
        {name: spans[name][first_indices] for name in KEY}
        | {"starts": to_list_array(starts.astype(np.int32), doc_offsets)}
        | {"ends": to_list_array(ends.astype(np.int32), doc_offsets)}
    )
