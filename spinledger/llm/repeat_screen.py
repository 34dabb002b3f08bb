"""Prefilter for word windows that may also occur in another document, with no false negatives.

A window's anchor (minimizer) is the minimum hash of its shorter word shingles (Schleimer et al.,
"Winnowing", 2003). Identical windows have the same anchor, and adjacent windows usually share one,
so a few records per passage are enough to rule out windows that are definitely unique. The
remaining candidates may include false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import factorize, lookup_indices, find_run_offsets
from spinledger.llm.documents import KEY, key_columns
from spinledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    map_groups,
    compute_num_groups,
    pack_shuffle_blocks,
)
from spinledger.llm.spans import (
    SPAN_DTYPE,
    hash_doc_keys,
    pack_spans,
    merge_spans_by_document,
)
from spinledger.llm.words import SLICE_BYTES, TokenizedTexts, hash_shingles, text_slices

_ANCHOR_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("anchor", "<u8"), ("common", "?")])
_GROUP_TEXT_BYTES = 1 << 24
_PARCEL_TEXT_BYTES = 1 << 23
_MAX_CACHED_ANCHORS = 1 << 18


def find_candidate_windows(docs: DataFrame, window_words: int) -> DataFrame:
    """Return, per `KEY`, the spans of word positions where a cross-document duplicate may start."""
    (text_bytes,) = docs.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    num_groups = compute_num_groups(docs.sparkSession, text_bytes, _GROUP_TEXT_BYTES)

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_anchors = np.empty(0, np.uint64)
        for batch in _split_batches(batches, _PARCEL_TEXT_BYTES):
            anchors = np.concatenate(
                [
                    _extract_anchors(chunk, window_words)
                    for chunk in _split_batches([batch])
                ]
            )
            shuffle_keys, cached_anchors = _mark_and_route(anchors, cached_anchors)
            yield pack_shuffle_blocks(anchors, shuffle_keys, num_groups)

    def filter_candidates(anchors: np.ndarray) -> pa.RecordBatch:
        codes, first_indices = factorize(anchors["anchor"])
        is_candidate = np.zeros(len(first_indices), bool)
        in_other_doc = anchors["doc_id"] != anchors["doc_id"][first_indices][codes]
        is_candidate[codes[anchors["common"] | in_other_doc]] = True
        candidates = anchors.compress(is_candidate[codes])
        return pack_spans(candidates, candidates["end"], num_groups)

    blocks = docs.select(*key_columns(), "text").mapInArrow(
        partition_anchors, SHUFFLE_BLOCK_SCHEMA
    )
    return merge_spans_by_document(
        map_groups(blocks, _ANCHOR_DTYPE, filter_candidates, SHUFFLE_BLOCK_SCHEMA)
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], slice_bytes)
    )


def _extract_anchors(batch: pa.RecordBatch, window_words: int) -> np.ndarray:
    """Return one record per run of consecutive windows with the same anchor."""
    words = TokenizedTexts.of(batch["text"])
    anchor_words = max(1, 2 * window_words // 3)
    shingle_hashes = hash_shingles(words.hashes(), anchor_words)
    num_windows = max(len(words.starts) - window_words + 1, 0)
    shifted = (
        shingle_hashes[shift : shift + num_windows]
        for shift in range(window_words - anchor_words + 1)
    )
    window_starts, doc_indices = words.shingles(window_words)
    min_hashes = reduce(np.minimum, shifted)[window_starts]
    run_offsets = find_run_offsets(doc_indices, min_hashes)
    doc_indices = doc_indices[run_offsets[:-1]]

    anchors = np.zeros(len(doc_indices), _ANCHOR_DTYPE)
    for name in KEY:
        anchors[name] = batch[name].to_numpy()[doc_indices]
    anchors["start"] = window_starts[run_offsets[:-1]] - words.bounds[doc_indices]
    anchors["end"] = anchors["start"] + np.diff(run_offsets)
    anchors["anchor"] = min_hashes[run_offsets[:-1]]
    return anchors


def _mark_and_route(
    anchors: np.ndarray, cached_anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag this task's frequent anchors in place; return the shuffle keys and the updated cache.

    A record flagged `common` passes the filter in any group. One record per frequent anchor is
    partitioned by anchor, so that matching records from other tasks pass too. The rest are
    partitioned by document to keep a frequent passage from skewing one group.
    """
    codes, first_indices = factorize(anchors["anchor"])
    is_cached = lookup_indices(cached_anchors, anchors["anchor"]) >= 0
    anchors["common"] = route_by_doc = is_cached | (np.bincount(codes)[codes] > 2)
    marker_indices = first_indices[
        route_by_doc[first_indices] & ~is_cached[first_indices]
    ]
    route_by_doc[marker_indices] = False
    # Capping the cache is safe: a miss only routes another record by anchor.
    cached_anchors = np.append(cached_anchors, anchors["anchor"][marker_indices])[
        :_MAX_CACHED_ANCHORS
    ]
    return (
        np.where(route_by_doc, hash_doc_keys(anchors), anchors["anchor"]),
        cached_anchors,
    )
