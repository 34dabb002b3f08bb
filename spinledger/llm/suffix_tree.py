"""A word-level generalised suffix tree, built in groups of subtrees that fit in memory.

This follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011).
A skewed prefix (one shared by too many suffixes) is extended until its subtree fits in memory.
Subtrees are partitioned into groups, and each group is built top-down, a few symbols at a time.

The tree is truncated at the minimum duplicate length, since everything below a node at that depth
(a deep node) belongs to the same duplicate. Each suffix is shuffled as its path to that depth. Each
word adds one byte of the running hash to the path, and the last word adds all eight. Two paths may
therefore diverge a step later than their words do, but they reach the same deep node only if their
64-bit hashes match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    factorize,
    lookup_indices,
    concat_ranges,
    slice_by_budget,
)
from spinledger.llm.documents import KEY, KEY_SCHEMA
from spinledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    map_groups,
    compute_num_groups,
    pack_shuffle_blocks,
)
from spinledger.llm.spans import (
    KEY_FIELDS,
    hash_doc_keys,
    pack_spans,
    merge_spans_by_document,
)

# A segment represents the suffixes at `n_suffixes` consecutive word positions of a document,
# beginning at `start`. `words` holds the 64-bit word hashes needed to build their paths.
SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, n_suffixes int, words binary"

_MAX_SKEWED_PREFIXES = 1 << 20
_SUFFIXES_PER_SLICE = 1 << 18
_SYMBOLS_PER_STEP = 4
_NO_DOCUMENT = np.iinfo(np.int64).max


def find_repeated_spans(
    segments: DataFrame, depth: int, suffixes_per_group: int
) -> DataFrame:
    """Return, per `KEY`, the maximal word spans whose windows also occur in an earlier document.

    Windows match if they share a deep node, whose path is `depth` words long. `segments` is
    scanned multiple times.
    """
    (num_suffixes,) = segments.select(F.zeroifnull(F.sum("n_suffixes"))).first()
    num_groups = compute_num_groups(
        segments.sparkSession, num_suffixes, suffixes_per_group
    )
    # Cap each subtree at half a group. The lower bound limits the size of the skewed prefix table.
    max_subtree_size = (
        max(num_suffixes // num_groups, min(suffixes_per_group, 4096)) // 2
    )
    partitioner = PrefixPartitioner.grow(
        segments, depth, max(max_subtree_size, num_suffixes // _MAX_SKEWED_PREFIXES)
    )
    leaf_dtype = _leaf_dtype(depth)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _Suffixes.in_slices(batches, depth):
            leaves = suffixes.leaves(leaf_dtype, depth)
            subtree_keys, skewed_indices = partitioner.subtrees(suffixes)
            subtree_keys[skewed_indices] += hash_doc_keys(leaves.take(skewed_indices))
            yield pack_shuffle_blocks(leaves, subtree_keys, num_groups)

    def find_group_duplicates(leaves: np.ndarray) -> pa.RecordBatch:
        min_doc_ids = np.minimum(
            _min_doc_id_per_deep_node(leaves), partitioner.earliest_for(leaves["last"])
        )
        duplicates = leaves.compress(leaves["doc_id"] > min_doc_ids)
        return pack_spans(duplicates, duplicates["start"] + depth, num_groups)

    blocks = segments.mapInArrow(partition_suffixes, SHUFFLE_BLOCK_SCHEMA)
    return merge_spans_by_document(
        map_groups(blocks, leaf_dtype, find_group_duplicates, SHUFFLE_BLOCK_SCHEMA)
    )


def _leaf_dtype(depth: int) -> np.dtype:
    num_steps = max(1, -(-(depth - 1) // _SYMBOLS_PER_STEP))
    return np.dtype(
        [*KEY_FIELDS, ("start", "<i4"), ("path", "<u4", (num_steps,)), ("last", "<u8")]
    )


def _min_doc_id_per_deep_node(leaves: np.ndarray) -> np.ndarray:
    """Build a group's subtrees and return the minimum doc_id under each leaf's deep node.

    Each step splits every active node by the next symbols of its suffixes. Nodes with a single
    suffix are leaves and are pruned. The nodes still active after the last step are the deep nodes.
    """
    active = np.arange(len(leaves))
    nodes = np.zeros(len(leaves), np.int64)
    hashes = leaves["last"]
    for symbols in (
        *leaves["path"].T,
        (hashes >> 32).astype(np.uint32),
        hashes.astype(np.uint32),
    ):
        nodes, _ = factorize(nodes << 32 | symbols[active])
        is_internal = np.bincount(nodes)[nodes] > 1
        active = active[is_internal]
        nodes = nodes[is_internal]
    min_doc_ids = np.full(len(leaves), _NO_DOCUMENT)
    min_doc_ids[active] = _min_doc_id_per_code(nodes, leaves["doc_id"][active])[nodes]
    return min_doc_ids


def _min_doc_id_per_code(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(codes.max(initial=-1) + 1, _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids


@dataclass(frozen=True)
class _Suffixes:
    """The suffixes of a batch of segments (`stretches`). Suffix `i` starts at `words[heads[i]]`."""

    stretches: pa.RecordBatch
    counts: np.ndarray
    words: np.ndarray
    heads: np.ndarray

    @classmethod
    def in_slices(
        cls, batches: Iterator[pa.RecordBatch], depth: int
    ) -> Iterator[_Suffixes]:
        """Read `SEGMENT_SCHEMA` batches in chunks with a bounded number of suffixes."""
        for batch in batches:
            counts = batch["n_suffixes"].to_numpy()
            for chunk in slice_by_budget(counts, _SUFFIXES_PER_SLICE):
                word_hashes = np.frombuffer(
                    b"".join(batch["words"][chunk].to_pylist()), np.uint64
                )
                suffix_starts = concat_ranges(
                    sizes_to_offsets(counts[chunk] + depth - 1)[:-1], counts[chunk]
                )
                yield cls(batch[chunk], counts[chunk], word_hashes, suffix_starts)

    def column(self, name: str) -> np.ndarray:
        """Expand a segment column to one value per suffix."""
        return np.repeat(self.stretches[name].to_numpy(), self.counts)

    def leaves(self, dtype: np.dtype, depth: int) -> np.ndarray:
        """Build a leaf record per suffix with its document key, position and path from the root."""
        leaves = np.empty(len(self.heads), dtype)
        for name in KEY:
            leaves[name] = self.column(name)
        leaves["start"] = concat_ranges(self.stretches["start"].to_numpy(), self.counts)
        num_windows = len(self.words) - depth + 1
        paths = np.zeros((num_windows, dtype["path"].itemsize), np.uint8)
        running_hashes = self.words[:num_windows].copy()
        for length in range(1, depth):
            paths[:, length - 1] = running_hashes >> 56
            running_hashes *= GOLDEN_RATIO_64
            running_hashes += self.words[length : length + num_windows]
        leaves["path"] = paths.view("<u4").take(self.heads, axis=0)
        leaves["last"] = running_hashes[self.heads]
        return leaves


@dataclass(frozen=True)
class PrefixPartitioner:
    """Assigns suffixes to subtrees using the skewed prefixes of each length (`crowded`).

    A prefix that is still skewed at full depth is itself a deep node and can't be extended. Its
    minimum doc_id is stored in `earliest`, so its leaves can be checked for duplicates in any group.
    """

    depth: int
    crowded: dict[int, np.ndarray] = field(default_factory=dict)
    earliest: np.ndarray | None = None

    @classmethod
    def grow(cls, segments: DataFrame, depth: int, limit: int) -> PrefixPartitioner:
        """Build a partitioner by doubling the length of prefixes with more than `limit` suffixes."""
        partitioner, length = cls(depth), 1
        while True:
            skewed = (
                partitioner._count(segments, length).where(F.col("n") > limit).toArrow()
            )
            prefixes = skewed["prefix"].to_numpy().view(np.uint64)
            partitioner = replace(
                partitioner, crowded=partitioner.crowded | {length: prefixes}
            )
            if not len(skewed):
                return partitioner
            if length == depth:
                return replace(partitioner, earliest=skewed["earliest"].to_numpy())
            length = min(2 * length, depth)

    def _count(self, segments: DataFrame, length: int) -> DataFrame:
        """Return the suffix count and minimum doc_id for each `length`-word child of a skewed node."""
        extended = replace(
            self, crowded=self.crowded | {length: np.empty(0, np.uint64)}
        )

        def count_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in _Suffixes.in_slices(batches, self.depth):
                *_, (active, prefixes, _) = extended._descend(suffixes)
                codes, first_indices = factorize(prefixes)
                min_doc_ids = _min_doc_id_per_code(
                    codes, suffixes.column("doc_id")[active]
                )
                unique_prefixes = prefixes[first_indices].view(np.int64)
                counts = np.bincount(codes)
                yield pa.record_batch(
                    {"prefix": unique_prefixes, "n": counts, "doc_id": min_doc_ids}
                )

        counts = segments.mapInArrow(
            count_prefixes, "prefix long, n long, doc_id long"
        ).groupBy("prefix")
        return counts.agg(F.sum("n").alias("n"), F.min("doc_id").alias("earliest"))

    def _descend(
        self, suffixes: _Suffixes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each level's active suffix indices, their prefix hashes and the skewed subset."""
        active = np.arange(len(suffixes.heads))
        prev_length = 0
        prefixes = np.zeros(len(active), np.uint64)
        for length, skewed_prefixes in self.crowded.items():
            for offset in range(prev_length, length):
                prefixes = (
                    prefixes * GOLDEN_RATIO_64
                    + suffixes.words[suffixes.heads[active] + offset]
                )
            is_skewed = lookup_indices(skewed_prefixes, prefixes) >= 0
            yield active, prefixes, active[is_skewed]
            active = active[is_skewed]
            prefixes = prefixes[is_skewed]
            prev_length = length

    def subtrees(self, suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-skewed prefix hash, and the indices of those with none."""
        subtree_keys = np.empty(len(suffixes.heads), np.uint64)
        levels = list(self._descend(suffixes))
        for active, prefixes, _ in levels:
            subtree_keys[active] = prefixes
        return subtree_keys, levels[-1][2]

    def earliest_for(self, prefixes: np.ndarray) -> np.ndarray | int:
        """Look up each full-depth prefix's minimum doc_id, or `_NO_DOCUMENT` if it isn't skewed."""
        if self.earliest is None:
            return _NO_DOCUMENT
        indices = lookup_indices(self.crowded[self.depth], prefixes)
        return np.append(self.earliest, _NO_DOCUMENT)[indices]
