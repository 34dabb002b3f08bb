"""SimHash near-duplicate detection using a self-join on deletion-variant signatures.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs by at most one bit. Each segment is therefore indexed once per bit, with that bit
as a wildcard. Fingerprints that share a variant are joined, and their distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.llm.arrays import (
    factorize,
    lookup_indices,
    concat_ranges,
    find_run_offsets,
    hash_integers,
    slice_by_budget,
)
from spinledger.llm.documents import (
    KEY,
    key_columns,
    unpack_rows,
    pack_row,
    join_doc_results,
)
from spinledger.llm.links import (
    EDGE_SCHEMA,
    min_value_per_component,
    build_spanning_forest,
)
from spinledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    map_groups,
    compute_num_groups,
    pack_shuffle_blocks,
)
from spinledger.llm.words import TokenizedTexts, make_text_udf
from spinledger.operators.joins import join_lookup
from spinledger.workspace import reliable_checkpoint

BITS = 64
HASH_SEED = 42

_SIGNATURE_DTYPE = np.dtype([("tile", "<u8"), ("fingerprint", "<u8")])
_SIGNATURES_PER_GROUP = 1 << 19
_MAX_SKEWED_VALUES = 1 << 20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

# One extra sort of a signature costs about as much as comparing it within a tile of this size.
_SORT_COST = 128


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text's ASCII-lowercased word shingles as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give 0. A
    text shorter than `shingle_words` is a single shingle. Null texts and texts with no words have
    fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts, lower=True).single_spaced()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_word = concat_ranges(words.bounds[:-1], counts)
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    last_word = (
        np.minimum(first_word + shingle_words, words.bounds[1:][doc_indices]) - 1
    )
    hashes = words.xxh64(
        words.starts[first_word], words.ends[last_word], HASH_SEED
    ).astype("<u8")
    bin_offsets = doc_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    sub_bucket_size: int = 2048,
) -> DataFrame:
    """Return the `KEY`, `fingerprint`, `component_id` and `kept` flag for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest doc_id in the connected component, and that row is kept. Null ids sort last, and ties
    are broken by text hash; duplicate rows get the same result. Null texts and texts with no words
    are clustered like any other, and long texts are not truncated. Other columns are ignored, and
    empty input gives empty output. `sub_bucket_size` limits how many fingerprints from one bucket
    are compared in a task, and does not affect the result.
    """
    if not 0 <= max_distance < BITS or shingle_words < 1:
        raise ValueError("max_distance must be 0 to 63, and shingle_words at least 1")
    rows = reliable_checkpoint(
        docs.select(*key_columns(), fingerprint("text", shingle_words).alias("node"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *KEY)
    nodes = reliable_checkpoint(
        rows.groupBy("node").agg(
            F.min(sort_key).alias("value"), F.count("*").alias("copies")
        )
    )

    components = min_value_per_component(
        nodes,
        find_near_duplicate_edges(nodes.select("node"), max_distance, sub_bucket_size),
    )
    duplicate_nodes = nodes.join(components, "node", "left").where(
        "copies > 1 OR least IS NOT NULL"
    )
    representatives = duplicate_nodes.select(
        "node", F.coalesce("least", "value").alias("keeper")
    )
    representative = F.coalesce("keeper", sort_key)
    return join_lookup(rows, representatives, ["node"], "left").select(
        *KEY,
        F.col("node").alias("fingerprint"),
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one full row per `cluster_by_simhash` cluster, even if that row has exact duplicates."""
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    duplicate_keys = reliable_checkpoint(
        clusters.groupBy(*KEY, "kept").count().where("NOT kept OR count > 1")
    )
    flagged_docs = join_doc_results(docs, duplicate_keys, pack_row())
    unique_docs = unpack_rows(flagged_docs.where(F.isnull("kept")))
    if duplicate_keys.where("kept").isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    first_rows = (
        flagged_docs.where("kept").withColumn("place", row_number).where("place = 1")
    )
    return unique_docs.union(unpack_rows(first_rows))


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, sub_bucket_size: int
) -> DataFrame:
    """Return `EDGE_SCHEMA` edges between the distinct fingerprints in the `node` column.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    num_nodes = nodes.count()
    index = _VariantIndex.plan(nodes, num_nodes, max_distance, sub_bucket_size)
    num_groups = compute_num_groups(
        nodes.sparkSession, BITS * num_nodes, _SIGNATURES_PER_GROUP
    )

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for signatures in index.signatures(
                batch["node"].to_numpy().view(np.uint64)
            ):
                yield pack_shuffle_blocks(signatures, signatures["tile"], num_groups)

    def join_signatures(signatures: np.ndarray) -> pa.RecordBatch:
        pairs = (
            _find_verified_pairs(refined, max_distance)
            for refined in _refine_tiles(signatures, max_distance)
        )
        return build_spanning_forest(chain.from_iterable(pairs))

    return map_groups(
        nodes.mapInArrow(partition_signatures, SHUFFLE_BLOCK_SCHEMA),
        _SIGNATURE_DTYPE,
        join_signatures,
        EDGE_SCHEMA,
    )


@dataclass(frozen=True)
class _Segment:
    """A fingerprint bit range, its skewed values (`crowded`) and their sub-bucket counts (`lots`)."""

    bits: range
    crowded: np.ndarray
    lots: np.ndarray

    def buckets(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the variant hash and sub-bucket count for each fingerprint and wildcard bit."""
        wildcards = np.array([1 << bit for bit in self.bits], np.uint64)
        values = fingerprints[:, None] & np.uint64(_bit_mask(self.bits))
        num_salts = np.maximum(
            self._lots_of(values & ~wildcards), self._lots_of(values | wildcards)
        )
        return hash_integers(hash_integers(values | wildcards) + wildcards), num_salts

    def _lots_of(self, values: np.ndarray) -> np.ndarray:
        indices = lookup_indices(self.crowded, values.ravel())
        return np.append(self.lots, 1)[indices].reshape(values.shape)


def _bit_mask(bits: range) -> int:
    return (1 << bits.stop) - (1 << bits.start)


@dataclass(frozen=True)
class _VariantIndex:
    """Maps each single-wildcard variant to its join keys (tiles).

    A bucket holds the fingerprints of two segment values. If either value is skewed, the bucket is
    salted into sub-buckets. Each pair of sub-buckets gets its own tile, so no candidate pair is lost.
    """

    segments: list[_Segment]

    @classmethod
    def plan(
        cls, nodes: DataFrame, num_nodes: int, max_distance: int, sub_bucket_size: int
    ) -> _VariantIndex:
        """Build the index from segment value counts.

        `sub_bucket_size` is increased if necessary to bound the number of skewed values.
        """
        num_segments = max_distance // 2 + 1
        bit_ranges = [
            range(*bounds)
            for bounds in pairwise(
                BITS * i // num_segments for i in range(num_segments + 1)
            )
        ]
        sub_bucket_size = max(
            sub_bucket_size, num_segments * num_nodes // _MAX_SKEWED_VALUES
        )
        masks = (
            np.array([_bit_mask(bits) for bits in bit_ranges], np.uint64)
            .view(np.int64)
            .tolist()
        )
        segment_values = nodes.select(
            F.posexplode(F.array(*(F.col("node").bitwiseAND(m) for m in masks)))
        )
        skewed = (
            segment_values.groupBy("pos", "col")
            .count()
            .where(F.col("count") > sub_bucket_size)
            .toArrow()
        )
        segment_ids, values, counts = (column.to_numpy() for column in skewed.columns)
        values, num_salts = values.view(np.uint64), -(-counts // sub_bucket_size)
        return cls(
            [
                _Segment(
                    bit_ranges[i], values[segment_ids == i], num_salts[segment_ids == i]
                )
                for i in range(num_segments)
            ]
        )

    def signatures(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches with one record per fingerprint for each tile it belongs to."""
        buckets, num_salts = zip(
            *(segment.buckets(fingerprints) for segment in self.segments)
        )
        buckets = np.hstack(buckets).ravel()
        num_salts = np.hstack(num_salts).ravel()
        replicated = np.repeat(fingerprints, BITS)
        salts = (hash_integers(replicated) % num_salts.view(np.uint64)).view(np.int64)
        for chunk in slice_by_budget(num_salts, _SIGNATURES_PER_GROUP):
            salt = np.repeat(salts[chunk], num_salts[chunk])
            other_salt = concat_ranges(0, num_salts[chunk])
            pair_hashes = hash_integers(
                np.maximum(salt, other_salt) << 32 | np.minimum(salt, other_salt)
            )
            records = np.empty(len(pair_hashes), _SIGNATURE_DTYPE)
            records["tile"] = np.repeat(buckets[chunk], num_salts[chunk]) + pair_hashes
            records["fingerprint"] = np.repeat(replicated[chunk], num_salts[chunk])
            yield records


def _refine_tiles(signatures: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Split large tiles so that each near-duplicate pair still shares a tile in some output batch.

    Bucket size grows with the corpus, and the number of pairs grows quadratically. Given `d + 1`
    disjoint interleaved bit masks (combs), a pair within distance `d` matches on at least one. A
    large tile is therefore joined once per mask, with the masked bits added to the join key,
    unless its fingerprints are so similar that splitting would not reduce the cost.
    """
    num_masks = max_distance + 1
    masks = [
        np.uint64(sum(1 << bit for bit in range(offset, BITS, num_masks)))
        for offset in range(num_masks)
    ]
    should_split = _tile_sizes(signatures) > num_masks * _SORT_COST
    oversized = signatures.compress(should_split)
    split_costs = sum(
        _tile_sizes(_split_tiles_by_mask(oversized, mask)) + _SORT_COST
        for mask in masks
    )
    tile_codes, _ = factorize(oversized["tile"])
    is_split_cheaper = (
        np.bincount(tile_codes, split_costs) < np.bincount(tile_codes) ** 2
    )
    should_split[np.flatnonzero(should_split)] = is_split_cheaper[tile_codes]
    yield signatures.compress(~should_split)
    yield from map(
        partial(_split_tiles_by_mask, signatures.compress(should_split)), masks
    )


def _tile_sizes(signatures: np.ndarray) -> np.ndarray:
    tile_codes, _ = factorize(signatures["tile"])
    return np.bincount(tile_codes)[tile_codes]


def _split_tiles_by_mask(signatures: np.ndarray, comb: np.uint64) -> np.ndarray:
    refined = signatures.copy()
    refined["tile"] += hash_integers(refined["fingerprint"] & comb)
    return refined


def _find_verified_pairs(
    signatures: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield pairs within `max_distance` using a sort-merge self-join, one row offset at a time.

    Tiles are ordered by descending size, so the rows left to compare are always a leading slice.
    """
    signatures = signatures.take(signatures["tile"].argsort())
    tile_offsets = find_run_offsets(signatures["tile"])
    order = np.argsort(-np.diff(tile_offsets))
    sizes = np.diff(tile_offsets)[order]
    fingerprints = signatures["fingerprint"][concat_ranges(tile_offsets[order], sizes)]
    tile_ends = np.cumsum(sizes)
    ascending_sizes = sizes[::-1].copy()
    for lag in range(1, sizes.max(initial=1)):
        end = tile_ends[len(sizes) - 1 - ascending_sizes.searchsorted(lag, "right")]
        left = fingerprints[: end - lag]
        right = fingerprints[lag:end]
        matches = np.flatnonzero(np.bitwise_count(left ^ right) <= max_distance)
        yield left[matches].view(np.int64), right[matches].view(np.int64)
