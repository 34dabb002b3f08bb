"""Detect benchmark passages in a corpus using a set-similarity join with prefix filtering.

A passage is the set of its word shingles, each paired with its offset. Containment is the fraction
of that set found in a document window of the same size. For a threshold `t` and a set of size `n`,
a matching window contains at least one of any `n - ceil(t * n) + 1` shingles (Chaudhuri et al.,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Only that many shingles per
passage are therefore joined with the corpus, choosing those with the lowest corpus frequency. The
join key is a 64-bit hash, but containment is verified on the actual words, so hash collisions
cannot cause false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinledger.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    matrix_to_list_array,
)
from spinledger.llm.documents import (
    KEY,
    KEY_SCHEMA,
    key_columns,
    unpack_rows,
    pack_row,
    join_doc_results,
)
from spinledger.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_shingles,
    text_slices,
    word_count,
)
from spinledger.operators.joins import join_lookup
from spinledger.workspace import reliable_checkpoint

_MAX_BLOOM_BLOCKS = 1 << 22


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for benchmark leaks.

    Each window of `window_words` consecutive words in an item is a passage, and a shorter item is
    a single passage. A `min_containment` of 1 requires an exact match. Lower values allow word
    substitutions as long as that fraction of the shingles still matches at the same offsets.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "sizes must be at least 1, and min_containment above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each passage match: `KEY`, word range `start` to `end`, `containment` and `item_ids`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
    texts and texts without words never match. `item_ids` lists the items containing the passage as
    distinct strings; an item with a null id is matched but not listed. The benchmark can be any size.
    """
    passages = reliable_checkpoint(_extract_passages(benchmark, matching))
    prefixes = reliable_checkpoint(_select_prefix_shingles(docs, passages, matching))
    hits = _ShingleBloomFilter.of(prefixes).scan(
        docs.select(*key_columns(), "text"),
        partial(_add_context, matching=matching),
        f"{KEY_SCHEMA}, shingle long, position long, before long, context array<binary>",
    )

    length = F.size("words")
    window_offset = F.col("before") - F.col("offset")
    is_long_enough = F.size("context") >= length
    in_bounds = (window_offset >= 0) & (window_offset + length <= F.size("context"))
    candidates = join_lookup(hits, prefixes, ["shingle"]).where(
        is_long_enough & in_bounds
    )

    window = F.slice(
        "context", F.greatest(window_offset, F.lit(0)).cast("int") + 1, length
    )
    n_shingles = F.col("n_shingles")
    overlap = _count_aligned_shingles(window)
    start = F.col("position") - F.col("offset")
    verified = candidates.where(
        overlap >= _min_matching_shingles(n_shingles, matching)
    ).select(
        *KEY,
        start.alias("start"),
        (start + length).alias("end"),
        (overlap / n_shingles).alias("containment"),
        "item_ids",
    )
    return verified.distinct()


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` and `item_ids` for each row of `docs`.

    `n_hit` counts the words covered by `find_leaks` matches, and `item_ids` is sorted as strings.
    Rows with null or duplicate ids are each evaluated on their own full text, regardless of length.
    A null text has zero words. Other columns are ignored. An empty corpus returns no rows, and an
    empty benchmark produces no hits.
    """
    hit_positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    leak_stats = (
        find_leaks(docs, benchmark, matching)
        .groupBy(*KEY)
        .agg(
            F.size(F.array_distinct(hit_positions)).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    n_words = word_count("text", ALPHANUMERIC).alias("n_words")
    return join_doc_results(docs, leak_stats, "doc_id", n_words).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows matched by `find_leaks`, preserving all columns, duplicates and null texts."""
    leak_counts = find_leaks(docs, benchmark, matching).groupBy(*KEY).count()
    return unpack_rows(
        join_doc_results(docs, leak_counts, pack_row()).where(F.isnull("count"))
    )


def _min_matching_shingles(n_shingles: Column, matching: MatchConfig) -> Column:
    """Return how many passage shingles a window must match. The epsilon absorbs rounding error."""
    return F.greatest(F.ceil(n_shingles * matching.min_containment - 1e-9), F.lit(1))


def _count_aligned_shingles(window: Column) -> Column:
    """Count the shingles of a passage's `words` that match `window` exactly at the same offset."""
    shingle_size = F.col("shingle_words").cast("int")
    n_shingles = F.col("n_shingles")

    def matches_at(start: Column) -> Column:
        return F.slice(window, start, shingle_size) == F.slice(
            "words", start, shingle_size
        )

    n_matches = F.size(F.filter(F.sequence(F.lit(1), n_shingles), matches_at))
    return F.when(window == F.col("words"), n_shingles).otherwise(n_matches)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)


def _to_word_lists(
    words: TokenizedTexts, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return to_list_array(
        words.spelled(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
    )


def _extract_passages(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return distinct passages with `words`, hashed `shingles`, `shingle_words` and `item_ids`."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        ):
            words = _tokenize(batch["text"])
            hashes = words.hashes()
            lengths = np.minimum(words.counts, matching.window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                shingle_size = min(matching.shingle_words, length)
                starts, row_indices = words.shingles(length)
                length_mask = lengths[row_indices] == length
                shingle_indices = starts[length_mask, None] + np.arange(
                    length - shingle_size + 1
                )
                shingles = hash_shingles(hashes, shingle_size).view(np.int64)[
                    shingle_indices
                ]
                sizes = np.full(len(shingle_indices), length)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(row_indices[length_mask]),
                        "words": _to_word_lists(words, starts[length_mask], sizes),
                        "shingle_words": np.full(len(shingle_indices), shingle_size),
                        "shingles": matrix_to_list_array(shingles),
                    }
                )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    schema = (
        "item_id string, words array<binary>, shingle_words long, shingles array<long>"
    )
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    return (
        items.mapInArrow(split_into_passages, schema)
        .groupBy("words", "shingle_words", "shingles")
        .agg(item_ids)
    )


def _select_prefix_shingles(
    docs: DataFrame, passages: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each passage's rarest shingles as its prefix, one row per `shingle` and `offset`."""
    exploded = F.posexplode("shingles").alias("offset", "shingle")
    passage_shingles = passages.select(
        "*", F.size("shingles").alias("n_shingles"), exploded
    ).drop("shingles")
    counts = _ShingleBloomFilter.of(passage_shingles).scan(
        docs.select("text"), _count_hits, "shingle long, n long"
    )
    corpus_counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    frequency_window = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("n"), "shingle", "offset"
    )
    n_shingles = F.col("n_shingles")
    return (
        join_lookup(passage_shingles, corpus_counts, ["shingle"], "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(
            F.col("rank")
            <= n_shingles - _min_matching_shingles(n_shingles, matching) + 1
        )
        .drop("n", "rank")
    )


@dataclass(frozen=True)
class _ShingleHits:
    """Shingles of one size in a text batch. `firsts` indexes those that passed the Bloom filter."""

    batch: pa.RecordBatch
    words: TokenizedTexts
    size: int
    shingles: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray


def _count_hits(hits: _ShingleHits) -> pa.RecordBatch:
    shingles, counts = np.unique(hits.shingles[hits.firsts], return_counts=True)
    return pa.record_batch({"shingle": shingles, "n": counts})


def _add_context(hits: _ShingleHits, matching: MatchConfig) -> pa.RecordBatch:
    """Return each hit with its surrounding words, limited by passage length and text boundaries.

    A shingle shorter than `shingle_words` is a complete passage, so it needs no extra context.
    """
    radius = (
        matching.window_words - hits.size if hits.size == matching.shingle_words else 0
    )
    text_start = hits.words.bounds[hits.owners]
    text_end = hits.words.bounds[hits.owners + 1]
    start = np.maximum(hits.firsts - radius, text_start)
    sizes = np.minimum(hits.firsts + hits.size + radius, text_end) - start
    return pa.record_batch(
        {name: hits.batch[name].take(hits.owners) for name in KEY}
        | {
            "shingle": hits.shingles[hits.firsts],
            "position": hits.firsts - text_start,
            "before": hits.firsts - start,
            "context": _to_word_lists(hits.words, start, sizes),
        }
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter (at most 32 MB) that drops most non-matching shingles before a join.

    The upper 32 hash bits select a 64-bit block, and three groups of low bits select bits within it.
    """

    cells: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, df: DataFrame) -> _ShingleBloomFilter:
        """Build a filter from the `shingle` column."""
        count, sizes = df.select(F.count("*"), F.collect_set("shingle_words")).first()
        blocks = np.zeros(min(2 << count.bit_length(), _MAX_BLOOM_BLOCKS), np.int64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))" for n in (0, 6, 12)
        )
        block_index = F.shiftright("shingle", 32).bitwiseAND(len(blocks) - 1)
        block_masks = (
            df.groupBy(block_index).agg(F.bit_or(F.expr(bitmask_sql))).toArrow()
        )
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(blocks, sorted(sizes))

    def _passing(self, shingles: np.ndarray) -> np.ndarray:
        blocks = self.cells.take(shingles >> 32 & len(self.cells) - 1)
        candidates = np.flatnonzero(blocks >> (shingles & 63) & 1)
        for shift in (6, 12):
            candidates = candidates[
                blocks[candidates] >> (shingles[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    def scan(
        self,
        docs: DataFrame,
        emit: Callable[[_ShingleHits], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Scan all texts and convert the shingles that pass the filter to rows using `emit`."""

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                batch[chunk]
                for batch in batches
                for chunk in text_slices(batch["text"])
            ):
                words = _tokenize(batch["text"])
                hashes = words.hashes()
                for size in self.sizes:
                    shingles = hash_shingles(hashes, size).view(np.int64)
                    starts = self._passing(shingles)
                    row_indices = words.bounds.searchsorted(starts, "right") - 1
                    in_bounds = starts + size <= words.bounds[row_indices + 1]
                    yield emit(
                        _ShingleHits(
                            batch,
                            words,
                            size,
                            shingles,
                            starts[in_bounds],
                            row_indices[in_bounds],
                        )
                    )

        return docs.mapInArrow(scan_batches, schema)
