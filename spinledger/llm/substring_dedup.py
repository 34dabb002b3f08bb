"""Remove substrings that occur in an earlier document, using prefix-partitioned suffix trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    concat_ranges,
    to_struct_array,
)
from spinledger.llm.documents import KEY, unpack_rows, pack_row, join_doc_results
from spinledger.llm.repeat_screen import find_candidate_windows
from spinledger.llm.suffix_tree import SEGMENT_SCHEMA, find_repeated_spans
from spinledger.llm.words import TokenizedTexts, make_text_udf, text_slices
from spinledger.operators.frames import with_columns_computed_once
from spinledger.workspace import checkpoint_and_release_shuffles


def find_duplicate_spans(
    docs: DataFrame, window_words: int = 13, suffixes_per_group: int = 1 << 19
) -> DataFrame:
    """Return the `starts` and `ends` of the maximal duplicate word spans for each `KEY` with any.

    Text is split on ASCII whitespace and compared without normalization. A word is a duplicate if
    it falls within `window_words` consecutive words that also occur in a document with a smaller
    doc_id. Repeats within a document or between rows with the same id therefore don't count, and
    rows with a null id are excluded. `suffixes_per_group` sets how many suffixes a task holds in
    memory at once, and does not affect the result.

    Most suffixes in a corpus are shallow leaves. A prefilter with no false negatives prunes them
    before the tree is built.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    docs = docs.select("doc_id", "text").where(F.isnotnull("doc_id"))
    candidates = checkpoint_and_release_shuffles(
        find_candidate_windows(docs, window_words)
    )
    candidate_docs = join_doc_results(docs, candidates, "text", how="inner")
    segments = candidate_docs.select("key.*", "text", "starts", "ends").mapInArrow(
        partial(_extract_segments, window_words=window_words), SEGMENT_SCHEMA
    )
    return checkpoint_and_release_shuffles(
        find_repeated_spans(
            checkpoint_and_release_shuffles(segments), window_words, suffixes_per_group
        )
    )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        words = TokenizedTexts.of(batch["text"])
        doc_indices, starts, ends = _flatten_spans(batch["starts"], batch["ends"])
        sizes = ends - starts + window_words - 1
        hashes = words.hashes()[
            concat_ranges(words.bounds[doc_indices] + starts, sizes)
        ]
        yield pa.record_batch(
            {name: batch[name].take(doc_indices) for name in KEY}
            | {"start": starts, "n_suffixes": ends - starts}
            | {"words": to_binary_array(hashes, sizes_to_offsets(sizes))}
        )


def _flatten_spans(
    starts: pa.Array, ends: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_indices = np.repeat(
        np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy()
    )
    return doc_indices, starts.flatten().to_numpy(), ends.flatten().to_numpy()


def _with_deduplicated_text(docs: DataFrame, window_words: int) -> DataFrame:
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    docs_with_spans = join_doc_results(
        docs, find_duplicate_spans(docs, window_words), pack_row()
    )
    return docs_with_spans.select(
        "row", remove_spans_udf("row.text", "starts", "ends").alias("cut")
    )


def _remove_spans(
    texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array
) -> pa.Array:
    """Remove each span and its trailing whitespace."""
    words = TokenizedTexts.of(texts)
    doc_indices, starts, ends = _flatten_spans(span_starts, span_ends)
    text_ends = words.offsets[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[
        words.bounds[doc_indices] + ends
    ]
    fragment_starts = np.sort(
        np.append(
            words.offsets[:-1], np.minimum(next_word_starts, text_ends[doc_indices])
        )
    )
    fragment_ends = np.sort(
        np.append(text_ends, words.starts[words.bounds[doc_indices] + starts])
    )
    byte_ranges = zip(fragment_starts.tolist(), fragment_ends.tolist(), strict=True)
    fragments = [words.data[start:end] for start, end in byte_ranges]
    doc_offsets = sizes_to_offsets(
        np.bincount(doc_indices, minlength=len(texts)) + 1
    ).tolist()
    deduped_texts = [
        b"".join(fragments[doc_offsets[i] : doc_offsets[i + 1]])
        for i in range(len(texts))
    ]
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return to_struct_array(
        text=pa.array(deduped_texts, pa.binary(), mask=null_mask).view(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
    )


def remove_duplicate_spans(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each row of `docs`.

    Returns `doc_id`, the deduplicated `text`, `n_words` and `n_removed`. Long texts are searched
    in full. Whitespace in the remaining text is preserved, and null and empty texts are unchanged.
    Duplicate rows get the same result. Other columns are ignored, and empty input gives empty
    output.
    """
    return _with_deduplicated_text(docs.select("doc_id", "text"), window_words).select(
        "row.doc_id", "cut.*"
    )


def deduplicate_substrings(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Deduplicate texts as in `remove_duplicate_spans`, dropping rows whose words are all removed.

    If present, `n_chars` is recomputed for shortened texts. Other columns are unchanged.
    """
    text = F.col("cut.text")
    is_shortened = F.col("cut.n_removed") > 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_shortened, length).otherwise(
            F.col("row.n_chars")
        )
    rows = with_columns_computed_once(
        _with_deduplicated_text(docs, window_words), {"cut": F.col("cut")}
    )
    should_keep = ~is_shortened | (F.col("cut.n_removed") < F.col("cut.n_words"))
    return unpack_rows(rows.where(should_keep), **updates)
