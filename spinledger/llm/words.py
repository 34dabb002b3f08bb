"""Vectorized word tokenization, with words stored as byte ranges in a shared buffer."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    concat_ranges,
    hash_integers,
    slice_by_budget,
)

# Approximate bytes of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 1 << 21

# Mask n selects the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_LONG_WORD_BYTES = 32


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Byte classes that define word characters. All of them treat a line feed as a delimiter.
NON_SPACE = byte_class(rb"[^ \t-\r]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts backed by a single byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has words `bounds[t]:bounds[t + 1]`.
    Text `t` begins at byte `offsets[t]` and is followed by one separator.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_chars: bytes = NON_SPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of `word_chars`, a `byte_class` table.

        `lower` lowercases ASCII letters only. Null texts have no words.
        """
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b"\n".join([b"", *encoded, b"\n" * 8])
        in_word = np.frombuffer(data.translate(word_chars), bool)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        offsets = sizes_to_offsets([len(text) + 1 for text in encoded]) + 1
        bounds = starts.searchsorted(offsets)
        return cls(data.lower() if lower else data, starts, ends, bounds, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` by text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(float)

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all words by default) as an Arrow binary array."""
        # Build a zero-copy view of the buffer as alternating separators and words.
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        indices = np.arange(len(self.starts)) if indices is None else indices
        return segments.take(2 * indices + 1).cast(pa.binary())

    def eight_bytes(self, offsets: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[offsets]

    def hashes(self) -> np.ndarray:
        """Return a platform-independent unsigned 64-bit hash of each word."""
        sizes = self.ends - self.starts
        prefix = self.eight_bytes(self.starts) & BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = hash_integers(prefix ^ sizes.view(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            bytes_left = sizes[pending] - offset
            chunk = (
                self.eight_bytes(self.starts[pending] + offset)
                & BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = hash_integers(hashes[pending] ^ chunk)
            pending = pending[bytes_left > 8]
        hashes[pending] = self.xxh64(self.starts[pending], self.ends[pending])
        return hashes

    def xxh64(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each byte range."""
        data, hash_fn = self.data, xxhash.xxh64_intdigest
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return np.array(
            [hash_fn(data[start:end], seed) for start, end in spans], np.uint64
        )

    def single_spaced(self) -> TokenizedTexts:
        """Return a copy with separators normalized to a single space after each word."""
        sizes = self.ends - self.starts + 1
        offsets = sizes_to_offsets(sizes)
        data = np.frombuffer(self.data, np.uint8)[concat_ranges(self.starts, sizes)]
        data[offsets[1:] - 1] = ord(" ")
        padded = data.tobytes() + b" " * 8
        return TokenizedTexts(
            padded, offsets[:-1], offsets[1:] - 1, self.bounds, offsets[self.bounds]
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each `size`-word shingle within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a rolling hash of every full window of `size` consecutive word hashes."""
    num_shingles = max(len(hashes) - size + 1, 0)
    shingle_hashes = hashes[:num_shingles].copy()
    for offset in range(1, size):
        shingle_hashes *= GOLDEN_RATIO_64
        shingle_hashes += hashes[offset : offset + num_shingles]
    return shingle_hashes


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `slice_bytes` to limit memory use."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any extra columns."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = list(text_slices(columns[0], slice_bytes)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def word_count(text: Column | str, word_chars: bytes = NON_SPACE) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return make_text_udf(
        lambda texts: pa.array(TokenizedTexts.of(texts, word_chars).counts), "long"
    )(text)


def word_frequencies(
    docs: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts], group: Column
) -> DataFrame:
    """Count the occurrences (`n`) of each hashed `word` per integer `group`."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id in batch["group"].unique():
                texts = batch["text"].filter(pc.equal(batch["group"], group_id))
                hashes = np.hstack(
                    [tokenize(texts[chunk]).hashes() for chunk in text_slices(texts)]
                )
                words, counts = np.unique(hashes.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {
                        "group": pa.repeat(group_id, len(words)),
                        "word": words,
                        "n": counts,
                    }
                )

    keyed_docs = docs.select(group.cast("int").alias("group"), "text")
    partial_counts = keyed_docs.mapInArrow(
        count_batches, "group int, word long, n long"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("n").alias("n"))
