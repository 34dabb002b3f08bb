"""A conditional random field (CRF) that labels each word of a text with its language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinledger.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    factorize,
    lookup_indices,
    concat_ranges,
)
from spinledger.llm.crf import LinearChain
from spinledger.llm.words import BYTE_MASKS, TokenizedTexts, byte_class

_LETTERS = byte_class(rb"[A-Za-z\x80-\xff]")
_NGRAM_BYTES = (1, 2, 3)
_AFFIX_BYTES = (2, 3, 5)
_SLOT_BITS = 17

_TRAINING_STEPS = 48
_RUNS_PER_LANGUAGE = 64
_MAX_RUN_WORDS = 24
_RUNS_PER_SEQUENCE = 4
_WEIGHT_RATE, _TRANSITION_RATE = 0.1, 0.3


def letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters and combining marks, in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\x00-\x7f]+", " ")
    return TokenizedTexts.of(pc.utf8_lower(cleaned), _LETTERS)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of common words, each with a signature of the languages in which it is common."""

    words: np.ndarray
    signatures: np.ndarray

    def signatures_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each word's signature, returning 0 for words not in the lexicon."""
        return np.append(self.signatures, np.uint64(0))[
            lookup_indices(self.words, hashes)
        ]


@dataclass(frozen=True)
class _Features:
    """Hashed feature indices: affix and lexicon features per word, and n-gram features per byte."""

    per_word: np.ndarray
    per_byte: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, word_indices: np.ndarray, signatures: np.ndarray
    ) -> _Features:
        """Extract features for the words at `word_indices`, given their lexicon signatures."""
        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        sizes = ends - starts
        prefixes = words.eight_bytes(starts)
        affixes = []
        for length in (np.minimum(sizes, length) for length in _AFFIX_BYTES):
            suffixes = words.eight_bytes(ends - length)
            affixes += [prefixes & BYTE_MASKS[length], suffixes & BYTE_MASKS[length]]
        positions = concat_ranges(starts, sizes)
        window_sizes = np.minimum(np.repeat(ends, sizes) - positions, 8)
        windows = words.eight_bytes(positions) & BYTE_MASKS[window_sizes]
        ngrams = [windows & BYTE_MASKS[length] for length in _NGRAM_BYTES]
        return cls(
            _slots([signatures, *affixes], len(ngrams)), _slots(ngrams, 0), sizes
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights into emission scores of shape (n_languages, n_words)."""
        byte_scores = sum(weights.take(slots, axis=0) for slots in self.per_byte)
        word_scores = sum(weights.take(slots, axis=0) for slots in self.per_word)
        return (
            word_scores
            + np.add.reduceat(byte_scores, sizes_to_offsets(self.sizes)[:-1])
        ).T

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and the sum of the word errors for each."""
        word_indices = np.arange(len(self.sizes))
        byte_to_word = np.repeat(word_indices, self.sizes)
        feature_to_word = np.append(
            np.tile(word_indices, len(self.per_word)),
            np.tile(byte_to_word, len(self.per_byte)),
        )
        slots = np.append(self.per_word, self.per_byte)
        codes, first_indices = factorize(slots)
        return slots[first_indices], np.column_stack(
            [np.bincount(codes, row[feature_to_word]) for row in errors]
        )


def _slots(feature_groups: list[np.ndarray], first_group_id: int) -> np.ndarray:
    slots = np.stack(feature_groups)
    slots ^= (
        np.arange(
            first_group_id, first_group_id + len(feature_groups), dtype=np.uint64
        )[:, None]
        << 56
    )
    slots *= GOLDEN_RATIO_64
    slots >>= 64 - _SLOT_BITS
    return slots.view(np.int64)


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF with per-language weights for hashed word features and a language transition matrix."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        excerpts: pa.Array,
        labels: np.ndarray,
        n_languages: int,
        lexicon: Lexicon,
        seed: int,
    ) -> LanguageTagger:
        """Maximise the conditional likelihood of code-switched sequences using AdaGrad.

        Excerpts are monolingual, so training sequences are built by concatenating runs of words
        sampled from them.
        """
        weights = np.zeros((1 << _SLOT_BITS, n_languages), np.float32)
        transitions = np.zeros((n_languages, n_languages))
        weight_sq_grad_sum = np.ones_like(weights)
        transition_sq_grad_sum = np.ones_like(transitions)
        words = letter_words(excerpts)
        rng = np.random.default_rng(seed)
        signatures = lexicon.signatures_of(words.hashes())
        for _ in range(_TRAINING_STEPS if len(signatures) else 0):
            n_runs = _RUNS_PER_LANGUAGE * n_languages
            word_indices, word_labels, is_start = _sample_mixed_sequences(
                words, labels, n_runs, rng
            )
            features = _Features.of(words, word_indices, signatures[word_indices])
            chain = LinearChain.of(features.scores(weights), transitions, is_start)
            one_hot = np.eye(n_languages)[:, word_labels]

            slots, gradient = features.gradient(one_hot - chain.marginals())
            weight_sq_grad_sum[slots] += gradient**2
            weights[slots] += (
                _WEIGHT_RATE * gradient / np.sqrt(weight_sq_grad_sum[slots])
            )

            observed_transitions = (one_hot[:, :-1] * ~is_start[1:]) @ one_hot[:, 1:].T
            gradient = observed_transitions - chain.expected_transitions()
            transition_sq_grad_sum += gradient**2
            transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_sq_grad_sum)
        return cls(lexicon, weights, transitions)

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability of each language (rows) per word (columns), given the full text."""
        hashes = words.hashes()
        codes, first_indices = factorize(hashes)
        features = _Features.of(
            words, first_indices, self.lexicon.signatures_of(hashes[first_indices])
        )
        is_start = np.zeros(len(codes) + 1, bool)
        is_start[words.bounds] = True
        scores = features.scores(self.weights).take(codes, axis=1)
        return LinearChain.of(scores, self.transitions, is_start[:-1]).marginals()


def _sample_mixed_sequences(
    words: TokenizedTexts, labels: np.ndarray, n_runs: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample language-balanced word runs. Return word indices, labels and a sequence-start mask."""
    nonempty_indices = np.flatnonzero(words.counts)
    sample_weights = 1 / np.bincount(labels[nonempty_indices])[labels[nonempty_indices]]
    text_indices = rng.choice(
        nonempty_indices, n_runs, p=sample_weights / sample_weights.sum()
    )
    word_counts = words.counts[text_indices]
    run_lengths = np.minimum(rng.integers(1, _MAX_RUN_WORDS + 1, n_runs), word_counts)
    starts = words.bounds[text_indices] + rng.integers(0, word_counts - run_lengths + 1)
    is_start = np.zeros(run_lengths.sum(), bool)
    is_start[sizes_to_offsets(run_lengths)[:-1:_RUNS_PER_SEQUENCE]] = True
    return (
        concat_ranges(starts, run_lengths),
        np.repeat(labels[text_indices], run_lengths),
        is_start,
    )
