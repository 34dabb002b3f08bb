"""Score document quality with regularised quadratic discriminant analysis on full-text statistics.

Each class is a Gaussian with its own covariance, shrunk towards the pooled covariance and
towards the diagonal (Friedman, "Regularized Discriminant Analysis", 1989).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import matrix_to_list_array, find_run_offsets
from spinledger.llm.words import (
    TokenizedTexts,
    byte_class,
    hash_shingles,
    make_text_udf,
)
from spinledger.workspace import reliable_checkpoint

_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "stops": byte_class(rb"[.,;:]"),
    "symbols": byte_class(rb"[!#-&*+/<-@\[-`{-~]"),
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    *_BYTE_CLASSES,
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
)
_NUM_STATISTICS = len(STATISTICS)
_LINE = byte_class(rb"[^\n]")
_MIN_VARIANCE = 1e-6


def text_statistics(text: Column | str) -> Column:
    """Compute a text's `STATISTICS` as an array column. Null is treated as an empty string.

    Sizes are log-transformed and ratios are arcsine-square-root transformed, which brings both
    closer to a normal distribution.
    """
    return make_text_udf(_compute_statistics, "array<double>")(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    lines = TokenizedTexts.of(texts, _LINE)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    word_counts = words.counts
    word_bytes = words.sums(word_lengths)
    trigrams, trigram_text_indices = words.shingles(3)
    repeated_words, max_word_repeats = _count_repeats(hashes, words.owners, len(texts))
    repeated_trigrams, _ = _count_repeats(
        hash_shingles(hashes, 3)[trigrams], trigram_text_indices, len(texts)
    )
    repeated_lines, _ = _count_repeats(lines.hashes(), lines.owners, len(texts))
    columns = [
        np.log1p(word_counts),
        np.log1p(word_bytes / np.maximum(word_counts, 1)),
        np.log1p(word_counts / np.maximum(lines.counts, 1)),
        *(
            _arcsine_ratio(_count_bytes(words, class_table), word_bytes)
            for class_table in _BYTE_CLASSES.values()
        ),
        _arcsine_ratio(words.sums(word_lengths <= 3), word_counts),
        _arcsine_ratio(repeated_words, word_counts),
        _arcsine_ratio(max_word_repeats, word_counts),
        _arcsine_ratio(repeated_trigrams, word_counts),
        _arcsine_ratio(repeated_lines, lines.counts),
    ]
    return matrix_to_list_array(np.column_stack(columns))


def _arcsine_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))


def _count_bytes(words: TokenizedTexts, class_table: bytes) -> np.ndarray:
    match_positions = np.flatnonzero(
        np.frombuffer(words.data.translate(class_table), bool)
    )
    return np.diff(match_positions.searchsorted(words.offsets))


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total repeats and maximum repeats per item, excluding first occurrences."""
    index_bits = max(n_texts.bit_length(), 1)
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    repeats = keys[1:][keys[1:] == keys[:-1]]
    text_indices = (repeats >> (64 - index_bits)).astype(np.int64)
    run_offsets = find_run_offsets(repeats)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices[run_offsets[:-1]], np.diff(run_offsets))
    return np.bincount(text_indices, minlength=n_texts), max_repeats


@dataclass(frozen=True)
class Gaussian:
    """A prior-weighted class density. `whitening` is the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Gaussian:
        """Build a Gaussian, factorising the covariance once for reuse in scoring."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """Class densities of low-quality (label 0) and high-quality (label 1) documents."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
    ) -> Discriminant:
        """Fit the model from the moments of `statistics`, summed over all rows per `label` (0 or 1).

        `pooling` is the weight of the pooled covariance, and `shrinkage` is the weight of the
        overall variances. Small classes are shrunk more towards the pooled covariance. If a class
        has no rows, both get the same density, and every score is the smoothed prior of label 1.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise ValueError("pooling and shrinkage must lie between 0 and 1")
        moments = _compute_class_moments(examples)
        total_count, overall_mean, overall_scatter = _centre_moments(
            moments.sum(axis=0)
        )
        class_stats = [_centre_moments(class_moments) for class_moments in moments]
        pooled_cov = sum(scatter for _, _, scatter in class_stats) / max(total_count, 1)
        variances = overall_scatter.diagonal() / max(total_count, 1)

        def fit_gaussian(
            count: float, mean: np.ndarray, scatter: np.ndarray
        ) -> Gaussian:
            class_cov = (scatter + _NUM_STATISTICS * pooled_cov) / (
                count + _NUM_STATISTICS
            )
            blended_cov = (1 - shrinkage) * (
                (1 - pooling) * class_cov + pooling * pooled_cov
            )
            covariance = blended_cov + np.diag(shrinkage * variances + _MIN_VARIANCE)
            prior = (count + 1) / (total_count + 2)
            return Gaussian.of(mean if count else overall_mean, covariance, prior)

        return cls(*(fit_gaussian(*stats) for stats in class_stats))

    def score(self, statistics: Column | str) -> Column:
        """Return the posterior probability of label 1, given a `text_statistics` column."""

        def compute_posterior(rows: pa.Array) -> pa.Array:
            features = _to_feature_matrix(rows)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return F.arrow_udf(compute_posterior, "double")(statistics)


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per label, giving counts, sums and cross-products."""
    shape = (2, _NUM_STATISTICS + 1, _NUM_STATISTICS + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = np.column_stack(
                [np.ones(len(batch)), _to_feature_matrix(batch["statistics"])]
            )
            for label in (0, 1):
                class_features = features[batch["label"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    examples = examples.select("statistics", "label")
    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, value double")
    moments = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = value
    return moments


def _centre_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    count = moments[0, 0]
    mean = moments[0, 1:] / max(count, 1)
    return count, mean, moments[1:, 1:] - count * np.outer(mean, mean)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels.quality` and return `doc_id` and a `score` in [0, 1] for each row of `docs`.

    Scores use only the text, without truncation. Null and empty texts score 0 and are excluded
    from training. Labels other than 0 and 1, or with a null id, are ignored. Labels are
    deduplicated, and conflicting labels count towards both classes. Without labels, non-empty
    texts score 0.5. Duplicate rows get the same score. Other columns are ignored. Empty input
    produces empty output.
    """
    features = reliable_checkpoint(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    has_words = F.col("statistics")[STATISTICS.index("log_words")] > 0
    valid_labels = labels.select("doc_id", F.col("quality").alias("label")).where(
        "label IN (0, 1)"
    )
    model = Discriminant.fit(
        features.where(has_words).join(
            reliable_checkpoint(valid_labels.distinct()), "doc_id"
        )
    )
    score = F.when(has_words, model.score("statistics")).otherwise(0.0)
    return features.select("doc_id", score.alias("score"))
