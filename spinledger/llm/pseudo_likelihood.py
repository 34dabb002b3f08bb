"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context:

    P(word | context) = P(class of the word | context) * P(word | its class)

A `WindowNetwork` predicts the first factor over classes of words with similar frequency. The second
comes from exact corpus word counts. Both are learnt from the whole corpus. Text is tokenized on
ASCII whitespace, and only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import to_list_array, matrix_to_list_array
from spinledger.llm.window_network import WindowNetwork
from spinledger.llm.words import TokenizedTexts, text_slices, word_frequencies
from spinledger.workspace import reliable_checkpoint, checkpoint_and_release_shuffles

# Texts are hashed into 16 batches, and the per-task networks are averaged at these batch boundaries.
# Averaging is more frequent early in training, when the networks are most likely to diverge.
_AVERAGE_AFTER_BATCHES = (0, 1, 4, 16)


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    The context window is `reach` words on each side. The `embedded_words` most frequent words have
    their own embeddings, and the rest share their class's embedding. Tasks keep counts for at most
    `held_words` words in memory; counts for rarer words are joined from a DataFrame.
    """

    reach: int = 2
    embedding: int = 8
    hidden: int = 32
    classes: int = 32
    embedded_words: int = 2048
    held_words: int = 1 << 19
    epochs: int = 1
    batch_words: int = 2048
    rate: float = 0.01
    seed: int = 0


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts, lower=True)


@dataclass(frozen=True)
class CommonWords:
    """Vocabulary of common words by descending count. Each array's last entry covers rare words.

    Rare and unseen words form the last class. Within it, a word's weight is its count plus one
    (add-one smoothing), and `log_shares` holds the log probability of one unit of weight.
    """

    index: pd.Index
    classes: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray
    priors: np.ndarray

    @classmethod
    def of(
        cls, word_counts: pa.Table, rare_weight: int, config: TrainingConfig
    ) -> CommonWords:
        """Bin words into classes of similar total count, so the most frequent get their own class."""
        word_counts = word_counts.sort_by([("n", "descending"), ("word", "ascending")])
        weights = word_counts["n"].to_numpy()
        preceding_mass = (np.cumsum(weights) - weights) / max(weights.sum(), 1)
        bin_ids = (preceding_mass * (config.classes - 1)).astype(int)
        unique_bins, classes = np.unique(bin_ids, return_inverse=True)
        classes = np.append(classes, len(unique_bins))
        class_totals = np.bincount(classes, np.append(weights, rare_weight))
        # Symbol 0 is reserved for padding at text boundaries.
        symbols = 1 + classes
        n_embedded = min(config.embedded_words, len(weights))
        symbols[:n_embedded] = 1 + len(class_totals) + np.arange(n_embedded)
        return cls(
            pd.Index(word_counts["word"].to_numpy().view(np.uint64)),
            classes.astype(np.int32),
            symbols.astype(np.int32),
            np.log(np.append(weights, 1) / class_totals[classes]),
            class_totals / class_totals.sum(),
        )

    def contexts(
        self, words: TokenizedTexts, vocab_indices: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return one row of context symbols per word, excluding the word itself."""
        positions = np.arange(len(vocab_indices)) + radius * (words.owners + 1)
        padded = np.zeros(
            len(vocab_indices) + radius * (len(words.counts) + 1), np.int32
        )
        padded[positions] = self.symbols[vocab_indices]
        return np.column_stack(
            [
                padded[positions + offset]
                for offset in range(-radius, radius + 1)
                if offset
            ]
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A network, an in-memory vocabulary and a DataFrame of each rare `word` and its count `n`."""

    training: TrainingConfig
    network: WindowNetwork
    common: CommonWords
    rare: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> MaskedLanguageModel:
        """Train on every word of every text, including duplicate rows. The corpus may be empty.

        Each task trains a replica of the network on its partition, and Spark averages their
        parameters. The model therefore depends slightly on how the corpus is partitioned.
        """
        vocab, rare_counts = _build_vocabulary(docs, config)
        network = WindowNetwork.initial(
            int(vocab.symbols.max()) + 1,
            2 * config.reach,
            config.embedding,
            config.hidden,
            vocab.priors,
            config.seed,
        )
        for epoch in range(config.epochs):
            batch_id = F.pmod(
                F.hash(F.lit(config.seed + epoch), "text"), _AVERAGE_AFTER_BATCHES[-1]
            )
            for start, end in pairwise(_AVERAGE_AFTER_BATCHES):
                texts = docs.select("text").where(batch_id.isin(*range(start, end)))
                network = _train_and_average(texts, network, vocab, config)
        return cls(config, network, vocab, rare_counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each row of `docs`.

        `log_likelihood` sums the natural log probabilities of all words, without truncation. Null
        texts and texts without words get 0 and a null perplexity. Rows with null or duplicate ids
        are scored independently. Other columns are ignored. Empty input produces empty output.
        """
        scored = _score_common_words(docs, self.network, self.common, self.training)
        scored = reliable_checkpoint(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = scored.select("row", F.explode("rare_words").alias("word"))
        rare_with_counts = rare_words.join(self.rare, "word")
        corrections = rare_with_counts.groupBy("row").agg(
            F.sum(F.log1p("n")).alias("gain")
        )
        log_likelihood = F.col("known") + F.zeroifnull("gain")
        return (
            scored.drop("rare_words")
            .join(corrections, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                log_likelihood.alias("log_likelihood"),
                F.exp(-F.try_divide(log_likelihood, F.col("n_tokens"))).alias(
                    "perplexity"
                ),
            )
        )


def _build_vocabulary(
    docs: DataFrame, config: TrainingConfig
) -> tuple[CommonWords, DataFrame]:
    """Split words into common and rare at the lowest count with at most `held_words` words above it.

    Words that occur once are always rare, so the network learns how often to expect unseen words.
    """
    word_counts = checkpoint_and_release_shuffles(
        word_frequencies(docs, _tokenize, F.lit(0)).drop("group")
    )
    # Safe to collect: distinct counts sum to at most the corpus size, so there are fewer than
    # sqrt(2 * total words) of them.
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    frequencies = histogram["n"].to_numpy()
    n_words = histogram["count"].to_numpy()
    is_rare = (np.cumsum(n_words) > config.held_words) | (frequencies == 1)
    rare_filter = F.col("n") <= int(frequencies[is_rare].max(initial=0))
    rare_weight = 1 + int((frequencies + 1)[is_rare] @ n_words[is_rare])
    return CommonWords.of(
        word_counts.where(~rare_filter).toArrow(), rare_weight, config
    ), word_counts.where(rare_filter)


def _train_and_average(
    texts: DataFrame, network: WindowNetwork, vocab: CommonWords, config: TrainingConfig
) -> WindowNetwork:
    """Train one replica per partition and average the parameters, weighted by word count."""

    def iter_minibatches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(config.seed)
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                words = _tokenize(batch["text"][text_slice])
                vocab_indices = vocab.index.get_indexer(words.hashes())
                contexts = vocab.contexts(words, vocab_indices, config.reach)
                classes = vocab.classes[vocab_indices]
                order = rng.permutation(len(vocab_indices))
                for start in range(0, len(order), config.batch_words):
                    word_indices = order[start : start + config.batch_words]
                    yield contexts.take(word_indices, axis=0), classes[word_indices]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_words = network.trained(iter_minibatches(batches), config.rate)
        if n_words:
            parameters = matrix_to_list_array(replica.parameters[None])
            yield pa.record_batch({"seen": [float(n_words)], "parameters": parameters})

    replicas = texts.mapInArrow(train_partition, "seen double, parameters array<float>")
    weighted_mean = F.sum(F.col("col") * F.col("seen")) / F.sum("seen")
    means = (
        replicas.select("seen", F.posexplode("parameters"))
        .groupBy("pos")
        .agg(weighted_mean)
        .toArrow()
    )
    parameters = network.parameters.copy()
    parameters[means[0].to_numpy()] = means[1].to_numpy()
    return replace(network, parameters=parameters)


def _score_common_words(
    docs: DataFrame, network: WindowNetwork, vocab: CommonWords, config: TrainingConfig
) -> DataFrame:
    """Compute each text's partial log-likelihood (`known`), without the counts of its `rare_words`."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[text_slice]
            for batch in batches
            for text_slice in text_slices(batch["text"])
        ):
            words = _tokenize(batch["text"])
            hashes = words.hashes()
            vocab_indices = vocab.index.get_indexer(hashes)
            contexts = vocab.contexts(words, vocab_indices, config.reach)
            classes = vocab.classes[vocab_indices]
            scores = vocab.log_shares[vocab_indices]
            for start in range(0, len(vocab_indices), config.batch_words):
                word_slice = slice(start, start + config.batch_words)
                scores[word_slice] += network.log_probabilities(
                    contexts[word_slice], classes[word_slice]
                )
            rare_indices = np.flatnonzero(vocab_indices < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.counts,
                    "known": words.sums(scores),
                    "rare_words": to_list_array(
                        hashes[rare_indices].view(np.int64),
                        rare_indices.searchsorted(words.bounds),
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, known double, rare_words array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, schema
    )
