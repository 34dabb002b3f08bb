"""Predefined corpus jobs. Each applies one operator to full tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinledger.llm.decontamination import MatchConfig, compute_contamination
from spinledger.llm.embedding_dedup import SearchConfig, cluster_embeddings
from spinledger.llm.language_id import LanguageModel, identify_languages
from spinledger.llm.mixing import Source, plan_mix
from spinledger.llm.pseudo_likelihood import MaskedLanguageModel
from spinledger.llm.quality import score_quality
from spinledger.llm.simhash import cluster_by_simhash
from spinledger.llm.substring_dedup import remove_duplicate_spans
from spinledger.llm.token_counts import Vocabulary, count_tokens
from spinledger.llm.warc import (
    ORIGINAL_PAGE_FIELD,
    PAGE_FIELD,
    read_archives,
    write_archives,
)
from spinledger.llm.words import word_count
from spinledger.sources.dataset import table_path
from spinledger.workspace import new_folder

CONTAMINATION_CONFIG = MatchConfig(window_words=10)
EMBEDDING_DEDUP_CONFIG = SearchConfig(min_cosine=0.93)
SIMHASH_DEDUP_CONFIG = {"shingle_words": 4, "max_distance": 4}
SUBSTRING_WINDOW_WORDS = 13
MIN_QUALITY = 0.3
MIX_BUDGET = {"budget_share": 1.5, "max_epochs": 2}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def mix_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 3, 1, 2 to the sources in order."""
    return dict(zip(sources, cycle((3, 1, 2))))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null ids return null and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages, and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return compute_contamination(
        read_corpus_table(spark, data_dir), benchmark, CONTAMINATION_CONFIG
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster within its label, by cosine similarity."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), EMBEDDING_DEDUP_CONFIG
    ).rows


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    held_out = _in_fold(0, 5)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return score_quality(read_corpus_table(spark, data_dir), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, 3)
    return identify_languages(docs, LanguageModel.fit(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("segments").alias("n_segments"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and list the records the fault-tolerant reader recovers."""
    output_dir = new_folder(spark, "web_archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{output_dir}/archives"
    )
    scan = read_archives(spark, f"{output_dir}/archives", with_payloads=False)
    fields = F.col("fields")
    return scan.quarantine(f"{output_dir}/gaps").select(
        fields[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index(fields["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        fields["warc-type"].alias("record_type"),
        fields[ORIGINAL_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's masked pseudo-likelihood with a model fitted on the full corpus."""
    docs = read_corpus_table(spark, data_dir)
    return MaskedLanguageModel.fit(docs).score(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_corpus_table(spark, data_dir)
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_plan = plan_mix(doc_sizes, mix_weights, **MIX_BUDGET)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's subword tokens, using `VOCABULARY_FILE` in `$TOKENIZER_DIR` by default."""
    if vocabulary_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary, or set TOKENIZER_DIR to where {VOCABULARY_FILE} is"
        )
    path = vocabulary_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_corpus_table(spark, data_dir), Vocabulary.load(path))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash each remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_spans(
        read_corpus_table(spark, data_dir), SUBSTRING_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(
        read_corpus_table(spark, data_dir), **SIMHASH_DEDUP_CONFIG
    ).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )
