"""Document- and segment-level language identification using word-level CRF predictions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import to_list_array, find_run_offsets, to_struct_array
from spinledger.llm.language_tagger import Lexicon, LanguageTagger, letter_words
from spinledger.llm.words import SLICE_BYTES, make_text_udf, word_frequencies
from spinledger.operators.frames import collect_bounded
from spinledger.workspace import reliable_checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256
EXCERPT_CHARS = 600

_PREDICTION_SCHEMA = (
    "lang string, score double, segments array<struct<lang string, n_words long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language tagger and its languages, sorted by code point."""

    languages: list[str]
    tagger: LanguageTagger

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_docs: int = 1000,
        lexicon_words: int = 2000,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on rows with a non-null `lang` and at least one letter in `text`.

        Each language's lexicon is built from all of its texts and contains the words with a
        relative frequency of at least 1 / `lexicon_words`. The weights are fitted on a bounded
        sample: one `EXCERPT_CHARS` excerpt from each of about `sample_docs` distinct texts per
        language, never exceeding that on average. Raises an error if there are more than
        `MAX_LANGUAGES` languages.
        """
        docs = docs.select("lang", F.make_valid_utf8("text").alias("text"))
        docs = docs.where(F.isnotnull("lang") & _has_letter("text"))
        distinct_counts = docs.groupBy("lang").agg(
            F.approx_count_distinct(F.xxhash64("text"))
        )
        text_counts = dict(
            sorted(collect_bounded(distinct_counts, MAX_LANGUAGES, "languages"))
        )
        languages = list(text_counts)
        label = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        docs = docs.select(label.cast("int").alias("label"), "text")

        sample = _sample_excerpts(docs, list(text_counts.values()), sample_docs, seed)
        excerpts = sample["excerpt"].combine_chunks()
        labels = sample["label"].to_numpy()
        lexicon = _build_lexicon(docs, lexicon_words)
        return cls(
            languages,
            LanguageTagger.fit(excerpts, labels, max(len(languages), 1), lexicon, seed),
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the `lang`, `score` and `segments` of the full text.

        `lang` is the language with the highest expected fraction of words, with ties broken by
        code point order, and `score` is that fraction. `segments` are runs of consecutive words
        with the same most likely language. The result is `UNDETERMINED` with score 0 if the text
        is null or has no letters, or if the model has no languages.
        """
        slice_bytes = SLICE_BYTES * 4 // max(len(self.languages), 4)
        predict = partial(
            _predict_languages, languages=self.languages, tagger=self.tagger
        )
        return make_text_udf(predict, _PREDICTION_SCHEMA, slice_bytes)(
            F.make_valid_utf8(text)
        )


def _predict_languages(
    texts: pa.Array, languages: list[str], tagger: LanguageTagger
) -> pa.Array:
    is_identifiable = pc.and_(
        pc.match_substring_regex(texts, r"\p{L}"), bool(languages)
    )
    words = letter_words(
        texts.take(pc.if_else(is_identifiable, np.arange(len(texts)), None))
    )
    marginals = tagger.marginals(words)
    text_indices = words.owners
    expected_counts = np.stack(
        [np.bincount(text_indices, row, len(texts)) for row in marginals]
    )
    language_codes = pa.array([*languages, UNDETERMINED])
    labels = marginals.argmax(axis=0)
    run_offsets = find_run_offsets(text_indices, labels)
    segments = to_struct_array(
        lang=language_codes.take(labels[run_offsets[:-1]]), n_words=np.diff(run_offsets)
    )
    return to_struct_array(
        lang=language_codes.take(
            np.where(words.counts, expected_counts.argmax(axis=0), len(languages))
        ),
        score=np.minimum(expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1),
        segments=to_list_array(segments, run_offsets.searchsorted(words.bounds)),
    )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _sample_excerpts(
    docs: DataFrame, text_counts: list[int], sample_docs: int, seed: int
) -> pa.Table:
    """Take a hash-based stratified sample of about `sample_docs` excerpts per language."""
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11)
    rank = text_hash / 2**53 * F.get(F.lit(text_counts).cast("array<double>"), "label")
    n_start_positions = F.greatest(F.char_length("text") - EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.substring(
        "text", (text_hash % n_start_positions + 1).cast("int"), F.lit(EXCERPT_CHARS)
    )
    candidates = docs.select(rank.alias("rank"), "label", excerpt.alias("excerpt"))
    sample = (
        candidates.where(F.col("rank") < sample_docs)
        .distinct()
        .orderBy("rank", "label")
    )
    return sample.limit(sample_docs * len(text_counts)).toArrow()


def _build_lexicon(docs: DataFrame, lexicon_words: int) -> Lexicon:
    """Build the lexicon. The frequency threshold caps it at `lexicon_words` words per language."""
    word_counts = reliable_checkpoint(
        word_frequencies(docs, letter_words, F.col("label"))
    )
    totals = word_counts.groupBy("group").agg(F.sum("n").alias("total"))
    common_words = word_counts.join(F.broadcast(totals), "group").where(
        f"n * {lexicon_words} >= total"
    )
    entries = common_words.groupBy("word").agg(F.bit_xor(F.xxhash64("group"))).toArrow()
    return Lexicon(*(column.to_numpy().view(np.uint64) for column in entries.columns))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id` with the `lang`, `score` and `segments` from `model.identify`.

    Null ids and duplicate rows are preserved. Other columns are ignored. Empty input produces
    empty output.
    """
    predictions = docs.select("doc_id", model.identify("text").alias("verdict"))
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Filter `docs` to rows whose predicted language covers at least `min_score` of the words.

    If `wanted` is given, it must contain that language. Null texts and texts without letters are
    dropped. If the model has no languages and `wanted` is None, all other rows are kept.
    """
    if not model.languages and wanted is None:
        return docs.where(_has_letter("text"))
    prediction = model.identify("text")
    allowed_languages = model.languages if wanted is None else list(wanted)
    return docs.where(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )
