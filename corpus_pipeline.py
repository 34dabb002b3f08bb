"""Five-stage pipeline that turns raw documents into a training mix.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, whatever their names. Texts are never truncated for
evaluation, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spinledger.llm import jobs
from spinledger.llm.decontamination import drop_contaminated
from spinledger.llm.language_id import LanguageModel, filter_by_language
from spinledger.llm.mixing import expand_mix, plan_mix
from spinledger.llm.simhash import drop_near_duplicates
from spinledger.llm.substring_dedup import deduplicate_substrings
from spinledger.llm.words import word_count
from spinledger.session import build_session
from spinledger.workspace import ScratchSpace, new_folder, short_lived_pins


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a single known language makes up at least half of the text.

    The model is trained on rows with a `lang` label and applied to all rows. Null texts and texts
    without letters are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id (nulls last) in each SimHash cluster.

    Exact duplicate rows are also removed. Null texts and texts without words form one cluster.
    """
    return drop_near_duplicates(docs, **jobs.SIMHASH_DEDUP_CONFIG)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a smaller doc_id, and drop documents left empty.

    Null or empty texts and rows with a null ID pass through unchanged. Rows that share an ID are
    not deduplicated against each other.
    """
    return deduplicate_substrings(docs, jobs.SUBSTRING_WINDOW_WORDS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs,
        jobs.read_corpus_table(spark, sf_dir, "benchmark"),
        jobs.CONTAMINATION_CONFIG,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time a document is sampled into the training mix.

    Adds or overwrites the columns `size`, `source_size`, `target`, `copies` and `epoch`. A null
    source is its own group, a null text has size 0, and duplicate rows are counted separately.
    """
    sized_df = docs.withColumn("size", word_count("text"))
    return expand_mix(plan_mix(sized_df, jobs.mix_weights, **jobs.MIX_BUDGET))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to shared storage and read back, so losing an executor
    recomputes at most part of one stage. Intermediate outputs are deleted at the end.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = (
            new_folder(spark, name)
            if stage_number == len(STAGES)
            else scratch.folder(name)
        )
        with short_lived_pins(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    scratch.discard()
    return docs


def main() -> None:
    """Run the pipeline over a data folder, and write the mix to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument("--out", required=True, help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
