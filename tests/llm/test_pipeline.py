"""Test the five pipeline stages on a synthetic corpus with injected dirty documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    Doc,
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
)

BOILERPLATE = generate_text("boilerplate", 55)
QUESTION = generate_text("question", 20)
CLEAN_DOCS = [
    Doc(n, generate_text(n, 300, lang), lang, f"source{n % 3}")
    for n, lang in enumerate(["aa", "bb"] * 10)
]
DIRTY_DOCS = [
    Doc(30, "404 500 !!!"),
    Doc(31, CLEAN_DOCS[0].text),
    Doc(32, CLEAN_DOCS[1].text.upper() + " ski", "bb"),
    Doc(33, f"{generate_text(33, 200)} {BOILERPLATE}"),
    Doc(34, f"{BOILERPLATE} {generate_text(34, 200)}"),
    Doc(35, f"{generate_text(35, 200)} {QUESTION}"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_expected_dirty_data_and_preserves_clean_docs(
    spark, data_dir
):
    docs_df = make_documents_df(spark, CLEAN_DOCS + DIRTY_DOCS + edge_case_documents())
    input_dtypes, stage_texts = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_texts.append(
            dict(
                collect_multiset(
                    docs_df.where("doc_id BETWEEN 0 AND 99"), "doc_id", "text"
                ).keys()
            )
        )
    remaining_dirty_ids = [
        sorted(doc_id for doc_id in texts if doc_id >= 30) for texts in stage_texts[:4]
    ]
    assert remaining_dirty_ids == [
        [31, 32, 33, 34, 35],
        [33, 34, 35],
        [33, 34, 35],
        [33, 34],
    ]
    assert (stage_texts[3][33], stage_texts[3][34]) == (
        DIRTY_DOCS[3].text,
        generate_text(34, 200),
    )
    assert all(stage_texts[3][doc.doc_id] == doc.text for doc in CLEAN_DOCS)
    assert stage_texts[4].items() <= stage_texts[3].items()


@pytest.mark.parametrize(
    ("name", "lost_ids"),
    {
        "language_id": [900, 901, 902, None, 2**63 - 1],
        "simhash_near_dedup": [901, 902, 905, None, None],
        "substring_dedup": [],
        "benchmark_decontamination": [],
    }.items(),
)
def test_each_filter_handles_edge_cases_in_isolation(spark, data_dir, name, lost_ids):
    docs_df = make_documents_df(spark, edge_case_documents())
    output_rows = collect_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir), *Doc._fields
    )
    dropped_rows = Counter(edge_case_documents()) - output_rows
    assert output_rows <= Counter(edge_case_documents())
    assert Counter(doc_id for doc_id, *_ in dropped_rows.elements()) == Counter(
        lost_ids
    )


def test_mix_handles_edge_cases_in_isolation(spark, data_dir):
    mix_df = corpus_pipeline.mix_sources(
        spark, make_documents_df(spark, edge_case_documents()), data_dir
    )
    copies = collect_multiset(mix_df, "doc_id", "source", "size")
    assert (
        copies[906, None, 30],
        copies[None, None, 0],
        copies[903, "web", 330_000],
    ) == (2, 2, 1)


def test_pipeline_upsamples_clean_corpus_to_word_budget(spark, data_dir):
    make_documents_df(spark, CLEAN_DOCS + DIRTY_DOCS[:2]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sum(row.size for row in rows) == pytest.approx(
        1.5 * 300 * len(CLEAN_DOCS), abs=300
    )
    assert Counter(row.doc_id for row in rows) == {
        row.doc_id: row.copies for row in rows
    }


def test_empty_input_returns_empty_mix(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
