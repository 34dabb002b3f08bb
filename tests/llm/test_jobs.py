"""Test the built-in corpus jobs on the sample tables."""

import base64
import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinledger.llm import jobs
from spinledger.plans.catalog import result_sql
from tests.llm.corpora import (
    Doc,
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
)
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.repeated_passages])
def test_jobs_match_reference_sql(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), result_sql(job), sample_data)


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.repeated_passages])
def test_jobs_match_reference_sql_on_edge_cases(spark, tmp_path, job):
    docs = [doc for doc in edge_case_documents() if len(doc.text or "") < 100_000]
    docs += [Doc(1, f" {generate_text('twice', 15)}\r\n\x0btail  ")]
    make_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    items = [(10, generate_text("twice", 11)), (9, "TAIL"), (None, "12"), (3, None)]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert_matches_sql(job(spark, str(tmp_path)), result_sql(job), tmp_path)


def test_quality_classifier_has_high_held_out_recall_for_both_classes(
    spark, sample_data
):
    labels_df = jobs.read_corpus_table(spark, sample_data, "labels")
    held_out_df = (
        jobs.quality_scores(spark, sample_data)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    recall_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recalls = dict(held_out_df.groupBy("quality").agg(recall_expr).collect())
    assert min(recalls[0], recalls[1]) >= 0.95


def test_language_id_has_high_held_out_accuracy(spark, sample_data):
    docs_df = jobs.read_corpus_table(spark, sample_data)
    held_out_df = (
        jobs.document_languages(spark, sample_data)
        .where("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98


def test_warc_round_trip_preserves_all_pages(spark, sample_data):
    pages = pq.read_table(f"{sample_data}/pages.parquet").to_pylist()
    payloads = ((page["page_id"], (page["html"] or "").encode()) for page in pages)
    expected = Counter(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in payloads
    )
    records_df = jobs.warc_round_trip(spark, sample_data)
    assert (
        collect_multiset(records_df, "page_id", "payload_bytes", "payload_digest")
        == expected
    )


def test_exact_duplicates_share_simhash_component(spark, sample_data):
    docs_df = jobs.read_corpus_table(spark, sample_data)
    rows = (
        jobs.simhash_near_duplicates(spark, sample_data)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len({(row.text, row.component_id) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)


def test_single_byte_vocabulary_yields_one_token_per_byte(spark, sample_data, tmp_path):
    vocab_path = tmp_path / "bytes.tiktoken"
    vocab_path.write_bytes(
        b"".join(base64.b64encode(bytes([n])) + b" %d\n" % n for n in range(256))
    )
    byte_count = F.octet_length(F.regexp_replace("text", r"\s", ""))
    expected = collect_multiset(
        jobs.read_corpus_table(spark, sample_data), "doc_id", byte_count
    )
    assert (
        collect_multiset(
            jobs.word_piece_counts(spark, sample_data, vocab_path), "doc_id", "n_tokens"
        )
        == expected
    )
