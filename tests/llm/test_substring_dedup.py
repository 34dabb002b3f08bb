"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest

from spinledger.llm.substring_dedup import (
    remove_duplicate_spans,
    deduplicate_substrings,
    find_duplicate_spans,
)
from spinledger.llm.suffix_tree import SEGMENT_SCHEMA, PrefixPartitioner
from tests.llm.corpora import (
    Doc,
    make_documents_df,
    edge_case_documents,
    generate_text,
    split,
)

PASSAGE = generate_text("passage", 60)


def expected_removed_positions(docs, width):
    """Return each document's word positions covered by a window that also occurs under a lower doc_id."""
    tokenized = [split(doc.text) for doc in docs]
    windows = [
        [" ".join(t[i : i + width]) for i in range(len(t) - width + 1)]
        for t in tokenized
    ]
    min_doc_ids = {}
    for doc, doc_windows in zip(docs, windows):
        for window in doc_windows if doc.doc_id is not None else ():
            min_doc_ids[window] = min(min_doc_ids.get(window, doc.doc_id), doc.doc_id)
    return [
        {
            start + offset
            for start, window in enumerate(doc_windows)
            if doc.doc_id is not None and min_doc_ids[window] < doc.doc_id
            for offset in range(width)
        }
        for doc, doc_windows in zip(docs, windows)
    ]


def overlapping_documents():
    passage_words = PASSAGE.split()
    return [
        Doc(1, f"{generate_text(1, 20)} {PASSAGE}"),
        Doc(2, f"head  line\n{PASSAGE.replace(' ', '\t')}\ntail"),
        Doc(
            3,
            f"twelve {' '.join(passage_words[:12])} thirteen {' '.join(passage_words[20:33])}",
        ),
        Doc(4, PASSAGE),
        Doc(5, PASSAGE.upper()),
        Doc(6, f"{generate_text(6, 30)} {generate_text(6, 30)}"),
        Doc(7, generate_text("long", 25)),
    ]


def test_removed_spans_match_brute_force_reference(spark):
    docs = [*edge_case_documents(), *overlapping_documents()]
    expected = Counter()
    for doc, removed in zip(docs, expected_removed_positions(docs, 13)):
        remaining_words = tuple(
            word for pos, word in enumerate(split(doc.text)) if pos not in removed
        )
        expected[
            doc.doc_id,
            hash(remaining_words),
            len(remaining_words) + len(removed),
            len(removed),
        ] += 1
    rows = remove_duplicate_spans(make_documents_df(spark, docs)).collect()
    actual = [
        (r.doc_id, hash(tuple(split(r.text))), r.n_words, r.n_removed) for r in rows
    ]
    assert Counter(actual) == expected


@pytest.mark.parametrize(("width", "group_suffixes"), [(1, 8), (13, 16), (6, 1 << 19)])
def test_spans_are_maximal_regardless_of_tree_partitioning(
    spark, width, group_suffixes
):
    rng = random.Random(width)
    docs = [Doc(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(50)]
    docs += [
        Doc(n, f"{generate_text(n, n % 5)} {PASSAGE} {'c ' * (n % 40)}")
        for n in range(50, 120)
    ]
    rng.shuffle(docs)
    actual = {}
    for row in find_duplicate_spans(
        make_documents_df(spark, docs), width, group_suffixes
    ).collect():
        assert all(end < start for end, start in zip(row.ends, row.starts[1:]))
        actual[row.doc_id] = {
            pos for span in zip(row.starts, row.ends) for pos in range(*span)
        }
    assert actual == {
        d.doc_id: removed
        for d, removed in zip(docs, expected_removed_positions(docs, width))
        if removed
    }


def test_detects_common_passage_across_batches_within_task(spark, monkeypatch):
    monkeypatch.setattr(
        "spinledger.llm.repeat_screen._PARCEL_TEXT_BYTES", 4 * len(PASSAGE)
    )
    duplicates_df = make_documents_df(
        spark, [Doc(n, PASSAGE) for n in range(2, 11)]
    ).coalesce(1)
    spans = find_duplicate_spans(
        duplicates_df.union(make_documents_df(spark, [Doc(1, PASSAGE)]))
    ).collect()
    assert {(row.doc_id, *row.starts, *row.ends) for row in spans} == {
        (n, 0, 60) for n in range(2, 11)
    }


def test_partitioner_extends_only_hot_prefixes(spark):
    paths = [[1, n, n, n] for n in range(10, 20)] + [[2, 3, 4, 5]] * 10 + [[6, 7, 8, 9]]
    rows = [
        (n, 0, 0, 1, np.array(path, np.uint64).tobytes())
        for n, path in enumerate(paths)
    ]
    partitioner = PrefixPartitioner.grow(
        spark.createDataFrame(rows, SEGMENT_SCHEMA).coalesce(2), depth=4, limit=5
    )
    assert {
        length: len(prefixes) for length, prefixes in partitioner.crowded.items()
    } == {1: 2, 2: 1, 4: 1}
    assert partitioner.earliest.tolist() == [10]


def test_preserves_whitespace_and_columns(spark, as_at_scale):
    unchanged_docs = edge_case_documents()[:3]
    docs_df = make_documents_df(spark, [*unchanged_docs, *overlapping_documents()])
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = {row.doc_id: row for row in deduplicated_df.collect()}
    assert set(rows) == {1, 2, 3, 5, 6, 7, 900, 901, 902}
    assert (rows[2].text, rows[2].n_chars, rows[2].cut) == (
        "head  line\ntail",
        15,
        "own cut",
    )
    assert all(rows[doc.doc_id].text == doc.text for doc in unchanged_docs)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).count() == 0
