"""Test the prefix-filtered join against a brute-force sliding window comparison."""

import random
import re
from collections import Counter

import pytest

from spinledger.llm.decontamination import (
    MatchConfig,
    compute_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    HASH_COLLISION_PAIR,
    Doc,
    ascii_lower,
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

QUESTION = words("question", 25, "bb")
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:17])),
    (9, " ".join(QUESTION[5:17])),
    (2, "Solo"),
    (3, "pair, wise"),
    (3, "same id but other words"),
    (None, generate_text("no id", 12)),
    (4, generate_text("two of two", 11)),
    (5, " ".join(words("long", 330_000)[-10:])),
    (6, None),
    (7, " ?! "),
    (8, "École"),
]
DOCS = [
    Doc(
        1, f"{generate_text(1, 9)} {', '.join(QUESTION).upper()}! {generate_text(2, 9)}"
    ),
    Doc(2, " ".join(QUESTION[:9] + ["break"] + QUESTION[9:18])),
    Doc(3, "solo_solo pair-wise same id but other words"),
    Doc(4, "ends in pair"),
    Doc(5, "wise at first, école"),
    Doc(6, " ".join(reversed(QUESTION))),
]


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def sliding_windows(sequence, size):
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def plain_report(doc):
    tokens = tokenize(doc.text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(text)) for item_id, text in BENCHMARK_ITEMS if tokenize(text)
    ):
        size = min(len(item_tokens), 10)
        item_windows = set(sliding_windows(item_tokens, size))
        starts = (pos for pos, token in enumerate(tokens) if token in item_tokens)
        for start in (
            pos for pos in starts if tokens[pos : pos + size] in item_windows
        ):
            hit_positions |= set(range(start, start + size))
            item_ids.add(item_id)
    return (
        doc.doc_id,
        len(tokens),
        len(hit_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


def test_contamination_matches_brute_force_search(spark):
    docs = [*edge_case_documents(), *DOCS]
    rows = compute_contamination(
        make_documents_df(spark, docs), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    actual = Counter((*row[:3], tuple(row.item_ids)) for row in rows)
    assert actual == Counter(map(plain_report, docs))
    assert (1, 43, 25, ("10", "9")) in actual


@pytest.mark.parametrize("share", [0.6, 1.0])
def test_prefix_filter_has_no_false_negatives(spark, share):
    rng = random.Random(1)
    docs = [
        Doc(n, " ".join(rng.choices("aaabbc", k=rng.randrange(70)))) for n in range(30)
    ]
    items = [(n, " ".join(rng.choices("aabc", k=8))) for n in range(6)]
    expected = set()
    for doc, (item_id, item_text) in ((doc, item) for doc in docs for item in items):
        for start, doc_window in enumerate(sliding_windows(tokenize(doc.text), 6)):
            for item_window in sliding_windows(tokenize(item_text), 6):
                containment = (
                    sum(
                        a == b
                        for a, b in zip(
                            sliding_windows(doc_window, 2),
                            sliding_windows(item_window, 2),
                        )
                    )
                    / 5
                )
                if containment >= share:
                    expected.add(
                        (doc.doc_id, start, start + 6, containment, str(item_id))
                    )
    leaks = find_leaks(
        make_documents_df(spark, docs),
        benchmark(spark, items),
        MatchConfig(6, 2, share),
    ).collect()
    actual = {
        (r.doc_id, r.start, r.end, r.containment, i) for r in leaks for i in r.item_ids
    }
    assert actual == expected and expected


def test_hash_collisions_do_not_cause_false_positives(spark):
    text_a, text_b = (
        f"{generate_text(1, 4)} {word} {generate_text(2, 5)}"
        for word in HASH_COLLISION_PAIR
    )
    docs = [Doc(1, text_a), Doc(2, text_b)]
    items = [(1, text_a), (2, text_b), (3, HASH_COLLISION_PAIR[0])]
    rows = compute_contamination(
        make_documents_df(spark, docs), benchmark(spark, items)
    ).collect()
    assert {row.doc_id: row.item_ids for row in rows} == {1: ["1", "3"], 2: ["2"]}


def test_drops_only_contaminated_rows(spark, as_at_scale):
    docs = [*edge_case_documents()[4:], *DOCS]
    docs_df = make_documents_df(spark, docs)
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, *Doc._fields) == Counter(
        doc for doc in docs if not plain_report(doc)[2]
    )


def test_empty_tables(spark):
    assert (
        compute_contamination(
            make_documents_df(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert collect_multiset(
        compute_contamination(make_documents_df(spark, DOCS), benchmark(spark, [])),
        "n_hit",
    ) == {(0,): 6}
