"""Test source target allocation, the knapsack solver and document sampling."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.jobs import mix_weights
from spinledger.llm.mixing import (
    expand_mix,
    fit_budget,
    plan_mix,
    allocate_source_targets,
)
from spinledger.llm.words import word_count
from tests.llm.corpora import (
    Doc,
    collect_multiset,
    make_documents_df,
    edge_case_documents,
    split,
)


def reference_budget_allocation(sizes, weights, budget):
    """Allocate by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while uncapped := {
        source: weights[source] for source in sizes if source not in capped
    }:
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


def corpus():
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "c", "é", None], [1, 9, 5, 7, 6], k=400)
    docs = [
        Doc(n, "w " * rng.randint(1, 400), source=source)
        for n, source in enumerate(sources)
    ]
    return (
        docs
        + [Doc(500, "w " * 200, source="crowd")] * 200
        + [Doc(501, "", source="empty")]
    )


def make_sized_documents_df(spark, docs):
    return make_documents_df(spark, docs).withColumn("size", word_count("text"))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 3)), max_size=6),
    st.integers(0, 300),
)
def test_targets_match_reference_allocation(sources, budget):
    sizes, weights = (dict(enumerate(source[n] for source in sources)) for n in (0, 1))
    expected = reference_budget_allocation(sizes, weights, Fraction(budget))
    assert allocate_source_targets(sizes, weights, Fraction(budget), 2) == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_knapsack_matches_brute_force_optimum(counts_by_size, data):
    sizes, counts = np.array(sorted(counts_by_size.items())).T
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected = fit_budget(sizes, counts, budget)
    candidates = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(3, 3000, 7)
    counts = np.full(429, 10**7)
    budget = int(sizes @ counts) * 3 // 10 + 1
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget
    assert selected / counts == pytest.approx(0.3, abs=1e-3)


def test_every_source_meets_its_target(spark, as_at_scale):
    docs = corpus() + edge_case_documents()[:3] + edge_case_documents()[4:]
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split(doc.text))
    sorted_sources = ["B", "Web", "a", "c", "crowd", "empty", "web", "é", None]
    targets = reference_budget_allocation(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sizes.total()
    )

    rows = plan_mix(make_sized_documents_df(spark, docs), mix_weights, 1.5).collect()
    assert Counter(Doc(*row[:4]) for row in rows) == Counter(docs)
    sampled_sizes = Counter()
    copies = defaultdict(set)
    for row in rows:
        assert (row.source_size, row.draw) == (sizes[row.source], "own draw")
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.size * row.copies
        copies[row.source].add(row.copies)
    for source in sorted_sources:
        assert abs(sampled_sizes[source] - targets[source]) <= (
            100 if source == "crowd" else 0.5
        )
        assert max(copies[source]) <= min(min(copies[source]) + 1, 2)
    assert len(copies["crowd"]) == 2


def test_sampling_depends_on_seed_not_row_order(spark):
    def sample_documents(docs, seed):
        plan_df = plan_mix(
            make_sized_documents_df(spark, docs), {"B": 1, None: 1}, 0.3, seed=seed
        )
        return collect_multiset(expand_mix(plan_df), "doc_id", "source", "epoch")

    baseline = sample_documents(corpus(), seed=1)
    assert (
        baseline
        == sample_documents(corpus()[::-1], seed=1)
        != sample_documents(corpus(), seed=2)
    )
    assert {source for _, source, _ in baseline} == {"B", None}


def test_selects_oversized_document_only_when_closer_to_budget():
    sizes = np.array([5, 2_000_000])
    counts = np.array([3, 1])
    assert fit_budget(sizes, counts, 1_500_000)[1] == 1
    assert fit_budget(sizes, counts, 500_000).tolist() == [3, 0]


def test_empty_input_returns_empty_mix(spark):
    assert plan_mix(make_sized_documents_df(spark, []), mix_weights).count() == 0
