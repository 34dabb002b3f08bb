"""Test HNSW search against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from spinledger.llm.embedding_dedup import SearchConfig, cluster_embeddings
from spinledger.llm.hnsw import HnswGraph
from tests.llm.corpora import (
    collect_multiset,
    reference_components,
    smallest,
    with_conflicting_columns,
)

NAN, INFINITY = float("nan"), float("inf")


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors(seed, num_base, dim=32):
    """Generate singletons, a dense cluster, pairs around the threshold, a chain and duplicates."""
    rng = np.random.default_rng(seed)
    base = l2_normalize(rng.normal(size=(num_base, dim)))
    cluster = base[0] + 0.22 * l2_normalize(rng.normal(size=(num_base // 3, dim)))
    borderline = base[1:41] + 0.39 * l2_normalize(rng.normal(size=(40, dim)))
    angles = np.arange(1, 8)[:, None] * 0.3
    chain = np.cos(angles) * base[50] + np.sin(angles) * base[51]
    return l2_normalize(
        rng.permutation(
            np.vstack([base, cluster, borderline, chain, base[:5], base[:5]])
        )
    )


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def test_range_search_finds_more_neighbours_than_beam_width():
    vectors = make_clustered_vectors(0, 1500)
    graph = HnswGraph.build(vectors)
    retrieved = np.zeros((len(vectors),) * 2, bool)
    for query_indices, nodes in graph.within(vectors, 0.93, beam=16):
        retrieved[query_indices, nodes] = True
    ground_truth = vectors @ vectors.T >= 0.93
    assert len(graph.layers) > 2 and ground_truth.sum(axis=1).max() > 400
    assert (
        np.mean((retrieved & ground_truth).sum(axis=1) / ground_truth.sum(axis=1))
        > 0.97
    )


@pytest.mark.parametrize("shard_rows", [8192, 110])
def test_edges_and_components_match_brute_force(spark, shard_rows):
    vectors = make_clustered_vectors(1, 420)
    labels = np.arange(len(vectors)) % 3 == 0
    rows = [(n, vector.tolist(), int(labels[n])) for n, vector in enumerate(vectors)]
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = list(
        map(smallest, reference_components(len(rows), np.argwhere(adjacency).tolist()))
    )
    result = cluster_embeddings(
        embeddings(spark, rows), SearchConfig(shard_rows=shard_rows, min_recall=1)
    )
    expected = [
        (n, adjacency[n].sum() - 1, roots[n], roots[n] == n) for n in range(len(rows))
    ]
    assert collect_multiset(result.rows) == Counter(expected)


def test_beam_width_increases_until_recall_target_is_met(spark):
    vectors = np.random.default_rng(2).normal(size=(1200, 48))
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    (audit,) = cluster_embeddings(
        embeddings(spark, rows), SearchConfig(first_beam=1)
    ).audits.collect()
    assert 1 < audit.beam < len(rows) and audit.recall >= 0.99


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [INFINITY, 1.0],
    ] * 2
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0], 1),
    ]
    duplicates = [(5, [1.0, 1.0], 1)] * 2 + [
        (None, [1e200, 1e200], 1),
        (3, [1e-200, 1.1e-200], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    expected += [(vec_id, 3, 3, vec_id == 3) for vec_id, _, _ in duplicates]
    assert collect_multiset(
        cluster_embeddings(embeddings(spark, singletons + duplicates)).rows
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).rows.count() == 0
