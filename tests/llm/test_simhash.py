"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spinledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_by_simhash,
)
from tests.llm.corpora import (
    Doc,
    ascii_lower,
    collect_multiset,
    reference_components,
    make_documents_df,
    edge_case_documents,
    generate_text,
    smallest,
    split,
    words,
)


def reference_simhash(text):
    tokens = split(ascii_lower(text))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def near_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def make_near_duplicate_chain():
    """Yield documents one edit apart, so the first and last are only connected transitively."""
    tokens = words("drift", 500)
    for i in range(40):
        tokens[i * 12] = f"edit{i}"
        yield Doc(140 - i, " ".join(tokens))


def test_clusters_match_brute_force_reference(spark):
    docs = [
        *edge_case_documents(),
        *make_near_duplicate_chain(),
        Doc(1, "One\tTWO"),
        Doc(2, "one two "),
    ]
    docs += [Doc(10 + count, generate_text(count, count)) for count in range(1, 7)]
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    clusters = reference_components(len(docs), near_pairs(fingerprints, 4))
    expected = Counter(
        (doc.doc_id, bits, smallest(docs[member].doc_id for member in members))
        for doc, bits, members in zip(docs, fingerprints, clusters)
    )
    assert (
        max(len({fingerprints[member] for member in members}) for members in clusters)
        > 5
    )
    clusters_df = cluster_by_simhash(make_documents_df(spark, docs))
    assert (
        collect_multiset(clusters_df, "doc_id", "fingerprint", "component_id")
        == expected
    )


@pytest.mark.parametrize(
    ("distance", "lot_size"), [(1, 2048), (4, 2048), (4, 3), (7, 20)]
)
def test_variant_join_preserves_components_with_skewed_buckets(
    spark, distance, lot_size
):
    rng, fingerprints = random.Random(distance), set()
    for fingerprint in (rng.getrandbits(64) for _ in range(12)):
        # Flipping bits within a subrange leaves whole segments equal, which creates hot buckets.
        mutable_bits = rng.choice([range(64), range(30), range(25, 64)])
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(mutable_bits, distance + rng.randrange(2))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints = sorted(fingerprints)
    nodes_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "node long"
    ).coalesce(2)
    edges = [
        map(fingerprints.index, edge)
        for edge in find_near_duplicate_edges(nodes_df, distance, lot_size).collect()
    ]
    assert reference_components(len(fingerprints), edges) == reference_components(
        len(fingerprints), near_pairs(fingerprints, distance)
    )


def test_finds_all_edges_in_large_bucket_of_unrelated_fingerprints(spark):
    rng, fingerprints = random.Random(0), set()
    for fingerprint in (rng.getrandbits(43) << 21 for _ in range(700)):
        # Flip at least two bits in each remaining segment so the pair can only match in the large bucket.
        flipped_bits = rng.sample(range(21, 42), 2) + rng.sample(
            range(42, 64), rng.choice([2, 3])
        )
        fingerprints |= {
            to_signed_int64(fingerprint),
            to_signed_int64(fingerprint ^ sum(1 << bit for bit in flipped_bits)),
        }
    fingerprints = sorted(fingerprints)
    nodes_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "node long"
    ).coalesce(2)
    edges = [
        map(fingerprints.index, edge)
        for edge in find_near_duplicate_edges(nodes_df, 4, 2048).distinct().collect()
    ]
    assert reference_components(len(fingerprints), edges) == reference_components(
        len(fingerprints), near_pairs(fingerprints, 4)
    )
    assert len(edges) > 300


def test_keeps_exactly_one_row_per_cluster(spark, as_at_scale):
    duplicates = [Doc(doc_id, generate_text("crowd", 50)) for doc_id in range(5, 300)]
    docs_df = make_documents_df(spark, [*edge_case_documents(), *duplicates])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [5, 900, 903, 904, 905, 906, 906, None, -7, 2**63 - 1]
    assert collect_multiset(deduplicated_df, "doc_id", "key") == Counter(
        (doc_id, "own key") for doc_id in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_documents_df(spark, [])).count() == 0
