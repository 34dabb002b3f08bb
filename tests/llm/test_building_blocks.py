"""Test tokenization, shuffle blocks and edge contraction against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinledger.llm.arrays import slice_by_budget
from spinledger.llm.links import min_value_per_component, build_spanning_forest
from spinledger.llm.parcels import map_groups, compute_num_groups, pack_shuffle_blocks
from spinledger.llm.words import TokenizedTexts
from tests.llm.corpora import collect_multiset, reference_components, split

TEXTS = st.lists(st.none() | st.text("ab\0é漢 \t\n\x0b ", max_size=90), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_and_hashes_words_by_content(texts):
    tokens = TokenizedTexts.of(pa.array(["before", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split(text)]
    assert [
        tokens.data[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert tokens.spelled().to_pylist() == expected
    assert tokens.counts.tolist() == [len(split(text)) for text in texts]
    hashes = tokens.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))
    assert tokens.single_spaced().data.rstrip(b" ") == b" ".join(expected)


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_within_budget(sizes):
    chunks = [
        sizes[chunk_slice] for chunk_slice in slice_by_budget(np.array(sizes, int), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) < 10 for chunk in chunks)


def test_shuffle_blocks_colocate_equal_keys():
    records = np.arange(1000) % 37
    blocks = pack_shuffle_blocks(records, records, 300)["records"].to_pylist()
    keys_per_block = [np.frombuffer(block, np.int64).tolist() for block in blocks]
    assert sorted(sum(keys_per_block, [])) == sorted(records)
    assert sum(len(set(keys)) for keys in keys_per_block) == 37


def test_groups_are_partitioned_evenly_with_one_shuffle(spark):
    num_groups = compute_num_groups(spark, 1000, per_group=70)
    records = np.arange(1000)
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches([pack_shuffle_blocks(records, records, num_groups)])
    )
    sizes_df = map_groups(
        blocks_df,
        records.dtype,
        lambda group: pa.record_batch({"n": [len(group)]}),
        "n long",
    )
    assert set(collect_multiset(sizes_df, F.spark_partition_id()).values()) == {2}
    assert (
        sizes_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_spanning_forest_preserves_connected_components(edges):
    forest = build_spanning_forest(
        (np.array([src]), np.array([dst])) for src, dst in edges
    )
    roots = map(min, reference_components(30, edges))
    expected = [
        {"low": root, "high": node} for node, root in enumerate(roots) if root != node
    ]
    assert forest.to_pylist() == expected


def test_chain_across_partitions_forms_one_component(spark, as_at_scale):
    edges_df = spark.range(11).selectExpr("id AS low", "id + 1 AS high")
    nodes_df = spark.range(14).selectExpr("id AS node", "100 - id AS value")
    assert set(collect_multiset(min_value_per_component(nodes_df, edges_df))) == {
        (node, 89) for node in range(12)
    }
