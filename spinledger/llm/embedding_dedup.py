"""Detect near-duplicate embeddings using one HNSW index per shard.

Exact duplicates are merged first. The distinct vectors of each label are hash-partitioned into
bounded shards, and each shard's index is built once. Every vector then queries every shard of its
label, with one shard pair per task. Tasks emit node degrees and a spanning forest rather than all
matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.arrays import to_list_array, to_struct_array
from spinledger.llm.hnsw import HnswGraph, paired_dot_products
from spinledger.llm.links import (
    EDGE_SCHEMA,
    min_value_per_component,
    build_spanning_forest,
)
from spinledger.operators.joins import join_lookup
from spinledger.workspace import reliable_checkpoint

_SHARD_SCHEMA = "struct<nodes binary, copies binary, vectors binary, links binary>"
_SEARCH_RESULT_SCHEMA = (
    "beam long, recall double, degrees array<struct<node long, n long>>, "
    f"forest array<struct<{EDGE_SCHEMA}>>"
)
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the approximate nearest-neighbor search.

    A shard holds up to roughly `shard_rows` distinct vectors. Before a shard is queried, the beam
    width is doubled from `first_beam` until recall against brute force reaches `min_recall`. Recall
    is measured on up to `audit_queries` real queries, plus up to as many synthetic probes just
    inside the similarity threshold of an indexed vector, since real matches may be too rare for a
    reliable estimate.
    """

    min_cosine: float = 0.93
    shard_rows: int = 8192
    first_beam: int = 48
    min_recall: float = 0.99
    audit_queries: int = 256

    def __post_init__(self):
        if not (-1 < self.min_cosine < 1 and 0 <= self.min_recall <= 1):
            raise ValueError(
                "min_cosine must lie inside (-1, 1) and min_recall within [0, 1]"
            )
        if min(self.shard_rows, self.first_beam, self.audit_queries) < 1:
            raise ValueError(
                "shard_rows, first_beam and audit_queries must be at least 1"
            )


@dataclass(frozen=True)
class EmbeddingClusters:
    """Cluster assignments and recall metrics.

    `rows` has `vec_id`, `n_links`, `component_id` and `kept` for every input row.
    `audits` has the final `beam` and the measured `recall` for every pair of shards.
    """

    rows: DataFrame
    audits: DataFrame


def cluster_embeddings(
    embeddings: DataFrame, search: SearchConfig = SearchConfig()
) -> EmbeddingClusters:
    """Cluster rows of `vec_id`, `embedding` and `label` with cosine similarity >= `min_cosine`.

    Only vectors with the same label and dimension are compared, in double precision. A row never
    matches if its label is null, or its vector is null, zero or has a null or non-finite element.
    `n_links` counts the other rows matched directly, including duplicate rows. `component_id` is
    the smallest non-null id in the connected component, and `kept` is true when it equals the row's
    own id. Other columns are ignored, and empty input returns no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", vector).alias(salt) for salt in "ab")
    )
    is_valid = F.isnotnull("label") & _is_finite_nonzero(vector)
    keyed_vectors = embeddings.select(
        "vec_id",
        F.when(is_valid, digest).alias("digest"),
        F.to_json(F.struct("label", F.size(vector))).alias("space"),
        vector.alias("vector"),
    )
    points = reliable_checkpoint(
        keyed_vectors.where(F.isnotnull("digest"))
        .groupBy("space", "digest", "vector")
        .agg(F.min("vec_id").alias("value"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    pairs = _build_shard_pairs(
        reliable_checkpoint(_build_shards(points, search.shard_rows))
    )
    results = reliable_checkpoint(
        pairs.mapInArrow(partial(_query_pairs, search=search), _SEARCH_RESULT_SCHEMA)
    )

    degrees = (
        results.select(F.inline("degrees")).groupBy("node").agg(F.sum("n").alias("n"))
    )
    components = min_value_per_component(
        points, results.select(F.inline("forest"))
    ).join(degrees, "node")
    link_stats = points.join(components, "node", "left").select(
        "digest",
        (F.col("copies") - 1 + F.zeroifnull("n")).alias("n_links"),
        F.coalesce("least", "value").alias("least"),
    )
    link_stats = link_stats.where("n_links > 0")
    assignments = join_lookup(
        keyed_vectors.select("vec_id", "digest"), link_stats, ["digest"], "left"
    )
    component_id = F.coalesce("least", "vec_id")
    return EmbeddingClusters(
        assignments.select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        ),
        results.select("beam", "recall"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.isnotnull(x) & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _build_shards(points: DataFrame, shard_rows: int) -> DataFrame:
    """Build one row per shard: `space`, `number`, the space's `n_shards` and the serialized `shard`."""
    shard_counts = points.groupBy("space").agg(
        F.ceil(F.count("*") / shard_rows).alias("n_shards")
    )
    sharded_points = join_lookup(points, shard_counts, ["space"]).withColumns(
        {"number": F.pmod("digest.a", "n_shards"), "draw": F.col("digest.b")}
    )

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        # Scale by the largest magnitude first so the squared norm cannot overflow or underflow.
        vectors = _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
        arrays = {
            "nodes": table["node"].to_numpy(),
            "copies": table["copies"].to_numpy(),
            "vectors": vectors,
            "links": HnswGraph.build(vectors).links,
        }
        shard = to_struct_array(
            **{name: pa.array([array.tobytes()]) for name, array in arrays.items()}
        )
        return table.select(["space", "number", "n_shards"])[:1].append_column(
            "shard", shard
        )

    grouped = sharded_points.drop("digest", "value").groupBy("space", "number")
    return grouped.applyInArrow(
        build_shard, f"space string, number long, n_shards long, shard {_SHARD_SCHEMA}"
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _build_shard_pairs(shards: DataFrame) -> DataFrame:
    """Return each unordered shard pair in a space as `left` and `right` (null for a self-pair).

    Each shard is paired with the next half of the shard ring, which avoids join key skew.
    """
    steps = F.explode(F.sequence(F.lit(1), F.expr("n_shards div 2"))).alias("step")
    right_shards = (
        shards.where("n_shards > 1")
        .select("*", steps)
        .where("2 * step < n_shards OR number < step")
        .selectExpr("space", "(number + step) % n_shards AS number", "shard AS right")
    )
    left_shards = shards.selectExpr("space", "number", "shard AS left")
    self_pairs = left_shards.select(
        "left", F.lit(None).cast(_SHARD_SCHEMA).alias("right")
    )
    cross_pairs = left_shards.hint("merge").join(right_shards, ["space", "number"])
    return cross_pairs.select("left", "right").union(self_pairs)


@dataclass(frozen=True)
class _Shard:
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: HnswGraph

    @classmethod
    def load(cls, serialized: dict[str, bytes]) -> _Shard:
        """Deserialize a shard from its binary fields."""
        nodes, copies = (
            np.frombuffer(serialized[name], np.int64) for name in ("nodes", "copies")
        )
        vectors = np.frombuffer(serialized["vectors"]).reshape(len(nodes), -1)
        return cls(
            nodes,
            copies,
            vectors,
            HnswGraph(vectors, np.frombuffer(serialized["links"], np.int32)),
        )

    def verified(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the HNSW candidates whose exact cosine similarity is at least `min_cosine`."""
        for rows, neighbors in self.graph.within(queries, min_cosine, beam):
            is_match = (
                paired_dot_products(queries, rows, self.vectors, neighbors)
                >= min_cosine
            )
            yield rows[is_match], neighbors[is_match]

    def audited_beam(
        self, queries: np.ndarray, search: SearchConfig
    ) -> tuple[int, float]:
        """Return the first beam width that meets `min_recall`, and its mean recall per query."""
        rng = np.random.default_rng(len(self.nodes))
        real_queries, anchors = (
            vectors[rng.permutation(len(vectors))[: search.audit_queries]]
            for vectors in (queries, self.vectors)
        )
        orthogonal = rng.normal(size=anchors.shape)
        orthogonal = _l2_normalize(
            orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
        )
        angle = 0.999 * np.arccos(search.min_cosine)
        eval_queries = np.vstack(
            [real_queries, np.cos(angle) * anchors + np.sin(angle) * orthogonal]
        )
        n_expected = (eval_queries @ self.vectors.T >= search.min_cosine).sum(axis=1)
        eval_queries, n_expected, beam = (
            eval_queries[n_expected > 0],
            n_expected[n_expected > 0],
            search.first_beam,
        )
        while True:
            matches = self.verified(eval_queries, search.min_cosine, beam)
            n_found = sum(
                np.bincount(rows, minlength=len(eval_queries)) for rows, _ in matches
            )
            recall = float(np.mean(n_found / n_expected))
            if recall >= search.min_recall or beam >= len(self.nodes):
                return beam, recall
            beam *= 2


def _query_pairs(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            left_shard = _Shard.load(left.as_py())
            yield _query_pair(
                left_shard,
                _Shard.load(right.as_py()) if right.is_valid else left_shard,
                search,
            )


def _query_pair(left: _Shard, right: _Shard, search: SearchConfig) -> pa.RecordBatch:
    """Query two shards against each other. A match found in either direction counts for both."""
    adjacency = np.zeros((len(left.nodes), len(right.nodes)), bool)
    audits = []
    directions = [(left, right, adjacency)] + [(right, left, adjacency.T)] * (
        right is not left
    )
    for query_shard, index_shard, adjacency_view in directions:
        beam, recall = index_shard.audited_beam(query_shard.vectors, search)
        audits.append((beam, recall))
        for rows, neighbors in index_shard.verified(
            query_shard.vectors, search.min_cosine, beam
        ):
            if right is left:
                rows, neighbors = np.minimum(rows, neighbors), np.maximum(
                    rows, neighbors
                )
            adjacency_view[rows, neighbors] = True
    if right is left:
        np.fill_diagonal(adjacency, False)

    degrees = np.zeros(len(left.nodes) + len(right.nodes), np.int64)
    for rows, neighbors in _iter_linked_indices(adjacency):
        np.add.at(degrees, rows, right.copies[neighbors])
        np.add.at(degrees, len(left.nodes) + neighbors, left.copies[rows])
    counts = to_struct_array(
        node=np.append(left.nodes, right.nodes)[degrees > 0], n=degrees[degrees > 0]
    )
    forest = build_spanning_forest(
        (left.nodes[a], right.nodes[b]) for a, b in _iter_linked_indices(adjacency)
    )
    return pa.record_batch(
        {
            "beam": [max(beam for beam, _ in audits)],
            "recall": [min(recall for _, recall in audits)],
            "degrees": to_list_array(counts, np.array([0, len(counts)])),
            "forest": to_list_array(
                forest.to_struct_array(), np.array([0, len(forest)])
            ),
        }
    )


def _iter_linked_indices(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(adjacency), _BLOCK_ROWS):
        flat_indices = np.flatnonzero(adjacency[start : start + _BLOCK_ROWS])
        rows, neighbors = np.divmod(flat_indices, adjacency.shape[1])
        yield rows + start, neighbors
