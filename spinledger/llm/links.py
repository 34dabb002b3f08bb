"""Cluster near duplicates into connected components without enumerating all pairs in a cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinledger.operators.components import connected_components
from spinledger.operators.joins import join_lookup
from spinledger.workspace import reliable_checkpoint

EDGE_SCHEMA = "low long, high long"

_MAX_BUFFERED_EDGES = 1 << 20


def build_spanning_forest(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Return a spanning forest (`EDGE_SCHEMA`) linking each node to its component's minimum node.

    Edges are contracted incrementally, so memory scales with the number of nodes, not edges.
    """
    buffer = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for endpoints in edge_batches:
        buffer.append(np.stack(endpoints))
        n_pending += len(endpoints[0])
        if n_pending > max(_MAX_BUFFERED_EDGES, buffer[0].shape[1]):
            buffer = [_contract_edges(np.hstack(buffer))]
            n_pending = 0
    low, high = _contract_edges(np.hstack(buffer))
    return pa.record_batch({"low": low, "high": high})


def _contract_edges(edges: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach each root to a smaller root, then compress all paths."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[roots], nodes])[:, roots != np.arange(len(nodes))]


def min_value_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each linked `node` with `least`, the minimum `value` in its connected component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield build_spanning_forest(
            (batch["low"].to_numpy(), batch["high"].to_numpy()) for batch in batches
        )

    # Contract edges within each partition first to reduce the number of distributed iterations.
    components = connected_components(
        edges.distinct().mapInArrow(contract_partition, EDGE_SCHEMA)
    )
    component_values = reliable_checkpoint(
        components.join(nodes.select("node", "value"), "node")
    )
    min_values = component_values.groupBy("component").agg(
        F.min("value").alias("least")
    )
    return join_lookup(component_values, min_values, ["component"]).select(
        "node", "least"
    )
