"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

Follows Malkov and Yashunin (2016). To vectorize with NumPy, nodes are inserted in batches, and
all queries in a block traverse the graph in lockstep.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from spinledger.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    slice_by_budget,
)

DEGREE = 12
_WIDTH = 2 * DEGREE
_NO_NEIGHBOR = -1

_BUILD_BEAM_WIDTH = 40
_BLOCK_QUERIES = 512
_EXPANSIONS_PER_STEP = 4
_BLOCK_VALUES = 1 << 18

# Range search also traverses nodes up to this far below the similarity threshold.
_DETOUR = 0.05


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute `left[left_rows[i]] @ right[right_rows[i]]` for each `i`, in chunks to bound memory."""
    dots = np.empty(len(left_rows), left.dtype)
    chunk_size = max(_BLOCK_VALUES // left.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(left_rows), chunk_size)
    ):
        dots[chunk] = np.einsum(
            "ij,ij->i", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return dots


def _layer_sizes(n_nodes: int) -> list[int]:
    sizes = [n_nodes]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // DEGREE))
    return sizes


class HnswGraph:
    """Per-layer adjacency lists. Vectors must be in random order, as each layer is a prefix of them."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.links = links.reshape(-1, _WIDTH)
        offsets = sizes_to_offsets(_layer_sizes(len(vectors)))
        self.layers = [self.links[start:end] for start, end in pairwise(offsets)]

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        """Build the graph by inserting vectors in batches, each no larger than the current graph."""
        sizes = _layer_sizes(len(vectors))
        graph, n_inserted = (
            cls(vectors, np.full(sum(sizes) * _WIDTH, _NO_NEIGHBOR, np.int32)),
            1,
        )
        while n_inserted < len(vectors):
            level = sum(size > n_inserted for size in sizes) - 1
            end = min(2 * n_inserted, n_inserted + _BLOCK_QUERIES, sizes[level])
            graph._insert(np.arange(n_inserted, end, dtype=np.int32), level)
            n_inserted = end
        return graph

    def _insert(self, batch: np.ndarray, level: int) -> None:
        queries = self.vectors[batch]
        batch_scores = queries @ queries.T
        np.fill_diagonal(batch_scores, -np.inf)
        batch_neighbors = batch[
            np.argsort(-batch_scores, axis=1)[:, : min(DEGREE // 2, len(batch) - 1)]
        ]
        candidates = self._descend(queries, level)
        for layer in self.layers[level::-1]:
            candidates, _ = self._beam_search(
                layer, queries, candidates, _BUILD_BEAM_WIDTH
            )
            neighbors = self._diverse(
                batch, np.hstack([candidates, batch_neighbors]), DEGREE
            )
            layer[batch, :DEGREE] = neighbors
            self._link_back(layer, np.repeat(batch, DEGREE), neighbors.ravel())

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from each target to its nearest new sources, pruning overflowing lists."""
        is_new = (targets != _NO_NEIGHBOR) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[is_new]
        targets = targets[is_new]
        order = np.lexsort(
            [
                -paired_dot_products(self.vectors, sources, self.vectors, targets),
                targets,
            ]
        )
        offsets = find_run_offsets(targets[order])
        nodes = targets[order[offsets[:-1]]]
        counts = np.minimum(np.diff(offsets), DEGREE // 2)
        candidates = np.full((len(nodes), DEGREE // 2), _NO_NEIGHBOR, np.int32)
        nearest = sources[order[concat_ranges(offsets[:-1], counts)]]
        candidates[np.arange(DEGREE // 2) < counts[:, None]] = nearest
        merged = np.sort(np.hstack([layer[nodes], candidates]), axis=1)[:, ::-1]
        overflows = merged[:, _WIDTH] != _NO_NEIGHBOR
        layer[nodes] = merged[:, :_WIDTH]
        layer[nodes[overflows]] = self._diverse(
            nodes[overflows], merged[overflows], _WIDTH
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbors: int
    ) -> np.ndarray:
        """Select neighbors, preferring candidates closer to the node than to any already selected."""
        selected = np.empty((len(nodes), n_neighbors), np.int32)
        chunk_size = max(
            8 * _BLOCK_VALUES // (candidates.shape[1] * self.vectors.shape[1]), 1
        )
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            candidate_ids = candidates[chunk]
            scores = (
                self.vectors[candidate_ids] @ self.vectors[nodes[chunk], :, None]
            )[:, :, 0]
            scores[candidate_ids == _NO_NEIGHBOR] = -np.inf
            candidate_ids, scores = _take_along_rows(
                np.argsort(-scores, axis=1), candidate_ids, scores
            )
            candidate_vectors = self.vectors[candidate_ids]
            dominates = (
                candidate_vectors @ candidate_vectors.swapaxes(1, 2)
                > scores[:, None, :]
            )
            pruned = candidate_ids == _NO_NEIGHBOR
            for rank in range(candidate_ids.shape[1] - 1):
                pruned[:, rank + 1 :] |= (
                    dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
                )
            (selected[chunk],) = _take_along_rows(
                np.argsort(pruned, axis=1, kind="stable")[:, :n_neighbors],
                candidate_ids,
            )
        return selected

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Search greedily from the top layer down to find the entry points for `level`."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:level:-1]:
            entry_points, _ = self._beam_search(layer, queries, entry_points, 1)
        return entry_points

    def _beam_search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam` most similar nodes visited for each query, and their similarities."""
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NEIGHBOR] = True
        best_nodes = np.full((len(queries), beam), _NO_NEIGHBOR, np.int32)
        best_scores = np.full(best_nodes.shape, -np.inf, np.float32)
        active = np.arange(len(queries))
        candidates = entry_points
        pending = np.zeros(best_nodes.shape, bool)
        while len(active):
            candidates = np.sort(candidates, axis=1)
            is_new = ~visited[active[:, None], candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            rows = np.repeat(active, is_new.sum(axis=1))
            nodes = candidates[is_new]
            visited[rows, nodes] = True
            scores = np.full(candidates.shape, -np.inf, np.float32)
            scores[is_new] = paired_dot_products(queries, rows, self.vectors, nodes)

            scores = np.hstack([best_scores[active], scores])
            pool = np.hstack(
                [best_nodes[active], np.where(is_new, candidates, _NO_NEIGHBOR)]
            )
            top_indices = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            pool, scores, pending = _take_along_rows(
                top_indices, pool, scores, np.hstack([pending, is_new])
            )
            best_nodes[active], best_scores[active] = pool, scores

            frontier_indices = np.argsort(np.where(pending, -scores, np.inf), axis=1)[
                :, :_EXPANSIONS_PER_STEP
            ]
            frontier, should_expand = _take_along_rows(frontier_indices, pool, pending)
            np.put_along_axis(pending, frontier_indices, False, axis=1)
            candidates = np.where(
                should_expand[:, :, None], layer[frontier], _NO_NEIGHBOR
            ).reshape(len(active), -1)
            still_active = should_expand.any(axis=1)
            active = active[still_active]
            candidates = candidates[still_active]
            pending = pending[still_active]
        return best_nodes, best_scores

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of (query row, node) pairs with similarity near or above `min_similarity`.

        Beam search finds seed nodes near each query. A breadth-first search then follows edges in
        both directions while nodes stay in range, so `beam` does not limit the number of results.
        A beam at least as wide as the shard starts from every node, making the search exhaustive.
        """
        base, n_nodes = self.layers[0], len(self.vectors)
        sources = np.nonzero(base != _NO_NEIGHBOR)[0]
        targets = base[base != _NO_NEIGHBOR].astype(np.int64)
        symmetric_edges = np.unique(
            np.append(sources * n_nodes + targets, targets * n_nodes + sources)
        )
        offsets = symmetric_edges.searchsorted(np.arange(n_nodes + 1) * n_nodes)
        neighbors = symmetric_edges % n_nodes
        for start in range(0, len(queries), _BLOCK_QUERIES):
            block = queries[start : start + _BLOCK_QUERIES].astype(np.float32)
            all_nodes = np.broadcast_to(
                np.arange(n_nodes, dtype=np.int32), (len(block), n_nodes)
            )
            entry_points = all_nodes if beam >= n_nodes else self._descend(block, 0)
            candidates, scores = self._beam_search(
                base, block, entry_points, min(beam, n_nodes)
            )
            rows, columns = np.nonzero(scores >= min_similarity - _DETOUR)
            nodes = candidates[rows, columns]
            visited = np.zeros((len(block), n_nodes), bool)
            visited[rows, nodes] = True
            while len(rows):
                yield rows + start, nodes
                reached = np.zeros_like(visited)
                degrees = np.diff(offsets)[nodes]
                for chunk in slice_by_budget(degrees, 4 * _BLOCK_VALUES):
                    next_nodes = neighbors[
                        concat_ranges(offsets[nodes[chunk]], degrees[chunk])
                    ]
                    reached[np.repeat(rows[chunk], degrees[chunk]), next_nodes] = True
                rows, nodes = np.divmod(np.flatnonzero(reached & ~visited), n_nodes)
                visited |= reached
                in_range = (
                    paired_dot_products(block, rows, self.vectors, nodes)
                    >= min_similarity - _DETOUR
                )
                rows, nodes = rows[in_range], nodes[in_range]


def _take_along_rows(columns: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Gather the same per-row column indices from several arrays of equal shape."""
    flat_indices = columns + np.arange(len(columns))[:, None] * arrays[0].shape[1]
    return [array.take(flat_indices) for array in arrays]
