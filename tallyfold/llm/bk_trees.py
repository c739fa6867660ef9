"""Vectorised construction and search of Burkhard-Keller trees (BK-trees) over 64-bit values.

Each edge is labelled with the Hamming distance from the parent to every node in the child's
subtree. A query at distance d from a node therefore only needs to follow edges d - r to d + r to
find all values within radius r (Burkhard and Keller, 1973).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyfold.llm.texts import offsets_to_segment_ids, ranges

# An edge is encoded as parent * EDGES + distance. Searches never look up a distance above 128.
EDGES = 256
ROOT_EDGE = 0
MAX_FRONTIER = 1 << 16


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between two arrays of 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class Forest:
    """BK-trees stored contiguously in flat arrays, each starting with its root.

    ``edges`` holds each node's incoming edge, with the parent index relative to its own tree.
    """

    values: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, offsets: np.ndarray) -> "Forest":
        """Build one tree per segment of distinct values, level by level across all trees."""
        roots = offsets[offsets_to_segment_ids(offsets)]
        edges = np.full(len(values), ROOT_EDGE)
        pending = np.flatnonzero(np.arange(len(values)) != roots)
        parents = roots[pending]
        while len(pending):
            candidate_edges = parents * EDGES + hamming_distances(
                values[pending], values[parents]
            )
            new_edges, first_indices, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices]
            edges[children] = new_edges - roots[children] * EDGES
            still_pending = children[inverse] != pending
            pending = pending[still_pending]
            parents = children[inverse][still_pending]
        return cls(values, edges, offsets)

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of matches within ``radius`` in each query's tree."""
        edges = self.edges + self.bounds[offsets_to_segment_ids(self.bounds)] * EDGES
        children = np.argsort(edges)
        edges = edges[children]
        frontier = [(np.arange(len(queries)), self.bounds[tree_ids])]
        while frontier:
            query_indices, nodes = frontier.pop()
            if len(query_indices) > MAX_FRONTIER:
                frontier.append((query_indices[MAX_FRONTIER:], nodes[MAX_FRONTIER:]))
                query_indices = query_indices[:MAX_FRONTIER]
                nodes = nodes[:MAX_FRONTIER]
            distances = hamming_distances(queries[query_indices], self.values[nodes])
            yield query_indices[distances <= radius], nodes[distances <= radius]
            starts = np.searchsorted(
                edges, nodes * EDGES + np.maximum(distances - radius, 1)
            )
            counts = (
                np.searchsorted(edges, nodes * EDGES + distances + radius, "right")
                - starts
            )
            if counts.any():
                frontier.append(
                    (np.repeat(query_indices, counts), children[ranges(starts, counts)])
                )
