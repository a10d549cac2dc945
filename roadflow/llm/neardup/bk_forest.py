"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored in two flat arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, every
match within a radius of a query lies under an edge whose key is within that radius of the query's
distance to the node, so the search prunes all other edges.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from roadflow.llm.batches import concatenate_ranges

_NUM_DISTANCES = 65
_ROOT = -1


class BKForest(NamedTuple):
    """A forest with one BK-tree per distinct value of ``fingerprint & mask``.

    ``edges`` holds ``65 * parent + distance`` for each node, or -1 for a root. Nodes are in
    breadth-first order, so ``edges`` is sorted and the children within a radius are contiguous.
    """

    mask: np.uint64
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, mask: np.uint64, fingerprints: np.ndarray) -> "BKForest":
        """Insert distinct fingerprints level by level. The first per edge key becomes the node."""
        pending = fingerprints
        edge_keys = fingerprints & mask
        nodes, edges, n_nodes = [], [], 0
        while len(pending):
            unique_keys, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(unique_keys if nodes else np.full(len(unique_keys), _ROOT))
            nodes.append(pending[first_idx])
            distance = np.bitwise_count(pending ^ nodes[-1][inverse_idx])
            edge_keys = ((n_nodes + inverse_idx) * _NUM_DISTANCES + distance)[
                distance > 0
            ]
            pending = pending[distance > 0]
            n_nodes = n_nodes + len(first_idx)
        return cls(mask, np.concatenate(nodes), np.concatenate(edges))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the (query, node) indices with equal masked bits and within ``radius``."""
        root_keys = self.fingerprints[: np.searchsorted(self.edges, 0)] & self.mask
        node_idx = np.minimum(
            np.searchsorted(root_keys, queries & self.mask), len(root_keys) - 1
        )
        query_idx = np.flatnonzero(root_keys[node_idx] == queries & self.mask)
        node_idx = node_idx[query_idx]
        while len(query_idx):
            distance = np.bitwise_count(
                queries[query_idx] ^ self.fingerprints[node_idx]
            ).astype(np.int64)
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            distance_bounds = np.clip(
                [distance - radius, distance + radius + 1], 0, _NUM_DISTANCES
            )
            start, stop = np.searchsorted(
                self.edges, node_idx * _NUM_DISTANCES + distance_bounds
            )
            query_idx = np.repeat(query_idx, stop - start)
            node_idx = concatenate_ranges(start, stop - start)
