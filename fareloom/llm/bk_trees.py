"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints.

A node has at most one child per Hamming distance, and that child's entire subtree is at that distance from the
node. By the triangle inequality, a query at distance ``d`` from the node can only match in the subtrees at distances
``d - radius`` to ``d + radius``. Trees are concatenated in flat arrays, each with its root first, and are all
traversed together, one level per iteration.
"""

from collections.abc import Iterator

import numpy as np

from fareloom.llm.arrays import concat_ranges, lengths_to_offsets
from fareloom.llm.components import Pairs
from fareloom.llm.pigeonhole import FINGERPRINT_BITS

NUM_DISTANCES = FINGERPRINT_BITS + 1


def build_trees(fingerprints: np.ndarray, tree_sizes: np.ndarray) -> np.ndarray:
    """Insert each tree's fingerprints in order. Return each node's parent index within its tree, or -1 for a root."""
    roots = np.repeat(lengths_to_offsets(tree_sizes), tree_sizes)
    parents = np.full(len(fingerprints), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    current_nodes = roots[pending]
    while len(pending):
        edge_keys = current_nodes * NUM_DISTANCES + np.bitwise_count(
            fingerprints[pending] ^ fingerprints[current_nodes]
        )
        _, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        parents[children] = current_nodes[first_idx] - roots[children]
        still_pending = pending != children[edge_idx]
        pending = pending[still_pending]
        current_nodes = children[edge_idx][still_pending]
    return parents


def search_trees(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    tree_sizes: np.ndarray,
    queries: np.ndarray,
    tree_indices: np.ndarray,
    radius: int,
) -> Iterator[Pairs]:
    """Look up each query in the tree given by ``tree_indices``. Yield the matching query and node indices per level."""
    roots = lengths_to_offsets(tree_sizes)
    children = np.flatnonzero(parents >= 0)
    parent_idx = (np.repeat(roots, tree_sizes) + parents)[children]
    edge_keys = parent_idx * NUM_DISTANCES + np.bitwise_count(
        fingerprints[children] ^ fingerprints[parent_idx]
    )
    order = np.argsort(edge_keys)
    edge_keys = edge_keys[order]
    children = children[order]

    query_idx = np.arange(len(queries))
    node_idx = roots[tree_indices]
    while len(query_idx):
        distance = np.bitwise_count(queries[query_idx] ^ fingerprints[node_idx]).astype(
            np.int64
        )
        yield query_idx[distance <= radius], node_idx[distance <= radius]
        starts = np.searchsorted(
            edge_keys, node_idx * NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        counts = (
            np.searchsorted(
                edge_keys,
                node_idx * NUM_DISTANCES
                + np.minimum(distance + radius, FINGERPRINT_BITS),
                "right",
            )
            - starts
        )
        query_idx = np.repeat(query_idx, counts)
        node_idx = children[concat_ranges(starts, counts)]
