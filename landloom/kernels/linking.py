"""Connected components of a graph that fits in one task."""

import numpy as np


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to n_nodes - 1 with the lowest node ID in their connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def distance_to_tail(successor: np.ndarray, is_tail: np.ndarray) -> np.ndarray:
    """Compute each node's distance to the tail of its linked list by pointer doubling."""
    jump = np.where(is_tail, np.arange(len(successor)), successor)
    distance = (~is_tail).astype(np.int64)
    while (increment := distance[jump]).any():
        distance, jump = distance + increment, jump[jump]
    return distance
