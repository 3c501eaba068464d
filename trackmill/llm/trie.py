"""An array-backed trie that supports vectorised traversal with NumPy."""

from collections.abc import Sequence

import numpy as np

SYMBOL_BITS = 21


class Trie:
    """A prefix tree over byte or code point sequences, with nodes numbered breadth-first from the root (0).

    ``ends`` holds each entry's terminal node; ``parents`` and ``symbols`` hold each node's parent and last symbol.
    """

    def __init__(self, entries: Sequence[Sequence[int]]):
        prefixes = {
            tuple(entry[: end + 1]) for entry in entries for end in range(len(entry))
        }
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_ids = {(): 0} | {path: node_id for node_id, path in enumerate(paths, 1)}
        self.parents = np.array([-1, *(node_ids[path[:-1]] for path in paths)])
        self.symbols = np.array([0, *(path[-1] for path in paths)])
        self.ends = np.array([node_ids[tuple(entry)] for entry in entries], np.int64)
        self._first_child = np.searchsorted(self.parents, np.arange(len(node_ids) + 1))
        self._edges = self.parents << SYMBOL_BITS | self.symbols

    def __len__(self) -> int:
        return len(self.symbols)

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or 0 if there is none."""
        edge_keys = nodes << SYMBOL_BITS | symbols
        edge_indices = np.minimum(
            np.searchsorted(self._edges, edge_keys), len(self) - 1
        )
        return np.where(self._edges[edge_indices] == edge_keys, edge_indices, 0)

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all children of the given nodes and the index of each child's parent in ``nodes``."""
        first_child = self._first_child[nodes]
        child_counts = self._first_child[nodes + 1] - first_child
        parent_indices = np.repeat(np.arange(len(nodes)), child_counts)
        return (
            np.arange(len(parent_indices))
            + (first_child - np.cumsum(child_counts) + child_counts)[parent_indices],
            parent_indices,
        )
