"""NumPy kernels that run on executors, processing one Arrow batch or block of rows at a time."""

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of queries per distance computation, chosen so that the distances fit in the CPU cache.
QUERY_BLOCK_SIZE = 32
# Maximum points per k-d tree leaf. A query either scans a whole leaf or prunes it.
LEAF_SIZE = 600


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they have at least ``min_rows`` rows. The last may have fewer."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def poisson_weights(keys: np.ndarray, n_draws: int) -> np.ndarray:
    """Generate ``n_draws`` deterministic Poisson(1) weights per 64-bit key, seeded only by the key."""
    # The increment, shifts and multipliers come from the SplitMix64 generator (Steele, Lea and Flood, 2014).
    counters = np.arange(1, math.ceil(n_draws / 4) + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = keys.astype(np.uint64)[:, None] + counters
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    inverse_cdf = np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.uint8
    )
    return inverse_cdf[bits.view(np.uint16)[:, :n_draws]].astype(np.float64)


def find_nearest_neighbours(
    queries: np.ndarray, points: np.ndarray, k: int, same: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of up to ``k`` nearest neighbours for each query.

    Set ``same`` when the queries are the points themselves, to exclude self-matches.
    """
    origin = points[len(points) // 2]
    # left @ right is the squared distance minus the query's squared norm, which preserves the ranking.
    left = np.column_stack([-2 * (queries - origin), np.ones(len(queries))])
    right = np.vstack([(points - origin).T, ((points - origin) ** 2).sum(axis=1)])
    neighbours = np.empty((len(queries), min(k, len(points) - same)), dtype=np.int64)
    for start in range(0, len(queries), QUERY_BLOCK_SIZE):
        scores = left[start : start + QUERY_BLOCK_SIZE] @ right
        rows = np.arange(len(scores))
        if same:
            scores[rows, start + rows] = np.inf
        for rank in range(neighbours.shape[1]):
            neighbours[start + rows, rank] = nearest = scores.argmin(axis=1)
            scores[rows, nearest] = np.inf
    # Sum one axis at a time so that a pair's distance is bitwise identical wherever it is computed.
    sq_distances = sum(
        (queries[:, [axis]] - points[neighbours, axis]) ** 2
        for axis in range(points.shape[1])
    )
    return neighbours, np.sqrt(sq_distances)


def find_nearest_neighbours_pruned(
    points: np.ndarray, query_indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``k`` nearest neighbours of the points at ``query_indices`` using a k-d tree.

    Returns indices and distances like ``find_nearest_neighbours``. Requires more than ``k`` points and
    excludes self-matches. Each query scans its own leaf first, then prunes leaves whose bounding box is
    farther away than its current ``k``-th nearest neighbour.
    """
    leaves = [np.arange(len(points))]
    while len(leaves[-1]) > max(LEAF_SIZE, 2 * k + 1):
        sorted_leaves = (
            rows[points[rows, points[rows].var(axis=0).argmax()].argsort()]
            for rows in leaves
        )
        leaves = [
            np.sort(half) for rows in sorted_leaves for half in np.array_split(rows, 2)
        ]
    low, high = (
        np.array([reduce_fn(points[rows], axis=0) for rows in leaves])
        for reduce_fn in (np.min, np.max)
    )
    leaf_ids = np.empty(len(points), dtype=np.int64)
    neighbours = np.empty((len(points), k), dtype=np.int64)
    distances = np.empty((len(points), k))
    for leaf_id, rows in enumerate(leaves):
        candidates, distances[rows] = find_nearest_neighbours(
            points[rows], points[rows], k, same=True
        )
        leaf_ids[rows], neighbours[rows] = leaf_id, rows[candidates]

    stack = [(0, len(leaves), query_indices)]
    while stack:
        start, end, queries = stack.pop()
        offsets = points.take(queries, axis=0)
        offsets -= np.minimum(
            np.maximum(offsets, low[start:end].min(axis=0)), high[start:end].max(axis=0)
        )
        queries = queries[
            np.sqrt(np.einsum("ij,ij->i", offsets, offsets)) <= distances[queries, -1]
        ]
        if end - start > 1:
            stack += [
                (start, (start + end) // 2, queries),
                ((start + end) // 2, end, queries),
            ]
            continue
        rows, queries = leaves[start], queries[leaf_ids[queries] != start]
        queries = queries[
            _may_have_neighbours(points[queries], points[rows], distances[queries, -1])
        ]
        candidates, candidate_distances = find_nearest_neighbours(
            points[queries], points[rows], k
        )
        candidates, candidate_distances = np.hstack(
            [neighbours[queries], rows[candidates]]
        ), np.hstack([distances[queries], candidate_distances])
        top_k = np.lexsort((candidates, candidate_distances))[:, :k]
        neighbours[queries], distances[queries] = (
            np.take_along_axis(values, top_k, axis=1)
            for values in (candidates, candidate_distances)
        )
    return neighbours[query_indices], distances[query_indices]


def _may_have_neighbours(
    queries: np.ndarray, points: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a mask that is false only for queries guaranteed to have no point within their radius.

    Uses float32 for speed, with a tolerance for rounding error.
    """
    queries = queries - points[0]
    points = points - points[0]
    query_sq_norms = np.einsum("ij,ij->i", queries, queries)
    point_sq_norms = np.einsum("ij,ij->i", points, points)
    left = np.column_stack([-2 * points, point_sq_norms]).astype(np.float32)
    right = np.column_stack([queries, np.ones(len(queries))]).astype(np.float32)
    min_scores = np.empty(len(queries))
    block_size = 8 * QUERY_BLOCK_SIZE
    for start in range(0, len(queries), block_size):
        min_scores[start : start + block_size] = (
            left @ right[start : start + block_size].T
        ).min(axis=0)
    return (
        min_scores + query_sq_norms
        <= radii**2
        + 1e-5 * (query_sq_norms + point_sq_norms.max())
        + np.finfo(np.float32).tiny
    )


class SplitPlane(NamedTuple):
    """A hyperplane normal to ``axis`` at ``middle``. Points between ``low`` and ``high`` are replicated across it."""

    axis: np.ndarray
    low: float
    middle: float
    high: float

    def sides(
        self, points: np.ndarray, spill_costs: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the point indices and updated spill costs for each side of the plane.

        A replica's spill cost is the sum of its squared, margin-normalised distances to the planes it has
        crossed. Only replicas with a cost below 1 are kept.
        """
        offset = (points * self.axis).sum(axis=1) - self.middle
        eps = np.finfo(float).eps
        margin = np.where(offset > 0, self.high - self.middle, self.middle - self.low)
        replica_costs = spill_costs + ((np.abs(offset) + eps) / (margin + eps)) ** 2
        costs_by_side = (
            np.where(on_side, spill_costs, replica_costs)
            for on_side in (offset <= 0, offset > 0)
        )
        return [
            (np.flatnonzero(costs < 1), costs[costs < 1]) for costs in costs_by_side
        ]


def partition_points(
    points: np.ndarray, tree: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the point indices in each spill tree leaf, with a mask of the primary (non-replica) points.

    A tree is a tuple of a ``SplitPlane`` and its two subtrees, or an empty tuple for a leaf.
    """
    stack = [(tree, np.arange(len(points)), np.zeros(len(points)))]
    while stack:
        tree, rows, spill_costs = stack.pop()
        if tree:
            sides = tree[0].sides(points[rows], spill_costs)
            stack += [
                (subtree, rows[indices], costs)
                for subtree, (indices, costs) in zip(tree[1:], sides)
            ]
        else:
            yield rows, spill_costs == 0


def z_order(
    points: np.ndarray, rotation: np.ndarray, bin_edges: np.ndarray
) -> np.ndarray:
    """Compute each point's Z-order (Morton) code on a rotated grid, given ``bin_edges`` for each axis."""
    n_dims = len(bin_edges)
    n_bits = bin_edges.shape[1].bit_length()
    cells = np.arange(1 << n_bits, dtype=np.int64)
    spread_bits = sum(((cells >> bit) & 1) << (bit * n_dims) for bit in range(n_bits))
    rotated = points @ rotation
    return sum(
        spread_bits[np.searchsorted(bin_edges[axis], rotated[:, axis])] << axis
        for axis in range(n_dims)
    )


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given edges ``(src, dst)``."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
