"""Approximate nearest neighbour search over audio features, without an all-pairs comparison.

The feature space is partitioned into overlapping blocks of bounded size (a spill tree; see Liu, Moore, Gray and
Yang, 2004). Each track has one primary block and is queried only there, by exact search, so tracks are shuffled
once and neighbour lists are never shuffled. Before the shuffle, the overlap is increased until the target recall
is reached on a sample of probe tracks whose exact neighbours serve as ground truth.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.kernels import (
    SplitPlane,
    to_matrix,
    partition_points,
    find_nearest_neighbours,
    find_nearest_neighbours_pruned,
)
from trackmill.models.inputs import Scaling
from trackmill.operators.ranking import top_k_per_group
from trackmill.operators.sampling import SEED, sample_fraction, sample_n
from trackmill.sources.storage import materialize, materialize_with_metrics
from trackmill.sources.tables import create_small_table

NEIGHBOURS = 5
TARGET_RECALL = 0.95
BLOCK_ROWS = 400_000
PROBES = 400
# Use smaller blocks for a small catalogue to preserve parallelism.
MIN_BLOCKS = 16
MIN_BLOCK_ROWS = 10_000
# Splits are chosen from a sample of this many tracks in total or this many per block, whichever is larger.
SAMPLE_ROWS = 50_000
SAMPLE_ROWS_PER_BLOCK = 200
# Fractions of a tree node's tracks that may be replicated across a split in each direction, tried in this order.
OVERLAP_CANDIDATES = (0.04, 0.05, 0.06, 0.07, 0.08, 0.1, 0.12, 0.15, 0.2)
# If the average track would be replicated to more blocks than this, the block size is doubled instead.
MAX_COPIES = 8

NEIGHBOURS_SCHEMA = "track_id string, near array<struct<distance double, track_id string, popularity int>>"


def similar_tracks(
    tracks: DataFrame,
    k: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``k`` approximate neighbours per complete track, with their ``rank``, exact ``distance`` and popularity.

    Distance is Euclidean over the standardised features. The overlap, and then the block size, is increased until
    the estimated fraction of true nearest neighbours is at least ``target_recall``. Raises ``ArithmeticError``
    if even a single block containing all tracks cannot reach the target.
    """
    tracks, metrics = materialize_with_metrics(tracks, n=F.count("*"))
    points = tracks.select(
        "track_id", "popularity", Scaling.fit(tracks).standardised().alias("point")
    )
    n = metrics["n"]
    k = min(k, n - 1)
    if k < 1:
        schema = "track_id string, rank bigint, similar_id string, distance double, similar_popularity int"
        return create_small_table(tracks.sparkSession, [], schema)

    block_rows = min(block_rows, max(n // MIN_BLOCKS, MIN_BLOCK_ROWS))
    fraction = min(1.0, max(SAMPLE_ROWS / n, SAMPLE_ROWS_PER_BLOCK / block_rows))
    points, resolved = _resolve_duplicate_points(
        points, sample_fraction(points, ["track_id"], fraction, seed), k
    )
    sample = _collect_points(
        sample_fraction(points, ["track_id"], fraction, seed).orderBy("track_id")
    )
    probes = _collect_points(sample_n(points, ["track_id"], PROBES, seed + 1))
    tree = _plan_blocks(
        sample,
        _find_exact_neighbours(points, probes, k),
        block_rows * fraction,
        target_recall,
    )
    neighbours = _search_blocks(
        points, tree, len(list(partition_points(sample, tree))), k
    ).unionByName(resolved)
    return neighbours.select(
        "track_id", F.posexplode(F.sort_array("near")).alias("index", "other")
    ).select(
        "track_id",
        (F.col("index") + 1).cast("bigint").alias("rank"),
        F.col("other.track_id").alias("similar_id"),
        "other.distance",
        F.col("other.popularity").alias("similar_popularity"),
    )


def _collect_points(points: DataFrame) -> np.ndarray:
    return to_matrix(points.select("point").toArrow()["point"].combine_chunks())


def _resolve_duplicate_points(
    points: DataFrame, sample: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tracks that still need a search, and the resolved duplicates with their neighbours in ``near``.

    No split can separate identical points. If the sample has more than ``k`` copies of a point, ``k + 1`` stay in
    the search, which is enough for any query, and become the neighbours of the remaining copies. The broadcast
    table holds at most one list per sample row.
    """
    near_expr = f"slice(sort_array(collect_list(struct(0D AS distance, track_id, popularity))), 1, {k + 1}) AS near"
    duplicate_groups = materialize(
        sample.groupBy("point").agg(F.expr(near_expr)).filter(F.size("near") > k)
    )
    joined = points.join(F.broadcast(duplicate_groups), "point", "left")
    is_resolved = F.expr("array_contains(near.track_id, track_id) IS FALSE")
    resolved = joined.filter(is_resolved).select(
        "track_id", F.slice("near", 1, k).alias("near")
    )
    return joined.filter(~is_resolved).drop("near"), resolved


def _find_exact_neighbours(points: DataFrame, probes: np.ndarray, k: int) -> np.ndarray:
    """Return each probe's point followed by its ``k`` exact nearest neighbours, using a single full scan."""

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_top_k = []
        for batch in batches:
            candidates = pa.concat_arrays([*running_top_k, batch["point"]])
            indices, distances = find_nearest_neighbours(
                probes, to_matrix(candidates), k + 1
            )
            running_top_k = [candidates.take(np.unique(indices))]
        if running_top_k:
            probe_ids = np.repeat(np.arange(len(probes)), indices.shape[1])
            nearest = candidates.take(indices.ravel())
            yield pa.record_batch(
                {"probe": probe_ids, "distance": distances.ravel(), "point": nearest}
            )

    local_top_k = points.select("point").mapInArrow(
        find_partition_top_k, "probe bigint, distance double, point array<double>"
    )
    ranked = top_k_per_group(local_top_k, ["probe"], ["distance"], k + 1).select(
        "probe", "rank", "point"
    )
    return np.array([row.point for row in sorted(ranked.collect())]).reshape(
        len(probes), k + 1, -1
    )


def _plan_blocks(
    sample: np.ndarray,
    ground_truth: np.ndarray,
    block_rows: float,
    target_recall: float,
) -> tuple:
    """Return the lowest-overlap tree that meets the target recall, starting at ``block_rows`` sample rows per block."""
    while True:
        for overlap in OVERLAP_CANDIDATES:
            depth = math.log(block_rows / len(sample), 0.5 + overlap)
            if (1 + 2 * overlap) ** depth > MAX_COPIES:
                break
            tree = _build_tree(
                sample,
                np.zeros(len(sample)),
                overlap,
                ground_truth.shape[1],
                block_rows,
            )
            if _estimate_recall(tree, ground_truth) >= target_recall:
                return tree
        if block_rows >= len(sample):
            raise ArithmeticError(
                f"the neighbour search cannot reach a recall of {target_recall}"
            )
        block_rows *= 2


def _build_tree(
    points: np.ndarray,
    spill: np.ndarray,
    overlap: float,
    min_rows: int,
    max_rows: float,
) -> tuple:
    """Recursively split the sample near the median, where density is lowest, until leaves have at most ``max_rows``."""
    if len(points) <= max(max_rows, min_rows):
        return ()
    _, axes = np.linalg.eigh(np.cov(points.T))
    quantile_levels = np.linspace(0.4, 0.6, 5) + np.array([[-overlap], [0], [overlap]])
    low, middle, high = np.quantile(points @ axes, quantile_levels, axis=0)
    best = np.unravel_index((high - low).argmax(), middle.shape)
    split = SplitPlane(axes[:, best[1]], low[best], middle[best], high[best])
    sides = split.sides(points, spill)
    if not all(min_rows <= len(rows) < len(points) for rows, _ in sides):
        return ()
    return split, *(
        _build_tree(points[rows], child_spill, overlap, min_rows, max_rows)
        for rows, child_spill in sides
    )


def _estimate_recall(tree: tuple, ground_truth: np.ndarray) -> float:
    """Return the mean fraction of a probe's true neighbours in its primary block, minus three standard errors."""
    n_probes, points_per_probe, n_features = ground_truth.shape
    recalls = np.zeros(n_probes)
    for rows, is_primary in partition_points(
        ground_truth.reshape(-1, n_features), tree
    ):
        probe_ids, ranks = np.divmod(rows, points_per_probe)
        query_indices = probe_ids[is_primary & (ranks == 0)]
        recalls[query_indices] = np.bincount(probe_ids[ranks > 0], minlength=n_probes)[
            query_indices
        ] / (points_per_probe - 1)
    return recalls.mean() - 3 * recalls.std() / math.sqrt(n_probes)


def _search_blocks(points: DataFrame, tree: tuple, n_blocks: int, k: int) -> DataFrame:
    """Return one row per track with ``near``, its nearest neighbours in its primary block. Runs one task per block."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, is_primary = zip(*partition_points(to_matrix(batch["point"]), tree))
            block_ids = np.repeat(
                np.arange(n_blocks, dtype=np.int32), [len(indices) for indices in rows]
            )
            replicated = batch.take(np.concatenate(rows)).append_column(
                "at_home", pa.array(np.concatenate(is_primary))
            )
            yield replicated.append_column("block", pa.array(block_ids))

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            # Sort so that distance ties are broken by the lowest track_id.
            block = pa.concat_batches(batches).sort_by("track_id")
            query_indices = np.flatnonzero(
                block["at_home"].to_numpy(zero_copy_only=False)
            )
            indices, distances = find_nearest_neighbours_pruned(
                to_matrix(block["point"]), query_indices, k
            )
            neighbours = block.select(["track_id", "popularity"]).take(indices.ravel())
            structs = pa.StructArray.from_arrays(
                [distances.ravel(), *neighbours.columns],
                ["distance", *neighbours.column_names],
            )
            neighbour_lists = pa.ListArray.from_arrays(
                np.arange(len(query_indices) + 1) * k, structs
            )
            yield pa.record_batch(
                {
                    "track_id": block["track_id"].take(query_indices),
                    "near": neighbour_lists,
                }
            )

    schema = "track_id string, popularity int, point array<double>, at_home boolean, block int"
    block_assignments = points.select("track_id", "popularity", "point").mapInArrow(
        assign_blocks, schema
    )
    return block_assignments.repartitionById(n_blocks, "block").mapInArrow(
        search_block, NEIGHBOURS_SCHEMA
    )
