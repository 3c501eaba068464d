"""K-means clustering of tracks on their standardised audio features."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.models.inputs import Scaling
from trackmill.operators.sampling import SEED
from trackmill.operators.segments import count_and_means
from trackmill.schema import FEATURES
from trackmill.sources.storage import materialize_with_metrics
from trackmill.sources.tables import create_small_table

CLUSTERS = 8
RESTARTS = 3

# k-means runs until no centroid moves by more than this many standard deviations. No iteration limit is
# needed: every iteration lowers the cost, so convergence is guaranteed.
TOLERANCE = 0.02
NO_ITERATION_LIMIT = 2**31 - 1

FEATURE_INDICES = range(len(FEATURES))


@dataclass(frozen=True)
class Clustering:
    """Each track's ``cluster`` and ``distance``, the standardised centroids, their scaling and cluster profiles."""

    assignments: DataFrame
    centres: DataFrame
    scaling: Scaling
    profiles: DataFrame


def cluster_tracks(
    tracks: DataFrame, k: int = CLUSTERS, n_restarts: int = RESTARTS, seed: int = SEED
) -> Clustering:
    """Cluster complete tracks. Clusters are numbered from 0, largest first; a centroid is the mean of its tracks."""
    tracks, metrics = materialize_with_metrics(tracks, n=F.count("*"))
    scaling = Scaling.fit(tracks)
    points = tracks.withColumn("point", scaling.standardised())
    clustered = (
        _fit_best_kmeans(points, k, n_restarts, seed)
        if metrics["n"]
        else points.withColumn("group", F.lit(0))
    )
    clustered, centroids = _fill_empty_clusters(clustered, k)
    with_centroids = clustered.join(centroids, "group")
    return Clustering(
        assignments=with_centroids.select(
            "track_id", "cluster", _distance().alias("distance")
        ),
        centres=centroids.selectExpr(
            "cluster",
            *(f"centre[{axis}] AS {FEATURES[axis]}" for axis in FEATURE_INDICES),
        ),
        scaling=scaling,
        profiles=with_centroids.groupBy("cluster").agg(
            *count_and_means(tracks, ["popularity", *FEATURES])
        ),
    )


def _fit_best_kmeans(
    points: DataFrame, k: int, n_restarts: int, seed: int
) -> DataFrame:
    """Add each point's ``group`` from the lowest-cost run, since a single run can converge to a poor local optimum."""
    vectors = points.withColumn("features", array_to_vector("point"))
    make_kmeans = partial(
        KMeans, k=k, tol=TOLERANCE, maxIter=NO_ITERATION_LIMIT, predictionCol="group"
    )
    runs = {
        f"run_{index}": partial(make_kmeans(seed=seed + index).fit, vectors)
        for index in range(n_restarts)
    }
    models = run_concurrently(points.sparkSession, **runs).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def _fill_empty_clusters(clustered: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Ensure there are ``k`` clusters, given enough distinct points, and return the assignments and centroids.

    k-means can miss a rare point among many duplicates. The point farthest from its centroid then gets its own cluster.
    """
    centroids, n_clusters = _compute_centroids(clustered)
    for offset in range(k - n_clusters):
        (farthest,) = (
            clustered.join(centroids, "group")
            .agg(F.max(F.struct(_distance(), "point")))
            .first()
        )
        if farthest is None or farthest[0] == 0:
            break
        is_farthest = F.col("point") == F.lit(farthest.point)
        clustered = clustered.withColumn(
            "group", F.when(is_farthest, k + offset).otherwise(F.col("group"))
        )
        centroids, _ = _compute_centroids(clustered)
    return clustered, centroids


def _compute_centroids(clustered: DataFrame) -> tuple[DataFrame, int]:
    """Return a broadcast lookup table of each group's ``cluster`` id and ``centre``, and the number of groups."""
    centroid = F.expr(
        f"array({', '.join(f'avg(point[{axis}])' for axis in FEATURE_INDICES)})"
    )
    groups = (
        clustered.groupBy("group")
        .agg(F.count("*").alias("size"), centroid.alias("centre"))
        .collect()
    )
    groups.sort(key=lambda row: (-row.size, row.centre))
    rows = [
        (row.group, cluster_id, row.centre) for cluster_id, row in enumerate(groups)
    ]
    centroids = create_small_table(
        clustered.sparkSession, rows, "group int, cluster int, centre array<double>"
    )
    return F.broadcast(centroids), len(rows)


def _distance() -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'pow(point[{axis}] - centre[{axis}], 2)' for axis in FEATURE_INDICES)})"
    )
