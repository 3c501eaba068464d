"""Genre classification from audio features using linear discriminant analysis.

The model needs only each genre's mean and one pooled covariance matrix. These are simple aggregates, so fitting
takes a fixed number of passes regardless of the number of genres and tracks.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.functions.kernels import to_matrix
from trackmill.functions.numbers import to_sql_double
from trackmill.models.inputs import Moments, moments
from trackmill.sources.storage import materialize
from trackmill.sources.tables import parquet_sink, create_small_table

# Transforms that make each feature approximately normal. Proportions are first clipped to [margin, 1 - margin].
FEATURE_TRANSFORMS = (
    ("danceability", "logit", 1e-3),
    ("energy", "logit", 1e-3),
    ("valence", "logit", 1e-3),
    ("tempo", "identity", None),
    ("loudness", "asinh", None),
    ("acousticness", "logit", 1e-3),
    ("instrumentalness", "logit", 1e-6),
    ("liveness", "logit", 1e-3),
    ("speechiness", "logit", 1e-3),
)
FEATURE_TRANSFORM_SCHEMA = "feature string, scale string, margin double"
DISCRIMINANT_SCHEMA = "genre string, weights array<double>, bias double"

# Fraction of each feature's variance added to the diagonal of the pooled covariance to keep it invertible.
RIDGE = 1e-4

# Maximum number of genres sent to the executors at once. Larger models are scored in multiple passes.
GENRES_PER_PASS = 2000


@dataclass(frozen=True)
class GenreModel:
    """One linear discriminant per genre plus the feature transforms, stored as a directory of Parquet tables."""

    path: str

    def fit(self, tracks: DataFrame) -> None:
        """Fit the model on the complete tracks that have a ``genre``, and save it."""
        spark = tracks.sparkSession
        features = _transform_features(FEATURE_TRANSFORMS)
        train_df = tracks.filter(F.col("genre").isNotNull()).withColumns(features)
        mean_exprs = [F.avg(name).alias(name) for name in features]
        means = materialize(
            train_df.groupBy("genre").agg(F.count("*").alias("n"), *mean_exprs)
        )
        transforms_df = create_small_table(
            spark, FEATURE_TRANSFORMS, FEATURE_TRANSFORM_SCHEMA
        )
        results = run_concurrently(
            spark,
            overall=partial(moments, train_df, list(features)),
            between=partial(moments, means, list(features), "n"),
            preparation=partial(
                parquet_sink, transforms_df, f"{self.path}/preparation", 1
            ),
        )
        parquet_sink(
            _compute_discriminants(
                means, list(features), results["overall"], results["between"]
            ),
            f"{self.path}/genres",
        )

    def score(
        self, tracks: DataFrame, genres_per_pass: int = GENRES_PER_PASS
    ) -> DataFrame:
        """Add the saved model's ``predicted_genre`` to complete tracks; null if the training data had no genres."""
        spark = tracks.sparkSession
        features = _transform_features(
            spark.read.schema(FEATURE_TRANSFORM_SCHEMA)
            .parquet(f"{self.path}/preparation")
            .collect()
        )
        discriminants = spark.read.schema(DISCRIMINANT_SCHEMA).parquet(
            f"{self.path}/genres"
        )
        scored = tracks.withColumn(
            "_best", F.lit(None).cast("struct<score: double, genre: string>")
        )
        n_passes = math.ceil(discriminants.count() / genres_per_pass)
        for index in range(n_passes):
            bucket = discriminants.filter(
                F.pmod(F.xxhash64("genre"), F.lit(n_passes)) == index
            ).collect()
            if bucket:
                scored = materialize(scored) if index else scored
                scored = scored.withColumn(
                    "_best",
                    F.greatest(
                        "_best", _predict_genre(bucket, F.array(*features.values()))
                    ),
                )
        return scored.select(
            *tracks.columns, F.col("_best.genre").alias("predicted_genre")
        )


def _transform_features(transforms: Iterable[tuple]) -> dict[str, Column]:
    """Return the transformed column for each feature, in alphabetical order."""
    features = {}
    for feature, transform, margin in sorted(transforms):
        value = F.col(feature)
        if transform == "logit":
            clipped = F.least(F.greatest(value, F.lit(margin)), F.lit(1 - margin))
            value = F.log(clipped / (1 - clipped))
        features[feature] = F.asinh(value) if transform == "asinh" else value
    return features


def _compute_discriminants(
    means: DataFrame, features: list[str], overall: Moments, between: Moments
) -> DataFrame:
    """Compute the ``weights`` and ``bias`` of each genre's log-probability from its count and feature means."""
    variance = np.where(overall.varies, np.diag(overall.scatter), 1.0)
    pooled_cov = (overall.scatter - between.scatter + RIDGE * np.diag(variance)) / max(
        overall.n, 1
    )
    precision = np.linalg.inv(pooled_cov) * np.outer(overall.varies, overall.varies)
    centred = [
        f"(`{name}` - {to_sql_double(mean)})"
        for name, mean in zip(features, overall.mean)
    ]
    weights = [
        " + ".join(
            f"{to_sql_double(coef)} * {term}" for coef, term in zip(row, centred)
        )
        for row in precision
    ]
    bias_terms = [
        f"weights[{i}] * (`{name}` + {to_sql_double(overall.mean[i])}) / 2"
        for i, name in enumerate(features)
    ]
    with_weights = means.withColumn("weights", F.expr(f"array({', '.join(weights)})"))
    return with_weights.selectExpr(
        "genre", "weights", f"ln(n) - ({' + '.join(bias_terms)}) AS bias"
    )


def _predict_genre(discriminants: list[Row], features: Column) -> Column:
    """Return the top ``score`` and its ``genre`` among the given discriminants, using one matrix product per batch."""
    genres, weights, biases = zip(*sorted(discriminants, reverse=True))
    weights, biases = np.array(weights), np.array(biases)

    @F.arrow_udf("struct<score: double, genre: string>")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        scores = to_matrix(vectors) @ weights.T + biases
        predictions = pa.array(genres).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [scores.max(axis=1), predictions], ["score", "genre"]
        )

    return predict_batch(features)
