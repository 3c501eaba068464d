"""Predict a track's popularity, or its probability of being popular, from audio features, genre, artist and album.

Genre, artist and album are too high-cardinality for one-hot encoding, so they are target encoded: each value is
replaced by its mean training label, smoothed towards the global mean (Micci-Barreca, 2001). The encodings are
tables joined to the tracks, so they can grow with the catalogue while the regression stays at 21 inputs.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.functions.numbers import to_sql_double
from trackmill.functions.text import trim_blanks
from trackmill.models.inputs import Scaling, split_label
from trackmill.operators.artists import ARTIST_SEPARATOR
from trackmill.operators.cleaning import cast_numeric, distinct_tracks
from trackmill.operators.skew import HotKeys
from trackmill.schema import FEATURES
from trackmill.sources.storage import materialize
from trackmill.sources.tables import parquet_sink, create_small_table

# Lower bound of the top two popularity bands.
POPULARITY_THRESHOLD = 60

# Target encoding smoothing per categorical column: the weight of the global mean, in tracks.
PRIOR_TRACKS = {"genre": 10, "artist": 5, "album": 3}
ENCODING_FOLDS = 10

# Clip standardised features to this many standard deviations so that one outlier cannot dominate a score.
MAX_DEVIATION = 5

TOTALS_SCHEMA = "n_rows bigint, n bigint, total double, fold_n array<bigint>, fold_total array<double>"
MODEL_SCHEMA = (
    "logistic boolean, prior double, intercept double, coefficients array<double>"
)


def prepare_model_inputs(catalogue: DataFrame) -> DataFrame:
    """Return one row per cleaned track with its ``split``, popularity, finite features and hashed categories."""
    lead_artist = trim_blanks(F.substring_index("artists", ARTIST_SEPARATOR, 1))
    category_keys = {
        "genre": F.xxhash64(F.lower("track_genre")),
        "artist": F.xxhash64(lead_artist),
        "album": F.xxhash64(lead_artist, "album_name"),
    }
    tracks = distinct_tracks(
        catalogue.withColumns(category_keys), ["popularity", *FEATURES, *category_keys]
    )
    return materialize(
        cast_numeric(tracks, FEATURES).withColumn("split", split_label())
    )


@dataclass(frozen=True)
class PopularityModel:
    """A fitted model and its preprocessing state, stored as a directory of Parquet tables."""

    path: str

    def fit(self, tracks: DataFrame, label: Column, logistic: bool = False) -> None:
        """Fit the model to ``label`` on the 'train' split of ``prepare_model_inputs`` and save it."""
        spark = tracks.sparkSession
        labelled = tracks.withColumns(
            {
                "label": F.when(F.col("split") == "train", label.cast("double")),
                "fold": F.pmod(F.hash("track_id"), F.lit(ENCODING_FOLDS)),
            }
        )
        training = labelled.filter(F.col("label").isNotNull())
        writes = {
            name: partial(
                parquet_sink, _group_totals(labelled, name), f"{self.path}/{name}"
            )
            for name in PRIOR_TRACKS
        }
        results = run_concurrently(
            spark,
            scaling=partial(Scaling.fit, training),
            labels=partial(Scaling.fit, training, ["label"]),
            **writes,
        )
        scaling, (prior,), (label_stddev,) = (
            results["scaling"],
            results["labels"].means,
            results["labels"].stddevs,
        )
        if label_stddev:
            intercept, coefficients = _fit_regression(
                self._with_inputs(training, scaling, prior, out_of_fold=True), logistic
            )
        else:
            # The label has no variance, so fall back to an intercept-only model.
            intercept = math.copysign(math.inf, prior - 0.5) if logistic else prior
            coefficients = []
        scaling.save(spark, f"{self.path}/scaling")
        regression = create_small_table(
            spark, [(logistic, prior, intercept, coefficients)], MODEL_SCHEMA
        )
        parquet_sink(regression, f"{self.path}/regression")

    def score(self, tracks: DataFrame) -> DataFrame:
        """Add a non-null ``score`` from the saved model: a popularity clipped to [0, 100], or a probability."""
        spark = tracks.sparkSession
        (model,) = (
            spark.read.schema(MODEL_SCHEMA).parquet(f"{self.path}/regression").collect()
        )
        encoded = self._with_inputs(
            tracks,
            Scaling.load(spark, f"{self.path}/scaling"),
            model.prior,
            out_of_fold=False,
        )
        terms = [
            f"{to_sql_double(value)} * inputs[{index}]"
            for index, value in enumerate(model.coefficients)
        ]
        linear = F.expr(" + ".join([to_sql_double(model.intercept), *terms]))
        score = (
            1 / (1 + F.exp(-linear))
            if model.logistic
            else F.least(F.greatest(linear, F.lit(0.0)), F.lit(100.0))
        )
        return encoded.select(*tracks.columns, score.alias("score"))

    def _with_inputs(
        self, df: DataFrame, scaling: Scaling, prior: float, out_of_fold: bool
    ) -> DataFrame:
        """Add the ``inputs`` array: the standardised features, their squares and the target encodings.

        Training uses out-of-fold encodings, which exclude the track's own fold to prevent target leakage.
        Missing features and unseen categories are imputed with the mean.
        """
        for name, prior_weight in PRIOR_TRACKS.items():
            group_totals = df.sparkSession.read.schema(
                f"{name} bigint, {TOTALS_SCHEMA}"
            ).parquet(f"{self.path}/{name}")
            n, total = F.col("n"), F.col("total")
            if out_of_fold:
                n = n - F.get("fold_n", "fold")
                total = total - F.get("fold_total", "fold")
            effect = F.coalesce(
                (total - n * prior) / (n + prior_weight), F.lit(0.0)
            ).alias(f"{name}_effect")
            joined = HotKeys.of(group_totals, name, "n_rows").join(
                df, group_totals, "track_id", "left"
            )
            df = joined.select(*df.columns, effect)
        clipped = [
            f"least(greatest(z[{index}], -{MAX_DEVIATION}), {MAX_DEVIATION})"
            for index in range(len(FEATURES))
        ]
        inputs = [
            *clipped,
            *(f"pow({z}, 2)" for z in clipped),
            *(f"{name}_effect" for name in PRIOR_TRACKS),
        ]
        return df.withColumn("z", scaling.standardised()).selectExpr(
            "*", f"array({', '.join(inputs)}) AS inputs"
        )


def _fit_regression(training: DataFrame, logistic: bool) -> tuple[float, list[float]]:
    """Fit ``label`` on ``inputs``, lightly regularised for a unique solution. Return (intercept, coefficients)."""
    vectors = materialize(training.select("label", "inputs")).withColumn(
        "features", array_to_vector("inputs")
    )
    if logistic:
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(vectors)
    else:
        model = LinearRegression(regParam=1e-3, solver="normal").fit(vectors)
    return model.intercept, model.coefficients.toArray().tolist()


def _group_totals(df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's row count, plus its label count and sum both overall and per fold."""
    counts = ", ".join(
        f"count(label) FILTER (WHERE fold = {fold})" for fold in range(ENCODING_FOLDS)
    )
    sums = ", ".join(
        f"coalesce(sum(label) FILTER (WHERE fold = {fold}), 0)"
        for fold in range(ENCODING_FOLDS)
    )
    return df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        F.count("label").alias("n"),
        F.sum("label").alias("total"),
        F.expr(f"array({counts})").alias("fold_n"),
        F.expr(f"array({sums})").alias("fold_total"),
    )
