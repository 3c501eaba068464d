"""Confidence intervals for correlations using the Poisson bootstrap (Hanley and MacGibbon, 2006).

Instead of drawing each resample, every track gets one Poisson(1) weight per resample. Each task aggregates its
rows into weighted sums for all resamples with one matrix product per batch, so the data is read once and only
the partial sums are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.kernels import to_matrix, poisson_weights
from trackmill.models.inputs import Scaling
from trackmill.operators.cleaning import cast_numeric
from trackmill.operators.sampling import SEED
from trackmill.operators.statistics import TARGET, feature_fits
from trackmill.schema import FEATURES
from trackmill.sources.storage import materialize

RESAMPLES = 400
SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")

# A resample is treated as constant if its variance is within the rounding error of its sum of squares.
ROUNDING_ERROR = 1e-12


def correlation_intervals(
    tracks: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    confidence: float = 0.95,
    n_resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return each feature's exact ``pearson_corr`` with the target and percentile bounds ``ci_low`` and ``ci_high``.

    ``tracks`` must have one row per ``track_id``. The bootstrap weights depend only on that id and the seed.
    """
    columns = [*features, target]
    row_seed = F.xxhash64(F.lit(seed), "track_id").alias("draw")
    numeric_df = materialize(cast_numeric(tracks, columns).select(row_seed, *columns))
    centred = [
        F.col(name) - mean
        for name, mean in zip(columns, Scaling.fit(numeric_df, columns).means)
    ]
    partial_sums = numeric_df.select(
        "draw", F.array(*centred).alias("values")
    ).mapInArrow(
        _make_resample_aggregator(list(features), n_resamples),
        ", ".join(
            [
                "feature string",
                "resample bigint",
                *(f"{name} double" for name in SUM_COLUMNS),
            ]
        ),
    )
    sums = partial_sums.groupBy("feature", "resample").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )
    tail_prob = (1 - confidence) / 2
    interval = F.percentile(_correlation(), [tail_prob, 1 - tail_prob])
    bounds = sums.filter(F.col("n") > 1).groupBy("feature").agg(interval.alias("ci"))
    # Round off floating-point noise, which depends on the order in which tasks sum their rows.
    low, high = (F.round(F.get("ci", index), 10) for index in (0, 1))
    fits = feature_fits(numeric_df, features, target).join(bounds, "feature", "left")
    return fits.select(
        "feature", "n", "pearson_corr", low.alias("ci_low"), high.alias("ci_high")
    )


def _correlation() -> Column:
    n, x, y, xx, yy, xy = (F.col(name) for name in SUM_COLUMNS)
    x_scatter = xx - x * x / n
    y_scatter = yy - y * y / n
    is_defined = (x_scatter > ROUNDING_ERROR * xx) & (y_scatter > ROUNDING_ERROR * yy)
    return F.when(is_defined, (xy - x * y / n) / F.sqrt(x_scatter * y_scatter))


def _make_resample_aggregator(features: list[str], n_resamples: int) -> Callable:
    """Build a ``mapInArrow`` function that reduces a partition to ``SUM_COLUMNS`` per feature and resample."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(SUM_COLUMNS) * len(features), n_resamples))
        for batch in batches:
            values = to_matrix(batch["values"])
            is_complete = ~np.isnan(values[:, :-1] + values[:, -1:])
            x = np.where(is_complete, values[:, :-1], 0)
            y = np.where(is_complete, values[:, -1:], 0)
            terms = np.hstack([is_complete, x, y, x * x, y * y, x * y])
            totals += terms.T @ poisson_weights(batch["draw"].to_numpy(), n_resamples)
        keys = {
            "feature": np.repeat(features, n_resamples),
            "resample": np.tile(np.arange(n_resamples), len(features)),
        }
        yield pa.record_batch(
            keys | dict(zip(SUM_COLUMNS, totals.reshape(len(SUM_COLUMNS), -1)))
        )

    return aggregate_partition
