"""Least squares regression and principal component analysis.

Spark aggregates the rows into a 10 by 10 matrix of moments, and every model is fitted from that. Fifty-five
cross-validation fits therefore need no more passes over the data than a single fit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.models.inputs import (
    Moments,
    Scaling,
    complete_rows,
    grouped_moments,
    moments,
)
from trackmill.operators.statistics import TARGET
from trackmill.schema import FEATURES
from trackmill.sources.storage import materialize
from trackmill.sources.tables import create_small_table

FOLDS = 5

# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-11


class LinearFit(NamedTuple):
    """One coefficient per feature (0 for features excluded from the model) and the intercept."""

    coefficients: np.ndarray
    intercept: float


def least_squares(summary: Moments, predictors: Sequence[int]) -> LinearFit | None:
    """Regress the last column on ``predictors`` with an intercept. Return None if the solution is not unique."""
    predictors = list(predictors)
    if summary.n <= len(predictors) or not summary.varies[predictors].all():
        return None
    coefficients = np.zeros(len(summary.mean) - 1)
    if predictors:
        correlation = summary.correlation(predictors)
        if np.linalg.eigvalsh(correlation)[0] < SINGULARITY_TOLERANCE:
            return None
        scale = np.sqrt(np.diag(summary.scatter)[predictors])
        coefficients[predictors] = (
            np.linalg.solve(correlation, summary.scatter[predictors, -1] / scale)
            / scale
        )
    return LinearFit(
        coefficients, float(summary.mean[-1] - coefficients @ summary.mean[:-1])
    )


def multi_regression(
    df: DataFrame, features: Sequence[str] = FEATURES, target: str = TARGET
) -> DataFrame:
    """Regress the target on all features over the complete rows, returning one row per term.

    ``std_coefficient`` is standardised by the feature and target standard deviations, so it is comparable across
    features. The estimates are null if the solution is not unique or the target is constant.
    """
    columns = [*features, target]
    summary = moments(complete_rows(df, columns), columns)
    fit = least_squares(summary, range(len(features))) if summary.varies[-1] else None
    if fit is None:
        rows = [
            (term, None, None, summary.n, None) for term in (*features, "intercept")
        ]
    else:
        scale = np.sqrt(np.diag(summary.scatter))
        std_coefficients = fit.coefficients * scale[:-1] / scale[-1]
        r2 = fit.coefficients @ summary.scatter[:-1, -1] / summary.scatter[-1, -1]
        rows = [
            (*term, summary.n, r2)
            for term in zip(features, fit.coefficients, std_coefficients)
        ]
        rows.append(("intercept", fit.intercept, None, summary.n, r2))
    schema = (
        "term string, coefficient double, std_coefficient double, n bigint, r2 double"
    )
    return create_small_table(df.sparkSession, rows, schema)


def assign_fold(track_id: Column, n_folds: int = FOLDS) -> Column:
    """Return a track's fold: the code point of its id's last character, modulo ``n_folds``."""
    return F.ascii(F.right(track_id, F.lit(1))) % n_folds


def cross_validate(
    tracks: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Return the held-out ``rmse`` and ``mae`` per fold for each univariate model, 'all_features' and 'mean_only'."""
    columns = [*features, target]
    df = materialize(
        complete_rows(tracks, columns).select(
            assign_fold(F.col("track_id"), n_folds).alias("fold"), *columns
        )
    )
    per_fold = grouped_moments(df, columns, F.col("fold"))
    models = {name: [index] for index, name in enumerate(features)}
    models |= {"all_features": range(len(features)), "mean_only": []}
    fits = []
    for fold in per_fold:
        train_moments = sum(
            (m for other, m in sorted(per_fold.items()) if other != fold),
            Moments.empty(len(columns)),
        )
        for name, predictors in models.items():
            fit = least_squares(train_moments, predictors)
            coefficients, intercept = (
                (fit.coefficients.tolist(), fit.intercept) if fit else (None, None)
            )
            fits.append((name, fold, train_moments.n, coefficients, intercept))
    # Small enough to broadcast: one row per model and fold.
    schema = "model string, fold int, n_train bigint, coefficients array<double>, intercept double"
    fits_df = F.broadcast(create_small_table(tracks.sparkSession, fits, schema))
    terms = " + ".join(
        f"coefficients[{index}] * `{name}`" for index, name in enumerate(features)
    )
    error = F.expr(f"intercept + {terms} - `{target}`")
    return (
        df.join(fits_df, "fold")
        .groupBy("model", "fold", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def principal_components(
    tracks: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, Scaling]:
    """Return the eigenvectors of the feature correlation matrix and the corresponding feature scaling.

    Components are numbered from 1 by descending ``variance_share`` and signed so that the ``loading`` with the
    largest magnitude is positive. No components are returned if any feature is constant.
    """
    summary = moments(
        materialize(complete_rows(tracks, features).select(*features)), features
    )
    rows = []
    if summary.varies.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            summary.correlation(range(len(features)))
        )
        for component, (eigenvalue, eigenvector) in enumerate(
            zip(eigenvalues[::-1], eigenvectors.T[::-1]), start=1
        ):
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            variance_ratio = max(eigenvalue, 0.0) / len(features)
            rows += [
                (component, feature, loading, variance_ratio)
                for feature, loading in zip(features, loadings)
            ]
    stddevs = np.sqrt(
        np.where(summary.varies, np.diag(summary.scatter), 0) / max(summary.n - 1, 1)
    )
    schema = "component int, feature string, loading double, variance_share double"
    scaling = Scaling(
        tuple(features), tuple(summary.mean.tolist()), tuple(stddevs.tolist())
    )
    return create_small_table(tracks.sparkSession, rows, schema), scaling
