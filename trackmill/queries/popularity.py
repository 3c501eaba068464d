"""Queries that analyse popularity by artist, genre and audio feature."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators import segments, statistics
from trackmill.operators.cleaning import clean_tracks, with_genre
from trackmill.plans import popularity_study
from trackmill.sources.storage import resolve_output_folder
from trackmill.sources.tables import read_tracks, read_tracks_as_stored


def _read_clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tracks(read_tracks(spark, data_dir))


def _fit_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.feature_fits(clean_tracks(read_tracks_as_stored(spark, data_dir)))


def popularity_bucket_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write audio feature KPIs per popularity bucket, counting each track once."""
    return popularity_study.write_kpis(
        _read_clean_tracks(spark, data_dir), resolve_output_folder(spark, output)
    )


def genre_bucket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity bucket KPIs by genre, without double-counting tracks in subtotals."""
    return segments.genre_bucket_kpis(read_tracks(spark, data_dir))


def per_artist_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = popularity_study.ARTIST_FILES,
) -> DataFrame:
    """Store each credited artist's number of rows and mean popularity, danceability, energy and duration."""
    return popularity_study.write_artist_stats(
        _read_clean_tracks(spark, data_dir),
        resolve_output_folder(spark, output),
        max_files,
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue's audio features ranked by their Pearson correlation with popularity."""
    return popularity_study.write_correlations(
        _fit_stored_features(spark, data_dir), resolve_output_folder(spark, output)
    )


def feature_regressions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a linear regression of popularity on each audio feature in the catalogue, ranked by R-squared."""
    return popularity_study.write_regressions(
        _fit_stored_features(spark, data_dir), resolve_output_folder(spark, output)
    )


def genre_feature_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress popularity on each audio feature within each genre."""
    pairs = statistics.feature_pairs(
        with_genre(_read_clean_tracks(spark, data_dir)), keep=["genre"]
    )
    regressions = statistics.fit_lines(pairs, ["genre", "feature"])
    return regressions.select(
        "genre", "feature", "n", "pearson_corr", "slope", "intercept", "r2"
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the audio features and popularity to detect collinearity."""
    return statistics.correlation_matrix(_read_clean_tracks(spark, data_dir))


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Spearman correlation with popularity, which is less sensitive to skew and outliers."""
    return statistics.rank_correlations(_read_clean_tracks(spark, data_dir))


def feature_popularity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each feature against popularity as a density grid over all rows."""
    return statistics.density_grid(_read_clean_tracks(spark, data_dir))


def scatter_trend_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write scatter plot data for each feature against popularity: a 5% sample and its trend line."""
    outputs = popularity_study.write_plot_data(
        _read_clean_tracks(spark, data_dir), resolve_output_folder(spark, output)
    )
    return outputs["plots"].select("feature", "kind", "idx", "x", "y")


def popularity_variance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of popularity variance explained by each categorical factor, such as genre or artist."""
    return segments.variance_by_category(read_tracks(spark, data_dir))
