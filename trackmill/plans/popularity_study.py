"""Popularity study: analyse audio features by popularity bucket and artist, and correlate them with popularity."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.operators import deliveries, statistics
from trackmill.operators.artists import explode_artists, per_artist_stats
from trackmill.operators.cleaning import clean_tracks, dedupe_by_key, project_columns
from trackmill.operators.lines import parse_typed_rows
from trackmill.operators.ranking import count_desc_order
from trackmill.operators.sampling import SAMPLE_FRACTION, SEED
from trackmill.operators.segments import segmented_kpis
from trackmill.plans.ingest import quarantine_malformed_rows
from trackmill.schema import FEATURES
from trackmill.sources.export import ExportSource, open_deliveries, open_export
from trackmill.sources.storage import checkpoint_reliably
from trackmill.sources.tables import parquet_sink, partitioned_parquet_sink

REQUIRED_COLUMNS = ("track_id", "track_name", "artists", "popularity")
ARTIST_COLUMNS = ("duration_ms", "danceability", "energy")
DELIVERY_LINE_KEY = ("file_id", "line_no")
ARTIST_FILES = 4
MAX_ROW_ID = 2**63 - 1


def run(
    spark: SparkSession,
    source: ExportSource,
    output: str,
    artist_files: int | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> dict[str, DataFrame]:
    """Write an export's per-bucket KPIs, artist statistics, correlations, regressions and plot data.

    Reads ``source`` using its header, overwrites the tables under ``output`` and returns them keyed by name.
    Missing features are skipped, and malformed lines are counted and quarantined. ``fraction`` and ``seed``
    control plot sampling, and ``artist_files`` caps the number of output files for the artist statistics.
    """
    export = open_export(spark, source, REQUIRED_COLUMNS)
    columns = _get_study_columns(features, "line_id", "row_idx")
    rows = quarantine_malformed_rows(
        parse_typed_rows(export.lines, export.columns), columns, output
    )
    return _run_study(
        clean_tracks(rows), output, ["line_id"], features, fraction, seed, artist_files
    )


def run_on_deliveries(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
) -> dict[str, DataFrame]:
    """Run the popularity study on delivered files, using each file's own header.

    Files missing an id, name, artists or popularity column are listed in ``refused``. Features absent from all
    accepted files are omitted from every output. Deliveries are unordered, so deduplication for the KPIs keeps
    an arbitrary row per track.
    """
    files = open_deliveries(spark, source)
    rejected = parquet_sink(
        deliveries.find_rejected_files(files, REQUIRED_COLUMNS), f"{output}/refused"
    )
    columns = [
        *DELIVERY_LINE_KEY,
        *deliveries.delivered_columns(
            files, _get_study_columns(features), REQUIRED_COLUMNS
        ),
    ]
    rows = quarantine_malformed_rows(
        deliveries.load_tracks(files, REQUIRED_COLUMNS),
        columns,
        output,
        DELIVERY_LINE_KEY,
    )
    return _run_study(
        clean_tracks(rows), output, DELIVERY_LINE_KEY, features, fraction, seed, None
    ) | {"refused": rejected}


def _get_study_columns(features: Sequence[str], *id_columns: str) -> list[str]:
    return list(
        dict.fromkeys([*id_columns, *REQUIRED_COLUMNS, *ARTIST_COLUMNS, *features])
    )


def _run_study(
    tracks: DataFrame,
    output: str,
    key: Sequence[str],
    features: Sequence[str],
    fraction: float,
    seed: int,
    artist_files: int | None,
) -> dict[str, DataFrame]:
    results = run_concurrently(
        tracks.sparkSession,
        kpis=partial(write_kpis, tracks, output, features),
        per_artist=partial(write_artist_stats, tracks, output, artist_files),
        plots=partial(write_plot_data, tracks, output, key, features, fraction, seed),
        fits=partial(_write_fits, tracks, output, features),
    )
    return results.pop("fits") | results.pop("plots") | results


def write_kpis(
    cleaned: DataFrame, output: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Write the KPIs per popularity bucket, both unpartitioned and partitioned by bucket.

    Tracks are deduplicated by lowest ``row_idx`` (nulls last), or arbitrarily if that column is missing.
    """
    rows = project_columns(cleaned, ["track_id", "row_idx", "popularity", *features])
    if "row_idx" in rows.columns:
        tracks = dedupe_by_key(
            rows.withColumn("row_idx", F.coalesce("row_idx", F.lit(MAX_ROW_ID)))
        )
    else:
        tracks = dedupe_by_key(rows, order_by=None)
    sorted_kpis = (
        segmented_kpis(tracks, features)
        .coalesce(1)
        .sortWithinPartitions("popularity_bucket")
    )
    kpis = parquet_sink(sorted_kpis, f"{output}/kpis")
    partitioned_parquet_sink(kpis, f"{output}/kpis_by_bucket", "popularity_bucket")
    return kpis


def write_artist_stats(
    cleaned: DataFrame, output: str, max_files: int | None = ARTIST_FILES
) -> DataFrame:
    """Write per-artist statistics by descending track count. ``max_files=None`` writes one file per sort task."""
    stats = per_artist_stats(explode_artists(cleaned)).orderBy(
        *count_desc_order("num_tracks", "artist")
    )
    return parquet_sink(stats, f"{output}/per_artist", max_files)


def write_correlations(fits: DataFrame, output: str) -> DataFrame:
    """Write the features ranked by their correlation with popularity."""
    return parquet_sink(statistics.feature_correlations(fits), f"{output}/correlations")


def write_regressions(fits: DataFrame, output: str) -> DataFrame:
    """Write the simple linear regression for each feature, best fit first."""
    return parquet_sink(statistics.feature_regressions(fits), f"{output}/regressions")


def write_plot_data(
    cleaned: DataFrame,
    output: str,
    key: Sequence[str] = ("row_idx",),
    features: Sequence[str] = FEATURES,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Write sampled points and trend lines to ``plots``, partitioned by feature, and the coefficients to ``trends``.

    ``key`` must uniquely identify a row.
    """
    sample = statistics.plot_sample(cleaned, key, features, fraction, seed)
    trends = statistics.fit_lines(sample, ["feature"]).select(
        "feature", "n", "slope", "intercept"
    )
    return run_concurrently(
        cleaned.sparkSession,
        plots=partial(
            partitioned_parquet_sink,
            statistics.scatter_trend_data(sample),
            f"{output}/plots",
            "feature",
        ),
        trends=partial(parquet_sink, trends, f"{output}/trends"),
    )


def _write_fits(
    cleaned: DataFrame, output: str, features: Sequence[str]
) -> dict[str, DataFrame]:
    fits = checkpoint_reliably(statistics.feature_fits(cleaned, features))
    return {
        "correlations": write_correlations(fits, output),
        "regressions": write_regressions(fits, output),
    }


def union_metrics(results: dict[str, DataFrame]) -> DataFrame:
    """Union a run's metrics into a long-format (output, item, metric, value) table for dashboards and comparisons."""

    def unpivot_metrics(name: str) -> DataFrame:
        id_column, *value_columns = results[name].drop("n", "rank").columns
        unpivoted = results[name].unpivot(id_column, value_columns, "metric", "value")
        return unpivoted.select(
            F.lit(name).alias("output"),
            F.col(id_column).alias("item"),
            "metric",
            "value",
        )

    return reduce(
        DataFrame.unionByName,
        map(unpivot_metrics, ("kpis", "per_artist", "correlations", "regressions")),
    )


def points_and_fits(results: dict[str, DataFrame]) -> DataFrame:
    """Union the plot points from ``run_on_deliveries`` with each feature's full-data and sample regression fits."""
    points = (
        results["plots"]
        .filter(F.col("kind") == "point")
        .select("feature", "kind", *DELIVERY_LINE_KEY, "x", "y")
    )
    fits = (
        results["correlations"]
        .selectExpr(
            "feature",
            "'fit' AS kind",
            "0L AS file_id",
            "0L AS line_no",
            "n",
            "pearson_corr",
        )
        .join(
            results["regressions"].select("feature", "r2", "slope", "intercept"),
            "feature",
        )
        .join(
            results["trends"]
            .drop("n")
            .toDF("feature", "trend_slope", "trend_intercept"),
            "feature",
            "left",
        )
    )
    return points.unionByName(fits, allowMissingColumns=True)
