"""End-to-end batch jobs that run on the archived export.

Each query first unpacks the lines table into its source files, so the job runs exactly as it would on a
fresh export. To skip that copy, pass the lines table directly to the job's ``run``.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmill.plans import (
    artist_graph,
    catalogue_profile,
    frequency_report,
    ingest,
    popularity_study,
    quality_report,
)
from trackmill.sources.export import unpack_export
from trackmill.sources.storage import resolve_output_folder, create_scratch_folder
from trackmill.sources.tables import read_lines


def unpacked_export(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived export into a scratch folder and return its path."""
    export_path = f"{create_scratch_folder(spark)}/export"
    unpack_export(read_lines(spark, data_dir), export_path)
    return export_path


def popularity_study_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write bucket KPIs, artist statistics, correlations, regressions and plot data; return the combined metrics."""
    results = popularity_study.run(
        spark, unpacked_export(spark, data_dir), resolve_output_folder(spark, output)
    )
    return popularity_study.union_metrics(results)


def catalogue_profile_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter, load and profile the export; return its 50 most frequent danceability values and genres."""
    return catalogue_profile.run(
        spark, unpacked_export(spark, data_dir), resolve_output_folder(spark, output)
    )["commonest"]


def frequency_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the export's danceability, energy and genres, and list its popularity, energy and tempo combinations."""
    reports = frequency_report.run(
        spark, unpacked_export(spark, data_dir), resolve_output_folder(spark, output)
    )
    return frequency_report.union_reports(reports)


def quality_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalise and validate the export and write all data quality reports; return the per-artist summary."""
    return quality_report.run(
        spark, unpacked_export(spark, data_dir), resolve_output_folder(spark, output)
    )["artist_summary"]


def artist_graph_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the export's artist graph and its reports; return each hub's size and mean and median energy."""
    return artist_graph.run(
        spark, unpacked_export(spark, data_dir), resolve_output_folder(spark, output)
    )["hub_outcomes"]


def csv_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the export into a typed table, preserving quoted commas and quarantining malformed lines."""
    return ingest.load_export(
        spark, unpacked_export(spark, data_dir), resolve_output_folder(spark, output)
    )["tracks"]
