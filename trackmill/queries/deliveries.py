"""Validation and ingestion of delivered CSV files, each of which has its own header."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators import deliveries
from trackmill.plans import delivery_cleaning, popularity_study
from trackmill.plans.artist_graph import write_energy_lookup
from trackmill.plans.ingest import load_deliveries
from trackmill.sources.delimited import tsv_sink
from trackmill.sources.storage import resolve_output_folder
from trackmill.sources.tables import read_deliveries


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against the track columns."""
    return deliveries.check_headers(read_deliveries(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema from its header and all its data rows."""
    return deliveries.infer_schemas(read_deliveries(spark, data_dir))


def file_quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality gate to each delivered file using its own header, and count passed and rejected lines."""
    return deliveries.quality_totals(read_deliveries(spark, data_dir))


def mixed_header_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all delivered files into one table, matching columns by name and allowing missing columns."""
    return load_deliveries(
        read_deliveries(spark, data_dir), resolve_output_folder(spark, output)
    )["tracks"]


def track_energy_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract distinct (track_id, energy) pairs and report the files missing either column."""
    files = read_deliveries(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    columns = ["track_id", "energy"]
    tsv_sink(
        deliveries.find_rejected_files(files, columns), f"{folder}/refused", header=True
    )
    return write_energy_lookup(
        deliveries.scan_by_name(files, columns, required=columns), folder
    )


def delivery_study_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the popularity study on the delivered files; return the plotted points and both regressions per feature."""
    results = popularity_study.run_on_deliveries(
        spark, read_deliveries(spark, data_dir), resolve_output_folder(spark, output)
    )
    return popularity_study.points_and_fits(results)


def delivery_cleaning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter, normalize and validate each delivered file using its own header; return every line's outcome."""
    return delivery_cleaning.run(
        spark, read_deliveries(spark, data_dir), resolve_output_folder(spark, output)
    )["outcomes"]
