"""Single-step queries on raw export lines: filtering, normalization, validation and counting.

These queries assume the archive's standard column layout. The batch jobs accept exports with any layout.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators import lines, quality
from trackmill.operators.cleaning import cast_numeric
from trackmill.operators.profiling import SORTED_COLUMNS
from trackmill.operators.sampling import sample_n
from trackmill.plans import quality_report
from trackmill.schema import FEATURES
from trackmill.sources.delimited import text_sink
from trackmill.sources.export import Export, open_export
from trackmill.sources.storage import (
    checkpoint_reliably,
    materialize,
    resolve_output_folder,
)
from trackmill.sources.tables import read_lines


def _load_export(spark: SparkSession, data_dir: str) -> Export:
    return open_export(spark, read_lines(spark, data_dir))


def _read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.data_lines(read_lines(spark, data_dir))


def _read_consistent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_consistent_rows(read_lines(spark, data_dir))


def _read_quality_checked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.apply_quality_rules(
        lines.parse_normalized_rows(_read_data_lines(spark, data_dir))
    )


def drop_quoted_comma_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the export in order with its headers, dropping lines whose quoted commas could break a naive split."""
    filtered_lines = lines.drop_quoted_comma_lines(read_lines(spark, data_dir)).select(
        "line_id", "file_name", "line"
    )
    text_sink(
        filtered_lines.orderBy("line_id"),
        f"{resolve_output_folder(spark, output)}/filtered",
    )
    return filtered_lines


def sample_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deterministic uniform sample of 1,000 filtered data lines to a single CSV file with a header."""
    export = _load_export(spark, data_dir)
    candidates = lines.drop_quoted_comma_lines(lines.data_lines(export.lines))
    sample = checkpoint_reliably(
        sample_n(candidates.select("line_id", "line"), ["line_id"])
    )
    sorted_sample = sample.coalesce(1).sortWithinPartitions("line_id")
    text_sink(
        sorted_sample, f"{resolve_output_folder(spark, output)}/sample", export.header
    )
    return sample


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each data line on commas into named string columns, and include its field count."""
    return lines.delimited_scan(_read_data_lines(spark, data_dir)).drop(
        "file_name", "line_no", "line"
    )


def normalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export line with its fields trimmed and brackets removed."""
    return lines.normalize_lines(read_lines(spark, data_dir)).select("line_id", "line")


def numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast popularity and the audio features of consistent lines to numbers, using null for unparseable values."""
    measures = ["popularity", *FEATURES]
    return cast_numeric(_read_consistent_rows(spark, data_dir), measures).select(
        "line_id", *measures
    )


def consistent_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the data lines and write those whose field count matches the header as CSV."""
    export = _load_export(spark, data_dir)
    consistent_rows = materialize(
        lines.parse_consistent_rows(export.lines, export.columns).select(
            "line_id", "line"
        )
    )
    return quality_report.write_consistent_lines(
        consistent_rows, export.header, resolve_output_folder(spark, output)
    )


def before_after_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preview the first ten lines of the export before and after cleaning."""
    cleaned_rows = lines.keep_consistent_rows(
        lines.parse_normalized_rows(read_lines(spark, data_dir))
    )
    return quality_report.write_previews(
        read_lines(spark, data_dir), cleaned_rows, resolve_output_folder(spark, output)
    )


def album_duration_key_frequencies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all album names, all durations and the top five musical keys by frequency in the consistent lines."""
    return quality_report.write_frequencies(
        _read_consistent_rows(spark, data_dir), resolve_output_folder(spark, output)
    )


def popularity_sorted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export popularity, speechiness and instrumentalness of every consistent line, by descending popularity."""
    # A sort reads its input twice, so materialize it to avoid parsing twice.
    rows = materialize(
        _read_consistent_rows(spark, data_dir).select("line_id", *SORTED_COLUMNS)
    )
    return quality_report.write_sorted_projection(
        rows, resolve_output_folder(spark, output)
    )


def quality_passed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the normalized lines that pass the quality gate to the output of previous runs."""
    passed_lines = materialize(
        quality.filter_passed_rows(_read_quality_checked_rows(spark, data_dir)).select(
            "line_id", "line"
        )
    )
    return quality_report.append_passed_lines(
        passed_lines, resolve_output_folder(spark, output)
    )


def quality_reject_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log every line that the quality gate rejects, with the first rule that it fails."""
    outcomes = materialize(
        _read_quality_checked_rows(spark, data_dir).select(
            "line_id", "file_name", "line_no", "outcome", "detail"
        )
    )
    return quality_report.write_reject_log(
        outcomes, resolve_output_folder(spark, output)
    )


def quality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that pass and fail the quality gate across the whole export."""
    return quality.quality_summary(_read_quality_checked_rows(spark, data_dir))


def track_name_length_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the consistent lines per track name length bucket: short, medium or long."""
    return quality_report.write_name_lengths(
        _read_consistent_rows(spark, data_dir), resolve_output_folder(spark, output)
    )


def album_words_by_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count word occurrences in each genre's distinct album names."""
    return quality_report.write_album_words(
        _read_consistent_rows(spark, data_dir), resolve_output_folder(spark, output)
    )


def numeric_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable numeric values in well-formed lines, and report how imputing 0 would affect each mean."""
    return lines.numeric_field_audit(
        lines.quoted_scan(_read_data_lines(spark, data_dir)).filter(
            F.col("well_formed")
        )
    )


def cleaning_loss_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped at each cleaning step, per genre."""
    return quality.cleaning_loss_by_genre(_read_data_lines(spark, data_dir))
