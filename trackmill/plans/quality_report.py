"""Quality report: normalise an export, validate its lines, log the rejects and summarise the remaining data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.operators.artists import per_artist_summary
from trackmill.operators.lines import (
    before_after_preview,
    data_lines,
    keep_consistent_rows,
    parse_normalized_rows,
    with_missing_columns,
)
from trackmill.operators.profiling import (
    frequency_tables,
    rank_frequencies,
    sorted_projection,
)
from trackmill.operators.quality import (
    GATED_COLUMNS,
    apply_quality_rules,
    filter_passed_rows,
    quality_rejects,
    quality_summary,
    track_rules,
)
from trackmill.operators.segments import length_histogram
from trackmill.operators.words import album_words_by_genre, distinct_genre_albums
from trackmill.sources.delimited import (
    append_text_sink,
    delimited_sink,
    text_sink,
    tsv_sink,
)
from trackmill.sources.export import Export, ExportSource, open_export
from trackmill.sources.storage import checkpoint_reliably, materialize

# Columns to build frequency tables for, mapped to their row limit (None for no limit).
FREQUENCY_REPORTS = {"album_name": None, "duration_ms": None, "key": 5}

# Number formats for the averages in the artist summary.
SUMMARY_FORMATS = {
    "avg_popularity": "0.00",
    "avg_speechiness": "0.000000",
    "avg_instrumentalness": "0.000000",
    "avg_speech_ratio": "0.000000",
}

# Fields used by the reports.
REPORTED_FIELDS = (
    "track_id",
    "artists",
    "album_name",
    "track_name",
    "popularity",
    "duration_ms",
    "key",
    "speechiness",
    "instrumentalness",
    "track_genre",
)


def run(spark: SparkSession, source: ExportSource, output: str) -> dict[str, DataFrame]:
    """Normalise and validate an export, log the rejected lines and summarise the rest.

    Reads ``source`` using its header and returns this run's results keyed by name. Valid lines are appended
    to ``passed``; everything else under ``output`` is overwritten. Only ``passed`` and the artist summary are
    filtered by the quality rules. The other reports cover all lines with the expected field count.
    """
    export = open_export(spark, source, GATED_COLUMNS)
    columns = [*export.lines.columns, "n_fields", "outcome", "detail", *REPORTED_FIELDS]
    rows = materialize(parse_and_validate_export(export).select(*columns))
    checked = data_lines(rows)
    consistent_with_header = keep_consistent_rows(rows, len(export.columns))
    consistent = data_lines(consistent_with_header)
    passed = filter_passed_rows(checked)
    results = run_concurrently(
        spark,
        frequencies=partial(write_frequencies, consistent, output),
        by_popularity=partial(write_sorted_projection, consistent, output),
        album_words=partial(write_album_words, consistent, output),
        artist_summary=partial(write_artist_summary, passed, output),
        previews=partial(write_previews, export.lines, consistent_with_header, output),
        rejects=partial(write_reject_log, checked, output),
        consistent=partial(write_consistent_lines, consistent, export.header, output),
        name_lengths=partial(write_name_lengths, consistent, output),
    )
    # Append last, so that retrying a failed run does not write duplicate lines.
    return results | {"passed": append_passed_lines(passed, output)}


def parse_and_validate_export(export: Export) -> DataFrame:
    """Drop lines with quoted commas, then normalise, parse and validate the rest. Missing columns are left empty."""
    rows = with_missing_columns(
        parse_normalized_rows(export.lines, export.columns), REPORTED_FIELDS
    )
    return apply_quality_rules(rows, track_rules(rows, len(export.columns)))


def write_consistent_lines(
    consistent: DataFrame, header: str, output: str
) -> DataFrame:
    """Write the normalised lines in order, as CSV files that start with the header."""
    text_sink(consistent.orderBy("line_id"), f"{output}/consistent", header)
    return consistent.select("line_id", "line")


def append_passed_lines(passed: DataFrame, output: str) -> DataFrame:
    """Append the valid lines, in order, to the ``passed`` output."""
    append_text_sink(passed.orderBy("line_id"), f"{output}/passed")
    return passed.select("line_id", "line")


def write_previews(before: DataFrame, after: DataFrame, output: str) -> DataFrame:
    """Write previews of the first lines before and after cleaning, one file per stage."""
    previews = checkpoint_reliably(before_after_preview(before, after))
    for stage in ("before", "after"):
        lines = (
            previews.filter(F.col("stage") == stage)
            .coalesce(1)
            .sortWithinPartitions("position")
        )
        text_sink(lines, f"{output}/preview_{stage}")
    return previews


def write_frequencies(consistent: DataFrame, output: str) -> DataFrame:
    """Write each frequency table in rank order, and return their union as (report, value, freq, rank)."""
    counts = materialize(frequency_tables(consistent, list(FREQUENCY_REPORTS)))

    def write(report: str) -> DataFrame:
        ranked = rank_frequencies(
            counts.filter(F.col("report") == report), FREQUENCY_REPORTS[report]
        )
        tsv_sink(
            ranked.select("freq", "value").toDF("count", report),
            f"{output}/freq_{report}",
            header=True,
        )
        return ranked.select("report", "value", "freq", "rank")

    reports = run_concurrently(
        counts.sparkSession,
        **{report: partial(write, report) for report in FREQUENCY_REPORTS},
    )
    return reduce(DataFrame.unionByName, reports.values())


def write_sorted_projection(consistent: DataFrame, output: str) -> DataFrame:
    """Write popularity, speechiness and instrumentalness as TSV files, most popular first."""
    projection = sorted_projection(consistent)
    tsv_sink(projection.drop("position"), f"{output}/by_popularity", header=True)
    return projection


def write_reject_log(gated: DataFrame, output: str) -> DataFrame:
    """Write the rejected lines with their reasons, plus the counts of passed and rejected lines."""
    tsv_sink(quality_summary(gated), f"{output}/reject_totals", header=True)
    return tsv_sink(quality_rejects(gated), f"{output}/rejects", header=True)


def write_artist_summary(passed: DataFrame, output: str) -> DataFrame:
    """Write the per-artist summary with rounded means, and return it unrounded."""
    summary = materialize(per_artist_summary(passed))
    formatted = {
        name: F.expr(f"format_number({name}, '{pattern}')")
        for name, pattern in SUMMARY_FORMATS.items()
    }
    tsv_sink(summary.withColumns(formatted), f"{output}/artist_summary", header=True)
    return summary


def write_name_lengths(consistent: DataFrame, output: str) -> DataFrame:
    """Write the number of short, medium and long track names."""
    return delimited_sink(length_histogram(consistent), f"{output}/name_lengths")


def write_album_words(consistent: DataFrame, output: str) -> DataFrame:
    """Write album-name word counts per genre, in descending order."""
    counts = album_words_by_genre(distinct_genre_albums(consistent))
    return delimited_sink(
        counts.orderBy(F.desc("word_count"), "genre", "word"), f"{output}/album_words"
    )
