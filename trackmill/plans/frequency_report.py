"""Frequency report: profile a raw export by counting field values without casting or normalising them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.operators.lines import (
    data_lines,
    delimited_scan,
    drop_quoted_comma_lines,
)
from trackmill.operators.profiling import (
    COMBINED_COLUMNS,
    TOP_VALUES,
    frequency_tables,
    rank_frequencies,
)
from trackmill.operators.ranking import count_desc_order
from trackmill.sources.delimited import text_sink, tsv_sink
from trackmill.sources.export import ExportSource, open_export
from trackmill.sources.storage import materialize

COUNTED_COLUMNS = ("danceability", "energy")
COMBINATIONS_REPORT = "_".join(COMBINED_COLUMNS)


def run(spark: SparkSession, source: ExportSource, output: str) -> dict[str, DataFrame]:
    """Count an export's danceability, energy and genres, and list its popularity, energy and tempo.

    Reads ``source`` by its header and returns this run's reports by name. The top genres are appended to those
    of earlier runs; everything else under ``output`` is replaced.
    """
    export = open_export(
        spark, source, [*COUNTED_COLUMNS, *COMBINED_COLUMNS, "track_genre"]
    )
    lines = drop_quoted_comma_lines(data_lines(export.lines))
    rows = delimited_scan(lines, export.columns).withColumn(
        COMBINATIONS_REPORT, F.concat_ws(",", *COMBINED_COLUMNS)
    )
    results = run_concurrently(
        spark,
        filtered=partial(
            text_sink, lines.orderBy("line_id"), f"{output}/filtered", export.header
        ),
        reports=partial(_write_reports, rows, output),
    )
    # Append last, so that retrying a failed run does not log a duplicate ranking.
    append_top_genres(results["reports"]["top_genres"], output)
    return results["reports"]


def _write_reports(rows: DataFrame, output: str) -> dict[str, DataFrame]:
    counts = materialize(
        frequency_tables(rows, [*COUNTED_COLUMNS, "track_genre", COMBINATIONS_REPORT])
    )

    def get_counts(report: str) -> DataFrame:
        return counts.filter(F.col("report") == report).select("value", "freq")

    def write_frequencies(column: str) -> DataFrame:
        return tsv_sink(
            get_counts(column).orderBy(*count_desc_order("freq", "value")),
            f"{output}/{column}",
        )

    def write_combinations() -> DataFrame:
        combinations = get_counts(COMBINATIONS_REPORT).select("value")
        text_sink(
            combinations.toDF("line").orderBy("line"), f"{output}/{COMBINATIONS_REPORT}"
        )
        return combinations

    results = run_concurrently(
        rows.sparkSession,
        **{column: partial(write_frequencies, column) for column in COUNTED_COLUMNS},
        **{COMBINATIONS_REPORT: write_combinations},
    )
    return results | {
        "top_genres": rank_frequencies(get_counts("track_genre"), TOP_VALUES)
    }


def append_top_genres(ranking: DataFrame, output: str) -> DataFrame:
    """Append a ranking to the TSV log of rank, count and genre, and return the full log."""
    log_entries = ranking.select("rank", "freq", F.col("value").alias("track_genre"))
    return tsv_sink(log_entries, f"{output}/top_genres", mode="append")


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union a run's reports into one (report, value, freq) table. ``freq`` is null for combinations."""
    labelled = [df.withColumn("report", F.lit(name)) for name, df in reports.items()]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    ).select("report", "value", "freq")
