"""Batch job that profiles an export: schema, row preview, column statistics and most frequent values."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.operators.cleaning import project_columns
from trackmill.operators.lines import (
    data_lines,
    drop_quoted_comma_lines,
    parse_typed_rows,
)
from trackmill.operators.profiling import describe_table, top_k_values
from trackmill.plans.ingest import EXPORT_LINE_KEY, quarantine_malformed_rows
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.delimited import text_sink
from trackmill.sources.export import ExportSource, open_export, read_written_lines
from trackmill.sources.storage import write_note
from trackmill.sources.tables import parquet_sink

PREVIEW_ROWS = 5
RANKED_COLUMNS = ("danceability", "track_genre")


def run(spark: SparkSession, source: ExportSource, output: str) -> dict[str, DataFrame]:
    """Filter an export and write its schema, row preview, column statistics and most frequent values.

    Resolves ``source`` columns by header, overwrites the results under ``output`` and returns them by name.
    The filtered copy is read back for profiling because it is the dataset analysts use downstream. Malformed
    lines in that copy are counted and quarantined.
    """
    export = open_export(spark, source, RANKED_COLUMNS)
    filtered = drop_quoted_comma_lines(data_lines(export.lines))
    text_sink(filtered.orderBy("line_id"), f"{output}/filtered", export.header)
    reloaded = read_written_lines(spark, f"{output}/filtered")
    rows = quarantine_malformed_rows(
        parse_typed_rows(reloaded, export.columns),
        [*EXPORT_LINE_KEY, *TRACK_COLUMNS],
        output,
    )
    tracks = project_columns(rows)
    write_note(spark, f"{output}/schema.txt", tracks.schema.treeString())
    preview = project_columns(rows.orderBy(*EXPORT_LINE_KEY).limit(PREVIEW_ROWS))
    return run_concurrently(
        spark,
        preview=partial(parquet_sink, preview, f"{output}/preview"),
        description=lambda: parquet_sink(
            describe_table(tracks), f"{output}/description"
        ),
        commonest=lambda: parquet_sink(
            top_values_by_column(tracks), f"{output}/commonest"
        ),
    )


def top_values_by_column(
    tracks: DataFrame, columns: tuple[str, ...] = RANKED_COLUMNS
) -> DataFrame:
    """Union the most frequent values of several columns. ``list_name`` identifies the column holding a row's value."""
    rankings = [
        top_k_values(tracks, name)
        .withColumnRenamed("value", name)
        .withColumn("list_name", F.lit(name))
        for name in columns
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rankings
    )
    return combined.select("list_name", "rank", *columns, "freq")
