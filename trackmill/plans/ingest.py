"""Load CSV exports and deliveries into typed Parquet tables, recording malformed lines and rejected files."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.operators.cleaning import present_columns
from trackmill.operators.deliveries import load_tracks, find_rejected_files
from trackmill.operators.lines import (
    EXPORT_COLUMNS,
    data_lines,
    quoted_scan,
    cast_to_schema,
    with_missing_columns,
)
from trackmill.schema import TRACK_COLUMNS
from trackmill.sources.export import ExportSource, open_export, read_delivered_files
from trackmill.sources.storage import materialize_with_metrics, write_note
from trackmill.sources.tables import parquet_sink

REQUIRED_COLUMNS = ("track_id",)
EXPORT_LINE_KEY = ("file_name", "line_no")


def load_export(
    spark: SparkSession, source: ExportSource, output: str
) -> dict[str, DataFrame]:
    """Load an export into the typed table ``tracks``, and its malformed lines into ``quarantine``.

    Columns are resolved from the header, and missing columns are filled with null.
    """
    export = open_export(spark, source, REQUIRED_COLUMNS)
    rows = with_missing_columns(
        quoted_scan(data_lines(export.lines), export.columns), EXPORT_COLUMNS
    )
    return _write_tracks_and_quarantine(
        cast_to_schema(rows), EXPORT_COLUMNS, EXPORT_LINE_KEY, output
    )


def load_delivered_files(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Load the small CSV files under ``source`` into one table, using each file's own header."""
    return load_deliveries(read_delivered_files(spark, source), output)


def load_deliveries(deliveries: DataFrame, output: str) -> dict[str, DataFrame]:
    """Load files with differing headers into ``tracks`` and ``quarantine``, and list rejected files in ``refused``."""
    line_key = ["file_id", "line_no"]
    results = _write_tracks_and_quarantine(
        load_tracks(deliveries, REQUIRED_COLUMNS),
        [*line_key, *TRACK_COLUMNS],
        line_key,
        output,
    )
    return results | {
        "refused": parquet_sink(
            find_rejected_files(deliveries, REQUIRED_COLUMNS), f"{output}/refused"
        )
    }


def quarantine_malformed_rows(
    rows: DataFrame,
    columns: Sequence[str],
    output: str,
    line_key: Sequence[str] = EXPORT_LINE_KEY,
) -> DataFrame:
    """Quarantine malformed rows and return the well-formed rows with whichever of ``columns`` exist.

    Lines are parsed only once. Overwrites ``quarantine`` with the raw malformed lines and writes the well-formed
    and malformed counts to ``line_counts.json``.
    """
    columns = present_columns(rows, columns)
    well_formed = F.col("well_formed")
    parsed = rows.select(
        *columns,
        well_formed,
        F.when(~well_formed, F.struct(*line_key, "line")).alias("malformed"),
    )
    parsed, counts = materialize_with_metrics(
        parsed, well_formed=F.count_if(well_formed), malformed=F.count("malformed")
    )
    parquet_sink(
        parsed.filter(~well_formed).select("malformed.*"), f"{output}/quarantine"
    )
    write_note(rows.sparkSession, f"{output}/line_counts.json", json.dumps(counts))
    return parsed.filter(well_formed).select(*columns)


def _write_tracks_and_quarantine(
    rows: DataFrame, columns: Sequence[str], line_key: Sequence[str], output: str
) -> dict[str, DataFrame]:
    """Write the well-formed rows and the raw malformed lines in two passes. Only the ``tracks`` pass parses values."""
    well_formed = rows.filter("well_formed").select(*columns)
    malformed = rows.filter("NOT well_formed").select(*line_key, "line")
    return run_concurrently(
        rows.sparkSession,
        tracks=partial(parquet_sink, well_formed, f"{output}/tracks"),
        quarantine=partial(parquet_sink, malformed, f"{output}/quarantine"),
    )
