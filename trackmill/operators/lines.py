"""Filtering, normalising and splitting the raw lines of a CSV export.

All transformations take a DataFrame with a string column ``line`` and support both streaming and batch input,
except the two reports at the end. ``names`` lists the column names by position, as returned by ``parse_header``.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmill.functions.csv import split_plain, split_quoted
from trackmill.functions.numbers import parse_as, parse_number
from trackmill.functions.text import has_quoted_comma, normalize_line, trim_blanks
from trackmill.operators.ranking import top_k
from trackmill.schema import CATALOGUE_SCHEMA, EXPORT_COLUMN_COUNT, NUMERIC_COLUMNS
from trackmill.sources.tables import create_small_table

EXPORT_COLUMNS = tuple(CATALOGUE_SCHEMA.names)
PREVIEW_LINES = 10


class HeaderError(ValueError):
    """Raised when a required column cannot be located from an export's headers."""


def parse_header(header: str) -> tuple[str, ...]:
    """Return the column name at each header position, ignoring surrounding quotes and whitespace.

    An unnamed first column is ``row_idx``, and a duplicate name resolves to its last occurrence. Positions that
    match no catalogue column are named ``field_<position>``. Returns an empty tuple if the quoting is invalid.
    """
    trimmed = ",".join(part.strip() for part in header.split(","))
    try:
        names = next(csv.reader([trimmed], strict=True)) or [""]
    except csv.Error:
        return ()
    last_position = {
        name: position
        for position, name in enumerate([names[0] or "row_idx", *names[1:]], 1)
    }
    name_by_position = {
        last_position[name]: name for name in EXPORT_COLUMNS if name in last_position
    }
    return tuple(
        name_by_position.get(position, f"field_{position}")
        for position in range(1, len(names) + 1)
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown to avoid recomputing an expensive expression.

    Spark inlines a regular column's expression into every filter pushed below the projection. It cannot push a
    filter below the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(F.col("line_no") != 1)


def drop_quoted_comma_lines(lines: DataFrame) -> DataFrame:
    """Drop the lines with a comma between two double quotes, which a plain split could get wrong."""
    return lines.filter(~has_quoted_comma(F.col("line")))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Strip whitespace around each line's fields, then remove its brackets."""
    return with_column_no_pushdown(lines, "line", normalize_line(F.col("line")))


def delimited_scan(
    lines: DataFrame, names: Sequence[str] = EXPORT_COLUMNS, sep: str = ","
) -> DataFrame:
    """Split on every separator, adding ``n_fields`` and one string column per name, by position.

    Quotes are treated as literal characters, nothing is trimmed and missing fields become empty strings.
    """
    split_df = with_column_no_pushdown(
        lines, "_fields", split_plain(F.col("line"), sep)
    )
    field_exprs = [
        f"coalesce(get(_fields, {index}), '') AS `{name}`"
        for index, name in enumerate(names)
    ]
    return split_df.selectExpr("*", "size(_fields) AS n_fields", *field_exprs).drop(
        "_fields"
    )


def keep_consistent_rows(
    df: DataFrame, n_fields: int = EXPORT_COLUMN_COUNT
) -> DataFrame:
    """Filter the output of ``delimited_scan`` to rows whose field count matches the header."""
    return df.filter(F.col("n_fields") == n_fields)


def parse_normalized_rows(
    lines: DataFrame, names: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Drop lines with quoted commas, then normalise and split the rest. Ragged rows are kept."""
    return delimited_scan(normalize_lines(drop_quoted_comma_lines(lines)), names)


def parse_consistent_rows(
    lines: DataFrame, names: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return the normalised data rows with the expected field count, used as input to the quality reports."""
    return keep_consistent_rows(
        parse_normalized_rows(data_lines(lines), names), len(names)
    )


def quoted_scan(lines: DataFrame, names: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Split using CSV quoting rules, adding ``well_formed`` and one unquoted string column per name.

    A line is well formed if its quoting is valid and it has exactly one field per name. The string
    columns are undefined for malformed lines.
    """
    split_df = with_column_no_pushdown(lines, "_fields", split_quoted(F.col("line")))
    field_exprs = [
        f"get(_fields, {index}) AS `{name}`" for index, name in enumerate(names)
    ]
    return split_df.selectExpr(
        "*", f"array_size(_fields) <=> {len(names)} AS well_formed", *field_exprs
    ).drop("_fields")


def cast_to_schema(df: DataFrame, schema: StructType = CATALOGUE_SCHEMA) -> DataFrame:
    """Cast string columns to their schema types, skipping absent columns. Empty and invalid values become null."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            f.name: parse_as(f.name, f.dataType)
            for f in schema
            if f.name in existing_columns
        }
    )


def parse_typed_rows(
    lines: DataFrame, names: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Parse an export's data lines into typed columns, which are only valid where ``well_formed`` is true."""
    return cast_to_schema(quoted_scan(data_lines(lines), names))


def with_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any of ``columns`` that are missing, filled with empty strings."""
    existing_columns = set(df.columns)
    return df.select(
        "*",
        *(F.lit("").alias(name) for name in columns if name not in existing_columns),
    )


def before_after_preview(
    before: DataFrame, after: DataFrame, n: int = PREVIEW_LINES
) -> DataFrame:
    """Return the first ``n`` lines of two versions of an export, as (stage, position, line_id, line)."""

    def preview_stage(stage: str, lines: DataFrame) -> DataFrame:
        first_lines = top_k(lines.select("line_id", "line"), ["line_id"], n)
        position = F.col("rank").cast("int").alias("position")
        return first_lines.select(
            F.lit(stage).alias("stage"), position, "line_id", "line"
        )

    return preview_stage("before", before).unionByName(preview_stage("after", after))


def numeric_field_audit(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Count the empty, numeric and unparseable values in string columns that should hold numbers.

    The two means show the effect of skipping non-numeric values versus treating them as 0.
    """
    fields = df.unpivot([], list(columns), "column_name", "text")
    fields = with_column_no_pushdown(fields, "number", parse_number("text"))
    totals = fields.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.count_if(trim_blanks(F.col("text")) == "").alias("n_empty"),
        F.count("number").alias("n_numeric"),
        F.sum("number").alias("total"),
    )
    column_names_df = create_small_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return (
        column_names_df.join(totals, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "n_empty",
            "n_numeric",
            (F.col("n") - F.col("n_empty") - F.col("n_numeric")).alias("n_bad"),
            F.try_divide("total", "n_numeric").alias("mean_skipping"),
            F.try_divide("total", "n").alias("mean_as_zero"),
        )
    )
