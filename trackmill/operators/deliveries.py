"""Validate and load delivered CSV files, each with its own header.

A delivery is a row of ``file_id``, ``file_name`` and ``content``. Column positions are resolved once
per file and copied to each of its lines, which avoids a join between headers and lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trackmill.functions.csv import (
    first_line,
    last_position,
    split_lines,
    split_plain,
    split_quoted,
)
from trackmill.functions.numbers import BOOLEAN_PATTERN, INTEGER_PATTERN, parse_number
from trackmill.functions.text import (
    has_quoted_comma,
    is_non_empty,
    normalize_line,
    without_quotes,
)
from trackmill.operators.lines import (
    with_column_no_pushdown,
    data_lines,
    normalize_lines,
    cast_to_schema,
)
from trackmill.operators.quality import (
    GATED_COLUMNS,
    QualityRule,
    apply_quality_rules,
    quality_summary,
    track_rules,
)
from trackmill.schema import TRACK_COLUMNS, TRACK_SCHEMA

# Some sources write popularity as 54.0, so it is read as a double.
DELIVERED_TRACK_SCHEMA = StructType(
    [
        StructField(f.name, DoubleType()) if f.name == "popularity" else f
        for f in TRACK_SCHEMA
    ]
)

# The outcome assigned to a file's first line.
HEADER = "header"

# Candidate types for schema inference, most specific first.
INFERRED_TYPES = ("int", "bigint", "double", "boolean")


def with_headers(deliveries: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Add each file's unquoted header ``names``, missing required columns (``lacks``) and ``status``.

    The status is the first match among 'empty', 'malformed', 'missing_required' and 'ok'.
    """
    with_header = with_column_no_pushdown(
        deliveries, "header", first_line(F.col("content"))
    )
    parsed = with_column_no_pushdown(
        with_header, "names", split_quoted(F.col("header"))
    )
    status = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("names").isNull(), "malformed")
        .when(F.size("lacks") > 0, "missing_required")
        .otherwise("ok")
    )
    return parsed.withColumn(
        "lacks", F.array_except(_text_array(required), "names")
    ).withColumn("status", status)


def check_headers(
    deliveries: DataFrame, required: Sequence[str] = ("track_id", "energy")
) -> DataFrame:
    """Validate each file's header against the track columns before loading.

    Returns the status, the field count, the position of each required column, and sorted lists of
    missing and unknown columns. Names must match exactly.
    """
    names = F.col("names")

    def sort_and_join(array: Column) -> Column:
        return F.array_join(F.sort_array(array), ",")

    return with_headers(deliveries, required).select(
        "file_id",
        "status",
        F.array_size(names).alias("n_fields"),
        *(last_position(names, name).alias(f"{name}_position") for name in required),
        sort_and_join(F.array_except(_text_array(TRACK_COLUMNS), names)).alias(
            "missing_columns"
        ),
        sort_and_join(F.array_except(names, _text_array(["", *TRACK_COLUMNS]))).alias(
            "unknown_columns"
        ),
    )


def find_rejected_files(deliveries: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the files that cannot be loaded, with the ``reason`` and missing required columns (``lacks``)."""
    missing_cols = F.array_join(F.coalesce("lacks", _text_array(required)), ",")
    rejected = with_headers(deliveries, required).filter(F.col("status") != "ok")
    return rejected.select(
        "file_id",
        "file_name",
        F.col("status").alias("reason"),
        missing_cols.alias("lacks"),
    )


def delivered_columns(
    deliveries: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> list[str]:
    """Return the requested columns that are required or present in any accepted file, in the order given."""
    accepted = with_headers(deliveries, required).filter(F.col("status") == "ok")
    found = accepted.agg(
        *(F.bool_or(F.array_contains("names", name)) for name in columns)
    ).first()
    return [
        name for name, is_found in zip(columns, found) if is_found or name in required
    ]


def scan_by_name(
    deliveries: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return the data lines of accepted files, with ``well_formed`` and the requested columns as unquoted strings.

    A duplicate header name resolves to its last occurrence. Columns missing from a file are null.
    """
    accepted = with_headers(deliveries, required).filter(F.col("status") == "ok")
    lines = with_column_no_pushdown(
        _explode_data_lines(accepted, columns), "fields", split_quoted(F.col("line"))
    )
    well_formed = F.array_size("fields").eqNullSafe(F.col("width")).alias("well_formed")
    return lines.select(
        "file_id", "line_no", "line", well_formed, *_named_fields(columns)
    )


def load_tracks(
    deliveries: DataFrame, required: Sequence[str] = ("track_id",)
) -> DataFrame:
    """Read all track columns with ``scan_by_name`` and cast them to ``DELIVERED_TRACK_SCHEMA``."""
    return cast_to_schema(
        scan_by_name(deliveries, TRACK_COLUMNS, required), DELIVERED_TRACK_SCHEMA
    )


def extract_key_value(
    df: DataFrame, key: str = "track_id", value: str = "energy"
) -> DataFrame:
    """Return the distinct key-value pairs from two string columns of well-formed rows.

    Quotes and surrounding spaces are removed, and pairs with an empty key or value are dropped. Both remain strings.
    """
    pairs = df.filter("well_formed").select(
        *(F.trim(without_quotes(F.col(c))).alias(c) for c in (key, value))
    )
    return pairs.filter(
        is_non_empty(F.col(key)) & is_non_empty(F.col(value))
    ).distinct()


def infer_schemas(deliveries: DataFrame) -> DataFrame:
    """Infer each file's column types from all its well-formed lines, returning one row per file and position.

    Each value maps to a bitmask of compatible types. The masks are combined with a bitwise AND, which
    supports partial aggregation, so no single task has to process all of a file's values.
    """
    type_bits = {name: 1 << index for index, name in enumerate(INFERRED_TYPES)}
    text = F.col("text")
    integer_mask = F.when(
        text.try_cast("int").isNotNull(),
        type_bits["int"] | type_bits["bigint"] | type_bits["double"],
    ).when(
        text.try_cast("bigint").isNotNull(), type_bits["bigint"] | type_bits["double"]
    )
    type_mask = F.coalesce(
        F.when(text.rlike(INTEGER_PATTERN), integer_mask),
        F.when(parse_number("text").isNotNull(), type_bits["double"]).when(
            text.rlike(BOOLEAN_PATTERN), type_bits["boolean"]
        ),
        F.lit(0),
    )
    accepted = with_headers(deliveries).filter(F.col("status") == "ok")
    column_stats = (
        with_column_no_pushdown(
            _explode_data_lines(accepted), "fields", split_quoted(F.col("line"))
        )
        .filter(F.array_size("fields") == F.col("width"))
        .select("file_id", F.posexplode("fields").alias("index", "text"))
        .filter(text != "")
        .groupBy("file_id", "index")
        .agg(F.count("*").alias("filled"), F.bit_and(type_mask).alias("fits"))
    )
    candidate_types = [
        F.when(F.col("fits").bitwiseAND(type_bits[name]) != 0, name)
        for name in INFERRED_TYPES
    ]
    columns = accepted.select(
        "file_id", F.posexplode("names").alias("index", "column_name")
    )
    return columns.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        "column_name",
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )


def quality_totals(deliveries: DataFrame) -> DataFrame:
    """Run the quality checks on each file using its own header and count data lines ``passed`` and ``removed``.

    Lines are split on every comma and nothing is trimmed. Both counts are 0 for a file with no data lines.
    """
    names = F.split(without_quotes(first_line(F.col("content"))), ",")
    lines = _explode_data_lines(
        with_column_no_pushdown(deliveries, "names", names), GATED_COLUMNS
    )
    rows = with_column_no_pushdown(lines, "fields", split_plain(F.col("line"))).select(
        "file_id",
        "width",
        F.size("fields").alias("n_fields"),
        *_named_fields(GATED_COLUMNS),
    )
    totals = quality_summary(
        apply_quality_rules(rows, track_rules(rows, F.col("width"))), ["file_id"]
    )
    return deliveries.select("file_id").join(totals, "file_id", "left").fillna(0)


def delivered_line_outcomes(deliveries: DataFrame) -> DataFrame:
    """Return every line of every file with its ``outcome``: 'header', 'quoted_comma' or the quality check result.

    ``line`` and its file's ``header`` are normalised, except for data lines with a quoted comma. The originals
    are kept in ``raw_header`` and ``raw_line`` (null if unchanged). Null and empty files produce no rows.
    """
    files = deliveries.filter(F.col("content") != "").withColumn(
        "raw_header", first_line(F.col("content"))
    )
    files = with_column_no_pushdown(
        files, "header", normalize_line(F.col("raw_header"))
    )
    files = with_column_no_pushdown(
        files, "names", F.transform(split_plain(F.col("header")), without_quotes)
    )
    file_cols = ["file_name", "raw_header", "header"]
    lines = normalize_lines(
        _explode_lines(files, GATED_COLUMNS, file_cols).withColumn(
            "raw_line", F.col("line")
        )
    )
    rows = with_column_no_pushdown(lines, "fields", split_plain(F.col("line")))
    rows = rows.select(
        "*", F.size("fields").alias("n_fields"), *_named_fields(GATED_COLUMNS)
    )
    rules = [
        QualityRule(HEADER, F.col("line_no") == 1),
        QualityRule("quoted_comma", has_quoted_comma(F.col("raw_line"))),
    ]
    line = F.expr("IF(outcome = 'quoted_comma', raw_line, line)")
    checked = apply_quality_rules(rows, rules + track_rules(rows, F.col("width")))
    line_cols = (
        line.alias("line"),
        F.nullif(F.col("raw_line"), line).alias("raw_line"),
    )
    return checked.select(
        "file_id", *file_cols, "line_no", "outcome", "detail", *line_cols
    )


def _explode_data_lines(files: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return data_lines(_explode_lines(files, columns))


def _explode_lines(
    files: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode files into one row per line, with the header's ``width`` and the ``positions`` of the given columns.

    Lines are repartitioned before parsing so that a very large file is distributed across all tasks.
    """
    names = F.col("names")
    with_positions = files.select(
        "file_id",
        "content",
        *keep,
        F.array_size(names).alias("width"),
        F.transform(
            _text_array(columns), lambda name: last_position(names, name)
        ).alias("positions"),
    )
    lines = with_positions.select(
        "*", F.posexplode(split_lines(F.col("content"))).alias("index", "line")
    )
    numbered = lines.withColumn("line_no", F.col("index").cast("bigint") + 1).drop(
        "content", "index"
    )
    return numbered.repartition("file_id", "line_no")


def _named_fields(columns: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"try_element_at(fields, positions[{index}]) AS `{name}`")
        for index, name in enumerate(columns)
    ]


def _text_array(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
