"""Frequency tables, projections and column summaries."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from trackmill.operators.cleaning import to_finite_double, unpivot_measures
from trackmill.operators.ranking import count_desc_order, top_k, with_position
from trackmill.sources.tables import create_small_table

# Default number of most frequent values to report.
TOP_VALUES = 50

# Default columns for the distinct projection and the popularity-sorted export, respectively.
COMBINED_COLUMNS = ("popularity", "energy", "tempo")
SORTED_COLUMNS = ("popularity", "speechiness", "instrumentalness")


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Count rows per column value, including null, as (value, freq)."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("freq"))


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values in several columns of the same type in a single pass, as (report, value, freq)."""
    return (
        df.unpivot([], list(columns), "report", "value")
        .groupBy("report", "value")
        .agg(F.count("*").alias("freq"))
    )


def rank_frequencies(counts: DataFrame, k: int | None = None) -> DataFrame:
    """Sort a frequency table and add ``rank``, keeping the first ``k`` rows if given."""
    order = count_desc_order("freq", "value")
    return with_position(counts, order) if k is None else top_k(counts, order, k)


def top_k_values(df: DataFrame, column: str, k: int = TOP_VALUES) -> DataFrame:
    """Return the ``k`` most frequent values of a column, as (rank, value, freq)."""
    return rank_frequencies(frequency_table(df, column), k)


def distinct_projection(
    df: DataFrame, columns: Sequence[str] = COMBINED_COLUMNS
) -> DataFrame:
    """Return the distinct value combinations of ``columns``."""
    return df.select(*columns).distinct()


def sorted_projection(
    df: DataFrame,
    columns: Sequence[str] = SORTED_COLUMNS,
    sort_col: str = "popularity",
    id_col: str = "line_id",
) -> DataFrame:
    """Select ``columns`` and add a ``position`` row number in descending order of ``sort_col``.

    Missing or non-numeric values sort as 0, and ties are broken by the concatenated column text, descending.
    The unique ``id_col`` is only used to spread many identical rows across sort partitions.
    """
    with_sort_keys = df.select(
        *columns,
        id_col,
        to_finite_double(df, sort_col, 0).alias("_number"),
        F.concat_ws(",", *columns).alias("_text")
    )
    return with_position(
        with_sort_keys, [F.desc("_number"), F.desc("_text"), id_col], "position"
    ).select("position", *columns)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so every measure gets a result even on empty input. Statistics ignore the nulls."""
    schema = df.schema.toNullable()
    return df.unionByName(
        create_small_table(df.sparkSession, [[None] * len(schema)], schema)
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row of summary statistics per numeric or string column.

    Numeric columns get ``n``, ``mean``, sample ``stddev``, ``min_value`` and ``max_value``, with NaN and
    infinities treated as null. String columns get ``n``, ``min_text`` and ``max_text``.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    output_schema = (
        "column_name string, n bigint, mean double, stddev double, "
        "min_value double, max_value double, min_text string, max_text string"
    )
    summaries = [create_small_table(df.sparkSession, [], output_schema)]
    if numeric_cols:
        summaries.append(_describe_numbers(df, numeric_cols))
    if string_cols:
        summaries.append(_describe_text(df, string_cols))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )


def _describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = unpivot_measures(
        with_null_row(df.select(*columns)), [], columns, "column_name"
    )
    return unpivoted.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Grouped min/max on strings requires a sort, so aggregate in wide format and unpivot afterwards.
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.min(name).alias("min_text"),
            F.max(name).alias("max_text"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
