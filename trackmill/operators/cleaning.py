"""Clean and deduplicate typed catalogue rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from trackmill.functions.numbers import finite_or_null, parse_number
from trackmill.functions.text import is_non_empty
from trackmill.schema import LISTING_KEY, TRACK_COLUMNS

MS_PER_MINUTE = 60000.0


def present_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the requested columns that exist in ``df``, in the order given."""
    available = set(df.columns)
    return [name for name in columns if name in available]


def project_columns(df: DataFrame, columns: Sequence[str] = TRACK_COLUMNS) -> DataFrame:
    """Select columns by name, skipping any that are missing from ``df``."""
    return df.select(*present_columns(df, columns))


def duration_minutes(df: DataFrame) -> DataFrame:
    """Add an unrounded ``duration_min`` column if ``duration_ms`` is present."""
    if "duration_ms" not in df.columns:
        return df
    return df.withColumn("duration_min", F.col("duration_ms") / MS_PER_MINUTE)


def clean_tracks(tracks: DataFrame) -> DataFrame:
    """Drop rows missing an id, name or artists, trim spaces from the name and artists, and add ``duration_min``.

    An empty or space-only ``artists`` is treated as missing. Empty ids, empty names and duplicate tracks are kept.
    """
    trimmed = tracks.withColumns(
        {name: F.trim(name) for name in ("artists", "track_name")}
    )
    is_valid = (
        F.col("track_id").isNotNull()
        & F.col("track_name").isNotNull()
        & is_non_empty(F.col("artists"))
    )
    return duration_minutes(trimmed.filter(is_valid))


def to_finite_double(df: DataFrame, name: str, default: float | None = None) -> Column:
    """Convert a string or numeric column to double, using ``default`` for null, invalid or non-finite values."""
    is_string = isinstance(df.schema[name].dataType, StringType)
    number = parse_number(name) if is_string else finite_or_null(name)
    return number if default is None else F.coalesce(number, F.lit(float(default)))


def cast_numeric(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> DataFrame:
    """Apply ``to_finite_double`` to the requested columns that exist in ``df``."""
    return df.withColumns(
        {
            name: to_finite_double(df, name, default)
            for name in present_columns(df, columns)
        }
    )


def with_genre(tracks: DataFrame) -> DataFrame:
    """Keep rows with a non-empty ``track_genre`` and add its lowercase value as ``genre``."""
    return tracks.filter(is_non_empty(F.col("track_genre"))).withColumn(
        "genre", F.lower("track_genre")
    )


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    name: str = "measure",
) -> DataFrame:
    """Unpivot numeric measures to long format, with each ``value`` as a finite double or null."""
    return df.unpivot(list(id_cols), list(measures), name, "value").withColumn(
        "value", finite_or_null("value")
    )


def dedupe_by_key(
    df: DataFrame,
    key: str | Sequence[str] = "track_id",
    order_by: Column | str | None = "row_idx",
    last: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by``, or the highest if ``last`` is set.

    If ``order_by`` is None, an arbitrary row is kept; otherwise its values must not be null. Null keys are
    grouped together. Rows are partially aggregated before the shuffle, so hot keys do not cause
    partition skew.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if order_by is None:
        return df.dropDuplicates(keys)
    value_fields = [field for field in df.schema if field.name not in keys]
    agg_func = F.max_by if last else F.min_by
    if (
        value_fields
        and isinstance(order_by, str)
        and all(isinstance(f.dataType, NumericType) for f in value_fields)
    ):
        # Numeric columns allow hash aggregation, whereas a struct forces sort-based aggregation.
        deduped = df.groupBy(*keys).agg(
            *(agg_func(f.name, order_by).alias(f.name) for f in value_fields)
        )
    else:
        row = F.struct(*(f.name for f in value_fields))
        deduped = (
            df.groupBy(*keys)
            .agg(agg_func(row, order_by).alias("_row"))
            .select(*keys, "_row.*")
        )
    return deduped.select(*df.columns)


def distinct_tracks(tracks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean the catalogue and deduplicate by track, keeping the requested columns from each track's first row."""
    cleaned = project_columns(clean_tracks(tracks), ["track_id", "row_idx", *columns])
    return dedupe_by_key(cleaned).drop("row_idx")


def find_duplicate_conflicts(tracks: DataFrame) -> DataFrame:
    """Return the tracks with multiple rows and the columns in which those rows conflict.

    This shows what deduplicating by track discards. Null differs from every non-null value; NaN equals NaN.
    Values are compared by their 64-bit hashes to avoid shuffling or sorting long titles.
    """
    rows = tracks.filter(is_non_empty(F.col("track_id")))
    value_cols = sorted(set(TRACK_COLUMNS) - set(LISTING_KEY))
    conflicts = [
        F.expr(f"IF(min(xxhash64({name})) < max(xxhash64({name})), '{name}', NULL)")
        for name in value_cols
    ]
    conflict_summary = rows.groupBy("track_id").agg(
        F.min("popularity").alias("min_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.concat_ws(",", *conflicts).alias("conflicts"),
    )
    # A distinct count needs a second shuffle, so compute it separately on just track_id and track_genre.
    counts = rows.groupBy("track_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("track_genre").alias("n_genres")
    )
    return counts.filter(F.col("n_rows") > 1).join(conflict_summary, "track_id")
