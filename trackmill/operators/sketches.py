"""Approximate aggregations using bounded-size, mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.text import is_non_empty, trim_blanks
from trackmill.operators.artists import ARTIST_SEPARATOR
from trackmill.operators.cleaning import unpivot_measures, with_genre
from trackmill.operators.profiling import with_null_row

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# KLL sketches of this size have a normalised rank error below 0.0002 with 99% confidence.
KLL_SIZE = 16384

# HyperLogLog sketches of 2**14 registers: about 8 KB each, with a standard error below 1%.
HLL_LOG_SIZE = 14
COUNTED = ("tracks", "albums", "artists")

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def approx_medians(
    df: DataFrame, by: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute each group's exact non-null count ``n`` and a ``median`` accurate to ``rank_error * n`` ranks."""
    median = F.percentile_approx(value_col, 0.5, math.ceil(1 / rank_error))
    return df.groupBy(*by).agg(F.count(value_col).alias("n"), median.alias("median"))


def approx_quantiles(
    df: DataFrame, measures: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return an ``estimate`` per measure and percentile, with the exact count ``n`` of finite values.

    Each estimate is an observed value within ``0.001 * n`` ranks of the true percentile.
    """
    merged = (
        unpivot_measures(with_null_row(df.select(*measures)), [], measures)
        .groupBy("measure", _merge_group_id())
        .agg(
            F.count("value").alias("n"),
            F.expr(f"kll_sketch_agg_double(value, {KLL_SIZE}) AS sketch"),
        )
        .groupBy("measure")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"kll_merge_agg_double(sketch, {KLL_SIZE}) AS sketch"),
        )
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        merged.select(
            "measure", "n", F.when(F.col("n") > 0, estimates).alias("estimates")
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .select(
            "measure", "percentile", "n", F.get("estimates", "index").alias("estimate")
        )
    )


def approx_frequent_values(
    df: DataFrame, column: str, support: float = 0.001
) -> DataFrame:
    """Find strings that make up at least a ``support`` fraction of non-empty rows, with an estimated ``freq``.

    There are no false negatives, no values below ``support / 2`` are returned, and count errors stay under
    ``support / 2`` of the rows. Per-task Misra-Gries sketches do this in one pass without shuffling raw values.
    """
    # The sketch error is at most 3.5 / sketch_size of the rows, which is under a quarter of the support.
    sketch_size = math.ceil(16 / support)
    max_candidates = math.ceil(2 / support)
    # Spark fails when merging zero sketches. The null row guarantees one; repartition(1) sends all to the merge task.
    values = with_null_row(
        df.filter(is_non_empty(F.col(column))).select(F.col(column).alias("text"))
    )
    merged = (
        values.groupBy(_merge_group_id())
        .agg(
            F.count("text").alias("n"),
            F.expr(f"approx_top_k_accumulate(text, {sketch_size})").alias("sketch"),
        )
        .repartition(1)
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        )
    )
    candidates = merged.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {max_candidates}))"
    ).dropna()
    frequent = candidates.filter(F.col("count") >= 0.75 * support * F.col("n"))
    return frequent.select(F.col("item").alias(column), F.col("count").alias("freq"))


def genre_sketches(tracks: DataFrame) -> DataFrame:
    """Compute each genre's exact ``n_rows`` and HyperLogLog sketches of its ``tracks``, ``albums`` and ``artists``."""
    exploded_artists = F.posexplode_outer(F.split("artists", ARTIST_SEPARATOR)).alias(
        "index", "artist"
    )
    track_artists = with_genre(tracks).select(
        "genre", "track_id", "album_name", exploded_artists
    )

    def build_hll_sketch(column: Column) -> Column:
        return F.hll_sketch_agg(F.nullif(column, F.lit("")), HLL_LOG_SIZE)

    return track_artists.groupBy("genre").agg(
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("n_rows"),
        build_hll_sketch(F.col("track_id")).alias("tracks"),
        build_hll_sketch(F.col("album_name")).alias("albums"),
        build_hll_sketch(trim_blanks(F.col("artist"))).alias("artists"),
    )


def combine_sketches(sketches: DataFrame, genre_label: str = "") -> DataFrame:
    """Merge rows from ``genre_sketches`` into one, counting values shared across genres only once."""
    return sketches.agg(
        F.lit(genre_label).alias("genre"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in COUNTED),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct counts ``n_tracks``, ``n_albums`` and ``n_artists`` from each row's sketches."""
    return sketches.select(
        "genre",
        "n_rows",
        *(F.hll_sketch_estimate(name).alias(f"n_{name}") for name in COUNTED),
    )


def _merge_group_id() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("group")
