"""Tests for the ranking and skew-handling utilities that distribute large tables and hot keys across tasks."""

import random
from itertools import accumulate
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, assert_same_table, get_physical_plan, run_sql
from trackmill.operators import ranking, skew
from trackmill.operators.deliveries import load_tracks
from trackmill.operators.hubs import join_track_measures
from trackmill.queries import (
    genres,
    genres_sql,
    hubs,
    hubs_sql,
    network,
    network_sql,
    popularity,
    popularity_sql,
)
from trackmill.schema import DELIVERY_SCHEMA
from trackmill.sources.tables import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    create_small_table,
    total_bytes,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, half sharing one hot key and some with a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 97 > 0 THEN id % 997 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    key_counts = skewed.groupBy("key").count()
    lookup = key_counts.filter("key % 3 != 1")
    salted = skew.HotKeys.of(key_counts, "key", "count").join(skewed, lookup, "id", how)
    assert_same_table(salted, skewed.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    key_counts = skew.materialize_sizes(skewed.groupBy("key").count(), "key", "count")
    assert get_max_partition_fraction(skewed.join(key_counts.table, "key")) > 0.5
    assert (
        get_max_partition_fraction(key_counts.hot.join(skewed, key_counts.table, "id"))
        < 0.2
    )


def test_hot_keys_and_salt_buckets_are_capped(spark):
    key_counts = spark.range(5 * skew.MAX_HOT_KEYS).withColumn("size", F.lit(10**12))
    salt_buckets = skew.HotKeys.of(key_counts, "id", "size").slices
    assert_rows(
        salt_buckets.agg(F.count("*"), F.max("n_slices")),
        [(skew.MAX_HOT_KEYS, skew.MAX_SALT_BUCKETS)],
    )


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError):
        skew.HotKeys("key").join(skewed, skewed, "id", "full")


def test_broadcast_respects_size_threshold(skewed):
    assert (
        skewed.withColumn("long", F.lit("x" * 100_000))
        .agg(total_bytes("long"))
        .first()[0]
        > MAX_BROADCAST_BYTES
    )
    for n_bytes, strategy in (
        (MAX_BROADCAST_BYTES, "BroadcastHashJoin"),
        (MAX_BROADCAST_BYTES + 1, "SortMergeJoin"),
    ):
        assert strategy in get_physical_plan(
            skewed.join(broadcast_if_small(skewed, n_bytes), "id")
        )


def test_load_tracks_spreads_large_file_across_partitions(spark):
    files = [
        (n, f"{n}.csv", "track_id\n" + "t\n" * (1000 if n == 0 else 20))
        for n in range(100)
    ]
    assert (
        get_max_partition_fraction(
            load_tracks(create_small_table(spark, files, DELIVERY_SCHEMA))
        )
        < 0.16
    )


def test_join_track_measures_avoids_skew_for_track_with_many_artists(skewed):
    edges = skewed.selectExpr(
        "string(id) AS artist", "string(IF(id % 3 = 0, 0, id)) AS track_id"
    )
    assert (
        get_max_partition_fraction(
            join_track_measures(
                edges, edges.groupBy("track_id").agg(F.max("artist").alias("value"))
            )
        )
        < 0.2
    )


def test_row_numbers_are_sequential_across_partitions(skewed):
    numbered = ranking.with_position(skewed, [F.desc("key"), "id"])
    expected = sorted(
        skewed.collect(), key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    assert [tuple(row) for row in numbered.collect()] == [
        (*row, rank) for rank, row in enumerate(expected, start=1)
    ]
    assert get_max_partition_fraction(numbered) < 0.2


def test_running_totals_accumulate_across_range_partitions(spark):
    groups = {"big": list(range(500)), "one": [7], "small": [3, 1, 2]}
    rows = [
        (name, step, weight)
        for name, weights in groups.items()
        for step, weight in enumerate(weights)
    ]
    df = create_small_table(spark, rows, "name string, step int, w int")
    totals = ranking.with_running_totals(df, ["name"], ["step"], ["w"])
    expected = [
        (name, step, cumsum, sum(w))
        for name, w in groups.items()
        for step, cumsum in enumerate(accumulate(w))
    ]
    assert_rows(totals.select("name", "step", "running_w", "total_w"), expected)


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([0.5, rng.random()]) for _ in range(size)]
        for size in (*range(1, 12), 800, 801)
    }
    groups |= {-1: [1.0, 2.0, 3.0, 10.0], -2: [rng.random() for _ in range(600)]}
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    expected = [
        (key, len(values), mean(values), median(values))
        for key, values in groups.items()
    ]
    medians = ranking.exact_medians(
        create_small_table(spark, rows, "key int, value double"), ["key"], "value"
    )
    assert_rows(medians, [*expected, (0, 0, None, None)])


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        ranking.top_k_per_group(skewed, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (hubs.hub_track_rows, hubs_sql.HUB_TRACK_ROWS),
        (hubs.hub_feature_outcomes, hubs_sql.HUB_FEATURE_OUTCOMES),
        (hubs.artist_degree_histogram, hubs_sql.ARTIST_DEGREE_HISTOGRAM),
        (genres.distinctive_album_words, genres_sql.DISTINCTIVE_ALBUM_WORDS),
        (genres.hub_genre_lift, genres_sql.HUB_GENRE_LIFT),
        (network.artist_collaborations, network_sql.ARTIST_COLLABORATIONS),
        (
            popularity.feature_rank_correlations,
            popularity_sql.FEATURE_RANK_CORRELATIONS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_with_hot_keys(spark, awkward_dir, query, sql):
    assert_same_table(query(spark, awkward_dir), run_sql(awkward_dir, sql))
