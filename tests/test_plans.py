"""Physical plan tests: column pruning, predicate pushdown, shuffles and JVM-only execution."""

import re

import pytest

from tests.support import get_physical_plan
from trackmill.operators import artists, cleaning, hubs, lines, quality, segments
from trackmill.queries import catalogue, genres
from trackmill.queries import hubs as hub_queries
from trackmill.schema import FEATURES
from trackmill.sources.tables import read_lines, read_tracks


def count_shuffles(df):
    return len(re.findall(r"- Exchange ", get_physical_plan(df)))


def get_scanned_columns(df):
    """Return the set of columns read by each Parquet scan."""
    column_lists = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in column_lists]


@pytest.fixture
def tracks(spark, small_dir):
    return read_tracks(spark, small_dir)


def test_build_edges_prunes_columns_and_pushes_down_filters(tracks):
    edges = hubs.build_edges(tracks)
    assert (
        get_scanned_columns(edges) == [{"track_id", "artists"}]
        and count_shuffles(edges) == 1
    )
    assert (
        "PushedFilters: [IsNotNull(track_id), Not(EqualTo(track_id,))"
        in get_physical_plan(edges)
    )


def test_segmented_kpis_avoid_sorting(tracks):
    kpis = segments.segmented_kpis(
        cleaning.distinct_tracks(tracks, ["popularity", *FEATURES])
    )
    assert count_shuffles(kpis) == 2 and "Sort" not in get_physical_plan(kpis)


def test_quality_filter_normalizes_and_splits_each_line_once(spark, small_dir):
    valid_df = quality.quality_filter(
        lines.parse_consistent_rows(read_lines(spark, small_dir))
    )
    summary = artists.per_artist_summary(valid_df)
    plan = get_physical_plan(summary)
    assert (
        plan.count("regexp_replace(")
        == plan.count("split(line")
        == count_shuffles(summary)
        == 1
    )


def test_top_albums_applies_limit_before_ranking(spark, small_dir):
    plan = get_physical_plan(catalogue.top_albums(spark, small_dir))
    assert "TakeOrderedAndProject(limit=50" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        hub_queries.hub_track_rows,
        hub_queries.hub_feature_outcomes,
        genres.top_artists_per_genre,
        genres.genre_overlap,
    ],
)
def test_joins_and_windows_stay_partitioned_and_in_the_jvm(spark, small_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition",
        get_physical_plan(query(spark, small_dir)),
    )
