"""Compare every SQL-expressible query with its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, run_sql
from trackmill.queries import (
    catalogue,
    catalogue_sql,
    deliveries,
    deliveries_sql,
    export,
    export_sql,
    feed,
    feed_sql,
    genres,
    genres_sql,
    hubs,
    hubs_sql,
    jobs,
    jobs_sql,
    network,
    network_sql,
    popularity,
    popularity_sql,
)

EXPECTED_SQL = {
    jobs.popularity_study_job: jobs_sql.POPULARITY_STUDY_FIGURES,
    jobs.catalogue_profile_job: jobs_sql.MOST_FREQUENT_VALUES,
    jobs.frequency_report_job: jobs_sql.FREQUENCY_REPORTS,
    jobs.quality_report_job: jobs_sql.EXPORT_ARTIST_SUMMARY,
    jobs.artist_graph_job: jobs_sql.EXPORT_HUB_OUTCOMES,
    jobs.csv_typed_load: jobs_sql.TYPED_EXPORT_ROWS,
    export.drop_quoted_comma_lines: export_sql.LINES_WITHOUT_QUOTED_COMMAS,
    export.split_fields: export_sql.SPLIT_FIELDS,
    export.normalized_lines: export_sql.NORMALIZED_LINES,
    export.numeric_fields: export_sql.NUMERIC_FIELDS,
    export.consistent_lines: export_sql.CONSISTENT_LINES,
    export.before_after_preview: export_sql.BEFORE_AFTER_PREVIEW,
    export.album_duration_key_frequencies: export_sql.ALBUM_DURATION_KEY_FREQUENCIES,
    export.popularity_sorted_export: export_sql.POPULARITY_SORTED_EXPORT,
    export.quality_passed_lines: export_sql.QUALITY_PASSED_LINES,
    export.quality_reject_log: export_sql.QUALITY_REJECT_LOG,
    export.quality_totals: export_sql.QUALITY_TOTALS,
    export.track_name_length_buckets: export_sql.TRACK_NAME_LENGTH_BUCKETS,
    export.album_words_by_genre: export_sql.ALBUM_WORDS_BY_GENRE,
    export.numeric_field_audit: export_sql.NUMERIC_FIELD_AUDIT,
    export.cleaning_loss_by_genre: export_sql.CLEANING_LOSS_BY_GENRE,
    deliveries.file_header_check: deliveries_sql.FILE_HEADER_CHECK,
    deliveries.csv_schema_inference: deliveries_sql.INFERRED_SCHEMAS,
    deliveries.file_quality_totals: deliveries_sql.FILE_QUALITY_TOTALS,
    deliveries.mixed_header_load: deliveries_sql.DELIVERED_TRACKS,
    deliveries.track_energy_lookup: deliveries_sql.TRACK_ENERGY_LOOKUP,
    deliveries.delivery_cleaning_job: deliveries_sql.DELIVERED_LINE_OUTCOMES,
    popularity.popularity_variance_by_category: popularity_sql.VARIANCE_BY_CATEGORY,
    catalogue.track_columns: catalogue_sql.TRACK_COLUMNS_ONLY,
    catalogue.clean_tracks: catalogue_sql.CLEAN_TRACKS,
    catalogue.one_row_per_track: catalogue_sql.ONE_ROW_PER_TRACK,
    catalogue.duplicate_track_conflicts: catalogue_sql.DUPLICATE_TRACK_CONFLICTS,
    catalogue.artist_credits: catalogue_sql.ARTIST_CREDITS,
    catalogue.speech_ratio_buckets: catalogue_sql.SPEECH_RATIO_BUCKETS,
    catalogue.gated_artist_summary: catalogue_sql.GATED_ARTIST_SUMMARY,
    catalogue.track_name_lengths: catalogue_sql.TRACK_NAME_LENGTHS,
    catalogue.describe_tracks: catalogue_sql.COLUMN_SUMMARIES,
    catalogue.energy_frequencies: catalogue_sql.ENERGY_FREQUENCIES,
    catalogue.top_albums: catalogue_sql.TOP_ALBUMS,
    catalogue.popularity_energy_tempo: catalogue_sql.POPULARITY_ENERGY_TEMPO,
    catalogue.bucket_partitioned_store: catalogue_sql.ROWS_WITH_POPULARITY_BUCKET,
    catalogue.csv_export_round_trip: catalogue_sql.ROWS_PER_EXPORT_FORMAT,
    popularity.popularity_bucket_kpis: popularity_sql.POPULARITY_BUCKET_KPIS,
    popularity.genre_bucket_kpis: popularity_sql.GENRE_BUCKET_KPIS,
    popularity.per_artist_stats: popularity_sql.PER_ARTIST_STATS,
    popularity.feature_correlations: popularity_sql.FEATURE_CORRELATIONS,
    popularity.feature_regressions: popularity_sql.FEATURE_REGRESSIONS,
    popularity.genre_feature_regressions: popularity_sql.GENRE_FEATURE_REGRESSIONS,
    popularity.feature_correlation_matrix: popularity_sql.FEATURE_CORRELATION_MATRIX,
    popularity.feature_rank_correlations: popularity_sql.FEATURE_RANK_CORRELATIONS,
    popularity.feature_popularity_grid: popularity_sql.FEATURE_POPULARITY_GRID,
    genres.top_genres_overall: genres_sql.TOP_GENRES_OVERALL,
    genres.top_genres_in_clusters: genres_sql.TOP_GENRES_IN_CLUSTERS,
    genres.genre_ranking_comparison: genres_sql.GENRE_RANKING_COMPARISON,
    genres.hub_genre_lift: genres_sql.HUB_GENRE_LIFT,
    genres.top_genres_append_log: genres_sql.TOP_GENRES_LOGGED_ONCE,
    genres.top_artists_per_genre: genres_sql.TOP_ARTISTS_PER_GENRE,
    genres.genre_overlap: genres_sql.GENRE_OVERLAP,
    genres.genre_albums: genres_sql.GENRE_ALBUMS,
    genres.album_words: genres_sql.ALBUM_WORDS,
    genres.distinctive_album_words: genres_sql.DISTINCTIVE_ALBUM_WORDS,
    hubs.artist_track_edges: hubs_sql.ARTIST_TRACK_EDGES,
    hubs.artist_degrees: hubs_sql.ARTIST_DEGREES,
    hubs.artist_degree_histogram: hubs_sql.ARTIST_DEGREE_HISTOGRAM,
    hubs.hub_artists: hubs_sql.HUB_ARTISTS,
    hubs.hub_edges: hubs_sql.HUB_EDGES,
    hubs.top_hub_ego_edges: hubs_sql.TOP_HUB_EGO_EDGES,
    hubs.hub_track_rows: hubs_sql.HUB_TRACK_ROWS,
    hubs.hub_edge_energy: hubs_sql.HUB_EDGE_ENERGY,
    hubs.hub_energy_outcomes: hubs_sql.HUB_ENERGY_OUTCOMES,
    hubs.hub_feature_outcomes: hubs_sql.HUB_FEATURE_OUTCOMES,
    network.artist_collaborations: network_sql.ARTIST_COLLABORATIONS,
    feed.catalogue_merge: feed_sql.MERGED_CATALOGUE,
    feed.artist_stats_refresh: feed_sql.REFRESHED_ARTIST_STATS,
    feed.popularity_history: feed_sql.POPULARITY_HISTORY,
    feed.stream_quality_gate: feed_sql.LINES_PER_OUTCOME,
    feed.stream_latest_listings: feed_sql.LATEST_LISTINGS,
    feed.stream_top_genres: feed_sql.TOP_LIVE_GENRES,
    feed.stream_daily_bucket_kpis: feed_sql.DAILY_BUCKET_KPIS,
    feed.stream_artist_summary: feed_sql.FEED_ARTIST_SUMMARY,
    feed.stream_feature_regressions: feed_sql.FEED_FEATURE_REGRESSIONS,
    feed.stream_hub_arrivals: feed_sql.HUB_ARRIVALS,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the queries for all selected cases to a thread pool, since one small job leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected = [
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, folder): pool.submit(run_query, query, request.getfixturevalue(folder))
        for query, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(request, results, query, folder):
    assert_same_table(
        results[query, folder].result(),
        run_sql(request.getfixturevalue(folder), EXPECTED_SQL[query]),
    )


def test_schema_inference_matches_catalogue_types(spark, medium_dir):
    expected = run_sql(medium_dir, catalogue_sql.ROWS_WITH_INFERRED_TYPES)
    assert_same_table(catalogue.csv_inferred_read(spark, medium_dir), expected)


def test_all_null_column_is_inferred_as_string(spark, awkward_dir):
    sql = f"SELECT * REPLACE (mode::VARCHAR AS mode) FROM ({catalogue_sql.ROWS_WITH_INFERRED_TYPES})"
    assert_same_table(
        catalogue.csv_inferred_read(spark, awkward_dir), run_sql(awkward_dir, sql)
    )
