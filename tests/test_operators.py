"""Unit tests for the operators, with hand-computed expected results."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    make_timestamp,
    make_csv_line,
    make_event,
    create_df,
    make_line_rows,
    create_lines_df,
    create_tracks_df,
)
from trackmill.operators import (
    artists,
    changes,
    cleaning,
    genres,
    hubs,
    lines,
    profiling,
    quality,
    words,
)
from trackmill.operators.segments import segmented_kpis
from trackmill.schema import EXPORT_HEADER, FEED_SCHEMA, LINE_SCHEMA
from trackmill.sources.export import open_export
from trackmill.sources.tables import create_small_table


def test_cleaning_keeps_empty_names_and_drops_blank_artists(spark):
    tracks = create_tracks_df(
        spark,
        {"artists": " "},
        {"track_name": " ", "duration_ms": 90000},
        {"track_id": None},
        {"artists": " \t"},
    )
    cleaned = cleaning.clean_tracks(tracks)
    assert_rows(
        cleaned.select("row_idx", "artists", "track_name", "duration_min"),
        [(1, "Ann", "", 1.5), (3, "\t", "Song", 3.0)],
    )
    assert cleaning.clean_tracks(cleaned).collect() == cleaned.collect()


@pytest.mark.parametrize(
    "payload", [["popularity", "energy"], ["popularity", "energy", "artists"]]
)
def test_dedupe_does_not_mix_values_across_rows(spark, payload):
    tracks = create_tracks_df(
        spark,
        {"popularity": None},
        {"energy": None},
        {"track_id": None},
        {"track_id": None},
    )
    deduped = cleaning.dedupe_by_key(
        tracks.repartition(3).select("row_idx", "track_id", *payload)
    )
    assert_rows(
        deduped.select("row_idx", "popularity", "energy"),
        [(0, None, 0.6), (2, 50, 0.6)],
    )


def test_cast_numeric_uses_default_for_invalid_and_nan_values(spark):
    df = create_small_table(
        spark, [("12abc", math.nan), (" 3 ", 2.0)], "text string, number double"
    )
    assert_rows(
        cleaning.cast_numeric(df, ["text", "number", "absent"], default=0),
        [(0.0, 0.0), (3.0, 2.0)],
    )


def test_explodes_artist_lists(spark):
    tracks = create_tracks_df(spark, {"artists": "A; B\t;;A"})
    assert_rows(
        artists.explode_artists(tracks).select("position", "artist"),
        [(1, "A"), (2, "B\t"), (3, ""), (4, "A")],
    )
    assert_rows(
        artists.explode_clean_artists(tracks).select("artist"), [("A",), ("B",), ("A",)]
    )
    assert_rows(hubs.build_edges(tracks), [("A", "t1"), ("B", "t1")])


def test_rejected_line_reports_first_failed_rule(spark):
    export = create_lines_df(
        spark,
        make_csv_line(artists="", duration_ms=0, popularity=0),
        make_csv_line(duration_ms="3:47", popularity=0),
        make_csv_line(popularity="54pts"),
        make_csv_line(popularity="(-5)"),
        make_csv_line(album_name='"a,b"'),
        " ",
        "1,2,",
    )
    checked = quality.apply_quality_rules(
        lines.parse_normalized_rows(lines.data_lines(export))
    )
    assert_rows(
        quality.quality_rejects(checked, ["line_no"]),
        [
            (2, "empty_key", None),
            (3, "non_positive_duration", "3:47"),
            (4, "zero_popularity", None),
            (7, "field_count", "0"),
            (8, "field_count", "3"),
        ],
    )
    assert_rows(quality.quality_summary(checked), [(1, 5)])


def test_quality_filter_accepts_custom_rules(spark):
    tracks = create_tracks_df(
        spark, {}, {"tempo": 0.0}, {"tempo": None}, {"popularity": 0}
    )
    rules = [
        *quality.track_rules(tracks),
        quality.QualityRule("no_beat", F.col("tempo") == 0),
    ]
    assert_rows(quality.quality_filter(tracks, rules).select("row_idx"), [(0,), (2,)])


@pytest.mark.parametrize(
    "header", [EXPORT_HEADER.replace("energy", "Energy"), EXPORT_HEADER + ',"open']
)
def test_header_missing_required_column_raises(spark, header):
    export = create_df(
        spark, make_line_rows([make_csv_line()], header=header), LINE_SCHEMA
    )
    with pytest.raises(lines.HeaderError, match="part-0.csv lacks .*energy"):
        open_export(spark, export, ["track_id", "energy"])


def test_columns_resolve_by_name_only_when_headers_match(spark):
    rows = make_line_rows([], [], header='energy,"track_id",energy')
    export = open_export(
        spark, create_df(spark, rows, LINE_SCHEMA), ["track_id", "energy"]
    )
    assert export.columns == ("field_1", "track_id", "energy")
    rows[1]["line"] = "track_id,energy,tempo"
    with pytest.raises(lines.HeaderError, match="differently"):
        open_export(spark, create_df(spark, rows, LINE_SCHEMA), ["track_id", "energy"])


def test_wide_header_is_fully_parsed_and_missing_header_raises(spark):
    assert lines.parse_header("x," * 40 + " energy\t")[40] == "energy"
    with pytest.raises(lines.HeaderError, match="no file has a header"):
        open_export(
            spark, create_df(spark, make_line_rows([make_csv_line()])[1:], LINE_SCHEMA)
        )


def test_dedupe_without_ordering_keeps_one_input_row_per_key(spark):
    rows = [("a", 1, None), ("a", None, 2), ("b", 3, 3)]
    deduped = cleaning.dedupe_by_key(
        create_small_table(spark, rows, "track_id string, x int, y int"), order_by=None
    ).collect()
    assert sorted(row.track_id for row in deduped) == ["a", "b"] and set(
        map(tuple, deduped)
    ) < set(rows)


def test_tokenizer_extracts_ascii_words_and_removes_stop_words(spark):
    titles = create_small_table(
        spark,
        [("The Best of the Best, Vol. 2",), ("Canção ao Vivo",), ('ro"ck',)],
        "title string",
    )
    tokens = words.tokenize_words(titles, "title").select("word")
    assert_rows(
        tokens, [("best",), ("best",), ("vol",), ("can",), ("vivo",), ("rock",)]
    )


def test_top_k_breaks_ties_by_descending_code_point_with_nulls_last(spark):
    values = create_small_table(
        spark,
        [(None,), ("a",), ("～",), ("\U0001f3b8",), ("B",), ("B",)],
        "name string",
    )
    ranked = profiling.top_k_values(values, "name", 4)
    assert_rows(ranked, [(1, "B", 2), (2, "\U0001f3b8", 1), (3, "～", 1), (4, "a", 1)])


def test_hub_joins_do_not_duplicate_or_drop_tracks(spark):
    tracks = create_tracks_df(
        spark,
        {"artists": "A;B", "energy": 0.2},
        {"artists": None, "energy": 0.9, "track_genre": "Rock"},
        {"artists": "A;B;C", "track_id": "t2", "energy": math.nan},
        {"artists": "D", "track_id": "t3", "track_genre": "jazz"},
    )
    edges = hubs.hub_edges(hubs.build_edges(tracks), min_degree=2)
    assert_rows(hubs.cluster_rows(tracks, edges).select("row_idx"), [(0,), (1,), (2,)])
    summary = hubs.summarize_hub_measure(
        hubs.hub_track_measures(tracks, ["energy"], min_degree=2)
    )
    assert_rows(summary, [("A", 2, 1, 0.9, 0.9), ("B", 2, 1, 0.9, 0.9)])
    counts = genres.genre_cluster_counts(tracks, edges)
    assert_rows(
        genres.compare_rankings(
            genres.top_genres_overall(counts), genres.top_genres_in_clusters(counts)
        ),
        [
            (1, "pop", 2, "pop", 2),
            (2, "rock", 1, "rock", 1),
            (3, "jazz", 1, None, None),
        ],
    )


@pytest.mark.parametrize("slice_hours", [1, 2, 3, 5, 1000])
def test_popularity_history_is_independent_of_time_slice_size(spark, slice_hours):
    states = [10, 10, 20, 10, 10, "gone", "gone", 10, None, None, 30]
    events = [
        make_event(
            hour,
            hour,
            **({"removed": True} if state == "gone" else {"popularity": state})
        )
        for hour, state in enumerate(states)
    ]
    feed = create_df(
        spark,
        [*events, events[0], make_event(-1, 4, popularity=99), make_event(50, None)],
        FEED_SCHEMA,
    )
    history = changes.popularity_history(feed, slice_hours * 3600).drop(
        "track_id", "track_genre"
    )
    periods = [
        (0, 2, 10, 2),
        (2, 3, 20, 1),
        (3, 5, 10, 2),
        (7, 8, 10, 1),
        (8, 10, None, 2),
        (10, None, 30, 1),
    ]
    assert_rows(
        history,
        [
            (make_timestamp(start), end and make_timestamp(end), value, n)
            for start, end, value, n in periods
        ],
    )
