"""End-to-end query tests on small datasets with hand-computed expected results."""

import datetime as dt
import math

import pytest

from tests.support import (
    assert_rows,
    make_timestamp,
    make_csv_line,
    make_event,
    make_line_rows,
    make_track_rows,
    write_tables,
    read_output_lines,
)
from trackmill.queries import (
    catalogue,
    deliveries,
    export,
    feed,
    genres,
    hubs,
    network,
    popularity,
)
from trackmill.schema import EXPORT_HEADER


@pytest.fixture
def tracks(tmp_path):
    """Return a function that writes a catalogue from space-separated column names and row tuples."""

    def write(columns, *rows, **other_tables):
        track_rows = make_track_rows(
            dict(zip(columns.split(), row, strict=True)) for row in rows
        )
        return write_tables(tmp_path, tracks=track_rows, **other_tables)

    return write


@pytest.fixture
def files(tmp_path):
    def write(*contents):
        rows = [
            {"file_id": n, "file_name": "f.csv", "content": text}
            for n, text in enumerate(contents)
        ]
        return write_tables(tmp_path, track_files=rows)

    return write


def test_genre_subtotals_deduplicate_tracks_keeping_first_row(spark, tracks):
    rows = [
        ("a", "Pop", 10, 0.2),
        ("a", "rock", 90, 0.9),
        ("b", "pop", None, 0.4),
        ("c", None, 19, math.nan),
    ]
    result = popularity.genre_bucket_kpis(
        spark, tracks("track_id track_genre popularity energy", *rows)
    )
    expected = [
        ("genre_bucket", "pop", "00-19", 1, 0.2),
        ("genre_bucket", "pop", "80-100", 1, 0.4),
        ("genre_bucket", "rock", "00-19", 1, 0.2),
        ("genre", "pop", "", 2, 0.3),
        ("genre", "rock", "", 1, 0.2),
        ("bucket", "", "00-19", 2, 0.2),
        ("bucket", "", "80-100", 1, 0.4),
        ("all", "", "", 3, 0.3),
    ]
    assert_rows(
        result.select(
            "level", "genre", "popularity_bucket", "num_tracks", "avg_energy"
        ),
        expected,
    )


def test_correlations_use_pairwise_complete_rows(spark, tracks):
    data_dir = tracks(
        "energy tempo popularity",
        (1.0, 2.0, 10),
        (2.0, 1.0, 30),
        (3.0, None, 20),
        (math.inf, 5.0, None),
    )
    matrix = popularity.feature_correlation_matrix(spark, data_dir)
    energy_pairs = matrix.filter(
        "variable_a = 'energy' AND variable_b IN ('popularity', 'tempo', 'valence')"
    )
    expected = [
        ("popularity", 3, 5.0, 0.5),
        ("tempo", 2, -0.5, -1.0),
        ("valence", 3, 0.0, None),
    ]
    assert_rows(energy_pairs.drop("variable_a"), expected)
    assert matrix.count() == 45


def test_rank_correlations_use_average_rank_for_ties(spark, tracks):
    # Energy ranks are 1, 2.5, 2.5, 4; popularity ranks are 1, 2, 3, 4.
    data_dir = tracks(
        "energy popularity", (0.1, 1), (0.5, 2), (0.5, 3), (99.0, 4), (None, 0)
    )
    result = popularity.feature_rank_correlations(spark, data_dir).filter(
        "feature IN ('energy', 'tempo')"
    )
    assert_rows(result, [("energy", 4, math.sqrt(0.9)), ("tempo", 5, None)])


def test_popularity_grid_assigns_max_value_to_last_bin(spark, tracks):
    data_dir = tracks(
        "tempo popularity",
        (100.0, 5),
        (104.0, 15),
        (105.0, 20),
        (200.0, 80),
        (900.0, None),
    )
    grid = popularity.feature_popularity_grid(spark, data_dir)
    expected = [
        (0, "00-19", 2, 102.0, 10.0),
        (1, "20-39", 1, 105.0, 20.0),
        (19, "80-100", 1, 200.0, 80.0),
    ]
    assert_rows(grid.filter("feature = 'tempo'").drop("feature"), expected)
    assert_rows(grid.filter("feature = 'energy'").select("bin"), [(0,)] * 3)


def test_variance_explained_by_each_category(spark, tracks):
    rows = [
        ("a", 10, "Pop", "Ann;Bo", "One", 1),
        ("a", 99, "jazz", "Cy", "One", 1),
        ("b", 20, "pop", "Ann\t", "Two", None),
        ("c", 30, "rock", "Bo", "One", None),
        ("d", 40, "rock", ";Bo", "", None),
        ("e", None, "rock", "Bo", "One", 1),
    ]
    data_dir = tracks("track_id popularity track_genre artists album_name mode", *rows)
    single_level_rows = [
        (factor, 4, 1, 0.0, 0.0) for factor in ("explicit", "key", "time_signature")
    ]
    expected = [
        ("genre", 4, 2, 0.8, 0.7),
        ("artist", 3, 2, 0.75, 0.5),
        ("album", 3, 3, 1.0, None),
    ]
    expected += [("mode", 1, 1, None, None), *single_level_rows]
    assert_rows(popularity.popularity_variance_by_category(spark, data_dir), expected)


def test_spelling_merge_normalizes_case_whitespace_and_unicode(spark, tracks, tmp_path):
    composed = "Zoë Li"
    decomposed = "ZOE\N{COMBINING DIAERESIS} \tLI"
    fullwidth = (
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}oë\N{NO-BREAK SPACE}Li\N{NO-BREAK SPACE}"
    )
    rows = [(composed, f"t{n}") for n in range(30)] + [
        (decomposed, f"t{n}") for n in range(19, 49)
    ]
    data_dir = tracks(
        "artists track_id", *rows, (f"{fullwidth};Zoe Li", "last"), (fullwidth, "last")
    )
    result = hubs.artist_spelling_merge(spark, data_dir, str(tmp_path / "out"))
    merged = [
        (name, degree, composed, 3, 50, True)
        for name, degree in ((composed, 30), (decomposed, 30), (fullwidth, 1))
    ]
    assert_rows(result, [*merged, ("Zoe Li", 1, "Zoe Li", 1, 1, False)])
    names = [
        line.split("\t")[0] for line in read_output_lines(tmp_path / "out" / "edges")
    ]
    assert sorted(names) == ["Zoe Li", *[composed] * 50]


def test_hub_genre_lift_compares_hub_share_to_overall_share(spark, tracks):
    rows = [("Hub", f"t{n}", "Pop" if n < 40 else "rock") for n in range(50)] + [
        ("Bo", "own", "rock")
    ] * 50
    result = genres.hub_genre_lift(
        spark, tracks("artists track_id track_genre", *rows, ("Bo", "t0", ""))
    )
    assert_rows(result, [("pop", 40, 40, 2.0, 1), ("rock", 60, 10, 1 / 3, -1)])


def test_top_artist_share_is_relative_to_all_tracks_in_genre(spark, tracks):
    rows = [
        ("Ann;Bo", "a", "Pop"),
        ("Ann", "a", "pop"),
        ("Cy; Ann", "b", "pop"),
        (None, "c", "pop"),
        ("Di", "", "pop"),
    ]
    result = genres.top_artists_per_genre(
        spark, tracks("artists track_id track_genre", *rows)
    )
    assert_rows(
        result,
        [
            ("pop", 1, "Ann", 2, 2 / 3),
            ("pop", 2, "Cy", 1, 1 / 3),
            ("pop", 3, "Bo", 1, 1 / 3),
        ],
    )


def test_genre_overlap_counts_distinct_tracks(spark, tracks):
    rows = [
        ("a", "Pop"),
        ("a", "pop"),
        ("a", "rock"),
        ("b", "rock"),
        ("A", "pop"),
        ("c", "pop"),
        ("c", ""),
    ]
    assert_rows(
        genres.genre_overlap(spark, tracks("track_id track_genre", *rows)),
        [("pop", "rock", 3, 2, 1, 0.25)],
    )


def test_rare_words_count_towards_totals_but_are_not_ranked(spark, tracks):
    rows = [
        ("pop", "Love, love or LOVE"),
        ("Pop", "love, love or love"),
        ("pop", "la la la x"),
        ("rock", "love stone"),
    ]
    result = genres.distinctive_album_words(
        spark, tracks("track_genre album_name", *rows)
    )
    assert_rows(result, [("pop", 1, "la", 3, 3, 4 / 3), ("pop", 2, "love", 3, 4, 1.0)])


def test_degree_histogram_counts_artists_at_or_above_each_threshold(spark, tracks):
    rows = [
        ("Ann;Bo", "a"),
        ("Ann;Bo", "b"),
        ("Bo;Ann;Cy", "c"),
        ("Di;Di", "d"),
        ("Ann", "a"),
    ]
    result = hubs.artist_degree_histogram(spark, tracks("artists track_id", *rows))
    assert_rows(result, [(3, 2, 2, 6, 3), (1, 2, 4, 8, 4)])


def test_collaborations_match_on_track_id_across_rows(spark, tracks):
    rows = [
        ("Bo", "a", 10),
        ("Ann", "a", 30),
        ("Ann;Bo", "b", None),
        ("Ann;al", "c", None),
        ("Bo", "d", 99),
    ]
    result = network.artist_collaborations(
        spark, tracks("artists track_id popularity", *rows)
    )
    assert_rows(result, [("Ann", "Bo", 2, 0.5, 30.0), ("Ann", "al", 1, 1 / 3, None)])


def test_duplicate_conflicts_use_null_safe_and_nan_safe_equality(spark, tracks):
    rows = [
        ("a", "pop", 5, math.nan, "Ann"),
        ("a", "Pop", None, math.nan, "ann"),
        ("c", "pop", 1, 0.1, "Cy"),
    ]
    data_dir = tracks(
        "track_id track_genre popularity energy artists",
        *rows,
        *[("b", None, None, None, "Bo")] * 2,
    )
    expected = [("a", 2, 2, 5, 5, "artists,popularity"), ("b", 2, 0, None, None, "")]
    assert_rows(catalogue.duplicate_track_conflicts(spark, data_dir), expected)


def test_numeric_audit_distinguishes_empty_from_unparseable_values(spark, tmp_path):
    lines = [
        make_csv_line(popularity=text)
        for text in ("54.0", '" 6"', " \t", "NaN", "(54)", "1,2")
    ]
    audit = export.numeric_field_audit(
        spark, write_tables(tmp_path, track_lines=make_line_rows(lines))
    )
    assert_rows(
        audit.filter("column_name = 'popularity'"),
        [("popularity", 1, 2, 2, 30.0, 12.0)],
    )
    assert audit.count() == 14


def test_cleaning_loss_attributes_each_dropped_line_to_one_step_and_its_genre(
    spark, tmp_path
):
    overrides = [
        {},
        {"track_genre": " Pop\t", "album_name": '"a,b"'},
        {"artists": "()"},
        {"duration_ms": "3:47"},
    ]
    lines = [
        *(make_csv_line(**override) for override in overrides),
        make_csv_line(popularity=0, track_genre='"Rock"'),
        "1,2",
    ]
    result = export.cleaning_loss_by_genre(
        spark, write_tables(tmp_path, track_lines=make_line_rows(lines))
    )
    assert_rows(
        result,
        [
            ("pop", 4, 1, 0, 1, 1, 0, 1),
            ("rock", 1, 0, 0, 0, 0, 1, 0),
            ("", 1, 0, 1, 0, 0, 0, 0),
        ],
    )


def test_header_check_validates_each_column_name(spark, files):
    renamed = (
        EXPORT_HEADER.replace("valence", '"energy"').replace("mode", "Mode")
        + ",b,b\r\n"
    )
    padded = EXPORT_HEADER.replace(",energy", ", energy")
    result = deliveries.file_header_check(spark, files("", 'a"b\n', padded, renamed))
    expected = [
        (0, "empty", None, None, None, None, None),
        (1, "malformed", None, None, None, None, None),
        (2, "missing_required", 21, 2, None, "energy", " energy"),
        (3, "ok", 23, 2, 18, "mode,valence", "Mode,b"),
    ]
    assert_rows(result, expected)


def test_schema_inference_picks_narrowest_type_for_well_formed_lines(spark, files):
    content = 'a,b,c,d,e,\n" 1",2147483648,1, TRUE,1,\n,5,1e3,false,NaN,\nx,x,x'
    expected = [
        ("a", 1, "int"),
        ("b", 2, "bigint"),
        ("c", 2, "double"),
        ("d", 2, "boolean"),
        ("e", 2, "string"),
    ]
    result = deliveries.csv_schema_inference(spark, files(content, None))
    assert_rows(
        result,
        [(0, n, *column) for n, column in enumerate([*expected, ("", 0, "string")], 1)],
    )


def test_quality_totals_validate_each_file_against_its_own_header(spark, files):
    content = '"popularity",duration_ms,track_name,artists,track_id\r\n5,9,x,Ann,a\r\n"5",9,x,Ann,a\r\n\r\n-1,9, ,Ann,a'
    result = deliveries.file_quality_totals(
        spark, files(content, "track_id\na\n", "track_id", None)
    )
    assert_rows(result, [(0, 2, 2), (1, 0, 1), (2, 0, 0), (3, 0, 0)])


def test_artist_becomes_hub_when_degree_reaches_threshold(spark, tracks):
    rows = [("Ann;Old", f"t{n}") for n in range(48)] + [("Old", "x"), ("Old", "y")]
    updates = [
        ("t0", False),
        ("gone", True),
        ("new1", False),
        ("new1", None),
        ("new2", None),
        ("new3", False),
    ]
    events = [
        make_event(n, None, n, track_id=track_id, removed=removed)
        for n, (track_id, removed) in enumerate(updates)
    ]
    result = feed.stream_hub_arrivals(
        spark, tracks("artists track_id", *rows, track_feed=events[::-1])
    )
    assert_rows(result, [("Ann", 48, 51, make_timestamp(4)), ("Old", 50, 50, None)])


def test_daily_kpis_use_latest_on_time_fetch_per_track(spark, tmp_path):
    events = [
        make_event(1, 1, popularity=90),
        make_event(2, 23, 71, popularity=10, energy=0.2),
        make_event(3, 23.5, 72, popularity=50),
        make_event(4, 2, track_id="t2", popularity=19, energy=0.4),
        make_event(5, 3, track_id="t2", removed=True),
        make_event(6, 24, popularity=None),
    ]
    result = feed.stream_daily_bucket_kpis(
        spark, write_tables(tmp_path, track_feed=events)
    )
    expected = [
        (dt.date(2025, 3, 1), "00-19", 2, 0.3),
        (dt.date(2025, 3, 2), "80-100", 1, 0.6),
    ]
    assert_rows(
        result.select("fetch_day", "popularity_bucket", "num_tracks", "avg_energy"),
        expected,
    )
