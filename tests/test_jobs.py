"""Tests for batch job outputs, reruns and failure recovery."""

import json
import re
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_same_table,
    make_csv_line,
    make_event,
    create_df,
    collect_sorted_rows,
    run_sql,
    create_tracks_df,
    read_output_lines,
)
from trackmill.concurrency import run_concurrently
from trackmill.operators.lines import HeaderError
from trackmill.plans import (
    artist_graph,
    catalogue_profile,
    frequency_report,
    ingest,
    popularity_study,
    quality_report,
)
from trackmill.plans.catalogue_upkeep import ArtistStats, Catalogue
from trackmill.plans.stages import run_stages
from trackmill.queries import export, export_sql, hubs, jobs
from trackmill.schema import EXPORT_HEADER, FEED_SCHEMA
from trackmill.sources import export as export_files
from trackmill.sources.tables import read_lines

VALID_LINES = [
    make_csv_line(
        0,
        track_id="a",
        artists="Ann;Bo",
        popularity=10,
        energy=0.2,
        album_name="Big Blue",
    ),
    make_csv_line(1, track_id="b", popularity=85, energy=0.4, track_genre="Rock"),
    make_csv_line(2, track_id="b", popularity=30, energy=0.4, track_name="x" * 21),
]
ZERO_POPULARITY_LINE = make_csv_line(3, track_id="c", artists="Bo", popularity=0)
QUOTED_LINE = make_csv_line(4, track_id="a", album_name='"Hits, Live"', energy=0.9)
MISSING_FIELDS_LINE = "5,d"


def write_export(
    folder,
    lines=(*VALID_LINES, ZERO_POPULARITY_LINE, QUOTED_LINE, MISSING_FIELDS_LINE),
    header=EXPORT_HEADER,
):
    folder.mkdir(exist_ok=True)
    for name, file_lines in (("1.csv", lines[:2]), ("2.csv", lines[2:])):
        (folder / name).write_text("\n".join([header, *file_lines]) + "\n")
    return str(folder)


def select_csv_fields(lines, positions):
    """Return the lines with only the fields at the given positions, in that order."""
    return [
        ",".join(line.split(",")[position] for position in positions) for line in lines
    ]


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def inject_failure(df):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return df.where(
        F.raise_error(
            F.concat(F.lit("made-up failure"), F.rand().cast("string"))
        ).isNull()
    )


@pytest.fixture
def source(tmp_path):
    return write_export(tmp_path / "in")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_popularity_study_overwrites_all_outputs(spark, tmp_path, source, out):
    old_lines = [
        make_csv_line(n, track_id=f"e{n}", artists="Old", popularity=n % 100)
        for n in range(300)
    ]
    popularity_study.run(spark, write_export(tmp_path / "earlier", old_lines), str(out))
    assert len(list((out / "plots").glob("feature=*"))) == 9
    old_files = get_file_mtimes(out)
    popularity_study.run(spark, source, str(out))
    assert not old_files.keys() & get_file_mtimes(out).keys()
    for table in ("kpis", "kpis_by_bucket"):
        kpis = pd.read_parquet(out / table)
        assert kpis[["popularity_bucket", "num_tracks"]].values.tolist() == [
            ["00-19", 2],
            ["80-100", 1],
        ]
    assert pd.read_parquet(out / "per_artist")[
        ["artist", "num_tracks"]
    ].values.tolist() == [["Ann", 4], ["Bo", 2]]
    for table in ("correlations", "regressions"):
        assert pd.read_parquet(out / table).feature[0] == "energy"


def test_catalogue_profile_describes_filtered_data(spark, source, out):
    results = catalogue_profile.run(spark, source, str(out))
    assert read_output_lines(out / "filtered", EXPORT_HEADER) == [
        *VALID_LINES,
        ZERO_POPULARITY_LINE,
        MISSING_FIELDS_LINE,
    ]
    assert "popularity: integer" in (out / "schema.txt").read_text()
    assert_rows(results["preview"].select("popularity"), [(10,), (85,), (30,), (0,)])
    popularity_stats = results["description"].where("column_name = 'popularity'")
    assert_rows(
        popularity_stats.select("n", "mean", "min_value", "max_value"),
        [(4, 31.25, 0.0, 85.0)],
    )


def test_frequency_report_appends_only_top_genres(spark, source, out):
    for _ in range(2):
        frequency_report.run(spark, source, str(out))
    assert read_output_lines(out / "energy") == ["0.4\t2", "0.6\t1", "0.2\t1", '""\t1']
    combinations = read_output_lines(out / "popularity_energy_tempo")
    assert combinations == [
        ",,",
        "0,0.6,120.0",
        "10,0.2,120.0",
        "30,0.4,120.0",
        "85,0.4,120.0",
    ]
    assert (
        read_output_lines(out / "top_genres")
        == ["1\t3\tpop", "2\t1\tRock", '3\t1\t""'] * 2
    )
    assert read_output_lines(out / "filtered", EXPORT_HEADER) == [
        *VALID_LINES,
        ZERO_POPULARITY_LINE,
        MISSING_FIELDS_LINE,
    ]


def test_quality_report_appends_only_passed_lines(spark, source, out):
    for _ in range(2):
        quality_report.run(spark, source, str(out))
    assert sorted(read_output_lines(out / "passed")) == sorted(VALID_LINES * 2)
    assert read_output_lines(out / "consistent", EXPORT_HEADER) == [
        *VALID_LINES,
        ZERO_POPULARITY_LINE,
    ]
    preview_after = [
        EXPORT_HEADER,
        *VALID_LINES[:2],
        EXPORT_HEADER,
        VALID_LINES[2],
        ZERO_POPULARITY_LINE,
    ]
    assert read_output_lines(out / "preview_after") == preview_after
    assert read_output_lines(out / "preview_before") == [
        *preview_after,
        QUOTED_LINE,
        MISSING_FIELDS_LINE,
    ]
    assert read_output_lines(out / "freq_album_name", "count\talbum_name") == [
        "3\tAlbum",
        "1\tBig Blue",
    ]
    assert read_output_lines(out / "freq_duration_ms", "count\tduration_ms") == [
        "4\t180000"
    ]
    assert read_output_lines(out / "freq_key", "count\tkey") == ["4\t1"]
    by_popularity = read_output_lines(
        out / "by_popularity", "popularity\tspeechiness\tinstrumentalness"
    )
    assert by_popularity == [
        f"{popularity}\t0.05\t0.0" for popularity in (85, 30, 10, 0)
    ]
    rejects = read_output_lines(
        out / "rejects", "line_id\tfile_name\tline_no\treason\tdetail"
    )
    log_entries = sorted(re.sub(r"file:.*/", "", line) for line in rejects)
    assert log_entries == [
        "6\t2.csv\t3\tzero_popularity\t",
        "8\t2.csv\t5\tfield_count\t2",
    ]
    assert read_output_lines(out / "reject_totals", "passed\tremoved") == ["3\t2"]
    assert "Ann\t3\t41.67\t0.050000\t0.000000\t0.002247\t2\t1\t0" in read_output_lines(
        out / "artist_summary"
    )
    assert sorted(read_output_lines(out / "name_lengths", "bucket,frequency")) == [
        "Medium,1",
        "Short,3",
    ]
    words = read_output_lines(out / "album_words", "genre,word,word_count")
    assert words == ["pop,album,1", "pop,big,1", "pop,blue,1", "rock,album,1"]


def test_artist_graph_writes_all_tables(spark, tmp_path, out):
    source = write_export(
        tmp_path / "in",
        [
            *VALID_LINES,
            QUOTED_LINE,
            make_csv_line(track_id="z", artists="Cy", track_genre="jazz"),
        ],
    )
    artist_graph.run(spark, source, str(out), min_degree=2)
    expected = {
        "edges": ["Ann\ta", "Ann\tb", "Bo\ta", "Cy\tz"],
        "degrees": ["Ann\t2\ttrue\t1", "Bo\t1\tfalse\t3", "Cy\t1\tfalse\t2"],
        "hub_edges": ["Ann\ta", "Ann\tb"],
        "hub_sizes": ["Ann\t2"],
        "top_hub_edges": ["Ann\ta", "Ann\tb"],
        "top_genres_overall": ["1\tpop\t2", "2\trock\t1", "3\tjazz\t1"],
        "top_genres_in_clusters": ["1\tpop\t2", "2\trock\t1"],
        "top_genres_compared": [
            "1\tpop\t2\tpop\t2",
            "2\trock\t1\trock\t1",
            "3\tjazz\t1\t\t",
        ],
        "energy_lookup": ["a\t0.2", "a\t0.9", "b\t0.4", "z\t0.6"],
        "hub_edge_energy": ["Ann\ta\t0.9", "Ann\tb\t0.4"],
        "hub_outcomes": [
            "Ann\t2\t2\t0.65\t0.65",
            "artist\tsize\tenergy_count\tmean_energy\tmedian_energy",
        ],
    }
    assert {
        path.name: sorted(read_output_lines(path)) for path in out.iterdir()
    } == expected


def test_artist_graph_writes_nothing_if_energy_column_is_missing(spark, tmp_path, out):
    source = write_export(
        tmp_path / "in", header=EXPORT_HEADER.replace("energy", "power")
    )
    with pytest.raises(HeaderError):
        artist_graph.run(spark, source, str(out))
    assert not out.exists()


def test_job_accepts_lines_dataframe_as_source(spark, awkward_dir, out):
    results = quality_report.run(spark, read_lines(spark, awkward_dir), str(out))
    assert_same_table(
        results["rejects"], run_sql(awkward_dir, export_sql.QUALITY_REJECT_LOG)
    )
    assert_same_table(
        results["previews"], run_sql(awkward_dir, export_sql.BEFORE_AFTER_PREVIEW)
    )


def test_chunked_input_preserves_file_names_and_line_numbers(
    spark, many_tasks, monkeypatch, awkward_dir, out
):
    monkeypatch.setattr(export_files, "LINES_PER_PIECE", 70)
    jobs.quality_report_job(spark, awkward_dir, str(out))
    expected = run_sql(awkward_dir, export_sql.QUALITY_REJECT_LOG)
    log_entries = [
        line.split("\t")[:4]
        for line in read_output_lines(out / "rejects", "\t".join(expected.column_names))
    ]
    assert sorted(log_entries) == sorted(
        [str(value) for value in row[:4]] for row in collect_sorted_rows(expected)
    )
    sql_by_output = {
        "consistent": export_sql.CONSISTENT_LINES,
        "passed": export_sql.QUALITY_PASSED_LINES,
    }
    for name, sql in sql_by_output.items():
        header = EXPORT_HEADER if name == "consistent" else None
        assert read_output_lines(out / name, header) == [
            line for _, line in sorted(collect_sorted_rows(run_sql(awkward_dir, sql)))
        ]

    jobs.csv_typed_load(spark, awkward_dir, str(out))
    quarantine = spark.read.parquet(str(out / "quarantine"))
    assert (
        quarantine.count()
        and quarantine.subtract(
            read_lines(spark, awkward_dir).drop("line_id")
        ).isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "result", "copy"),
    [
        (popularity_study.run, "regressions", None),
        (catalogue_profile.run, "description", "filtered"),
        (frequency_report.run, "energy", "filtered"),
        (quality_report.run, "artist_summary", "consistent"),
        (artist_graph.run, "edges", None),
        (ingest.load_export, "tracks", None),
    ],
)
def test_jobs_resolve_columns_by_header_and_materialize_input_at_most_once(
    spark, scratch_tables, tmp_path, job, result, copy
):
    lines = [*VALID_LINES, ZERO_POPULARITY_LINE] * 50
    expected_df = job(
        spark, write_export(tmp_path / "standard", lines), str(tmp_path / "expected")
    )[result]
    full_table_columns = [
        table.columns for table in scratch_tables if table.n_rows >= len(lines)
    ]
    assert len(full_table_columns) <= 1 and all(
        "track_id" in columns for columns in full_table_columns
    )

    header, *reordered_lines = select_csv_fields(
        [EXPORT_HEADER, *lines], range(20, 0, -1)
    )
    actual_df = job(
        spark,
        write_export(tmp_path / "backwards", reordered_lines, header),
        str(tmp_path / "out"),
    )[result]
    assert_same_table(actual_df.drop("row_idx"), expected_df.drop("row_idx"))
    if copy:
        assert read_output_lines(tmp_path / "out" / copy, header) == reordered_lines

    with pytest.raises(HeaderError, match="lacks"):
        job(
            spark,
            write_export(tmp_path / "headless", lines, header=lines[0]),
            str(tmp_path / "refused"),
        )
    assert not (tmp_path / "refused").exists()


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path, source, out):
    (tmp_path / "in" / "3.csv").write_text(
        EXPORT_HEADER.replace("danceability,energy", "energy,danceability")
    )
    with pytest.raises(
        HeaderError, match="1.csv and .*3.csv lay their columns out differently"
    ):
        ingest.load_export(spark, source, str(out))


def test_popularity_study_applies_options_skips_missing_features_and_quarantines_malformed_lines(
    spark, tmp_path, out
):
    header, *lines = select_csv_fields(
        [EXPORT_HEADER, *VALID_LINES], [*range(18), 19, 20]
    )
    source = write_export(tmp_path / "in", [*lines, MISSING_FIELDS_LINE], header)
    results = popularity_study.run(
        spark, source, str(out), fraction=1, features=["energy", "tempo"]
    )
    assert results["kpis"].columns == ["popularity_bucket", "num_tracks", "avg_energy"]
    assert_rows(results["trends"], [("energy", 3, 237.5, -37.5)])
    assert_rows(
        results["plots"].groupBy("feature", "kind").count(),
        [("energy", "point", 3), ("energy", "line", 100)],
    )
    assert pd.read_parquet(out / "quarantine")[["line_no", "line"]].values.tolist() == [
        [3, MISSING_FIELDS_LINE]
    ]
    assert json.loads((out / "line_counts.json").read_text()) == {
        "well_formed": 3,
        "malformed": 1,
    }


def test_outputs_preserve_sort_order_across_part_files(
    spark, many_tasks, awkward_dir, out
):
    filtered_df = export.drop_quoted_comma_lines(spark, awkward_dir, str(out))
    assert read_output_lines(out / "filtered") == [
        row.line for row in sorted(filtered_df.collect())
    ]
    assert 0 < filtered_df.count() < read_lines(spark, awkward_dir).count()
    hubs.artist_degrees(spark, awkward_dir, str(out))
    ranks = [int(line.split("\t")[-1]) for line in read_output_lines(out / "degrees")]
    assert (
        ranks == list(range(1, len(ranks) + 1))
        and len(get_file_mtimes(out / "degrees")) > 1
    )


class TestStagedGraph:
    def runs(self, spark, source, out, min_degree=2):
        report = artist_graph.run_staged(spark, source, str(out), min_degree)
        return [row.made_in_run for row in sorted(report.collect())]

    def stop_in_fourth_stage(self, spark, source, out, min_degree):
        stages = artist_graph.graph_stages(spark, source, min_degree)
        original_build = stages[3].build
        stages[3] = replace(
            stages[3], build=lambda upstream: inject_failure(original_build(upstream))
        )
        with pytest.raises(Exception, match="made-up failure"):
            run_stages(spark, stages, str(out))

    def test_restart_skips_completed_stages(self, spark, source, out):
        self.stop_in_fourth_stage(spark, source, out, 2)
        mtimes_before_restart = get_file_mtimes(out)
        assert not (out / "cluster_sizes").exists()
        assert self.runs(spark, source, out) == [1, 1, 1, 2, 2]
        assert mtimes_before_restart.items() <= get_file_mtimes(out).items()
        assert_rows(
            spark.read.parquet(str(out / "cluster_sizes")), [("Ann", 2), ("Bo", 2)]
        )

    def test_threshold_or_input_change_invalidates_stages(
        self, spark, tmp_path, source, out
    ):
        assert self.runs(spark, source, out) == [1] * 5
        assert self.runs(spark, source, out, min_degree=3) == [1, 1, 1, 2, 2]
        assert (
            self.runs(
                spark, write_export(tmp_path / "in", VALID_LINES), out, min_degree=3
            )
            == [3] * 5
        )

    def test_partially_overwritten_stage_is_recomputed(self, spark, source, out):
        self.runs(spark, source, out)
        self.stop_in_fourth_stage(spark, source, out, 1)
        assert self.runs(spark, source, out) == [1, 1, 1, 3, 1]


def test_every_export_line_is_loaded_or_quarantined(spark, source, out):
    results = ingest.load_export(spark, source, str(out))
    assert results["tracks"].count() == 5
    later_rows = results["tracks"].where("row_idx > 2")
    assert_rows(
        later_rows.select("row_idx", "album_name"), [(3, "Album"), (4, "Hits, Live")]
    )
    assert_rows(
        results["quarantine"].select("line_no", "line"), [(5, MISSING_FIELDS_LINE)]
    )


def test_delivered_files_are_loaded_quarantined_or_rejected(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    for name, text in {
        "a": "popularity,track_id\r\n54.0,t1\r\n1,2,3",
        "b": "energy\n1",
        "c": '"track_id\n1',
    }.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    results = ingest.load_delivered_files(spark, str(tmp_path / "in"), str(out))
    assert_rows(
        results["tracks"].select("line_no", "track_id", "popularity", "energy"),
        [(2, "t1", 54.0, None)],
    )
    assert_rows(results["quarantine"].drop("file_id"), [(3, "1,2,3")])
    rejected_df = results["refused"].select("reason", "lacks")
    assert_rows(
        rejected_df, [("missing_required", "track_id"), ("malformed", "track_id")]
    )


class TestCatalogueUpkeep:
    @pytest.fixture
    def tracks(self, spark):
        listings = [
            ("a", "Ann"),
            ("a", "Second row"),
            ("b", "Bo"),
            ("c", "Cy"),
            ("", "No id"),
        ]
        return create_tracks_df(
            spark,
            *(
                {"track_id": track_id, "artists": artists}
                for track_id, artists in listings
            ),
        )

    @pytest.fixture
    def feed(self, spark):
        events = [
            make_event(1, 5, track_id="a", artists="Di"),
            make_event(2, 5, track_id="b", removed=True),
            make_event(3, 5, track_id="d", artists="Di"),
            make_event(4, None, track_id="c"),
        ]
        return create_df(spark, events, FEED_SCHEMA)

    def test_merge_handles_failures_replays_and_late_events(
        self, spark, tracks, feed, out
    ):
        catalogue = Catalogue(spark, str(out))
        catalogue.create(tracks)
        with pytest.raises(Exception, match="made-up failure"):
            catalogue.merge(inject_failure(feed))
        assert_rows(
            catalogue.listings().select("track_id", "origin"),
            [(track_id, "kept") for track_id in "abc"],
        )
        stale_events = create_df(
            spark,
            [make_event(9, 4, track_id="a"), make_event(8, 4, track_id="b")],
            FEED_SCHEMA,
        )
        for events in (feed, feed, stale_events):
            catalogue.merge(events)
            merged_df = catalogue.listings().select("track_id", "origin", "event_id")
            assert_rows(
                merged_df,
                [("a", "updated", 1), ("c", "kept", None), ("d", "inserted", 3)],
            )
        assert list(pd.read_parquet(out / "quarantine/rows").artists) == ["No id"]
        assert list(pd.read_parquet(out / "quarantine/events/version=1").reason) == [
            "no_fetched_at"
        ]

    def test_stats_are_recomputed_only_for_affected_artists(
        self, spark, tracks, feed, out
    ):
        stats = ArtistStats(spark, str(out))
        stats.create(tracks)
        stats.apply(feed)
        first_run_df = stats.read()
        assert_rows(first_run_df.select("artist", "num_tracks"), [("Cy", 1), ("Di", 2)])
        stats.apply(feed)
        assert_same_table(stats.read(), first_run_df)
        assert collect_sorted_rows(stats.table.changes_after(0).select("artist")) == [
            ("Ann",),
            ("Bo",),
            ("Di",),
        ]

    def test_stats_recover_from_failure_between_catalogue_and_stats_writes(
        self, spark, tracks, feed, out
    ):
        stats = ArtistStats(spark, str(out))
        stats.create(tracks)
        stats.catalogue.merge(feed)
        stats.apply(
            create_df(
                spark, [make_event(5, 6, track_id="d", artists="Ed")], FEED_SCHEMA
            )
        )
        assert_rows(
            stats.read().select("artist", "num_tracks"),
            [("Cy", 1), ("Di", 1), ("Ed", 1)],
        )


def test_run_concurrently_propagates_errors(spark):
    assert run_concurrently(spark, a=lambda: 1, b=spark.range(3).count) == {
        "a": 1,
        "b": 3,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            bad=lambda: 1 / 0,
            **{f"step_{n}": spark.range(3).count for n in range(20)},
        )
