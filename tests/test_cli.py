"""Tests for the command-line interface."""

import pandas as pd
import pytest

from tests.support import make_csv_line, read_output_lines
from trackmill import cli
from trackmill.schema import EXPORT_HEADER
from trackmill.sources.tables import get_table_path
from trackmill.streaming.hub_arrivals import HubArrivals


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)


def test_list_describes_jobs_streams_and_queries(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in ("quality-report", "hub-arrivals", "artist_pagerank")
    )
    assert "unpacked_export" not in stdout


def test_job_accepts_single_file_and_min_degree(tmp_path):
    (tmp_path / "export.csv").write_text(f"{EXPORT_HEADER}\n{make_csv_line()}\n")
    cli.main(
        [
            "job",
            "artist-graph",
            str(tmp_path / "export.csv"),
            str(tmp_path / "out"),
            "--min-degree",
            "1",
        ]
    )
    assert read_output_lines(tmp_path / "out/hub_sizes") == ["Ann\t1"]


def test_study_accepts_sampling_and_feature_options(tmp_path):
    (tmp_path / "export.csv").write_text(f"{EXPORT_HEADER}\n{make_csv_line()}\n")
    options = ["--fraction", "1", "--seed", "7", "--features", "tempo", "energy"]
    cli.main(
        [
            "job",
            "delivery-study",
            str(tmp_path / "export.csv"),
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "out/plots").feature) == [
        "energy",
        "tempo",
    ]


def test_job_rejects_unsupported_option():
    with pytest.raises(SystemExit, match="takes no --min-degree"):
        cli.main(["job", "quality-report", "in", "out", "--min-degree", "1"])


def test_query_writes_and_prints_result(small_dir, tmp_path, capsys):
    cli.main(["query", "popularity_bucket_kpis", small_dir, "--output", str(tmp_path)])
    assert "80-100" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "result").equals(
        pd.read_parquet(tmp_path / "kpis")
    )


def test_stream_processes_available_data_and_stops(spark, awkward_dir, tmp_path):
    feed_path = get_table_path(awkward_dir, "track_feed")
    tracks_path = get_table_path(awkward_dir, "tracks")
    cli.main(
        ["stream", "hub-arrivals", feed_path, str(tmp_path), "--catalogue", tracks_path]
    )
    assert (
        HubArrivals(spark, str(tmp_path))
        .result()
        .where("artist = 'Forty-nine'")
        .first()
        .start_degree
        == 49
    )
