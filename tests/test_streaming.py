"""Tests that streaming jobs produce the same final result regardless of batching, input order and restarts."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_rows,
    assert_same_table,
    make_event,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from trackmill.plans.catalogue_upkeep import ArtistStats
from trackmill.queries import feed_sql
from trackmill.schema import FEED_SCHEMA
from trackmill.sources import versioned
from trackmill.sources.tables import read_tracks, get_table_path
from trackmill.streaming.daily_kpis import DailyBucketKpis
from trackmill.streaming.hub_arrivals import HubArrivals
from trackmill.streaming.listings import LatestListings, TopGenres
from trackmill.streaming.quality_gate import QualityGate
from trackmill.streaming.summaries import ArtistSummary, FeatureRegressions

EXPECTED_SQL = {
    QualityGate: feed_sql.LINES_PER_OUTCOME,
    LatestListings: feed_sql.LATEST_LISTINGS,
    TopGenres: feed_sql.TOP_LIVE_GENRES,
    DailyBucketKpis: feed_sql.DAILY_BUCKET_KPIS,
    ArtistSummary: feed_sql.FEED_ARTIST_SUMMARY,
    FeatureRegressions: feed_sql.FEED_FEATURE_REGRESSIONS,
    HubArrivals: feed_sql.HUB_ARRIVALS,
}

# Maps a job to its side output name and the SQL predicate for the events routed there.
REJECTED_ROW_FILTERS = {
    LatestListings: (
        "quarantine",
        "(track_id <> '' AND track_genre <> '') IS NOT TRUE OR fetched_at IS NULL",
    ),
    DailyBucketKpis: (
        "late",
        "removed IS NOT TRUE AND track_id IS NOT NULL AND received_at > fetched_at + INTERVAL 48 HOUR",
    ),
}


@pytest.mark.parametrize("job_type", EXPECTED_SQL)
def test_stream_resumes_from_checkpoint_after_crash(
    spark, configure, monkeypatch, awkward_dir, tmp_path, job_type
):
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 2)
    rows = pq.read_table(
        get_table_path(
            awkward_dir, "track_lines" if job_type is QualityGate else "track_feed"
        )
    )
    source_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    source_dir.mkdir()

    def write_input_file(index):
        pq.write_table(
            rows.take(list(range(index, len(rows), 3))), source_dir / f"{index}.parquet"
        )

    class CrashingJob(job_type):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 2:
                raise RuntimeError(
                    "made-up crash between the writes and the checkpoint"
                )

    if job_type is HubArrivals:
        job_type(spark, output_dir).seed(read_tracks(spark, awkward_dir))
    write_input_file(0)
    write_input_file(1)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        CrashingJob(spark, output_dir).catch_up(str(source_dir), files_per_batch=1)
    write_input_file(2)
    job = job_type(spark, output_dir)
    assert_same_table(
        job.catch_up(str(source_dir), files_per_batch=1),
        run_sql(awkward_dir, EXPECTED_SQL[job_type]),
    )
    if job_type in REJECTED_ROW_FILTERS:
        output_name, condition = REJECTED_ROW_FILTERS[job_type]
        expected = run_sql(
            awkward_dir, f"SELECT event_id FROM track_feed WHERE {condition}"
        )
        assert_rows(
            job.read_output(output_name, "event_id bigint"),
            collect_sorted_rows(expected),
        )


@pytest.mark.parametrize("job_type", EXPECTED_SQL)
def test_stream_returns_result_for_empty_source(spark, empty_dir, tmp_path, job_type):
    (tmp_path / "in").mkdir()
    result = job_type(spark, str(tmp_path / "out")).catch_up(str(tmp_path / "in"))
    assert_same_table(result, run_sql(empty_dir, EXPECTED_SQL[job_type]))


@pytest.mark.parametrize(
    "job_type", [LatestListings, TopGenres, DailyBucketKpis, HubArrivals, ArtistStats]
)
def test_single_event_batch_reads_one_partition_per_table(
    spark, monkeypatch, tmp_path, job_type
):
    events = [make_event(n, n, track_id=f"t{n}", artists=f"a{n}") for n in range(200)]
    initial_df = create_df(spark, events, FEED_SCHEMA)
    update_df = create_df(spark, [events[7] | {"event_id": 999}], FEED_SCHEMA)
    job = job_type(spark, str(tmp_path))
    if job_type is ArtistStats:
        job.create(initial_df.withColumnRenamed("event_id", "row_idx"))
    else:
        job.write_batch(job.transform(initial_df), 1)
    partitions_read = defaultdict(set)
    original_scan = versioned.VersionedTable._scan

    def scan_spy(table, kind, folders, matching=None):
        partitions_read[table.path] |= {
            folder.partition("part=")[2] for folder in folders
        } - {""}
        return original_scan(table, kind, folders, matching)

    monkeypatch.setattr(versioned.VersionedTable, "_scan", scan_spy)
    if job_type is ArtistStats:
        job.apply(update_df)
    else:
        job.write_batch(job.transform(update_df), 2)
    assert (
        max(map(len, partitions_read.values())) == 1
        and len({path.name for path in tmp_path.rglob("part=*")}) >= 8
    )


@pytest.mark.parametrize("job_type", [ArtistSummary, FeatureRegressions])
def test_deduplication_uses_rocksdb_state_store_without_python_udfs(
    spark, awkward_dir, tmp_path, capsys, job_type
):
    query = job_type(spark, str(tmp_path)).start(
        get_table_path(awkward_dir, "track_feed")
    )
    query.awaitTermination()
    assert all(
        "rocksdbGetCount" in state["customMetrics"]
        for state in query.lastProgress["stateOperators"]
    )
    query.explain()
    plan = capsys.readouterr().out
    assert (
        "StreamingDeduplicate" in plan and "Arrow" not in plan and "Python" not in plan
    )


def test_running_stream_updates_result_after_each_batch(spark, tmp_path):
    steps = [
        (make_event(1, 5), [(1, "pop", 1)]),
        (make_event(2, 7, removed=True), []),
        (make_event(3, 6), []),
        (make_event(4, 7, removed=None), [(1, "pop", 1)]),
    ]
    source_dir = tmp_path / "in"
    source_dir.mkdir()
    job = TopGenres(spark, str(tmp_path / "out"))
    query = job.start(str(source_dir), interval="100 milliseconds")
    try:
        for index, (event, expected_ranking) in enumerate(steps):
            write_tables(tmp_path / f"step{index}", track_feed=[event])
            (source_dir / f"{index}.parquet").hardlink_to(
                tmp_path / f"step{index}" / "track_feed.parquet"
            )
            query.processAllAvailable()
            assert_rows(job.result(), expected_ranking)
    finally:
        query.stop()
