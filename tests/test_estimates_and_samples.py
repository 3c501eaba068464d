"""Tests that sketches and samples stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, read_part_files, collect_sorted_rows, run_sql
from trackmill.operators import sampling, sketches
from trackmill.queries import common_sql, estimates, export, hubs_sql, popularity
from trackmill.schema import EXPORT_HEADER, FEATURES
from trackmill.sources.tables import create_small_table


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, rank_error):
    if not values:
        assert estimate is None
        return
    n, sorted_values = len(values), sorted(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def assert_frequency_estimates(result, counts):
    n = sum(counts.values())
    estimated_counts = dict(result.collect())
    assert {
        name for name, count in counts.items() if count >= 0.001 * n
    } <= estimated_counts.keys()
    for name, freq in estimated_counts.items():
        assert counts[name] >= 0.0005 * n and abs(freq - counts[name]) <= 0.0005 * n


def test_hub_medians(spark, data_dir):
    energies = {
        artist: []
        for artist, _ in collect_sorted_rows(run_sql(data_dir, hubs_sql.HUB_ARTISTS))
    }
    for artist, _, energy in collect_sorted_rows(
        run_sql(data_dir, hubs_sql.HUB_EDGE_ENERGY)
    ):
        energies[artist].append(energy)
    result = estimates.approx_hub_medians(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (artist, len(values)) for artist, values in energies.items()
    )
    for row in result:
        assert_near_quantile(row.median_energy, energies[row.artist], 0.5, 0.001)


def test_quantiles(spark, data_dir):
    tracks = run_sql(data_dir, "FROM tracks")
    result = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len({(row.measure, row.percentile) for row in result}) == len(result) == 77
    for row in result:
        values = [
            value
            for value in tracks[row.measure].to_pylist()
            if value is not None and math.isfinite(value)
        ]
        assert row.n == len(values)
        assert_near_quantile(row.estimate, values, row.percentile / 100, 0.001)


def test_frequent_albums(spark, data_dir):
    counts = Counter(
        filter(None, run_sql(data_dir, "FROM tracks")["album_name"].to_pylist())
    )
    assert_frequency_estimates(
        estimates.approx_frequent_albums(spark, data_dir), counts
    )


@pytest.mark.parametrize("order", ["frequent first", "frequent last", "shuffled"])
def test_finds_frequent_values_in_long_tailed_data(spark, many_tasks, order):
    counts = Counter(
        {f"hit{n}": n for n in range(100, 700, 10)}
        | {f"rare{n}": 1 for n in range(300_000)}
    )
    names = list(counts.elements())[:: -1 if order == "frequent last" else 1]
    if order == "shuffled":
        random.Random(1).shuffle(names)
    df = create_small_table(spark, [(name,) for name in names], "name string").coalesce(
        3
    )
    assert_frequency_estimates(sketches.approx_frequent_values(df, "name"), counts)


def test_distinct_counts(spark, data_dir):
    row_counts = Counter({"": 0})
    distinct_values = defaultdict(set)
    for track in run_sql(data_dir, "FROM tracks WHERE track_genre <> ''").to_pylist():
        for genre in ("", track["track_genre"].lower()):
            row_counts[genre] += 1
            distinct_values[genre, "n_tracks"].add(track["track_id"])
            distinct_values[genre, "n_albums"].add(track["album_name"])
            distinct_values[genre, "n_artists"].update(
                name.strip(" \t") for name in (track["artists"] or "").split(";")
            )
    result = estimates.approx_distinct_by_genre(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(row_counts.items())
    for row in result:
        for column in ("n_tracks", "n_albums", "n_artists"):
            exact_count = len(distinct_values[row.genre, column] - {None, ""})
            assert abs(row[column] - exact_count) <= 0.05 * exact_count + 1


def test_stored_sketches_merge_across_selected_genres(spark, awkward_dir, tmp_path):
    estimates.approx_distinct_by_genre(spark, awkward_dir, str(tmp_path))
    sketches_df = spark.read.parquet(str(tmp_path / "genre_sketches")).where(
        F.col("genre").isin("pop", "rock")
    )
    sql = "SELECT count(DISTINCT nullif(track_id, '')) FROM tracks WHERE lower(track_genre) IN ('pop', 'rock')"
    estimates_df = sketches.estimate_distinct(sketches.combine_sketches(sketches_df))
    assert_rows(
        estimates_df.select("n_tracks"), collect_sorted_rows(run_sql(awkward_dir, sql))
    )


def test_line_sample(spark, data_dir, tmp_path):
    candidates = dict(
        collect_sorted_rows(
            run_sql(
                data_dir,
                f"WITH {common_sql.EXPORT_CTES} SELECT line_id, line FROM filtered",
            )
        )
    )
    sample = sorted(export.sample_lines(spark, data_dir, str(tmp_path)).collect())
    assert len(dict(sample)) == len(sample) == min(1000, len(candidates))
    assert dict(sample).items() <= candidates.items()
    assert read_part_files(tmp_path / "sample") == [
        [EXPORT_HEADER, *(row.line for row in sample)]
    ]
    if sample:
        assert np.mean(
            [row.line_id < np.median(list(candidates)) for row in sample]
        ) == pytest.approx(0.5, abs=0.08)


@pytest.mark.parametrize("draw", [sampling.sample_n, sampling.sample_fraction])
def test_samples_depend_on_seed_but_not_partitioning(spark, draw):
    ids = spark.range(20_000)
    sample = collect_sorted_rows(draw(ids, ["id"]))
    assert sample == collect_sorted_rows(draw(ids.repartition(13), ["id"]))
    assert len(set(sample) & set(collect_sorted_rows(draw(ids, ["id"], seed=7)))) < 100


def test_scatter_points_and_trend_lines(spark, data_dir, tmp_path):
    tracks = (
        run_sql(data_dir, f"FROM tracks WHERE {common_sql.IS_CLEAN}")
        .to_pandas()
        .set_index("row_idx")
    )
    result = (
        popularity.scatter_trend_data(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert {path.name for path in (tmp_path / "plots").glob("feature=*")} == {
        f"feature={f}" for f in result.feature
    }
    for feature in FEATURES:
        pairs = tracks[[feature, "popularity"]].astype(float)
        pairs = pairs[np.isfinite(pairs).all(axis=1)]
        feature_rows = result[result.feature == feature].sort_values("idx")
        points = feature_rows[feature_rows.kind == "point"]
        line = feature_rows[feature_rows.kind == "line"]
        assert points.idx.is_unique
        assert (
            abs(len(points) - 0.05 * len(pairs)) <= 5 * math.sqrt(0.05 * len(pairs)) + 1
        )
        np.testing.assert_array_equal(points[["x", "y"]], pairs.loc[points.idx])
        assert list(line.idx) == (list(range(100)) if points.x.nunique() > 1 else [])
        if len(line):
            np.testing.assert_allclose(
                line.x, np.linspace(points.x.min(), points.x.max(), 100), atol=1e-12
            )
            np.testing.assert_allclose(
                line.y, np.polyval(np.polyfit(points.x, points.y, 1), line.x), atol=1e-6
            )
