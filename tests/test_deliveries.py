"""End-to-end tests for the results and output files of the delivery cleaning and study jobs."""

import json
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
    read_output_lines,
)
from trackmill.plans import delivery_cleaning
from trackmill.queries import deliveries, deliveries_sql

HEADER = 'track_id, "artists" ,track_name,duration_ms,popularity'
EDITED_HEADER = 'track_id,"artists",track_name,duration_ms,popularity'


def write_deliveries(data_dir, *contents):
    files = [
        {"file_id": n, "file_name": f"in/{n}.csv", "content": text}
        for n, text in enumerate(contents)
    ]
    return write_tables(data_dir, track_files=files)


def read_lines_by_header(output_dir):
    lines_by_header = defaultdict(list)
    for path in sorted(output_dir.rglob("part-*")):
        header, *lines = path.read_text().splitlines()
        lines_by_header[header] += lines
    return lines_by_header


@pytest.mark.parametrize("lines_per_copy", [3, 1000])
def test_cleaning_preserves_headers_and_accounts_for_every_line(
    spark, monkeypatch, tmp_path, lines_per_copy
):
    monkeypatch.setattr(delivery_cleaning, "LINES_PER_COPY", lines_per_copy)
    lines = ["a , Ann,Song (Live),9,5", 'b,"Bo, Cy",x,9,5', "", "c,,x,9,5"]
    lines += ['d,Di,x,"9",5', "e,Ed,x,9,n/a", "f,Fi,x,9,-1"]
    data_dir = write_deliveries(
        tmp_path,
        "\r\n".join([HEADER, *lines]) + "\r\n",
        "energy\n1",
        None,
        "",
        "key\n",
        HEADER,
    )
    output_dir = tmp_path / "out"
    for _ in range(2):
        result = deliveries.delivery_cleaning_job(spark, data_dir, str(output_dir))

    cleaned_lines = [EDITED_HEADER, "a,Ann,Song Live,9,5", *lines[1:]]
    outcomes = "header passed quoted_comma field_count empty_key non_positive_duration zero_popularity passed".split()
    expected = [(0, n, *line) for n, line in enumerate(zip(outcomes, cleaned_lines), 1)]
    expected += [(1, 1, "header", "energy"), (1, 2, "empty_key", "1")]
    expected += [(4, 1, "header", "key"), (5, 1, "header", cleaned_lines[0])]
    assert_rows(result, expected)
    other_files = {"energy": ["1"], "key": []}
    assert read_lines_by_header(output_dir / "filtered") == {
        HEADER: [lines[0], *lines[2:]],
        **other_files,
    }
    assert read_lines_by_header(output_dir / "consistent") == {
        EDITED_HEADER: [cleaned_lines[1], *lines[3:]],
        **other_files,
    }
    assert (
        sorted(read_lines_by_header(output_dir / "passed")[EDITED_HEADER])
        == [cleaned_lines[1]] * 2 + [lines[-1]] * 2
    )
    rejects = read_output_lines(
        output_dir / "rejects", "file_id\tfile_name\tline_no\treason\tdetail"
    )
    assert len(rejects) == 6 and "0\tin/0.csv\t4\tfield_count\t0" in rejects
    totals = sorted(
        read_output_lines(output_dir / "totals", "file_id\tfile_name\tpassed\tremoved")
    )
    assert [line.split("\t", 2)[2] for line in totals] == [
        "2\t5",
        "0\t1",
        *["0\t0"] * 4,
    ]


def test_top_level_directory_count_stays_bounded_with_many_headers(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    files = {
        f"{EDITED_HEADER},extra{n}": [f"a{n},Ann,x,9,5,1", f"b{n},Bo,x,9,5,2"]
        for n in range(30 * n_cores)
    }
    data_dir = write_deliveries(
        tmp_path, *("\n".join([header, *lines]) for header, lines in files.items())
    )
    deliveries.delivery_cleaning_job(spark, data_dir, str(tmp_path / "out"))
    for stage_dir in (
        tmp_path / "out" / name for name in ("filtered", "consistent", "passed")
    ):
        assert read_lines_by_header(stage_dir) == files
        assert len({path.parent for path in stage_dir.rglob("part-*")}) == len(files)
        assert sum(path.is_dir() for path in stage_dir.iterdir()) <= 12 * n_cores


def test_each_stage_writes_one_file_per_header_and_other_outputs_keep_checksums(
    spark, tmp_path
):
    data_dir = write_deliveries(
        tmp_path, *(f"{EDITED_HEADER},extra{n}\na,Ann,x,9,5,1" for n in range(3))
    )
    output_dir = tmp_path / "out"
    deliveries.delivery_cleaning_job(spark, data_dir, str(output_dir)).write.parquet(
        str(output_dir / "later")
    )
    for name in ("filtered", "consistent", "passed"):
        assert [
            len(list(header_dir.iterdir()))
            for header_dir in (output_dir / name).glob("*/*")
        ] == [1, 1, 1]
    for name in ("totals", "later"):
        assert list((output_dir / name).glob(".part-*.crc"))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_study_fits_regressions_on_all_pairs_and_random_sample(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = deliveries.delivery_study_job(spark, data_dir).toArrow().to_pandas()
    pairs = run_sql(data_dir, deliveries_sql.DELIVERED_FEATURE_PAIRS).to_pandas()
    assert set(result.feature) == set(pairs.feature)
    for feature, group in pairs.groupby("feature"):
        points, fits = (
            result[(result.feature == feature) & (result.kind == kind)]
            for kind in ("point", "fit")
        )
        (fit,) = fits.itertuples()
        r = group.x.corr(group.y)
        assert (
            fit.file_id,
            fit.line_no,
            fit.n,
            fit.pearson_corr,
            fit.r2,
        ) == pytest.approx((0, 0, len(group), r, r * r))
        assert [fit.slope, fit.intercept] == pytest.approx(
            np.polyfit(group.x, group.y, 1)
        )
        assert len(points.merge(group)) == len(points)
        assert abs(len(points) - len(group) / 20) <= 5 * math.sqrt(len(group) / 20)
        if points.x.nunique() > 1:
            assert [fit.trend_slope, fit.trend_intercept] == pytest.approx(
                np.polyfit(points.x, points.y, 1), abs=1e-6
            )


def test_study_excludes_features_found_only_in_rejected_files(spark, tmp_path):
    accepted_csv = "popularity,energy,track_id,track_name,artists\n10.0,0.1,a,x,Ann\n30,0.3,b,x,Ann\n30,0.3,b,x,Ann\n1,2"
    output_dir = tmp_path / "out"
    result = deliveries.delivery_study_job(
        spark,
        write_deliveries(tmp_path, accepted_csv, "track_id,tempo\na,1"),
        str(output_dir),
    )
    assert_rows(
        result.where("kind = 'fit'").select("feature", "n", "slope"),
        [("energy", 3, 100.0)],
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_dir / "kpis"))) == [
        ("00-19", 1, 0.1),
        ("20-39", 1, 0.3),
    ]
    assert list(pd.read_parquet(output_dir / "per_artist")) == [
        "artist",
        "num_tracks",
        "avg_popularity",
        "avg_energy",
    ]
    assert pd.read_parquet(output_dir / "refused")[
        ["file_id", "reason"]
    ].values.tolist() == [[1, "missing_required"]]
    assert pd.read_parquet(output_dir / "quarantine").values.tolist() == [[0, 5, "1,2"]]
    assert json.loads((output_dir / "line_counts.json").read_text()) == {
        "well_formed": 3,
        "malformed": 1,
    }
