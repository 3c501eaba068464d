"""Tests for readers, writers and shared storage."""

import gzip
import math
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    assert_same_table,
    create_df,
    make_line_rows,
    get_physical_plan,
    create_tracks_df,
    read_output_lines,
)
from trackmill.operators.segments import with_popularity_bucket
from trackmill.schema import LINE_SCHEMA
from trackmill.sources import delimited, storage, versioned
from trackmill.sources.delimited import (
    append_text_sink,
    read_csv,
    delimited_sink,
    text_sink,
)
from trackmill.sources.export import read_delivered_files, read_export, unpack_export
from trackmill.sources.tables import (
    parquet_sink,
    partitioned_parquet_sink,
    create_small_table,
)


def test_lines_are_numbered_across_splits_and_files(spark, configure, tmp_path):
    csv_lines = [
        "header",
        *(f"line {n}" if n % 7 else "" for n in range(300)),
        "header",
        "a\rb",
    ]
    (tmp_path / "a.csv").write_bytes(("\ufeff" + "\r\n".join(csv_lines)).encode())
    (tmp_path / "b.csv").write_bytes(b"")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("header\nZoë\n".encode()))
    configure({"spark.sql.files.maxPartitionBytes": 200})
    lines = read_export(spark, str(tmp_path))
    expected = [("a.csv", n, line) for n, line in enumerate(csv_lines, 1)]
    expected += [("c.csv.gz", 1, "header"), ("c.csv.gz", 2, "Zoë")]
    actual = lines.withColumn("file_name", F.substring_index("file_name", "/", -1))
    assert_rows(actual, [(line_id, *line) for line_id, line in enumerate(expected, 1)])


def test_read_export_raises_if_splits_change_after_counting(spark, configure, tmp_path):
    (tmp_path / "a.csv").write_text("line\n" * 100)
    lines = read_export(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": 200})
    with pytest.raises(Exception, match="changed after their lines were counted"):
        lines.filter("line_no != 1").count()


@pytest.mark.parametrize("n_lines", [0, 4, 5, 12])
def test_unpack_splits_large_file_and_preserves_name_and_line_numbers(
    spark, tmp_path, n_lines
):
    data = [f"{n}\r" if n % 3 else "" for n in range(n_lines)]
    lines = create_df(spark, make_line_rows(data, ["last"], header="h"), LINE_SCHEMA)
    unpack_export(lines, str(tmp_path / "out"), 4)
    assert len(list((tmp_path / "out").rglob("part-*"))) == (n_lines + 1) // 4 + 2
    assert_same_table(read_export(spark, str(tmp_path / "out")), lines)


def test_unpack_preserves_irregular_line_numbers_and_unusual_file_names(
    spark, tmp_path
):
    rows = [
        (-(2**62), "a", 0, "x"),
        (5, "a", 1, "h"),
        (6, "a", 1, "h"),
        (2**62, "a", 0, "y"),
        (7, "_b/c d%", 9, "z"),
    ]
    rows += [(8, "", 1, "h"), (9, "007", 1, "h")]
    unpack_export(create_small_table(spark, rows, LINE_SCHEMA), str(tmp_path / "out"))
    assert_rows(read_export(spark, str(tmp_path / "out")), rows)


def test_read_delivered_files_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "sender").mkdir()
    (tmp_path / "sender" / "a.csv").write_bytes(b"track_id\r\nt1")
    (tmp_path / "b.csv").write_bytes(b"energy\n")
    files = read_delivered_files(spark, str(tmp_path)).collect()
    assert {row.content for row in files} == {"track_id\r\nt1", "energy\n"}
    assert len({row.file_id for row in files}) == 2


@pytest.mark.parametrize(("sep", "header"), [(",", True), ("\t", False)])
def test_delimited_round_trip_is_lossless(spark, tmp_path, sep, header):
    texts = [
        "".join(chars)
        for n in range(4)
        for chars in product('a,\t"\\\r\n #\x00\ufeff', repeat=n)
    ]
    doubles = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
    ]
    rows = [
        (text, doubles[n % len(doubles)], text)
        for n, text in enumerate([None, *reversed(texts)])
    ]
    df = create_small_table(spark, rows, "first string, number double, last string")
    stored = delimited_sink(df, str(tmp_path / "out"), sep, header)
    assert sorted(map(repr, map(tuple, stored.collect()))) == sorted(map(repr, rows))
    assert stored.count() == len(rows)
    assert_rows(stored.select("last"), [row[2:] for row in rows])


def test_delimited_sink_caps_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 10)
    assert delimited_sink(spark.range(0, 25, 1, 1), str(tmp_path / "out")).count() == 25
    assert read_output_lines(tmp_path / "out", "id") == [str(n) for n in range(25)]
    assert len(list((tmp_path / "out").glob("part-*"))) == 3


def test_escaped_quotes_do_not_shift_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,plays\n"say ""a,b""",3\n')
    assert_rows(read_csv(spark, str(tmp_path)), [('say "a,b"', 3)])


def test_text_sink_writes_header_to_every_file(spark, tmp_path):
    lines = spark.range(0, 9, 1, 3).selectExpr("IF(id = 3, '', string(id)) AS line")
    text_sink(lines, str(tmp_path / "out"), "h")
    assert read_output_lines(tmp_path / "out") == [
        "h",
        "0",
        "1",
        "2",
        "h",
        "",
        "4",
        "5",
        "h",
        "6",
        "7",
        "8",
    ]


def test_append_preserves_existing_lines(spark, tmp_path):
    for line in ("a", "b", "a"):
        append_text_sink(
            create_small_table(spark, [(line,)], "line string"), str(tmp_path / "log")
        )
    assert sorted(read_output_lines(tmp_path / "log")) == ["a", "a", "b"]


def test_parquet_sink_respects_max_files(spark, tmp_path):
    assert (
        parquet_sink(
            spark.range(0, 90, 1, 9), str(tmp_path / "out"), max_files=4
        ).count()
        == 90
    )
    assert len(list((tmp_path / "out").glob("part-*"))) == 4


def test_partitioned_sink_overwrites_all_partitions_and_supports_pruning(
    spark, configure, tmp_path
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for popularities in ([5, 30, 90], [30, 50]):
        tracks = with_popularity_bucket(
            create_tracks_df(spark, *({"popularity": value} for value in popularities))
        )
        stored = partitioned_parquet_sink(
            tracks, str(tmp_path / "out"), "popularity_bucket"
        )
    assert sorted(
        path.name[-5:] for path in (tmp_path / "out").glob("popularity_bucket=*")
    ) == ["20-39", "40-59"]
    bucket_df = stored.filter(F.col("popularity_bucket") == "20-39")
    assert (
        "= 20-39"
        in get_physical_plan(bucket_df).split("PartitionFilters: ")[1].split("]")[0]
    )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )
    assert storage.resolve_output_folder(spark).startswith(checkpoint_dir)
    assert storage.resolve_output_folder(spark) != storage.resolve_output_folder(spark)


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch = storage.materialize(spark.range(3))
    stored = parquet_sink(spark.range(3), str(tmp_path / "out"))
    files = scratch.inputFiles()
    storage.release_scratch_tables(stored, scratch.select("id"))
    assert scratch.count() == stored.count() == 3
    storage.release_scratch_tables(scratch)
    assert not any(storage.is_file(spark, path) for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestVersionedTable:
    SCHEMA = "key int, value string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return versioned.VersionedTable(
            spark, str(tmp_path / "table"), self.SCHEMA, ["key"], buckets=1
        )

    def merge(self, table, version, batch):
        table.merge(
            version,
            create_small_table(table.spark, batch.items(), self.SCHEMA),
            delete=F.col("value").isNull(),
        )

    def test_matches_reference_dict_across_upserts_deletes_and_snapshots(
        self, table, monkeypatch
    ):
        monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 3)
        states = [{}]
        for version, batch in enumerate(
            [{1: "a", 2: "b"}, {1: None, 9: None}, {3: "c"}, {1: "d", 3: None}, {}], 1
        ):
            self.merge(table, version, batch)
            states.append(
                {key: value for key, value in (states[-1] | batch).items() if value}
            )
        for version, state in enumerate(states):
            assert_rows(table.read(before=version + 1), state.items())
        assert_rows(
            table.read(
                matching=create_small_table(table.spark, [(2,), (2,), (3,)], "key int")
            ),
            [(2, "b")],
        )
        assert not any("0000000001" in path for path in table.read().inputFiles())

    def test_small_batch_writes_single_file(self, table):
        table.merge(
            1,
            table.spark.range(0, 50, 1, 10).selectExpr(
                "int(id) AS key", "'a' AS value"
            ),
        )
        assert len(table.read().inputFiles()) == 1

    def test_partitions_are_read_and_compacted_independently(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versioned, "CHANGES_PER_SNAPSHOT", 3)
        table = versioned.VersionedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], part="key % 2"
        )
        for version, batch in enumerate(
            [{1: "a", 2: "b"}, {2: "c"}, {2: None, 4: "d"}, {4: "e"}, {4: None}], 1
        ):
            self.merge(table, version, batch)
        reopened = versioned.VersionedTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], buckets=5
        )
        even_keys_df = reopened.read(
            before=5, matching=create_small_table(spark, [(2,), (4,)], "key int")
        )
        assert_rows(even_keys_df, [(4, "e")])
        assert all("part=0" in path for path in even_keys_df.inputFiles()) and not list(
            tmp_path.glob("*.snapshot/part=1")
        )
        assert_rows(reopened.read(), [(1, "a")])
        assert reopened.expired_folders() == [
            f"{tmp_path}/000000000{version}.changes" for version in (2, 3)
        ]

    def test_committed_version_is_not_overwritten(self, table):
        self.merge(table, 1, {1: "a"})
        self.merge(table, 1, {1: "b"})
        assert_rows(table.read(), [(1, "a")])

    def test_uncommitted_version_is_ignored_and_can_be_retried(
        self, table, monkeypatch
    ):
        self.merge(table, 1, {1: "a"})
        with monkeypatch.context() as patch:
            patch.setattr(versioned, "write_note", lambda *args: None)
            self.merge(table, 2, {1: "half", 5: "half"})
        assert table.latest_version() == 1
        assert_rows(table.read(), [(1, "a")])
        self.merge(table, 2, {1: "b"})
        assert_rows(table.read(), [(1, "b")])
