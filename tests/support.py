"""Helpers for building small test tables and comparing results."""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmill.schema import (
    CATALOGUE_SCHEMA,
    DELIVERY_SCHEMA,
    EXPORT_HEADER,
    FEED_SCHEMA,
    LINE_SCHEMA,
    TRACK_COLUMNS,
)

SCHEMAS = {
    "tracks": CATALOGUE_SCHEMA,
    "track_lines": LINE_SCHEMA,
    "track_files": DELIVERY_SCHEMA,
    "track_feed": FEED_SCHEMA,
}
FEED_START = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)

# A synthetic track record that passes every validation check.
DEFAULT_TRACK = {
    "track_id": "t1",
    "artists": "Ann",
    "album_name": "Album",
    "track_name": "Song",
    "popularity": 50,
    "duration_ms": 180000,
    "explicit": False,
    "danceability": 0.5,
    "energy": 0.6,
    "key": 1,
    "loudness": -7.5,
    "mode": 1,
    "speechiness": 0.05,
    "acousticness": 0.2,
    "instrumentalness": 0.0,
    "liveness": 0.1,
    "valence": 0.4,
    "tempo": 120.0,
    "time_signature": 4,
    "track_genre": "pop",
}


def make_track_rows(row_overrides: Iterable[dict]) -> list[dict]:
    """Build sequentially indexed catalogue rows by applying each set of overrides to DEFAULT_TRACK."""
    return [
        {"row_idx": index, **DEFAULT_TRACK, **overrides}
        for index, overrides in enumerate(row_overrides)
    ]


def make_event(
    event_id: int, fetched: float | None, received: float | None = None, **overrides
) -> dict:
    """Build a feed event based on DEFAULT_TRACK. Times are in hours since FEED_START."""
    received_hours = received if received is not None else fetched or 0
    times = {
        "fetched_at": None if fetched is None else make_timestamp(fetched),
        "received_at": make_timestamp(received_hours),
    }
    return {
        "event_id": event_id,
        **times,
        "removed": False,
        **DEFAULT_TRACK,
        **overrides,
    }


def make_timestamp(hours: float) -> dt.datetime:
    return FEED_START + dt.timedelta(hours=hours)


def make_csv_line(row_idx: object = 0, **overrides) -> str:
    """Build a CSV export line based on DEFAULT_TRACK. Overrides are written verbatim, without quoting."""
    fields = {**DEFAULT_TRACK, **overrides}
    return ",".join(
        str(value) for value in (row_idx, *(fields[name] for name in TRACK_COLUMNS))
    )


def make_line_rows(*files: Sequence[str], header: str = EXPORT_HEADER) -> list[dict]:
    """Build numbered export rows from each file's data lines, prepending the header to each file."""
    lines = [
        {"file_name": f"part-{index}.csv", "line_no": line_no, "line": line}
        for index, data_lines in enumerate(files)
        for line_no, line in enumerate([header, *data_lines], start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines, start=1)]


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_tracks_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    return create_df(spark, make_track_rows(row_overrides), CATALOGUE_SCHEMA)


def create_lines_df(spark: SparkSession, *data_lines: str) -> DataFrame:
    return create_df(spark, make_line_rows(data_lines), LINE_SCHEMA)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the catalogue tables as Parquet and return their directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the catalogue tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in _to_arrow(table).columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row
    ]


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(
    actual_table: DataFrame | pa.Table, expected_table: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, numeric types and rows."""
    actual = _to_arrow(actual_table)
    expected = _to_arrow(expected_table)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(expected_field.type) or pa.types.is_floating(
            expected_field.type
        ):
            assert (
                actual_field.type == expected_field.type
            ), f"{actual_field} != {expected_field}"
    assert_rows(actual, collect_sorted_rows(expected))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def read_part_files(output_dir: Path | str) -> list[list[str]]:
    """Return the lines of each non-empty part file in a directory, ordered by file name."""
    texts = (
        path.read_bytes().decode() for path in sorted(Path(output_dir).glob("part-*"))
    )
    return [text.removesuffix("\n").split("\n") for text in texts if text]


def read_output_lines(output_dir: Path | str, header: str | None = None) -> list[str]:
    """Return all part file lines in order. If a header is given, assert that each file starts with it and skip it."""
    files = read_part_files(output_dir)
    if header is not None:
        assert [lines[0] for lines in files] == [header] * len(files)
    return [line for lines in files for line in lines[header is not None :]]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
