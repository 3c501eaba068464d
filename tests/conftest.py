"""Shared pytest fixtures for the Spark session and catalogue datasets."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_tables
from trackmill.operators import skew
from trackmill.operators.network import components
from trackmill.session import build_session
from trackmill.sources import storage


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "trackmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(
    configure: Callable[[dict], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force shuffle joins, uncoalesced partitions and skew handling to simulate a large dataset."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 5)


class TempTable(NamedTuple):
    columns: list[str]
    n_rows: int
    folder: Path


@pytest.fixture
def scratch_tables(monkeypatch: pytest.MonkeyPatch) -> list[TempTable]:
    """Record the temporary tables written during the test, in write order."""
    written_tables = []

    class RecordingDict(dict):
        def __setitem__(self, df, table_dir):
            n_rows = sum(
                pq.read_metadata(path).num_rows
                for path in Path(table_dir).rglob("part-*")
            )
            written_tables.append(TempTable(df.columns, n_rows, Path(table_dir)))
            super().__setitem__(df, table_dir)

    monkeypatch.setattr(storage, "_SCRATCH_FOLDERS", RecordingDict())
    return written_tables


@pytest.fixture
def shuffled_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the shuffle bytes written so far during the test."""
    local_dirs = (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    return lambda: sum(
        path.stat().st_size for path in list_shuffle_files() - existing_files
    )


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
