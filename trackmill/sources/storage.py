"""Shared storage for intermediate job data.

The location is configured by ``spark.checkpoint.dir``. Data written there survives executor loss,
so a node failure never forces a job to recompute from the start.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Scratch folder of each table created by ``materialize``. ``release_scratch_tables`` deletes only these folders.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, which must be configured unless running in local mode.

    Local mode falls back to a temporary folder that is deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    file_system, path = _resolve_hadoop_path(
        spark, Path(tempfile.mkdtemp(prefix="trackmill-")).as_uri()
    )
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(path.toString())
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path in shared storage."""
    return output or f"{get_shared_folder(spark)}/trackmill/output-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/trackmill/scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Downstream plans scan that table and benefit from column pruning and accurate size statistics.
    """
    folder = create_scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder}/table")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
    _SCRATCH_FOLDERS[table] = folder
    return table


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    table = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return table, observation.get


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables, which must no longer be needed downstream. Other DataFrames are ignored."""
    for table in tables:
        if folder := _SCRATCH_FOLDERS.pop(table, None):
            file_system, path = _resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, preserving its partitioning and ordering."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for the duration of a ``with`` block.

    Useful for streaming micro-batches, where scratch tables would accumulate. Lost partitions are recomputed.
    """
    df.persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    # Concatenate in the JVM to avoid a Py4J round trip per entry.
    listing = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\n")
    return [entry.rpartition("/")[2] for entry in listing.splitlines()]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return True if the location is an existing file, not a folder or a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def write_note(spark: SparkSession, location: str, content: str | bytes = "") -> None:
    """Write a small metadata file, such as a completion marker."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the text of a file written by ``write_note``, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: Any) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a location, supporting any storage Spark can write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
