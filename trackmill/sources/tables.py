"""Parquet readers for the four catalogue tables and writers for job outputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmill.schema import CATALOGUE_SCHEMA, DELIVERY_SCHEMA, FEED_SCHEMA, LINE_SCHEMA

# Broadcast size threshold for tables of keys or paths.
MAX_BROADCAST_BYTES = 256 << 20
ROW_OVERHEAD_BYTES = 64


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a catalogue table, which may be a single file or a folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue, one row per listing. Columns missing from the files are null."""
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(
        get_table_path(data_dir, "tracks")
    )


def read_tracks_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue using the schema stored in its files."""
    return spark.read.parquet(get_table_path(data_dir, "tracks"))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV export, one row per text line."""
    return spark.read.schema(LINE_SCHEMA).parquet(
        get_table_path(data_dir, "track_lines")
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered CSV files, one row per file."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        get_table_path(data_dir, "track_files")
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed, one row per event delivery."""
    return spark.read.schema(FEED_SCHEMA).parquet(
        get_table_path(data_dir, "track_feed")
    )


def parquet_sink(df: DataFrame, path: str, max_files: int | None = None) -> DataFrame:
    """Overwrite a Parquet table and read it back. ``max_files`` also limits write parallelism."""
    (df if max_files is None else df.coalesce(max_files)).write.mode(
        "overwrite"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned_parquet_sink(
    df: DataFrame, path: str, by: str, keep_others: bool = False
) -> DataFrame:
    """Overwrite a Parquet table partitioned on the ``by`` column and read it back.

    Partitions absent from ``df`` are deleted unless ``keep_others`` enables dynamic partition overwrite.
    Rows are not repartitioned first, so a skewed partition is still written by all tasks.
    """
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients. Scanning it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def total_bytes(*columns: str) -> Column:
    """Build an aggregate estimating table size for ``broadcast_if_small``, assuming only ``columns`` are large."""
    return F.zeroifnull(
        F.sum(F.octet_length(F.concat_ws("", *columns)) + ROW_OVERHEAD_BYTES)
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if ``size_bytes`` is within the broadcast threshold."""
    return F.broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df
