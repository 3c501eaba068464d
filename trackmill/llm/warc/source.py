"""The ``warc`` data source.

Column names map to WARC headers by replacing underscores with hyphens: ``warc_type`` is ``WARC-Type``.
Any header can therefore be read as a string or bigint column and filtered on before the payload is read. The
non-header columns are ``file``, ``offset``, ``headers``, ``http_headers`` and ``payload``.

Files are accessed through ``pyarrow.fs``, which supports shared file systems, HDFS and the common object stores.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from trackmill.llm.corpus import optimizer_barrier
from trackmill.llm.tasks import ship_package
from trackmill.llm.warc import records

HEADER_COLUMNS = """warc_type string, warc_record_id string, warc_date string, warc_target_uri string,
    warc_payload_digest string, warc_refers_to string, content_type string, content_length bigint"""
ALL_COLUMNS = f"""file string, offset bigint, {HEADER_COLUMNS},
    headers map<string, string>, http_headers map<string, string>, payload binary"""
BLOCK_COLUMNS = frozenset({"http_headers", "payload"})
NON_HEADER_COLUMNS = BLOCK_COLUMNS | {"file", "offset", "headers"}

PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20
BATCH_BYTES = 4 << 20
READ_BUFFER_BYTES = 256 << 10
GZIP_LEVEL = 3

# Maps each filter type to a function of (non-null column value, filter value).
COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for Python data sources."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the thread's active session, which is unset in a new thread.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: str = ALL_COLUMNS,
    where: Column | str = "true",
    **options: Any,
) -> DataFrame:
    """Read records from a ``.warc`` or ``.warc.gz`` file, or from all such files under a directory.

    Header predicates in ``where`` are pushed down to the reader, which skips the blocks of non-matching records.
    Spark does not prune columns for Python data sources, so list the required ones in ``columns``: without
    ``payload`` and ``http_headers`` no block is read. ``payload`` is the decoded body for HTTP records, and the
    whole block otherwise. A header that is missing or cannot be parsed as its column's type is null.

    Options: ``partition_bytes`` sets the input size per task; ``verify_digests`` checks each SHA-1 payload digest
    that is read; ``skip_damaged`` stops reading a file at its first corrupt record instead of failing;
    ``max_inflated_bytes`` is the decompressed size above which an HTTP body is returned still compressed.
    """
    register(spark)
    read_options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    df = spark.read.format("warc").schema(columns).options(**read_options).load(path)
    # Spark 4.1 keeps one set of pushed filters per ``load``, so a filter pushed down by one downstream query would
    # leak into all the others. The optimizer barrier keeps downstream filters out of the scan.
    return df.where(where).select(optimizer_barrier(*df.columns))


def write_warc(rows: DataFrame, output_dir: str, **options: Any) -> None:
    """Append one record per row to a directory of WARC files.

    A record's block is the optional binary ``http_head`` column followed by ``payload``. All other columns are
    written as headers, omitting nulls. The content length, and the payload digest if missing, are computed.
    For revisit records, the payload is only used to compute the digest and is not stored.

    Options: ``file_bytes``, the size at which a task rolls to a new file, and ``gzip_level``, 0 for no compression.
    """
    register(rows.sparkSession)
    rows.write.format("warc").options(**options).mode("append").save(output_dir)


class WarcSource(ds.DataSource):
    """Spark data source for WARC files. See ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ALL_COLUMNS

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(dict(self.options))


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads whole files, applying pushed filters to each record's headers before reading its block."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema, self.options = schema, options
        self.max_inflated_bytes = int(
            options.get("max_inflated_bytes", records.MAX_INFLATED_BYTES)
        )
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [condition for condition in filters if self._test_for(condition)]
        return [condition for condition in filters if condition not in self.filters]

    def partitions(self) -> Sequence[FileGroup]:
        """Pack files, largest first, into similar-sized partitions. Records are sequential, so files are not split."""
        file_system, path = _resolve_location(self.options["path"])
        root = file_system.get_file_info(path)
        entries = (
            [root]
            if root.is_file
            else file_system.get_file_info(fs.FileSelector(path, recursive=True))
        )
        archives = [info for info in entries if info is root or _is_archive(info)]
        target_bytes = sum(info.size for info in archives) / int(
            self.options.get("min_partitions", 1)
        )
        max_group_bytes = min(
            int(self.options.get("partition_bytes", PARTITION_BYTES)), target_bytes
        )
        groups, group_bytes = [FileGroup([])], 0
        for info in sorted(archives, key=lambda info: (-info.size, info.path)):
            if group_bytes and group_bytes + info.size > max_group_bytes:
                groups.append(FileGroup([]))
                group_bytes = 0
            groups[-1].paths.append(info.path)
            group_bytes += info.size
        return groups

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, n_bytes = [], 0
        for path, record in self._records(partition):
            rows.append(self._row(path, record))
            n_bytes += 1024 + len(record.block or b"")
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, partition: FileGroup) -> Iterator[tuple[str, records.Record]]:
        file_system, _ = _resolve_location(self.options["path"])
        predicates = [self._test_for(condition) for condition in self.filters]
        with_blocks = not BLOCK_COLUMNS.isdisjoint(self.schema.names)
        for path in partition.paths:
            with io.BufferedReader(
                file_system.open_input_file(path), READ_BUFFER_BYTES
            ) as file:
                try:
                    for record in records.read_records(
                        file, lambda h: all(p(h) for p in predicates), with_blocks
                    ):
                        yield path, record
                except records.WarcError as error:
                    if not self._is_set("skip_damaged"):
                        raise records.WarcError(f"{path}: {error}") from error

    def _row(self, path: str, record: records.Record) -> dict[str, Any]:
        offset, headers, payload = record
        row = {field.name: _header_value(headers, field) for field in self.schema}
        http_headers = None
        if payload is not None:
            if headers.get("content-type", "").startswith("application/http"):
                http_headers, payload = records.parse_http_message(payload)
            expected_digest = headers.get("warc-payload-digest", "")
            can_verify = (
                expected_digest.startswith("sha1:")
                and headers.get("warc-type") != "revisit"
            )
            if (
                can_verify
                and self._is_set("verify_digests")
                and expected_digest != records.sha1_digest(payload)
            ):
                raise records.WarcError(
                    f"{path}: the payload at byte {offset} does not have its stated digest"
                )
            payload = records.decode_body(
                payload, http_headers or {}, self.max_inflated_bytes
            )
        return dict(
            row,
            file=path,
            offset=offset,
            headers=headers,
            http_headers=http_headers,
            payload=payload,
        )

    def _test_for(self, condition: ds.Filter) -> Callable[[dict], bool | None] | None:
        """Compile a filter to a header predicate, or None if unsupported. The predicate returns None for SQL NULL."""
        if isinstance(condition, ds.Not):
            predicate = self._test_for(condition.child)
            return predicate and (
                lambda headers: (
                    None if (result := predicate(headers)) is None else not result
                )
            )
        name, *nested = condition.attribute
        if (
            nested
            or name in NON_HEADER_COLUMNS
            or self.schema[name].dataType not in (StringType(), LongType())
        ):
            return None
        field = self.schema[name]
        if isinstance(condition, ds.IsNull | ds.IsNotNull):
            return lambda headers: (
                _header_value(headers, field) is None
            ) == isinstance(condition, ds.IsNull)
        compare = COMPARISONS.get(type(condition))

        def evaluate_comparison(headers: dict) -> bool | None:
            value = _header_value(headers, field)
            return None if value is None else compare(value, condition.value)

        return compare and evaluate_comparison

    def _is_set(self, option: str) -> bool:
        return self.options.get(option, "").lower() == "true"


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, renames those of the successful task attempts.

    Files left by uncommitted attempts stay hidden and are never read.
    """

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self.gzip_level = int(options.get("gzip_level", GZIP_LEVEL))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        file_system, output_dir = _resolve_location(self.folder)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        encoded_records = chain.from_iterable(map(self._encode, slices))
        staged = FileGroup([])
        for first_record in encoded_records:
            file_system.create_dir(output_dir)
            staged.paths.append(
                f"{output_dir}/.part-{uuid.uuid4().hex}.warc{'.gz' if self.gzip_level else ''}"
            )
            with file_system.open_output_stream(
                staged.paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                n_bytes = file.write(first_record)
                while n_bytes < self.file_bytes and (
                    record := next(encoded_records, None)
                ):
                    n_bytes += file.write(record)
        return staged

    def commit(self, messages: list[FileGroup]) -> None:
        file_system, output_dir = _resolve_location(self.folder)
        file_system.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            file_system.move(path, f"{output_dir}/{path.rpartition('/.')[2]}")

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        header_names = {column: _header_name(column) for column in batch.schema.names}
        for row in batch.to_pylist():
            head = row.pop("http_head", None) or b""
            payload = row.pop("payload") or b""
            headers = {
                header_names[column]: value
                for column, value in row.items()
                if value is not None
            }
            if "WARC-Payload-Digest" not in headers:
                headers["WARC-Payload-Digest"] = records.sha1_digest(payload)
            record = records.encode_record(
                headers,
                head if headers.get("WARC-Type") == "revisit" else head + payload,
            )
            yield (
                records.encode_gzip_member(record, self.gzip_level)
                if self.gzip_level
                else record
            )


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    has_scheme = ":" in location.partition("/")[0]
    file_system, path = fs.FileSystem.from_uri(
        location if has_scheme else Path(location).absolute().as_uri()
    )
    return file_system, path.rstrip("/")


def _is_archive(info: fs.FileInfo) -> bool:
    return (
        info.is_file
        and info.base_name.endswith((".warc", ".warc.gz"))
        and not info.base_name.startswith((".", "_"))
    )


def _header_name(column: str) -> str:
    acronyms = ("warc", "id", "uri", "ip")
    return "-".join(
        word.upper() if word in acronyms else word.title() for word in column.split("_")
    )


def _header_value(headers: dict[str, str], field: StructField) -> str | int | None:
    value = headers.get(field.name.lower().replace("_", "-"))
    if value is None or not isinstance(field.dataType, LongType):
        return value
    is_bigint = (
        value.removeprefix("-").isdecimal()
        and len(value) <= 20
        and -(1 << 63) <= int(value) < 1 << 63
    )
    return int(value) if is_bigint else None
