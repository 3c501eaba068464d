"""Read and write raw CSV exports as text files or tables of numbered lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trackmill.operators.lines import HeaderError, parse_header
from trackmill.operators.ranking import with_running_totals
from trackmill.schema import EXPORT_HEADER
from trackmill.sources.storage import is_file, materialize_with_metrics, write_note
from trackmill.sources.tables import broadcast_if_small, total_bytes

# Files are unpacked in chunks of this many lines, each written by one task. File names and line numbers are preserved.
LINES_PER_PIECE = 100_000
CHUNK_SCHEMA = "value string, file_name string, first_id bigint, first_no bigint"
UNPACKED_MARKER = "_UNPACKED"
RENUMBERED_TABLE = "_renumbered/lines"

# Maximum number of quoting or whitespace variants of the same header across files.
MAX_HEADER_VARIANTS = 20
# Predicate matching splits that start with a header.
IS_FILE_START = "n_before = 0 AND first_no = 1"

# Either the path to an export's text files or a DataFrame of its numbered lines.
ExportSource = str | DataFrame


@dataclass(frozen=True)
class Export:
    """An export's numbered ``lines`` (including headers), the first file's ``header``, and its parsed ``columns``."""

    lines: DataFrame
    header: str
    columns: tuple[str, ...]


def open_export(
    spark: SparkSession,
    source: ExportSource,
    required: Sequence[str] = (),
    crlf: bool = True,
) -> Export:
    """Load an export from a path or DataFrame, taking columns from its headers (or the standard header if empty).

    Raises ``HeaderError`` if a required column is missing or the columns differ between files.
    """
    if isinstance(source, DataFrame):
        variants = (
            source.filter(F.col("line_no") == 1)
            .groupBy("line")
            .agg(F.min("file_name").alias("file_name"))
        )
        lines = source
        headers = variants.orderBy("file_name").take(MAX_HEADER_VARIANTS + 1)
    else:
        indexer = _TextFileIndexer(spark, source, crlf)
        lines = indexer.lines()
        headers = indexer.headers()
    if len(headers) > MAX_HEADER_VARIANTS:
        raise HeaderError(
            f"the files have more than {MAX_HEADER_VARIANTS} different headers"
        )
    if not headers and not lines.isEmpty():
        raise HeaderError("no file has a header")
    (header, first_file), *other_headers = headers or [(EXPORT_HEADER, None)]
    columns = parse_header(header)
    if missing := [name for name in dict.fromkeys(required) if name not in columns]:
        raise HeaderError(f"the header of {first_file} lacks {', '.join(missing)}")
    for other_header, file_name in other_headers:
        if parse_header(other_header) != columns:
            raise HeaderError(
                f"{first_file} and {file_name} lay their columns out differently"
            )
    return Export(lines, header, columns)


def read_export(spark: SparkSession, path: str, crlf: bool = True) -> DataFrame:
    """Read all text files under a path as (line_id, file_name, line_no, line), without validating headers.

    Files are ordered by name and blank lines are kept. Lines end in LF, or also CRLF when ``crlf`` is enabled.
    """
    return _TextFileIndexer(spark, path, crlf).lines()


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``text_sink`` as (file_name, line_no, line), without a global line id."""
    return (
        _TextFileIndexer(spark, path, crlf=False, across_files=False)
        .lines()
        .drop("line_id")
    )


class _TextFileIndexer:
    """Assigns line numbers to text files without copying them.

    An initial scan counts the lines in each input split. Running totals give each split's line offset,
    which later scans look up, so large files can still be read in parallel.
    """

    def __init__(
        self, spark: SparkSession, path: str, crlf: bool, across_files: bool = True
    ):
        # Pin this setting: its default depends on cluster size, so two scans could get different splits.
        conf_key = "spark.sql.files.minPartitionNum"
        spark.conf.set(
            conf_key,
            spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism,
        )
        self.spark, self.path = spark, path
        self.is_unpacked = is_file(spark, f"{path}/{UNPACKED_MARKER}")
        reader = (
            spark.read.schema(CHUNK_SCHEMA)
            if self.is_unpacked
            else spark.read.option("recursiveFileLookup", True)
        )
        text_df = reader.text(path, lineSep="\n")
        line = F.col("value")
        if crlf:
            line = F.when(
                line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
            ).otherwise(line)
        columns = {
            "path": F.col("_metadata.file_path"),
            "start": F.col("_metadata.file_block_start"),
            "line": line,
        }
        self.text = text_df.withColumns(columns).drop("value")
        self.scan = self.text.withColumn("scan_id", F.monotonically_increasing_id())
        self.splits, self.measured = materialize_with_metrics(
            self._placed_splits(across_files),
            n_bytes=total_bytes("path", "file_name"),
            least=F.min(
                F.when(
                    F.expr(IS_FILE_START), F.struct("first_hash", "file_name", "path")
                )
            ),
            greatest_hash=F.max(F.when(F.expr(IS_FILE_START), F.col("first_hash"))),
        )

    def lines(self) -> DataFrame:
        splits = broadcast_if_small(self.splits, self.measured["n_bytes"])
        joined_df = self.scan.select("path", "start", "scan_id", "line").join(
            splits, ["path", "start"], "left"
        )
        row_offset = F.col("scan_id") - F.col("first_scan_id")

        def number_lines_from(base: Column | int) -> Column:
            number = F.when(
                row_offset.between(0, F.col("n") - 1),
                base + F.col("n_before") + row_offset,
            )
            return number.otherwise(
                F.raise_error(
                    "the files or their splits changed after their lines were counted"
                )
            )

        line_id = number_lines_from(F.col("first_id"))
        line_no = number_lines_from(F.col("first_no"))
        if is_file(self.spark, f"{self.path}/{RENUMBERED_TABLE}/{UNPACKED_MARKER}"):
            overrides = self.spark.read.parquet(f"{self.path}/{RENUMBERED_TABLE}")
            joined_df = joined_df.withColumn("place", number_lines_from(0)).join(
                overrides, ["first_id", "place"], "left"
            )
            line_id = F.coalesce("line_id", line_id)
            line_no = F.coalesce("line_no", line_no)
        return joined_df.select(
            line_id.alias("line_id"), "file_name", line_no.alias("line_no"), "line"
        )

    def headers(self) -> list[tuple[str, str]]:
        """Return each distinct header with a sample file name, reading only one line per header."""
        min_header = self.measured["least"]
        if min_header and min_header.first_hash == self.measured["greatest_hash"]:
            samples = [(min_header.file_name, min_header.path)]
        else:
            sample_file = F.min(F.struct("file_name", "path")).alias("file")
            variants = (
                self.splits.filter(IS_FILE_START)
                .groupBy("first_hash")
                .agg(sample_file)
                .select("file.*")
            )
            samples = variants.orderBy("file_name").take(MAX_HEADER_VARIANTS + 1)
        first_splits = self.text.filter(F.col("start") == 0)
        return [
            (first_splits.filter(F.col("path") == path).first().line, file_name)
            for file_name, path in samples
        ]

    def _placed_splits(self, across_files: bool) -> DataFrame:
        """Return each split's line count ``n`` and line offset, plus its file's name and first line id and number."""
        split_counts = self.scan.groupBy(*self.text.drop("line").columns).agg(
            F.min("scan_id").alias("first_scan_id"),
            F.count("*").alias("n"),
            F.min_by(F.xxhash64("line"), "scan_id").alias("first_hash"),
        )
        running_count = F.sum("n").over(Window.partitionBy("path").orderBy("start"))
        splits = split_counts.withColumn("n_before", running_count - F.col("n"))
        if self.is_unpacked:
            return splits.fillna("", "file_name")
        splits = splits.selectExpr(
            "*", "path AS file_name", "1 AS first_no", "1 AS first_id"
        )
        if not across_files:
            return splits
        running_totals = with_running_totals(splits, [], ["path", "start"], ["n"])
        return running_totals.withColumn(
            "first_id", F.expr("running_n - n - n_before + 1")
        )


def unpack_export(lines: DataFrame, path: str, chunk_size: int | None = None) -> None:
    """Write an archived lines table to a new folder of text files that round-trips through ``read_export``.

    Large files are written in chunks, partitioned by file name and the chunk's first line id and number.
    Any non-sequential line ids or numbers are stored in a sidecar table.
    """
    chunk_id = F.expr(f"line_no DIV {chunk_size or LINES_PER_PIECE}")
    chunk_window = Window.partitionBy("file_name", chunk_id).orderBy(
        F.col("line_no") != 1, "line_id"
    )
    indexed_df = lines.select(
        "*",
        F.first("line_id").over(chunk_window).alias("first_id"),
        F.first("line_no").over(chunk_window).alias("first_no"),
        (F.row_number().over(chunk_window) - 1).alias("place"),
    )
    is_out_of_sequence = F.expr(
        "NOT (line_id <=> try_add(first_id, place) AND line_no <=> try_add(first_no, place))"
    )
    partition_columns = ("file_name", "first_id", "first_no")
    observation = Observation()
    (
        indexed_df.observe(
            observation,
            F.count("*").alias("n"),
            F.count_if(is_out_of_sequence).alias("n_irregular"),
        )
        .sortWithinPartitions(*partition_columns, "place")
        .select(*partition_columns, "line")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_columns)
        .text(path, lineSep="\r\n")
    )
    if observation.get["n_irregular"]:
        overrides = indexed_df.filter(is_out_of_sequence).select(
            "first_id", "place", "line_id", "line_no"
        )
        overrides.write.parquet(f"{path}/{RENUMBERED_TABLE}")
        write_note(lines.sparkSession, f"{path}/{RENUMBERED_TABLE}/{UNPACKED_MARKER}")
    if observation.get["n"]:
        write_note(lines.sparkSession, f"{path}/{UNPACKED_MARKER}")


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read many small text files as (file_id, file_name, content). The id is a hash of the file's path."""
    file_path = F.col("_metadata.file_path")
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.xxhash64(file_path).alias("file_id"),
        file_path.alias("file_name"),
        F.col("value").alias("content"),
    )


def open_deliveries(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read delivered files from a folder, or return ``source`` if it is already a DataFrame."""
    return (
        source if isinstance(source, DataFrame) else read_delivered_files(spark, source)
    )
