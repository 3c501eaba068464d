"""Clean delivered CSV files using each file's own header, and record an outcome for every line."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.operators.deliveries import HEADER, delivered_line_outcomes
from trackmill.operators.quality import (
    filter_passed_rows,
    quality_rejects,
    quality_summary,
)
from trackmill.sources.delimited import tsv_sink
from trackmill.sources.export import open_deliveries
from trackmill.sources.storage import materialize_with_metrics

LINES_PER_COPY = 500_000
# Use several tasks per core and parts per task, so that hash partitioning balances the load across cores.
TASKS_PER_CORE = 3
PARTS_PER_TASK = 4
# On local or mounted disks, Hadoop writes a hidden checksum file for every output file, which costs as much as
# writing a small CSV file. These options apply to a single write and do not affect checksums on other file systems.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def run(
    spark: SparkSession, source: str | DataFrame, output: str
) -> dict[str, DataFrame]:
    """Filter, normalise and validate delivered files, preserving their headers and logging every rejected line.

    Overwrites the CSV outputs ``filtered`` (raw lines without quoted commas) and ``consistent`` (normalised lines
    with the expected field count), the ``rejects`` log and the per-file ``totals``. Appends valid normalised lines
    to ``passed``. Returns ``rejects``, ``totals`` and the ``outcomes`` of all lines.
    """
    files = open_deliveries(spark, source)
    lines, metrics = materialize_with_metrics(
        delivered_line_outcomes(files), n=F.count("*")
    )
    write_csv = partial(
        _write_csv_with_headers,
        n_shares=max(1, math.ceil(metrics["n"] / LINES_PER_COPY)),
    )
    outcome = F.col("outcome")
    filtered = lines.filter(outcome != "quoted_comma")
    data = lines.filter(outcome != HEADER)
    raw_lines = filtered.withColumns(
        {"header": F.col("raw_header"), "line": F.coalesce("raw_line", "line")}
    )
    totals = (
        files.select("file_id", "file_name")
        .join(quality_summary(data, ["file_id"]), "file_id", "left")
        .fillna(0)
    )
    rejects = quality_rejects(data, ["file_id", "file_name", "line_no"])
    results = run_concurrently(
        spark,
        filtered=partial(write_csv, raw_lines, f"{output}/filtered"),
        consistent=partial(
            write_csv, filtered.filter(outcome != "field_count"), f"{output}/consistent"
        ),
        rejects=partial(tsv_sink, rejects, f"{output}/rejects", header=True),
        totals=partial(tsv_sink, totals, f"{output}/totals", header=True),
    )
    # Append last, so that retrying a failed run does not write duplicate lines.
    write_csv(filter_passed_rows(data), f"{output}/passed", mode="append")
    outcomes = lines.select("file_id", "line_no", "outcome", "line")
    return {
        "rejects": results["rejects"],
        "totals": results["totals"],
        "outcomes": outcomes,
    }


def _write_csv_with_headers(
    lines: DataFrame, path: str, n_shares: int, mode: str = "overwrite"
) -> None:
    """Write CSV files that start with their lines' ``header``, partitioned as ``part=<n>/layout=<header's MD5>``.

    Small deliveries are compacted into shared files, and very large ones are split across files in name order.
    Spark commits a write by moving its top-level directories sequentially. The top-level partition is therefore
    ``part``, which has few values, each written by a single task. Headers may be as numerous as deliveries.
    """
    n_tasks = max(
        n_shares, TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    )
    shard_expr = f"pmod(crc32(header) + pmod(xxhash64(file_id), {n_shares}), {PARTS_PER_TASK * n_tasks})"
    part = F.expr(
        f"format_string('%06d-%09d', line_no DIV {LINES_PER_COPY}, {shard_expr})"
    )
    partition_columns = ("part", "layout")
    sort_columns = ("file_id", "line_no")
    is_first_row = (
        F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        )
        == 1
    )
    data_line = F.when(F.col("line_no") > 1, F.col("line"))
    (
        lines.withColumns({"layout": F.md5("header"), "part": part})
        .repartition(n_tasks, "part")
        .withColumn(
            "text",
            F.when(is_first_row, F.concat_ws("\n", "header", data_line)).otherwise(
                data_line
            ),
        )
        .dropna(subset="text")
        .sortWithinPartitions(*partition_columns, *sort_columns)
        .select(*partition_columns, "text")
        .write.mode(mode)
        .options(
            maxRecordsPerFile=0, partitionOverwriteMode="static", **NO_CHECKSUM_FILES
        )
        .partitionBy(*partition_columns)
        .text(path)
    )
