"""Readers and writers for CSV, TSV and plain text files."""

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmill.sources.tables import create_small_table

TAB = "\t"

# Multiline delimited files are not splittable, so cap each file at a size suitable for one task.
ROWS_PER_FILE = 500_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with headers in permissive mode. Empty fields are null.

    Without a schema, column names come from the header and types are inferred in an extra full scan.
    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    reader = (
        spark.read.option("inferSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    return reader.csv(path, sep=sep, header=True, escape='"', multiLine=multi_line)


def delimited_sink(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    mode: str = "overwrite",
) -> DataFrame:
    """Write a DataFrame as delimited UTF-8 text and read back the entire output folder.

    Fields containing the separator, a quote or a line break are quoted. Nulls are written as empty fields and
    empty strings as ``""``. A DataFrame's sort order is preserved when the files are read in name order.
    """
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        mode=mode,
        sep=sep,
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return read_delimited(df.sparkSession, path, df.schema, sep, header)


def tsv_sink(
    df: DataFrame, path: str, header: bool = False, mode: str = "overwrite"
) -> DataFrame:
    """Write TSV files with ``delimited_sink``, omitting the header by default."""
    return delimited_sink(df, path, TAB, header, mode)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read the output of ``delimited_sink`` losslessly.

    The only exception is U+FEFF at the start of a file, which is treated as a byte order mark.
    """
    # With the default nullValue, Spark also reads "" as null. A random marker avoids colliding with real values.
    null_marker = uuid.uuid4().hex
    return spark.read.schema(schema).csv(
        path,
        sep=sep,
        header=header,
        escape='"',
        charToEscapeQuoteEscaping='"',
        lineSep="\n",
        multiLine=True,
        nullValue=null_marker,
        mode="FAILFAST",
    )


def text_sink(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Write the ``line`` column verbatim, overwriting the folder.

    If a header is given, every file starts with it, and empty input produces a header-only file.
    """
    line = F.col("line")
    if header is None:
        lines.select(line).write.mode("overwrite").text(path)
        return
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    output_df = lines.select(
        F.when(is_first_row, F.concat(F.lit(f"{header}\n"), line))
        .otherwise(line)
        .alias("line")
    )
    observation = Observation()
    output_df.observe(observation, F.count("*").alias("n")).write.mode(
        "overwrite"
    ).option("maxRecordsPerFile", 0).text(path)
    if observation.get["n"] == 0:
        text_sink(
            create_small_table(lines.sparkSession, [(header,)], "line string"), path
        )


def append_text_sink(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column to a folder as new files, leaving existing files untouched."""
    lines.select("line").write.mode("append").text(path)
