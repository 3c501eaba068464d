"""Corpus table readers and column expressions shared by the LLM operators."""

import os
import string
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators.sampling import sample_fraction, sample_n
from trackmill.operators.skew import HotKeys
from trackmill.sources.tables import get_table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(get_table_path(data_dir, table))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def row_key() -> Column:
    """Build a document join ``key`` that handles null and duplicate ids.

    Rows with the same id and text share a key and are treated as one document.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("key")


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Add the join ``key`` and nest the input columns in ``doc`` to avoid name collisions with temporary columns."""
    return docs.select(row_key(), F.struct("*").alias("doc"))


def row_salt(column: str) -> Column:
    """Build a salt for hot keys that varies even across exact duplicate rows.

    Duplicates are distinguished by their input partition id. Unlike a random salt, this is stable across
    task retries.
    """
    return F.xxhash64(column, F.spark_partition_id())


def join_by_key(
    docs: DataFrame,
    narrow_df: DataFrame,
    how: str = "inner",
    hot: HotKeys = HotKeys("key"),
) -> DataFrame:
    """Join documents to a narrow table on ``key``, using a shuffle hash join regardless of input size.

    The narrow table is the build side, so the texts are shuffled once and never sorted. The ``hot`` keys,
    such as many copies of one text with a null id, are salted to spread their rows across tasks.
    """
    return hot.join(docs, narrow_df, row_salt("key"), how, hint="shuffle_hash")


def held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents as held out, by the CRC-32 of the id as a string. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)


def resolve_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``, ignoring nulls and resolving conflicts in favour of 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg((F.max(label_col) == 1).alias("label"))


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows, taking those whose distinct keys have the lowest hashes.

    Rows with hashes well above the cutoff are filtered out first, so the input to the final top-N step
    does not grow with the number of tasks.
    """
    fraction = min(1, (2 * max_rows + 1000) / max(df.count(), 1))
    return sample_n(sample_fraction(df, key_cols, fraction), key_cols, max_rows)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, preserving lengths and offsets."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def optimizer_barrier(*columns: Column | str) -> Column:
    """Project named columns through a generator to prevent predicate pushdown and expression inlining."""
    return F.inline(F.array(F.struct(*columns)))


def merge_ranges(ranges: Column, start: str = "start", end: str = "end") -> Column:
    """Merge overlapping or adjacent half-open ranges into a sorted array with the same two field names.

    Starts and ends are sorted independently. A gap occurs wherever a start is greater than the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds[start], bounds[end]
        merged_starts = F.filter(
            starts, lambda bound, i: F.coalesce(bound > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda bound, i: F.coalesce(F.get(starts, i + 1) > bound, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda low, high: F.struct(low.alias(start), high.alias(end)),
        )

    bounds = F.struct(
        *(F.sort_array(ranges[field]).alias(field) for field in (start, end))
    )
    # Bind the arrays to a lambda variable so they are sorted once rather than once per element.
    return F.transform(F.array(bounds), merge)[0]
