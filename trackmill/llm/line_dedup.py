"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Duplicate detection shuffles only window hashes and line numbers. The texts are shuffled once, to join
them with the line ranges to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.corpus import (
    optimizer_barrier,
    join_by_key,
    nest_with_key,
    merge_ranges,
    row_key,
    row_salt,
)
from trackmill.operators.skew import HotKeys, materialize_sizes
from trackmill.sources.storage import materialize, release_scratch_tables

WINDOW_LINES = 3
LINE_PADDING = " \t\r\v\f"


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and the ``removed`` line ranges per row.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace. Occurrences
    are ordered by id, then line number. Lines covered by any occurrence after the first are removed, including
    blank lines within the window. Ranges are zero-based and end-exclusive.

    Texts shorter than a window are unchanged, and a null text stays null with zero lines. Null ids sort last.
    Rows with the same id and text are treated as one document and get the same result; other ties on id are
    broken by text hash.
    """
    deduped_df = _remove_duplicate_windows(docs, window_lines)
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("bigint"), lambda acc, r: acc + r["end"] - r["start"]
    )
    return deduped_df.select(
        "doc.doc_id", "text", "n_lines", n_removed.alias("n_removed"), "removed"
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Replace each document's text with its ``dedup_lines`` result, updating ``n_chars`` if present.

    Documents left with no non-blank lines are dropped. Documents that were already blank are kept.
    """
    is_modified = F.size("removed") > 0
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(is_modified, n_chars).otherwise(F.col("doc.n_chars"))
        )
    deduped_df = _remove_duplicate_windows(docs, window_lines).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def _remove_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    lines, removed = F.col("lines"), F.col("removed")
    windows = materialize(_hash_line_windows(docs, window_lines))
    joined_df = join_by_key(
        nest_with_key(docs),
        _find_duplicate_ranges(windows),
        "left",
        _detect_hot_row_keys(windows),
    )
    release_scratch_tables(windows)
    lines_df = joined_df.withColumns(
        {"lines": F.split("doc.text", "\n"), "removed": F.coalesce(removed, F.array())}
    )
    retained_slices = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.array_size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    text = F.when(
        F.size(removed) > 0, F.array_join(F.flatten(retained_slices), "\n")
    ).otherwise(F.col("doc.text"))
    n_lines = F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint")
    return lines_df.select(
        "doc",
        "removed",
        optimizer_barrier(text.alias("text"), n_lines.alias("n_lines")),
    )


def _detect_hot_row_keys(windows: DataFrame) -> HotKeys:
    """Detect skewed join keys that have too many rows for a single task."""
    doc_rows = windows.filter("is_first OR window IS NULL")
    key_sizes = materialize_sizes(
        doc_rows.groupBy("key").count().filter("count > 1"), "key", "count"
    )
    release_scratch_tables(key_sizes.table)
    return key_sizes.hot


def _find_duplicate_ranges(windows: DataFrame) -> DataFrame:
    """Return the ``removed`` line ranges for each document that duplicates an earlier window."""
    position = F.struct(F.isnull("key.doc_id").alias("no_id"), "key", "start")
    occurrences = windows.filter("window IS NOT NULL").select(
        "window", position.alias("place"), "end"
    )
    counts = occurrences.groupBy("window").agg(
        F.min("place").alias("first_place"), F.count("*").alias("n")
    )
    window_sizes = materialize_sizes(counts.filter("n > 1"), "window", "n")
    duplicates = window_sizes.hot.join(
        occurrences, window_sizes.table, row_salt("place")
    ).filter("place != first_place")
    merged_ranges = merge_ranges(F.collect_set(F.struct("start", "end")))
    ranges_df = materialize(
        duplicates.select("place.*", "end")
        .groupBy("key")
        .agg(merged_ranges.alias("removed"))
    )
    release_scratch_tables(window_sizes.table)
    return ranges_df


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the 128-bit hash and line range of each window. A shorter hash would collide in a large corpus.

    An input row with no windows produces a single row with null window fields.
    """
    lines = F.col("lines")

    def index_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(LINE_PADDING)).alias("line"),
            line_number.alias("number"),
        )

    def build_window(first_line: Column, i: Column) -> Column:
        texts = [lines[i + offset]["line"] for offset in range(window_lines)]
        hash_parts = (
            F.xxhash64(F.lit(part), *texts).alias(part) for part in ("high", "low")
        )
        end = lines[i + window_lines - 1]["number"] + 1
        fields = {
            "window": F.struct(*hash_parts),
            "start": first_line["number"],
            "end": end,
            "is_first": i == 0,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    non_blank = F.filter(
        F.transform(F.split("text", "\n"), index_line),
        lambda entry: entry["line"] != "",
    )
    first_lines = F.slice(
        lines, 1, F.greatest(F.array_size(lines) - window_lines + 1, F.lit(0))
    )
    lines_df = docs.select(row_key(), non_blank.alias("lines"))
    return lines_df.select(
        "key", F.inline_outer(F.transform(first_lines, build_window))
    )
