"""Test line deduplication against hand-computed results and reference SQL that compares line contents directly."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    run_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_table, get_physical_plan
from trackmill.llm import queries, queries_sql
from trackmill.llm.line_dedup import dedup_lines, remove_repeated_lines


def test_removes_duplicate_windows_and_merges_removed_ranges(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n a\t\n\nb\r\nc\nd\nend\na\nb\nc"),
        (3, "a\nb\nother\nc\nd"),
        (4, "x\ny\nz\nmiddle\nx\ny\nz\n"),
        (5, "same\nsame\nsame\nsame\nsame"),
        (6, "a\nb"),
    ]
    result = {
        row.doc_id: row
        for row in dedup_lines(create_documents_df(spark, rows)).collect()
    }
    deduplicated_texts = {2: "new\nend", 4: "x\ny\nz\nmiddle\n", 5: "same"}
    assert {doc_id: row.text for doc_id, row in result.items()} == dict(
        rows
    ) | deduplicated_texts
    assert (result[2].n_lines, result[2].n_removed, result[2].removed) == (
        10,
        8,
        [(1, 6), (7, 10)],
    )


def test_random_and_edge_case_texts_match_reference_sql_under_skew(spark, many_tasks):
    rng = random.Random(1)
    lines = ["a", "b", " b", "c\r", "", "\t", "é"]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(14)))
        for n in range(300)
    ]
    long_text = "\n".join(f"line {n % 20_000}" for n in range(30_000))
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, long_text], start=-5))
    result = dedup_lines(create_documents_df(spark, rows))
    assert_same_table(
        result.drop("removed"), run_sql(rows, queries_sql.DEDUPLICATED_LINES)
    )
    assert "Python" not in get_physical_plan(result)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(
        read_table_rows(medium_dir, "documents", "doc_id", "text"),
        queries_sql.DEDUPLICATED_LINES,
    )
    assert_same_table(
        queries.deduplicated_lines(spark, medium_dir).drop("removed"), expected
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a\nb\nc\nno id"),
        *[(7, "a\nb\nc"), (8, "a\nb\nc\nd")] * 2,
        (None, None),
    ]
    expected = [
        (None, "no id"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "d"),
        (8, "d"),
        (None, None),
    ]
    assert_rows(
        dedup_lines(create_documents_df(spark, rows)).select("doc_id", "text"), expected
    )


def test_filter_drops_only_emptied_documents_and_preserves_other_columns(spark):
    docs = create_documents_df(
        spark, enumerate(["a\nb\nc", "a\nb\nc\n\n", "a\nb\nc\ndé", "", None])
    )
    expected = create_documents_df(
        spark, [(0, "a\nb\nc"), (2, "dé"), (3, ""), (4, None)]
    )
    assert_same_table(
        remove_repeated_lines(with_conflicting_columns(docs)),
        with_conflicting_columns(expected),
    )


@pytest.mark.parametrize(("text", "left"), [("a\nb\nc\nflood", "flood"), (None, None)])
def test_heavily_duplicated_row_is_distributed_across_partitions(
    spark, many_tasks, text, left
):
    is_unique = F.col("id") % 3 != 2
    unique_text = F.concat(F.lit("a\nb\nc\n"), "id")
    columns = F.when(is_unique, F.col("id")).alias("doc_id"), F.when(
        is_unique, unique_text
    ).otherwise(text).alias("text")
    result = dedup_lines(spark.range(3000, numPartitions=40).select(*columns))
    rows = result.select(
        "doc_id", "text", F.spark_partition_id().alias("task")
    ).collect()
    expected = {
        (n, str(n) if n else "a\nb\nc\n0"): 1 for n in range(3000) if n % 3 != 2
    } | {(None, left): 1000}
    assert Counter((row.doc_id, row.text) for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 750
