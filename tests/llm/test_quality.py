"""Test quality metrics against SQL and the cutoff risk guarantee by simulation. Low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    run_sql,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_table, get_physical_plan
from trackmill.llm import quality, queries, queries_sql
from trackmill.llm.corpus import read_table
from trackmill.llm.quality import (
    CUTOFFS,
    choose_cutoff,
    drop_low_quality,
    evaluate_quality,
    measure_quality,
)
from trackmill.sources.tables import create_small_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_text_with_symbols(seed, symbols_per_word):
    return prose(seed, 50) + "#" * round(50 * symbols_per_word)


def test_quality_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(
        read_table_rows(medium_dir, "documents", "doc_id", "text"),
        queries_sql.QUALITY_COUNTS,
    )
    result = queries.quality_verdicts(spark, medium_dir)
    assert_same_table(result.select(expected.column_names), expected)
    assert result.filter("kept AND base_failed").isEmpty()


def test_metrics_for_known_and_edge_case_texts(spark):
    ngram = "a b c d e f g h i"
    texts = [
        f"{ngram}\n{ngram}\n \n \n<é>",
        *(f"{ngram} {prose(1, n)} {ngram}" for n in (41, 42)),
        ngram,
        ngram,
        "x " * 9,
    ]
    rows = list(enumerate([*texts, prose(2, 19), prose(2, 20), *EDGE_CASE_TEXTS]))
    expected = run_sql(rows, queries_sql.QUALITY_COUNTS)
    metrics_df = measure_quality(create_documents_df(spark, rows)).select(
        expected.column_names
    )
    assert_same_table(metrics_df, expected)
    assert_rows(metrics_df.filter("doc_id = 0"), [(0, 19, 21, 2, 1, 18, True)])
    assert_rows(metrics_df.filter("NOT base_failed").select("doc_id"), [(2,), (7,)])


def test_cutoffs_rarely_exceed_false_rejection_limit_when_classes_overlap():
    rng = np.random.default_rng(0)
    # Probability that each cutoff is the first to reject a good or a bad text.
    p_good = np.append(np.full(len(CUTOFFS), 0.001), 1 - 0.001 * len(CUTOFFS))
    p_bad = np.full(len(p_good), 1 / len(p_good))
    choices = [
        choose_cutoff(
            rng.multinomial(1000, p_good), rng.multinomial(1000, p_bad), 0.03, 0.05
        )
        for _ in range(300)
    ]
    risks = np.array(
        [p_good[: CUTOFFS.index(choice.cutoff) + 1].sum() for choice in choices]
    )
    assert np.mean(risks > 0.0301) <= 0.05 and risks.mean() > 0.015
    assert all(choice.false_rejection_bound <= 0.03 for choice in choices)


def test_calibrates_cutoff_per_stratum_only_with_enough_labels(spark, many_tasks):
    # 120 clean texts are enough to certify a cutoff for one stratum, but not when alpha is split across four.
    strata = {"prose": (200, 0), "code": (200, 0.6), None: (200, 0), "rare": (120, 0)}
    rows, labels = [], []
    for lang, (n_good, base_ratio) in strata.items():
        for label, symbol_ratio in [(1, base_ratio)] * n_good + [
            (0, 2 * base_ratio + 0.3)
        ] * 20:
            labels.append((len(rows), label))
            rows.append(
                (len(rows), make_text_with_symbols(len(rows), symbol_ratio), lang)
            )
    rows += [
        (-n, make_text_with_symbols(-n, ratio), lang)
        for lang in strata
        for n, ratio in enumerate((0, 0.5, 4), 1)
    ]
    docs = create_small_table(spark, rows, "doc_id bigint, text string, lang string")
    kept_df = evaluate_quality(
        docs, create_small_table(spark, labels, LABEL_SCHEMA)
    ).filter("doc_id < 0 AND kept")
    kept_counts = kept_df.groupBy(F.get_json_object("stratum", "$.lang")).count()
    assert_rows(kept_counts, [("prose", 1), ("code", 2), (None, 1), ("rare", 3)])


def test_filter_generalizes_to_held_out_documents(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    evaluated_df = evaluate_quality(
        read_table(spark, large_dir, "documents"), labels.filter("doc_id % 3 != 0")
    )
    held_out_df = evaluated_df.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.02


def test_filter_preserves_duplicate_rows_and_all_columns(spark):
    valid_rows = [(None, prose(1)), (20, prose(2)), (20, prose(2))]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), *valid_rows, (20, "too short")]
        )
    )
    labels = create_small_table(
        spark, [(20, 1), (20, 0), (None, 1), (0, None)], LABEL_SCHEMA
    )
    assert_same_table(
        drop_low_quality(docs, labels),
        with_conflicting_columns(create_documents_df(spark, valid_rows)),
    )


@pytest.mark.parametrize("max_labels", [0, quality.MAX_BROADCAST_LABELS])
def test_filter_matches_evaluation_with_one_udf_call_and_no_shuffle(
    spark, medium_dir, monkeypatch, max_labels
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LABELS", max_labels)
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(docs, labels)
    filtered_df = drop_low_quality(docs, labels)
    plan = get_physical_plan(filtered_df)
    assert "hashpartitioning" not in plan and plan.count("on_texts(") == 1
    assert not evaluated_df.filter("NOT kept AND NOT base_failed").isEmpty()
    assert_same_table(
        filtered_df, docs.join(evaluated_df.filter("kept"), "doc_id", "left_semi")
    )
