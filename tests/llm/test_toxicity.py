"""Tests for toxicity scoring. The insults in these texts are synthetic test data."""

import zlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_table, get_physical_plan
from trackmill.llm import queries
from trackmill.llm.corpus import held_out, read_table
from trackmill.llm.lexicon import EDIT_DISCOUNT, Lexicon
from trackmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from trackmill.sources.tables import create_small_table

LABEL_SCHEMA = "doc_id bigint, toxic int"


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def compute_reference_weight(word, terms):
    if word in terms:
        return terms[word]
    weights = [0]
    for term, weight in terms.items():
        if term.endswith("*"):
            weights.append(weight * word.startswith(term[:-1]))
        elif word[:1] == term[0] and edit_distance(word, term) <= (len(term) >= 5) + (
            len(term) >= 9
        ):
            weights.append(weight * EDIT_DISCOUNT ** edit_distance(word, term))
    return max(weights)


@st.composite
def lexicons_and_misspellings(draw):
    base_words = draw(st.lists(st.text("abé", min_size=1, max_size=28), max_size=8))
    terms = {
        text + draw(st.sampled_from(["", "", "*"])): draw(st.sampled_from([0, 0.5, 1]))
        for text in base_words
    }
    words = ["", "a" * 100]
    for word in base_words:
        for _ in range(4):
            words.append(word)
            edit_pos = draw(st.integers(0, len(word)))
            word = (
                word[:edit_pos]
                + draw(st.text("abéz", max_size=1))
                + word[edit_pos + draw(st.integers(0, 1)) :]
            )
    return terms, words


@given(lexicons_and_misspellings())
@settings(deadline=None, max_examples=300)
def test_lexicon_automata_match_reference_edit_distance(case):
    terms, words = case
    assert Lexicon(terms).weigh(pa.array(words)).tolist() == pytest.approx(
        [compute_reference_weight(w, terms) for w in words]
    )


def test_context_separates_abuse_from_quotation(spark):
    abusive = [
        "You are a stupid idiot.",
        "you stuupid 1d10t!!",
        'He wrote "hello" and "bye" to me, the worthless moron, in his "letter".',
    ]
    harmless = [
        'The witness said "stupid idiot" was shouted at the referee.',
        "The word “moron” began as a medical term.",
        "She is not stupid.",
        "A scumble is a thin coat of paint, and an oxymoron a figure of speech.",
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(abusive + harmless)), ToxicityModel()
    )
    rows = sorted(scored_df.collect())
    assert [row.score >= 0.7 for row in rows] == [True] * len(abusive) + [False] * len(
        harmless
    )
    assert rows[1].hits == ["stuupid", "1d10t!!"]
    assert [row.n_quoted for row in rows] == [0, 0, 0, 2, 1, 0, 0]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_fit_learns_new_stems_and_benign_words_but_ignores_duplicated_filler(spark):
    toxic = [
        f"{prose(n)} zorgl{suffix} {prose(-n)} zorgl{suffix}n"
        for n, suffix in enumerate("abcdefghijklmnop", 1)
    ]
    near_duplicates = [f"{prose(999, 120)} zorgla zorglb copy{n}" for n in range(40)]
    clean = [f"{prose(n, 120)} loses" for n in range(100, 300)]
    labels = create_small_table(
        spark,
        enumerate([1] * len(toxic + near_duplicates) + [0] * len(clean)),
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        create_documents_df(spark, enumerate(toxic + near_duplicates + clean)), labels
    )
    unseen_texts = [
        f"{prose(500)} zorglish zorglest",
        prose(999, 120),
        "whoever loses, loses",
    ]
    rows = sorted(
        score_toxicity(
            create_documents_df(spark, enumerate(unseen_texts)), model
        ).collect()
    )
    assert [(row.score >= 0.7, len(row.hits)) for row in rows] == [
        (True, 2),
        (False, 0),
        (False, 0),
    ]


def test_duplicate_rows_do_not_change_fitted_model(spark):
    rows = [(n, prose(n)) for n in range(30)]
    labels = create_small_table(
        spark, [(doc_id, int(doc_id == 0)) for doc_id, _ in rows], LABEL_SCHEMA
    )
    expected, actual = (
        fit_toxicity(create_documents_df(spark, rows + rows[:1] * n_repeats), labels)
        for n_repeats in (0, 40)
    )
    assert actual.terms == expected.terms and actual.coefficients == pytest.approx(
        expected.coefficients
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "idiot idiot"), (3, "one")]
        )
    )
    labels = create_small_table(
        spark,
        [(0, 1), (1, None), (None, 1), (3, 0), (3, 1), (4, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert [row.doc_id for row in rows if row.score >= 0.7] == [None]
    assert fit_toxicity(docs, labels.limit(0)) == ToxicityModel()


def test_held_out_recall_and_precision_meet_targets(spark, large_dir):
    labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos = outcomes.count((1, 1))
    assert true_pos > 0.93 * (true_pos + outcomes.count((1, 0))) and true_pos > 0.97 * (
        true_pos + outcomes.count((0, 1))
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = F.when(held_out(folds=3), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, small_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_table(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, small_dir),
    )
