"""Test the pipeline end to end on a corpus with known cases for each stage, and all queries on empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows
from trackmill.llm import __main__ as command_line
from trackmill.llm import queries
from trackmill.llm.corpus import read_table
from trackmill.sources.storage import materialize
from trackmill.sources.tables import create_small_table

QUESTION = prose(1000, 25)
PASSAGE = "\n".join(prose(n, 20) for n in (1001, 1002, 1003))
CLEAN_DOCS = {n: prose(n, 80) for n in range(150)} | {150: f"{prose(150)}\n{PASSAGE}"}
# Synthetic low-quality, duplicate and contaminated documents, keyed by the stage that should remove them.
REJECTED_DOCS_BY_STAGE = {
    "quality_rules": {
        200: prose(200).upper(),
        201: prose(201).replace(" ", "### "),
        **dict(enumerate(EDGE_CASE_TEXTS, 210)),
    },
    "line_dedup": {300: PASSAGE},
    "near_dedup": {400: CLEAN_DOCS[4], 401: CLEAN_DOCS[5] + " one more"},
    "decontamination": {500: f"{prose(500)} {QUESTION}"},
}
PARTIAL_DUPLICATE_DOCS = {301: f"{PASSAGE}\n{prose(301)}"}


def write_corpus(spark, output_dir, docs, labels, items):
    tables = {
        "documents": docs,
        "labels": create_small_table(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_small_table(spark, items, "item_id bigint, text string"),
        "pages": create_small_table(
            spark, [], "page_id bigint, url string, html string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rows = [
        row
        for group in (
            CLEAN_DOCS,
            PARTIAL_DUPLICATE_DOCS,
            *REJECTED_DOCS_BY_STAGE.values(),
        )
        for row in group.items()
    ] + [(0, CLEAN_DOCS[0])]
    labels = [*((doc_id, 1, 0) for doc_id in CLEAN_DOCS), (200, 0, 0)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    return write_corpus(
        spark, tmp_path_factory.mktemp("planted"), docs, labels, [(1, QUESTION)]
    )


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("empty-corpus"),
        create_documents_df(spark, []),
        [],
        [],
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = read_table(spark, planted_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_df.dtypes
        assert_rows(
            input_df.select("doc_id").subtract(docs.select("doc_id")),
            [(doc_id,) for doc_id in REJECTED_DOCS_BY_STAGE[name]],
        )
    expected = CLEAN_DOCS | {301: prose(301)}
    assert_rows(
        docs.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected.items()],
    )


def test_pipeline_packs_exactly_the_retained_documents(spark, planted_dir):
    def count_tokens_by_doc(pieces):
        return pieces.groupBy("doc_id").agg(F.sum("length")).collect()

    expected = queries.build_training_pieces(
        create_documents_df(spark, (CLEAN_DOCS | {301: prose(301)}).items())
    )
    assert sorted(
        count_tokens_by_doc(corpus_pipeline.run(spark, planted_dir))
    ) == sorted(count_tokens_by_doc(expected))


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.packed_pieces,
        queries.near_duplicates,
        queries.likelihood_scores,
        queries.quality_verdicts,
        queries.archived_pages,
        queries.document_licences,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_cli_writes_result_and_archives(spark, monkeypatch, small_dir, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["archive", small_dir, str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / "result")).count()
        == read_table(spark, small_dir, "pages").count()
    )
    assert list((tmp_path / "archives").glob("part-*.warc.gz"))
