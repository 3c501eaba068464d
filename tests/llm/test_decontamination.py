"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_table, get_physical_plan
from trackmill.llm import queries
from trackmill.llm.decontamination import (
    WindowMatcher,
    drop_contaminated,
    find_contamination,
)
from trackmill.sources.tables import create_small_table

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items, width=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width, 0) + bool(words)):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + width, len(words)) + 1):
                if words[start:end] in item_ids_by_ngram:
                    matched_positions.update(range(start, end))
                    matched_item_ids |= item_ids_by_ngram[words[start:end]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def test_query_matches_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, ids in brute_force_contamination(
            rows, read_table_rows(medium_dir, "benchmark", "item_id", "text")
        )
    ]
    result = queries.benchmark_contamination(spark, medium_dir)
    assert_rows(result.drop("spans"), expected)
    assert any(row[-1] for row in expected)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("on_texts(") == 1
    )


def test_matches_overlapping_short_and_edge_case_items_with_one_or_more_automata(spark):
    rng = random.Random(2)

    def generate_text(n_words):
        words = rng.choices(["a", "B", "ab", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_\n"]) for word in words)

    items = [(n % 11, generate_text(rng.randint(2, 7))) for n in range(14)]
    items += [(None, "7 7"), (20, None), (21, "?!"), (22, "ONE")]
    rows = list(
        enumerate(
            [*(generate_text(rng.randrange(40)) for _ in range(80)), *EDGE_CASE_TEXTS]
        )
    )
    rows += [(None, "one"), (3, "one"), (3, "one")]
    docs = create_documents_df(spark, rows)
    benchmark = create_small_table(spark, items, ITEM_SCHEMA)
    result = find_contamination(docs, benchmark, window_words=4)
    assert_rows(result.drop("spans"), brute_force_contamination(rows, items, width=4))
    assert_same_table(
        find_contamination(docs, benchmark, window_words=4, max_window_bytes=100),
        result,
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "\U0001f3b8 Quiz:  WHAT is\n\nthe “capital”? -- Answer: Zürich... Not in Zürichsee."
    items = [("q1", "What is the “capital”", "Zürich")]
    benchmark = create_small_table(
        spark, items, "item_id string, question string, answer string"
    )
    result = find_contamination(
        create_documents_df(spark, [(1, text)]),
        benchmark,
        fields=["question", "answer"],
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT is\n\nthe “capital”",
        "Zürich",
    ]


@pytest.mark.parametrize(
    ("items", "kept"), [([(1, "leaked answer")], [1, 2, 3]), ([], [0, 1, 2, 3])]
)
def test_filter_preserves_uncontaminated_rows(spark, items, kept):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, enumerate(["The Leaked, answer.", "leaked answers", "", None])
        )
    )
    result = drop_contaminated(docs, create_small_table(spark, items, ITEM_SCHEMA))
    assert_same_table(result, docs.filter(docs.doc_id.isin(kept)))


def test_match_at_end_of_long_text_has_bounded_peak_memory():
    matcher = WindowMatcher(pa.table({"window": ["the answer"], "item_id": ["7"]}))
    text = "où, 語 ab " * 500_000 + "The... ANSWER!"
    tracemalloc.start()
    result = matcher(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result["spans"] == (
        [(1_500_000, 1_500_002, text.index("The"), len(text) - 1)],
    )
    assert peak_bytes < 16 * len(text.encode())
