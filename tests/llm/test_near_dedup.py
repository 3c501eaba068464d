"""Test near-duplicate grouping against exact pairwise Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    prose,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, assert_same_table, get_physical_plan
from trackmill.llm import minhash, near_dedup, queries
from trackmill.llm.near_dedup import drop_near_duplicates, group_near_duplicates


def brute_force_duplicate_groups(rows, threshold_pct):
    def get_shingles(text):
        words = tuple(words_of(lower_ascii(text)))
        return {
            words[start : start + 5]
            for start in range(max(len(words) - 5, 0) + bool(words))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"edit{rng.randrange(10**6)}"]
    return " ".join(words)


def generate_near_duplicates(n_texts, seed):
    """Generate texts by randomly editing earlier ones, so that similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [prose(seed, 130)]
    while len(texts) < n_texts:
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(0, 4)))
    rng.shuffle(texts)
    return texts


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_duplicate_groups(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 85
    )
    assert_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_handles_clusters_threshold_boundaries_and_edge_cases_with_skewed_buckets(
    spark, many_tasks
):
    at_threshold = [" ".join(f"a{n}" for n in range(size + 4)) for size in (85, 100)]
    below_threshold = [" ".join(f"b{n}" for n in range(size + 4)) for size in (84, 99)]
    short_texts = ["ONE", "one two", "One\ttwo ", "two one", "É", "é"]
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(150, 1),
                *at_threshold,
                *below_threshold,
                *short_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            start=-3,
        )
    )
    assert_rows(
        group_near_duplicates(create_documents_df(spark, rows), 0.85),
        brute_force_duplicate_groups(rows, 85),
    )


def test_finds_similar_pairs_not_involving_bucket_representative(spark, monkeypatch):
    original_sketch = minhash.sketch
    single_bucket = F.array(F.lit(0).cast("bigint"))
    monkeypatch.setattr(
        minhash,
        "sketch",
        lambda *args: original_sketch(*args).withField("buckets", single_bucket),
    )
    rows = list(
        enumerate(generate_near_duplicates(80, 2) + generate_near_duplicates(80, 3))
    )
    assert_rows(
        group_near_duplicates(create_documents_df(spark, rows)),
        brute_force_duplicate_groups(rows, 80),
    )


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def record_pair_count(pairs, n_pairs, *args):
        pair_counts.append(n_pairs)
        return original_confirmed(pairs, n_pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", record_pair_count)
    rng, base_text = random.Random(4), prose(4, 200)
    near_duplicates = [apply_random_edits(base_text, rng, 1) for _ in range(1500)]
    partial_overlaps = [f"{base_text} {prose(n, 100)}" for n in range(10, 1510)]
    groups = group_near_duplicates(
        create_documents_df(
            spark, enumerate([base_text] * 1500 + near_duplicates + partial_overlaps)
        )
    )
    assert_rows(
        groups.groupBy("component_id").count().groupBy("count").count(),
        [(3000, 1), (1, 1500)],
    )
    assert sum(pair_counts) < 10 * 3000


@pytest.mark.parametrize("size", [5, 100, 5000])
def test_densified_signatures_estimate_similarity_without_bias(size):
    rng = np.random.default_rng(size)
    hasher = minhash.MinHasher(5, 7)
    estimates = []
    for _ in range(2000):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        full_signature, subset_signature = (
            hasher.signature(np.sort(values))
            for values in (hashes, hashes[: size * 4 // 5])
        )
        assert np.isin(full_signature, hashes).all()
        estimates.append(np.mean(full_signature == subset_signature))
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.04
    )


def test_filter_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = map(prose, range(3))
    expected = [(1, a), (1, b), (None, c), (5, None), (6, None), (7, "")]
    docs = create_documents_df(
        spark, [*expected, (1, a), (2, a.upper()), (None, a), (3, b + " more")]
    )
    assert_same_table(
        drop_near_duplicates(with_conflicting_columns(docs)),
        with_conflicting_columns(create_documents_df(spark, expected)),
    )


def test_filter_does_not_sort_texts_of_distinct_rows(spark):
    result = drop_near_duplicates(
        create_documents_df(spark, enumerate([prose(1), prose(1), prose(2)]))
    )
    assert "Sort" not in get_physical_plan(result)
    assert_rows(result.select("doc_id"), [(0,), (2,)])


def test_heavily_duplicated_row_is_distributed_across_partitions(spark, many_tasks):
    rows = (
        [(None, prose(0))] * 400
        + [(0, prose(0) + " more")]
        + [(n, prose(n)) for n in range(1, 800)]
    )
    groups = group_near_duplicates(create_documents_df(spark, rows).repartition(8))
    result_rows = groups.select(
        "doc_id", "component_id", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.component_id for row in result_rows) == [0] * 400 + list(
        range(800)
    )
    assert len({row.task for row in result_rows if row.doc_id is None}) > 1
