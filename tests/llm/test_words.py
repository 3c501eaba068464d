"""Tests for the array and statistics helpers shared by the operators."""

import math
from copy import copy
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from tests.support import assert_rows
from trackmill.llm.calibration import (
    binomial_cdf,
    fit_logistic,
    sigmoid,
    clopper_pearson_upper_bound,
)
from trackmill.llm.tasks import WorkerResource, iter_chunk_slices, make_text_udf
from trackmill.llm.words import WordCache, TokenizedTexts

TEXTS = st.lists(st.text("ab é\t\n\x1c ", max_size=12), min_size=1)


@given(TEXTS)
@settings(deadline=None)
def test_tokenizes_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(["left out", *texts])[1:])
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    assert [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == list(map(words_of, texts))


@given(TEXTS)
@settings(deadline=None)
def test_chunks_cover_all_texts_and_respect_target_size(texts):
    chunks = [
        texts[chunk_slice] for chunk_slice in iter_chunk_slices(pa.array(texts), 10)
    ]
    assert sum(chunks, []) == texts
    assert all(chunk and len("".join(chunk[:-1]).encode()) < 10 for chunk in chunks)


def test_word_cache_reuses_results_and_stays_bounded():
    computed_words = []

    def track_and_uppercase(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(track_and_uppercase, max_bytes=200)
    for n in range(100):
        assert cache(pa.array([f"w{n}", "the"])).to_pylist() == [f"W{n}", "THE"]
    assert computed_words.count("the") == 1 and len(cache.words) < 20


def test_worker_caches_latest_resource_and_task_retains_evicted_value():
    resource = WorkerResource(object)
    next_resource = WorkerResource(object)
    task_copy = copy(resource)
    original = task_copy.value
    assert copy(resource).value is original
    assert (
        copy(next_resource).value is not original
        and copy(resource).value is not original
        and task_copy.value is original
    )


def test_text_udf_sanitizes_nulls_and_invalid_utf8(spark):
    texts = spark.sql(
        "SELECT string(raw) AS text FROM VALUES (X'61FF'), (NULL) AS rows(raw)"
    )
    identity_udf = make_text_udf(
        spark, lambda: lambda chunk: {"seen": chunk}, "seen string"
    )
    assert_rows(
        texts.select(identity_udf("text")["seen"]),
        [("a\N{REPLACEMENT CHARACTER}",), ("",)],
    )


@pytest.mark.parametrize(
    ("k", "n"), [(0, 0), (0, 150), (3, 150), (150, 150), (20, 1000), (40, 1000)]
)
def test_binomial_cdf_matches_exact_values(k, n):
    p = Fraction(3, 100)
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    assert binomial_cdf(k, n, 0.03) == pytest.approx(float(exact), rel=1e-9)


def test_binomial_bounds_match_known_values_and_cdf_handles_large_counts():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert clopper_pearson_upper_bound(5, 100, 0.025) == pytest.approx(
        0.11283, abs=1e-5
    )
    assert binomial_cdf(3 * 10**7, 10**9, 0.03) == pytest.approx(0.5, abs=1e-3)


def test_logistic_fit_recovers_coefficients_and_falls_back_to_prior():
    rng = np.random.default_rng(0)
    x = rng.normal(size=20_000)
    prior = np.array([-4.0, 9.0])
    assert fit_logistic(
        x, rng.random(len(x)) < sigmoid(2 * x - 1), prior
    ) == pytest.approx([-1, 2], abs=0.1)
    assert fit_logistic(x[:0], x[:0], prior) == pytest.approx(prior)
