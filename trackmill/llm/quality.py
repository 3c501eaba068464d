"""Heuristic quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule is a metric with a conventional limit. A document's severity is its maximum ratio of metric to
limit. The limits are fixed in advance, so all labelled documents are held-out data and can be used to
test severity cutoffs, as in Angelopoulos et al., "Learn then Test" (2021):

- Within a stratum, cutoffs are tested from most to least lenient with an exact binomial test, stopping at
  the first failure. Fixed-sequence testing needs no multiple-testing correction.
- The error probability is split across strata (Bonferroni correction).
- The guarantee holds simultaneously for all passing cutoffs, so the one that misclassifies the fewest
  labelled documents can be chosen.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.calibration import binomial_cdf, clopper_pearson_upper_bound
from trackmill.llm.corpus import resolve_binary_labels, optimizer_barrier, row_key
from trackmill.llm.tasks import make_text_udf
from trackmill.llm.words import TokenizedTexts, extend_hashes, window_hashes
from trackmill.sources.storage import materialize, release_scratch_tables
from trackmill.sources.tables import broadcast_if_small, total_bytes


class QualityRule(NamedTuple):
    """A ratio of two ``COUNT_COLUMNS`` and its expected upper limit for ordinary prose."""

    name: str
    count: str
    per: str
    limit: float


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", 0.1),
    QualityRule("capitals", "n_capital_words", "n_words", 0.2),
    QualityRule("no_letters", "n_letterless_words", "n_words", 0.2),
    QualityRule("echoed_words", "n_echoed_words", "n_words", 0.1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("long_words", "word_chars", "n_words", 10),
    QualityRule("short_words", "n_words", "word_chars", 1 / 3),
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_exclamations",
    "n_capital_words",
    "n_letterless_words",
    "n_echoed_words",
)

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

MAX_FALSE_REJECTION = 0.03
CONFIDENCE = 0.95
# Candidate cutoffs: from 64 times the rule limits down to 0.25 times, in steps of 9%.
CUTOFFS = tuple(2 ** (step / 8) for step in range(48, -17, -1))

# Broadcast up to this many labelled ids, so that calibration can skip computing metrics for unlabelled texts.
MAX_BROADCAST_LABELS = 4_000_000

CUTOFF_FIELDS = "stratum string, cutoff double, n_good bigint, n_good_rejected bigint, false_rejection_bound double"


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the ``measure_quality`` columns, the stratum's ``cutoff`` and a ``kept`` flag for each row.

    A document is kept unless it fails the base rules or its severity exceeds the cutoff. A stratum with too
    few labels to validate any cutoff gets a null one, and only the base rules apply to it. Null is treated as
    its own stratum. Null and empty texts fail the base rules. Every row is evaluated, regardless of its id.
    """
    metrics = measure_quality(docs, strata, rules)
    return _with_kept_flag(
        metrics, calibrate_cutoffs(metrics, labels, max_false_rejection, confidence)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, unchanged and including duplicates.

    No text is shuffled: one scan calibrates the cutoffs, and a second filters rows within their partitions.
    """
    metrics = measure_quality(_prefilter_labelled_docs(docs, labels), strata, rules)
    cutoffs = calibrate_cutoffs(metrics, labels, max_false_rejection, confidence)
    release_scratch_tables(metrics)
    return apply_cutoffs(docs, cutoffs, strata, rules)


def apply_cutoffs(
    docs: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return the rows that pass the base rules and their stratum's cutoff.

    ``cutoffs`` must come from ``calibrate_cutoffs``, for the same strata and rules.
    """
    metrics = _compute_metrics(docs, [F.struct("*").alias("doc")], strata, rules)
    return _with_kept_flag(metrics, cutoffs).filter("kept").select("doc.*")


def measure_quality(
    docs: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Compute and materialize quality metrics for each row.

    The columns are ``doc_id``, ``key``, ``stratum``, the counts, ``base_failed``, ``severity`` and ``worst_rule``.
    A text fails the base rules if it has fewer than 20 words or over 30% of its words are in repeated n-grams.
    """
    return materialize(_compute_metrics(docs, ["doc_id", row_key()], strata, rules))


def _compute_metrics(
    docs: DataFrame,
    passthrough_cols: list[Column | str],
    strata: Sequence[str],
    rules: Sequence[QualityRule],
) -> DataFrame:
    count_udf = make_text_udf(
        docs.sparkSession,
        lambda: count_signals,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    stratum = F.to_json(F.struct(*strata)).alias("stratum")
    with_counts = docs.select(
        *passthrough_cols, stratum, count_udf("text").alias("counts")
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    severities = (
        F.struct(
            (F.col(rule.count) / F.greatest(rule.per, F.lit(1)) / rule.limit).alias(
                "severity"
            ),
            F.lit(rule.name),
        )
        for rule in rules
    )
    worst = F.array_max(F.array(*severities)).cast(
        "struct<severity: double, rule: string>"
    )
    result_cols = {
        "base_failed": base_failed,
        "severity": worst["severity"],
        "worst_rule": worst["rule"],
    }
    counts = optimizer_barrier(
        *(F.col("counts")[name].alias(name) for name in COUNT_COLUMNS)
    )
    return with_counts.select("*", counts).drop("counts").withColumns(result_cols)


def _prefilter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled rows, or all rows if filtering would require shuffling the texts."""
    ids = resolve_binary_labels(labels, "quality").select("doc_id")
    return (
        docs.join(F.broadcast(ids), "doc_id", "left_semi")
        if ids.count() <= MAX_BROADCAST_LABELS
        else docs
    )


def _with_kept_flag(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    valid_cutoffs = cutoffs.filter("cutoff IS NOT NULL").select("stratum", "cutoff")
    (n_bytes,) = valid_cutoffs.agg(total_bytes("stratum")).first()
    joined = metrics.join(broadcast_if_small(valid_cutoffs, n_bytes), "stratum", "left")
    exceeds_cutoff = F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False))
    return joined.select(
        *metrics.columns,
        "cutoff",
        (~F.col("base_failed") & ~exceeds_cutoff).alias("kept"),
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return each labelled stratum's ``cutoff`` (or null), good-document counts and false rejection bound.

    With probability ``confidence``, no cutoff rejects more than ``max_false_rejection`` of the good texts in its
    stratum that pass the base rules, provided the labelled texts are a random sample of them. ``labels`` has
    columns ``doc_id`` and ``quality`` (1 for good). All labels are used; duplicate texts count once.
    """
    labelled = metrics.filter("NOT base_failed").join(
        resolve_binary_labels(labels, "quality"), "doc_id"
    )
    distinct_texts = labelled.groupBy("stratum", "key.text_hash", "severity").agg(
        F.max("label").alias("good")
    )
    # A text's grade is the number of cutoffs it passes; all stricter cutoffs reject it.
    grade = F.size(
        F.filter(F.lit(list(CUTOFFS)), lambda cutoff: F.col("severity") <= cutoff)
    )
    grade_counts = materialize(
        distinct_texts.groupBy("stratum", grade.alias("grade"), "good").count()
    )
    alpha = (1 - confidence) / max(1, grade_counts.select("stratum").distinct().count())

    def calibrate_stratum(histogram: pa.Table) -> pa.Table:
        grade, is_good, count = (
            histogram[name].to_numpy() for name in ("grade", "good", "count")
        )
        good_by_grade, bad_by_grade = (
            np.bincount(grade, count * mask, len(CUTOFFS) + 1)
            for mask in (is_good, ~is_good)
        )
        result = choose_cutoff(
            good_by_grade.astype(int),
            bad_by_grade.astype(int),
            max_false_rejection,
            alpha,
        )
        row = pa.Table.from_pylist(
            [{"stratum": histogram["stratum"][0].as_py(), **result._asdict()}]
        )
        return row.set_column(1, "cutoff", row["cutoff"].cast(pa.float64()))

    cutoffs = materialize(
        grade_counts.groupBy("stratum").applyInArrow(calibrate_stratum, CUTOFF_FIELDS)
    )
    release_scratch_tables(grade_counts)
    return cutoffs


class CutoffResult(NamedTuple):
    """A stratum's cutoff and its calibration statistics."""

    cutoff: float | None
    n_good: int
    n_good_rejected: int
    false_rejection_bound: float


def choose_cutoff(
    good: np.ndarray, bad: np.ndarray, max_false_rejection: float, error: float
) -> CutoffResult:
    """Choose the most accurate cutoff that passes the binomial test at significance level ``error``.

    ``good`` and ``bad`` count the texts first rejected by each of ``CUTOFFS``, with a final entry for texts
    that no cutoff rejects. Ties are broken by taking the middle cutoff.
    """
    n_good = int(good.sum())
    good_rejected = np.cumsum(good)[:-1].tolist()
    bad_rejected = np.cumsum(bad)[:-1].tolist()
    gains = []
    for n_good_rejected, n_bad_rejected in zip(good_rejected, bad_rejected):
        if binomial_cdf(n_good_rejected, n_good, max_false_rejection) > error:
            break
        gains.append(n_bad_rejected - n_good_rejected)
    if not gains:
        return CutoffResult(None, n_good, 0, 0.0)
    best_indices = np.flatnonzero(np.array(gains) == max(gains))
    index = best_indices[len(best_indices) // 2]
    return CutoffResult(
        CUTOFFS[index],
        n_good,
        good_rejected[index],
        clopper_pearson_upper_bound(good_rejected[index], n_good, error),
    )


def count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text. Blank lines are ignored, and duplicate lines must match exactly."""
    words = TokenizedTexts.of(texts)

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(zero_copy_only=False)[words.codes]

    lengths = expand_to_words(pc.utf8_length(words.distinct))
    consecutive_repeats = np.flatnonzero(
        (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    )
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_text]
        ),
        "n_repeat_words": words.count(_mark_repeated_words(words)),
        "n_lines": np.array([len(lines) for lines in lines_by_text]),
        "n_exclamations": pc.count_substring_regex(texts, "!").to_numpy(),
        "n_capital_words": words.count(
            expand_to_words(pc.utf8_is_upper(words.distinct)) & (lengths > 1)
        ),
        "n_letterless_words": words.count(
            ~expand_to_words(pc.match_substring_regex(words.distinct, r"\pL"))
        ),
        "n_echoed_words": words.count(consecutive_repeats),
    }


def _mark_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in any n-gram that repeats within its text, including the first occurrence."""
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW_WORDS)
    starts = np.flatnonzero(
        words.owners[: len(ngram_hashes)] == words.owners[REPEAT_WINDOW_WORDS - 1 :]
    )
    text_ngram_keys = extend_hashes(
        words.owners[starts].astype(np.uint64), ngram_hashes[starts]
    )
    _, inverse, counts = np.unique(
        text_ngram_keys, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[inverse] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
