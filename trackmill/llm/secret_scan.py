"""Detect credentials in text with three fixed regexes and a neural network that scores secret-like candidates.

The network is trained on labelled findings and calibrated on a held-out split.
Its decision threshold is tuned on a separate validation split to meet a target recall.
Scanning takes a single pass over the texts, with no shuffle.
"""

import re
from bisect import bisect_right
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm.calibration import binomial_cdf, fit_logistic, sigmoid
from trackmill.llm.char_cnn import CharCnn, Snippet
from trackmill.llm.corpus import bounded_sample
from trackmill.llm.tasks import make_text_udf


class BasePattern(NamedTuple):
    """A regex rule whose matches are always reported if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


BASE_PATTERNS = (
    BasePattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    BasePattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    BasePattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
MODEL_KIND = "model"
KINDS = (*(pattern.kind for pattern in BASE_PATTERNS), MODEL_KIND)

# Group 1 captures the candidate for the network to score: a password in a URL, an assigned value, a value after
# a credential keyword, or any long run of token characters.
CANDIDATE_PATTERNS = (
    r"://[^\s:/@]{1,64}:([^\s/@]{4,})@",
    r"""[:=] {0,8}["']?([^\s"',;:=/][^\s"',;]{5,})""",
    r"""(?i:bearer|basic|password|passphrase|token|key)(?: is)? ["']?([^\s"',;:=][^\s"',;]{5,})""",
    r"([\w+/-]{20,}(?:\.[\w+/-]{8,})*=*)",
)

MAX_TRAINING_ROWS = 20_000
MIN_RECALL = 0.98
CONFIDENCE = 0.95

SCAN_FIELDS = "n_candidates bigint, spans array<struct<kind: string, start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class SecretModel:
    """A network, a linear calibration of its logits, and the probability threshold for reporting a candidate."""

    network: CharCnn
    intercept: float
    slope: float
    threshold: float

    def probabilities(self, snippets: list[Snippet]) -> np.ndarray:
        return sigmoid(self.intercept + self.slope * self.network.logits(snippets))


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    confidence: float = CONFIDENCE,
    max_rows: int = MAX_TRAINING_ROWS,
) -> SecretModel:
    """Train on at most ``max_rows`` distinct rows of ``before``, ``value``, ``after`` and boolean ``is_secret``.

    Values are split 60/20/20 for training, calibration and threshold tuning. If there are no secrets, or too few
    to establish ``min_recall``, the model reports every candidate. Rows with a null value or label are dropped,
    and null context is treated as an empty string.
    """
    valid_findings = (
        findings.select(*Snippet._fields, "is_secret")
        .dropna(subset=["value", "is_secret"])
        .fillna("")
        .distinct()
    )
    sample = bounded_sample(valid_findings, valid_findings.columns, max_rows)
    rows = sample.withColumn("part", F.pmod(F.xxhash64("value"), 5)).toArrow()

    def get_split(*buckets: int) -> tuple[list[Snippet], np.ndarray]:
        split_rows = rows.filter(pc.field("part").isin(buckets))
        snippets = [
            Snippet(**row) for row in split_rows.select(Snippet._fields).to_pylist()
        ]
        return snippets, np.array(split_rows["is_secret"].to_pylist(), bool)

    network = CharCnn.fit(*get_split(0, 1, 2))
    snippets, labels = get_split(3)
    intercept, slope = fit_logistic(
        network.logits(snippets), labels, prior=np.array([0, 1])
    ).tolist()
    snippets, labels = get_split(4)
    secret_probabilities = sigmoid(intercept + slope * network.logits(snippets))[labels]
    return SecretModel(
        network,
        intercept,
        slope,
        choose_recall_threshold(secret_probabilities, min_recall, confidence),
    )


def choose_recall_threshold(
    probabilities: np.ndarray, min_recall: float, confidence: float
) -> float:
    """Return the highest threshold up to 0.5 that meets ``min_recall`` on known secrets (exact binomial test)."""
    n = len(probabilities)
    threshold_rank = bisect_right(
        range(n),
        1 - confidence,
        key=lambda n_missed: binomial_cdf(n_missed, n, 1 - min_recall),
    )
    return (
        min(0.5, float(np.sort(probabilities)[threshold_rank - 1]))
        if threshold_rank
        else 0.0
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_candidates`` scored, and ``spans`` sorted by start, then ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the model's ``probability``.
    Base patterns report their full leftmost non-overlapping matches. The model adds candidates that meet its
    threshold and are not already covered by another span. The secret values themselves are not returned.

    Null or empty text produces no spans. Every row is scanned, including those with null or duplicate ids.
    """
    scan_udf = make_text_udf(docs.sparkSession, lambda: Scanner(model), SCAN_FIELDS)
    return docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


class Candidate(NamedTuple):
    """The span of a potential secret and the snippet used as model input."""

    kind: str
    start: int
    end: int
    snippet: Snippet


class Scanner:
    """Applies the patterns and the model to a batch of texts."""

    def __init__(self, model: SecretModel):
        self.model = model

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        candidates_by_text = find_candidates(texts)
        probabilities = self.model.probabilities(
            [
                candidate.snippet
                for candidates in candidates_by_text
                for candidate in candidates
            ]
        )
        counts = [len(candidates) for candidates in candidates_by_text]
        spans = map(
            self._spans, candidates_by_text, np.split(probabilities, np.cumsum(counts))
        )
        return {"n_candidates": counts, "spans": list(spans)}

    def _spans(
        self, candidates: list[Candidate], probabilities: np.ndarray
    ) -> list[tuple]:
        spans, max_end = [], 0
        sorted_candidates = sorted(
            zip(candidates, probabilities.tolist()),
            key=lambda pair: (pair[0].start, -pair[0].end),
        )
        for (kind, start, end, _), probability in sorted_candidates:
            if kind != MODEL_KIND or (
                probability >= self.model.threshold and end > max_end
            ):
                spans.append((kind, start, end, probability))
                max_end = max(max_end, end)
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return the base pattern matches for each text, followed by its candidate pattern matches."""
    candidates_by_text: list[dict[tuple, Candidate]] = [{} for _ in range(len(texts))]
    model_patterns = (
        BasePattern(MODEL_KIND, pattern, 1, 0) for pattern in CANDIDATE_PATTERNS
    )
    for kind, pattern, group, min_length in (*BASE_PATTERNS, *model_patterns):
        # Prefilter with Arrow's regex engine, which rejects non-matching texts much faster than Python's.
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            text = texts[row_index].as_py()
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[group]) >= min_length:
                    span = match.span(group if kind == MODEL_KIND else 0)
                    candidates_by_text[row_index][kind, span] = Candidate(
                        kind, *span, Snippet.around(text, *match.span(group))
                    )
    return [list(candidates.values()) for candidates in candidates_by_text]
