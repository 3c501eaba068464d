"""Tests for secret scanning. All credentials in this file are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows
from trackmill.llm import queries
from trackmill.llm.char_cnn import CharCnn, Snippet, to_symbol_matrix
from trackmill.llm.secret_scan import (
    fit_secret_model,
    choose_recall_threshold,
    scan_secrets,
)
from trackmill.sources.tables import create_small_table

FINDING_SCHEMA = "before string, value string, after string, is_secret boolean"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def generate_findings(n, seed):
    """Yield labelled findings: hex values separable only by context, and bare values only by their characters."""
    rng = random.Random(seed)
    for _ in range(n):
        words = prose(rng.random(), 8).split()
        prefix, value, is_secret = rng.choice(
            [
                ("auth: ", rng.randbytes(16).hex().upper(), True),
                ("commit: ", rng.randbytes(16).hex().upper(), False),
                (
                    "",
                    "".join(
                        rng.choices(
                            string.ascii_letters + string.digits, k=rng.randint(24, 70)
                        )
                    ),
                    True,
                ),
                ("", "-".join(words[:5]), False),
            ]
        )
        yield f"{' '.join(words)} {prefix}", value, f" {words[0]}", is_secret


def build_expected_base_report(doc_id, text):
    text = text or ""
    matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind, hits in matches.items() for match in hits),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_findings(2500, seed=1),
        (None, "lone", None, False),
        ("", None, "", True),
        ("", "unlabelled", "", None),
    ]
    return fit_secret_model(create_small_table(spark, rows, FINDING_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn(
        *(weights.astype(float) for weights in vars(CharCnn.random(rng)).values())
    )
    symbols = to_symbol_matrix(
        Snippet(*finding[:3]).rows()[0] for finding in generate_findings(4, seed=0)
    )
    targets = np.array([1, 0, 1, 0])

    def compute_loss():
        logits = network.forward(symbols).logits
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for weights, gradient in zip(
        vars(network).values(), network.gradients(symbols, targets)
    ):
        perturbation = 1e-8 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_detects_held_out_secrets_with_calibrated_probabilities(model):
    findings = list(generate_findings(1000, seed=2))
    probabilities = model.probabilities([Snippet(*finding[:3]) for finding in findings])
    is_secret = np.array([finding[3] for finding in findings])
    is_flagged = probabilities >= model.threshold
    assert (
        is_flagged[is_secret].mean() >= 0.98 and is_flagged[~is_secret].mean() <= 0.02
    )
    assert np.mean((probabilities - is_secret) ** 2) < 0.01


def test_threshold_meets_recall_guarantee():
    rng = np.random.default_rng(0)
    # With uniformly distributed probabilities, the threshold equals the false negative rate.
    thresholds = np.array(
        [choose_recall_threshold(rng.random(400), 0.9, 0.95) for _ in range(1000)]
    )
    assert 0.01 < np.mean(thresholds > 0.1) <= 0.06
    assert choose_recall_threshold(np.ones(10), 0.9, 0.95) == 0


def test_scan_adds_model_spans_and_preserves_base_spans(spark, model):
    upper_hex = "9F3A" * 8
    lower_hex = "0c7e" * 8
    token = "Zq8Lw2Xv9Tn4Rb7Yc1Kd6Hf3Jg5Ms0Pa"
    text = f"\U0001f3b8 auth: {upper_hex} {prose(1, 9)} commit: {upper_hex} then {prose(2, 9)} {token} or token = '{lower_hex}' "
    text += (
        f"{prose(3, 9)} ripo-dase-molu-tavike-nubo {prose(4, 9)} commit: {lower_hex}"
    )
    spans = scan_secrets(create_documents_df(spark, [(1, text)]), model).first().spans
    expected = [
        ("model", upper_hex),
        ("model", token),
        ("assign", f"token = '{lower_hex}"),
        ("hex", lower_hex),
        ("hex", lower_hex),
    ]
    assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_report_matches_reference_regexes_without_training_data(spark, medium_dir):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "abc",
        "é",
    ]
    parts += ["ABCD1234"] * 3 + ["0123456789ab"] * 4
    fuzzed_texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    rows = [
        *read_table_rows(medium_dir, "documents", "doc_id", "text"),
        *enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts]),
    ]
    rows.append((None, "f" * 9000))
    empty_findings_df = create_small_table(spark, [], FINDING_SCHEMA)
    report = queries.build_secret_report(
        with_conflicting_columns(create_documents_df(spark, rows)), empty_findings_df
    )
    expected = [build_expected_base_report(*row) for row in rows]
    assert_rows(report.select(report.columns[:5]), expected)
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
