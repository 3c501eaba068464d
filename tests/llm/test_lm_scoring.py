"""Test likelihood scoring against exhaustive segmentation and exact word counts."""

import math
import statistics
import struct
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    prose,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows
from trackmill.llm import queries
from trackmill.llm.corpus import get_tokenizer_path
from trackmill.llm.lattice import Lattice, PieceModel
from trackmill.llm.lm_scoring import adapt_pieces, count_words, score_documents

PIECES = [" ", "a", "b", " a", "ab", "ba", " ab", "aba", "é", "aé", "b a"]
TOY_MODEL = PieceModel.from_scores(
    {piece.encode(): -1 - n / 3 for n, piece in enumerate(PIECES)}
)


def enumerate_segmentations(text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if text[:end] in TOY_MODEL.pieces:
            yield from (
                (TOY_MODEL.pieces.index(text[:end]), *rest)
                for rest in enumerate_segmentations(text[end:])
            )


def compute_base_scores(rows, training_texts):
    def tokenize(text):
        return [*words_of(lower_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), math.fsum(
            math.log10((c + 0.5) / smoothed_total) for c in token_counts
        )


@pytest.fixture(scope="module")
def vocabulary():
    return PieceModel.from_sentencepiece(get_tokenizer_path(queries.SCORING_VOCABULARY))


@given(
    st.lists(st.text("abéz", min_size=1, max_size=7), min_size=1, max_size=4),
    st.sampled_from([1, 2, 3, 5, 8, 100]),
)
@settings(deadline=None, max_examples=300)
def test_forward_backward_matches_brute_force_for_any_block_size(words, block_bytes):
    likelihoods = []
    expected_counts = np.zeros(len(TOY_MODEL.pieces))
    for count, word in enumerate(words, 1):
        path_probs = {
            path: math.exp(TOY_MODEL.log_probs[list(path)].sum())
            for path in enumerate_segmentations(f" {word}".encode())
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            np.add.at(expected_counts, list(path), count * prob / likelihoods[-1])
    lattice = Lattice(TOY_MODEL, block_bytes)
    assert lattice.log_likelihoods(pa.array(words)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_pieces(
        pa.array(words), np.arange(len(words)) + 1
    ) == pytest.approx(expected_counts)


def test_query_matches_exact_counts_and_scores_low_quality_text_lower(
    spark, medium_dir
):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    result = queries.likelihood_scores(spark, medium_dir)
    expected = compute_base_scores(
        rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    assert_rows(result.select("doc_id", "n_tokens", "n_known", "base_score"), expected)
    scored_rows = result.collect()
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    quality_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    low_quality_scores, high_quality_scores = (
        [
            r.score / r.n_tokens
            for r in scored_rows
            if r.held_out and quality_labels.get(r.doc_id) == q
        ]
        for q in (0, 1)
    )
    assert (
        statistics.mean(low_quality_scores) < statistics.mean(high_quality_scores) < 0
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 200, 1 << 20])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    spark, vocabulary, max_broadcast_bytes
):
    training_texts = [*EDGE_CASE_TEXTS[:-1], "The the THE one w1", "the one two"]
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "unseen the two two"), (3, "one")]
    counts = count_words(
        create_documents_df(spark, enumerate(training_texts)), max_broadcast_bytes
    )
    assert (
        sum(len(word.encode()) + 12 for word in counts.common["word"].to_pylist())
        <= max_broadcast_bytes
    )
    scored_df = score_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), vocabulary, counts
    )
    assert_rows(
        scored_df.drop("score", "perplexity"), compute_base_scores(rows, training_texts)
    )
    lattice = Lattice(vocabulary)
    eos_log_prob = vocabulary.log_probs[0]
    word_log_probs = (
        (i, lattice.log_likelihoods(pa.array(words_of(lower_ascii(text)), pa.string())))
        for i, text in rows
    )
    assert_rows(
        scored_df.select("doc_id", "score"),
        [
            (i, float(log_probs.sum() + eos_log_prob) / math.log(10))
            for i, log_probs in word_log_probs
        ],
    )


def test_adapted_model_is_normalized_and_improves_held_out_likelihood(
    spark, vocabulary
):
    adapted_model = adapt_pieces(
        vocabulary,
        count_words(
            create_documents_df(spark, ((n, prose(n, 400)) for n in range(50)))
        ),
    )
    assert adapted_model.pieces == vocabulary.pieces
    assert (
        np.exp(vocabulary.log_probs).sum()
        == pytest.approx(1)
        == np.exp(adapted_model.log_probs).sum()
    )
    held_out_words = pa.array(prose(1000).split())
    assert (
        Lattice(adapted_model).log_likelihoods(held_out_words).sum()
        > Lattice(vocabulary).log_likelihoods(held_out_words).sum()
    )


def test_scores_documents_with_empty_training_set(spark, vocabulary):
    counts = count_words(create_documents_df(spark, []))
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b")]),
        adapt_pieces(vocabulary, counts),
        counts,
    )
    assert_rows(
        scored_df.drop("score", "perplexity"), compute_base_scores([(1, "a b")], [])
    )


def test_peak_memory_is_nearly_independent_of_word_length():
    lattice = Lattice(TOY_MODEL, block_bytes=1000)
    peak_bytes = []
    for word in ("ab" * 1000, "ab" * 10_000):
        tracemalloc.start()
        piece_counts = lattice.expected_pieces(pa.array([word]), np.ones(1))
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert piece_counts @ list(map(len, TOY_MODEL.pieces)) == pytest.approx(
            len(word) + 1
        )
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_unigram_vocabulary_scores_are_used_directly(tmp_path):
    def serialize_piece(piece, score, piece_type):
        """Serialize a piece as a SentencePiece protobuf entry. Type 1 is NORMAL and type 2 is UNKNOWN."""
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    # Synthetic test vocabulary.
    scores = {"▁": -1.5, "a": -2.25, "b": -3.0, "▁a": -2.5, "ab": -3.75}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(piece, score, 1) for piece, score in scores.items())
    )
    lattice = Lattice(PieceModel.from_sentencepiece(str(path)))
    # The EOS token and the 253 remaining bytes are added to the vocabulary with the minimum score.
    normalizer = sum(map(math.exp, scores.values())) + 254 * math.exp(-3.75)
    segmentations = (("▁", "a", "b"), ("▁a", "b"), ("▁", "ab"))
    expected = sum(
        math.prod(math.exp(scores[piece]) / normalizer for piece in pieces)
        for pieces in segmentations
    )
    assert lattice.log_likelihoods(pa.array(["ab"])).tolist() == pytest.approx(
        [math.log(expected)]
    )
