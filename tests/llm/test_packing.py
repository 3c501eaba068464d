"""Test that sequence packing includes every token exactly once with little padding."""

import base64
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from trackmill.llm import packing, queries
from trackmill.llm.corpus import get_tokenizer_path
from trackmill.llm.packing import (
    Encoder,
    Piece,
    assemble_sequences,
    pack_best_fit,
    merge_leftovers,
    pack_documents,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(
        Path(path).read_text(), by_word=True, word_breaks=queries.PACKING_WORD_BREAKS
    )


def encode_reference_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def sum_contiguous_lengths(pieces, group_col, offset_col):
    """Return the total length per group, asserting that its pieces are contiguous from offset 0."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def make_pieces(*lengths):
    return [
        Piece(n, 0, length, length, np.arange(length, dtype="<u4").tobytes())
        for n, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_query_packs_every_token_once_with_little_padding(spark, medium_dir, path):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    token_ids_by_doc = dict(zip(texts, encode_reference_ids(path, texts.values())))
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    sequence_lengths = sum_contiguous_lengths(pieces, "sequence_id", "offset")
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)
    assert sum(
        piece.start > 0 and piece.doc_tokens <= 4096 for piece in pieces
    ) < 0.08 * len(texts)


@given(
    st.lists(
        st.text()
        | st.sampled_from(
            [*" \n'.,ΣA\N{COMBINING ACUTE ACCENT}", "'s", "<|endoftext|>"]
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(encoder, parts):
    text = "".join(parts)
    (ids,) = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@given(
    st.lists(
        st.text(max_size=2)
        | st.sampled_from([*"07aSΣ'./=-，。語\u0301\u0338", "'s", "<|endoftext|>"])
    )
)
@settings(deadline=None, max_examples=1000)
def test_splitting_at_every_word_break_preserves_token_ids(encoder, parts):
    text = "".join(parts)
    with patch.object(packing, "ENCODE_BYTES", 1):
        (ids,) = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_embedded_base64_is_tokenized_in_small_chunks(encoder):
    text = f"see data:image/png;base64,{base64.b64encode(random.Random(0).randbytes(200_000)).decode()} above"
    with patch.object(
        encoder, "tokenizer", Mock(wraps=encoder.tokenizer)
    ) as tokenizer_spy:
        (ids,) = encoder.encode(pa.array([text]))
    assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert (
        max(len("".join(call.args[0])) for call in tokenizer_spy.encode.call_args_list)
        < 2 * packing.ENCODE_BYTES
    )


def test_assigns_pieces_by_best_fit_and_emits_fullest_window():
    windows = list(
        pack_best_fit(make_pieces(6, 7, 2, 5, 23), size=10, n_open=2, max_free=10)
    )
    assert get_piece_lengths(windows) == [[7, 2], [10], [10], [6, 3], [5]]
    assert [window.leftover for window in windows] == [False, False, False, True, True]
    assert get_piece_lengths(
        pack_best_fit(make_pieces(7, 6), size=10, n_open=1, max_free=2)
    ) == [[7, 3], [3]]


@given(st.lists(st.integers(1, 40)), st.integers(1, 4))
@settings(deadline=None)
def test_preserves_all_tokens_and_buffers_only_open_windows(lengths, n_open):
    n_tokens_read = 0

    def track_reads(pieces):
        nonlocal n_tokens_read
        for piece in pieces:
            assert (
                n_tokens_read - sum(map(sum, get_piece_lengths(windows))) <= 16 * n_open
            )
            n_tokens_read += piece.length
            yield piece

    windows = []
    windows.extend(
        pack_best_fit(
            track_reads(make_pieces(*lengths)), size=16, n_open=n_open, max_free=1
        )
    )
    closed_windows = [window for window in windows if not window.leftover]
    merged_windows = merge_leftovers(
        [piece for window in windows if window.leftover for piece in window.pieces], 16
    )
    assert all(
        15 <= sum(sizes) <= 16 for sizes in get_piece_lengths(closed_windows)
    ) and all(0 < sum(sizes) <= 16 for sizes in get_piece_lengths(merged_windows))
    assert sum(window.free for window in merged_windows) < 16
    pieces = sorted(
        piece for window in closed_windows + merged_windows for piece in window.pieces
    )
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        piece.ids for piece in make_pieces(*lengths)
    )


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_documents_round_trip_through_sequences(spark, name, by_word):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(60))]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts))
    ).repartition(10)
    pieces = pack_documents(
        docs,
        get_tokenizer_path(name),
        end_id=2,
        sequence_tokens=128,
        open_windows=3,
        by_word=by_word,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 7, sequence_tokens=128).collect()
    }
    unpacked_ids = defaultdict(bytes)
    for piece in sorted(pieces.collect()):
        unpacked_ids[piece.doc_id] += sequences[piece.sequence_id].ids[
            4 * piece.offset :
        ][: 4 * piece.length]
    assert list(unpacked_ids.values()) == [
        ids.tobytes() for ids in encode_reference_ids(get_tokenizer_path(name), texts)
    ]
    for row in sequences.values():
        n_padding = 0 if row.n_tokens.bit_count() == 1 else 128 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * n_padding


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    pieces = queries.build_training_pieces(
        create_documents_df(spark, [(None, "a b"), (1, "a"), (1, "a")])
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (None, 3): 1,
        (1, 2): 2,
    }
    assert list(sum_contiguous_lengths(pieces, "sequence_id", "offset").values()) == [7]
