"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each task tokenizes its own documents and keeps a fixed number of windows open, so neither texts nor token ids
are shuffled. Only leftover windows, those still open when a task ends, are shuffled and merged across a few tasks.
Token ids are stored as little-endian unsigned 32-bit integers in binary columns.
"""

import math
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from trackmill.llm.tasks import (
    WorkerResource,
    iter_chunk_slices,
    ship_package,
    iter_text_chunks,
    sanitise_text,
)
from trackmill.llm.words import WordCache, TokenizedTexts
from trackmill.sources.storage import materialize

SEQUENCE_TOKENS = 4096
MAX_OPEN_WINDOWS = 32
MAX_PADDING = 0.01

TOKEN_ID_DTYPE = np.dtype("<u4")
# The leftovers of this many tasks are merged together, which bounds the size of a merge.
TASKS_PER_MERGE = 8
# A sequence id is the partition id followed by this many bits. The highest of these bits flags merged leftovers.
SERIAL_BITS = 33
WINDOWS_PER_BATCH = 256
# Limits the input per tokenizer call, since the tokenizer needs over 100 times the input size in memory.
ENCODE_BYTES = 32 << 10

PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary()), ("leftover", pa.bool_())]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: float = MAX_PADDING,
    by_word: bool = False,
    word_breaks: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. ``start`` is the piece's token offset in the
    document, and ``offset`` is its token offset in the sequence. A document is split only if it is longer than a
    sequence, if a window's padding fraction would otherwise exceed ``max_padding``, or to fill gaps when merging
    leftovers. Sequence ids are unique but not consecutive, and which documents share one depends on partitioning.

    ``tokenizer_path`` is a ``tokenizers`` library file and only needs to exist on the driver. Set ``by_word``
    for a tokenizer that drops whitespace: each word is then tokenized once and cached, which gives the same ids
    several times faster. In that mode, ``word_breaks`` is a regex matching positions inside a word that no
    token spans. A very long word, such as an embedded file, is split at those positions and tokenized in segments.

    A null or empty text is encoded as just ``end_id``. Every row is packed, even with a null or duplicate id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    encoder = WorkerResource(
        lambda: Encoder(tokenizer_json.value, by_word, word_breaks)
    )
    eos_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                encoder.value.encode(batch["text"]),
                strict=True,
            ):
                yield Piece(
                    doc_id, 0, len(ids) + 1, len(ids) + 1, ids.tobytes() + eos_bytes
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            tokenize_documents(batches),
            sequence_tokens,
            open_windows,
            int(max_padding * sequence_tokens),
        )
        return _to_record_batches(
            windows, TaskContext.get().partitionId() << SERIAL_BITS
        )

    def repack_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        pieces = [Piece(**row) for row in rows.select(Piece._fields).to_pylist()]
        first_id = key[0].as_py() << SERIAL_BITS | 1 << SERIAL_BITS - 1
        return pa.Table.from_batches(
            _to_record_batches(merge_leftovers(pieces, sequence_tokens), first_id),
            PIECE_SCHEMA,
        )

    schema = from_arrow_schema(PIECE_SCHEMA)
    packed = materialize(
        docs.select("doc_id", sanitise_text()).mapInArrow(pack_partition, schema)
    )
    merge_group = F.floor(F.shiftright("sequence_id", SERIAL_BITS) / TASKS_PER_MERGE)
    merged = (
        packed.where("leftover")
        .withColumn("merge", merge_group)
        .groupBy("merge")
        .applyInArrow(repack_group, schema)
    )
    return packed.where("NOT leftover").union(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, per-piece ``doc_ids`` and ``offsets``, and ``ids``.

    Token ids are padded to ``sequence_tokens``, unless the length is a power of two, which can be batched unpadded.
    """
    parts = F.col("parts")
    n_tokens = F.col("n_tokens")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "parts"
        ),
    )
    ids = F.aggregate(parts["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        sequence_tokens
    )
    padded = F.rpad(
        ids,
        (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
        padded.alias("ids"),
    )


class Encoder:
    """Wraps a tokenizer to encode each text as an array of token ids, without truncation or padding."""

    def __init__(
        self, tokenizer_json: str, by_word: bool, word_breaks: str | None = None
    ):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.word_breaks = re.compile(word_breaks) if word_breaks else None
        self.cache = WordCache(self._encode_words) if by_word else None

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(texts):
            if self.cache:
                words = TokenizedTexts.of(chunk)
                ids_by_word = self.cache(words.distinct).take(words.codes)
                ids = ids_by_word.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
                yield from (
                    ids[start:end]
                    for start, end in pairwise(
                        ids_by_word.offsets.to_numpy()[words.offsets]
                    )
                )
            else:
                yield from map(self._encode_text, chunk.to_pylist())

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded_chunks = []
        for chunk in iter_chunk_slices(words, ENCODE_BYTES):
            chunk_words = words[chunk].to_numpy(zero_copy_only=False).tolist()
            extra_segments = []
            if chunk_words:
                # Only the last word of a chunk can exceed the chunk size.
                chunk_words[-1], *extra_segments = self._stretches(chunk_words[-1])
            encoding = self.tokenizer.encode(
                chunk_words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.concatenate(
                [
                    np.array(encoding.ids, TOKEN_ID_DTYPE),
                    *map(self._encode_text, extra_segments),
                ]
            )
            word_offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(chunk_words))
            )
            encoded_chunks.append(
                pa.ListArray.from_arrays(np.append(word_offsets, len(ids)), ids)
            )
        return pa.concat_arrays(encoded_chunks)

    def _stretches(self, word: str) -> Iterator[str]:
        start = 0
        while self.word_breaks and (
            boundary := self.word_breaks.search(word, start + ENCODE_BYTES)
        ):
            yield word[start : boundary.start()]
            start = boundary.start()
        yield word[start:]


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> Self:
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return self._replace(start=self.start + start, length=end - start, ids=ids)


@dataclass
class Window:
    """A sequence being packed. ``leftover`` is true if it was still open when its task ran out of documents."""

    free: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def fill(self, piece: Piece) -> Piece | None:
        """Append as much of the piece as fits and return the remainder, if any."""
        n_added = min(piece.length, self.free)
        self.pieces.append(piece if n_added == piece.length else piece.part(0, n_added))
        self.free -= n_added
        return piece.part(n_added, piece.length) if n_added < piece.length else None


_FREE_SPACE_KEY = attrgetter("free")


def pack_best_fit(
    documents: Iterable[Piece], size: int, n_open: int, max_free: int
) -> Iterator[Window]:
    """Place each piece in the best-fitting open window, emitting the fullest window when none has room.

    A window with more than ``max_free`` free slots is filled from the start of the piece before being emitted.
    Leftover windows are emitted last.
    """
    windows = [Window(size) for _ in range(n_open)]
    for piece in chain.from_iterable(
        _split_document(document, size) for document in documents
    ):
        if piece.length == size:
            yield Window(0, [piece])
            continue
        if piece.length > windows[-1].free:
            fullest = windows.pop(0)
            if fullest.free > max_free:
                piece = fullest.fill(piece)
            yield fullest
            windows.append(Window(size))
        best_fit = windows.pop(bisect_left(windows, piece.length, key=_FREE_SPACE_KEY))
        best_fit.fill(piece)
        insort(windows, best_fit, key=_FREE_SPACE_KEY)
    yield from (
        Window(window.free, window.pieces, leftover=window.free > 0)
        for window in windows
        if window.pieces
    )


def merge_leftovers(pieces: list[Piece], size: int) -> list[Window]:
    """Repack pieces into the fewest windows using best-fit decreasing, splitting any piece that does not fit."""
    windows = [
        Window(size)
        for _ in range(math.ceil(sum(piece.length for piece in pieces) / size))
    ]
    for piece in sorted(
        pieces,
        key=lambda piece: (-piece.length, piece.doc_id or 0, piece.start, piece.ids),
    ):
        while piece:
            window = windows.pop(
                min(
                    bisect_left(windows, piece.length, key=_FREE_SPACE_KEY),
                    len(windows) - 1,
                )
            )
            piece = window.fill(piece)
            insort(windows, window, key=_FREE_SPACE_KEY)
    return windows


def _split_document(document: Piece, size: int) -> Iterable[Piece]:
    if document.length <= size:
        return (document,)
    return (
        document.part(start, min(start + size, document.length))
        for start in range(0, document.length, size)
    )


def _to_record_batches(
    windows: Iterable[Window], first_id: int
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(enumerate(windows, first_id), WINDOWS_PER_BATCH):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for doc_id, start, length, doc_tokens, ids in window.pieces:
                rows.append(
                    (
                        doc_id,
                        start,
                        length,
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids,
                        window.leftover,
                    )
                )
                offset += length
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=PIECE_SCHEMA
        )
