"""Compute word probabilities under a unigram subword model, marginalised over all segmentations.

A word's lattice has a node at every byte boundary and an edge for every matching piece. The forward
algorithm sums over all paths in log space (Kudo, "Subword Regularization", 2018). It is vectorised across the
words in a block, one byte position per step. Words longer than a block are processed in overlapping chunks,
carrying the boundary sums from one chunk to the next, so memory does not grow with word length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from trackmill.llm.tasks import iter_chunk_slices
from trackmill.llm.trie import Trie

WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
END_OF_TEXT = 0
BLOCK_BYTES = 64 << 10
# Zipf-Mandelbrot offset used to convert ranks to probabilities.
RANK_OFFSET = 2.7


@dataclass(frozen=True)
class PieceModel:
    """Unigram model of UTF-8 pieces and their normalised natural log probabilities. A space marks a word start.

    The first piece is the empty end-of-text marker. Every byte is also a piece, so any text can be scored.
    """

    pieces: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are already log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        vocabulary = SentencePieceProcessor(model_file=path)
        special_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_unused,
            vocabulary.is_byte,
        )
        ids = [
            i
            for i in range(vocabulary.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([vocabulary.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + 1 + RANK_OFFSET
            )
        pieces = (
            vocabulary.id_to_piece(i).replace(WORD_START, " ").encode() for i in ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> Self:
        """Build a model by normalising log scores. End-of-text and missing bytes default to the minimum score."""
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        all_scores = dict.fromkeys(required_pieces, min(scores.values())) | scores
        weights = np.array(list(all_scores.values()))
        return cls(list(all_scores), weights - np.logaddexp.reduce(weights))


class Edges(NamedTuple):
    """Lattice edges for a block of words, with nodes numbered consecutively across words."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    first_node: np.ndarray
    last_node: np.ndarray


class Lattice:
    """Scores words with a ``PieceModel``, keeping edges in memory for about ``block_bytes`` of input at a time."""

    def __init__(self, model: PieceModel, block_bytes: int = BLOCK_BYTES):
        self.log_probs = model.log_probs
        self.block_bytes = block_bytes
        self.overlap = max(map(len, model.pieces)) - 1
        self.trie = Trie(model.pieces)
        self.piece_at = np.zeros(len(self.trie), np.int64)
        self.piece_at[self.trie.ends] = np.arange(len(model.pieces))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log probability of each word, including its leading space."""
        likelihoods = np.zeros(len(words))
        for indices, edges in self._blocks(words):
            likelihoods[indices] = self._forward(edges)[edges.last_node]
        for index, text in self._long_words(words):
            likelihoods[index] = self._sums_between_stretches(text)[-1][-1]
        return likelihoods

    def expected_pieces(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting the words by ``counts``."""
        expected = np.zeros(len(self.log_probs))
        for indices, edges in self._blocks(words):
            alpha = self._forward(edges)
            posterior = np.exp(
                self._through(edges, alpha, self._backward(edges))
                - alpha[edges.last_node][edges.word]
            )
            expected += np.bincount(
                edges.piece, posterior * counts[indices][edges.word], len(expected)
            )
        for index, text in self._long_words(words):
            expected += counts[index] * self._expected_in_long_word(text)
        return expected

    def _sums_between_stretches(self, text: np.ndarray) -> list[np.ndarray]:
        """Return the forward sums for each chunk's initial nodes, followed by those for the word's final nodes."""
        alphas = [np.zeros(1)]
        for start in range(0, len(text), self.block_bytes):
            alphas.append(
                self._forward(self._stretch(text, start), alphas[-1])[
                    -self.overlap - 1 :
                ].copy()
            )
        return alphas

    def _expected_in_long_word(self, text: np.ndarray) -> np.ndarray:
        *initial_alphas, final_alpha = self._sums_between_stretches(text)
        expected = np.zeros(len(self.log_probs))
        boundary_beta = np.zeros(1)
        for chunk_index, initial_alpha in reversed(list(enumerate(initial_alphas))):
            edges = self._stretch(text, chunk_index * self.block_bytes)
            beta = self._backward(edges, boundary_beta)
            posterior = np.exp(
                self._through(edges, self._forward(edges, initial_alpha), beta)
                - final_alpha[-1]
            )
            expected += np.bincount(edges.piece, posterior, len(expected))
            boundary_beta = beta[: len(initial_alpha)]
        return expected

    def _through(self, edges: Edges, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths through each edge."""
        return alpha[edges.source] + self.log_probs[edges.piece] + beta[edges.target]

    def _forward(
        self, edges: Edges, initial_alpha: Sequence[float] = (0,)
    ) -> np.ndarray:
        """Return the log of the total probability of all paths from the start of the word to each node."""
        alpha = np.full(edges.last_node[-1] + 1, -np.inf)
        alpha[edges.first_node] = 0
        alpha[: len(initial_alpha)] = initial_alpha
        return self._sum_paths(
            edges, edges.source, edges.target, edges.first_node, alpha
        )

    def _backward(self, edges: Edges, final_beta: Sequence[float] = (0,)) -> np.ndarray:
        """Return the log of the total probability of all paths from each node to the end of the word."""
        beta = np.full(edges.last_node[-1] + 1, -np.inf)
        beta[edges.last_node] = 0
        beta[-len(final_beta) :] = final_beta
        return self._sum_paths(edges, edges.target, edges.source, edges.last_node, beta)

    def _sum_paths(
        self,
        edges: Edges,
        tails: np.ndarray,
        heads: np.ndarray,
        origins: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Propagate ``totals`` along the edges in order of distance from each word's origin node."""
        distance = np.abs(tails - origins[edges.word])
        order = np.argsort(
            distance.astype(np.min_scalar_type(distance.max())), kind="stable"
        )
        for step in np.split(order, np.flatnonzero(np.diff(distance[order])) + 1):
            # A word's edges from the same node have distinct heads, so this assignment never overwrites a sum.
            incoming = totals[tails[step]] + self.log_probs[edges.piece[step]]
            totals[heads[step]] = np.logaddexp(totals[heads[step]], incoming)
        return totals

    def _blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, Edges]]:
        """Yield word indices and lattice edges block by block, skipping words longer than a block."""
        lengths = pc.binary_length(words).to_numpy() + 1
        indices = np.flatnonzero(lengths <= self.block_bytes)
        short_words = words.take(indices).cast(pa.binary())
        for block in (
            iter_chunk_slices(short_words, self.block_bytes) if len(short_words) else ()
        ):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([block.start, block.stop], short_words), b" "
            )
            text = np.frombuffer(b" " + joined[0].as_py(), np.uint8)
            yield indices[block], self._edges(text, lengths[indices[block]])

    def _long_words(self, words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and bytes of each word longer than a block."""
        for index in np.flatnonzero(
            pc.binary_length(words).to_numpy() + 1 > self.block_bytes
        ).tolist():
            yield index, np.frombuffer(
                b" " + words[index].as_buffer().to_pybytes(), np.uint8
            )

    def _stretch(self, text: np.ndarray, start: int) -> Edges:
        """Build the edges of a long word that end in the chunk at ``start``, including those that begin before it."""
        overlap = min(start, self.overlap)
        chunk = text[start - overlap : start + self.block_bytes]
        *edge_arrays, first_node, last_node = edges = self._edges(
            chunk, np.array([len(chunk)])
        )
        return Edges(
            *(values[edges.target > overlap] for values in edge_arrays),
            first_node,
            last_node
        )

    def _edges(self, text: np.ndarray, lengths: np.ndarray) -> Edges:
        """Build lattice edges for concatenated words by traversing the trie from every byte offset at once."""
        word_ids = np.arange(len(lengths))
        ends = np.cumsum(lengths)
        byte_to_word = np.repeat(word_ids, lengths)
        remaining_bytes = ends[byte_to_word] - np.arange(len(text))
        start = np.arange(len(text))
        node = np.zeros(len(text), np.int64)
        matches = []
        for length in count(1):
            node = self.trie.step(node, text[start + length - 1])
            is_terminal = self.piece_at[node] != END_OF_TEXT
            matches.append(
                (
                    start[is_terminal],
                    start[is_terminal] + length,
                    self.piece_at[node[is_terminal]],
                )
            )
            is_active = (node != 0) & (remaining_bytes[start] > length)
            start, node = start[is_active], node[is_active]
            if not len(start):
                break
        first_byte, end_byte, piece = map(np.concatenate, zip(*matches))
        word = byte_to_word[first_byte]
        return Edges(
            first_byte + word,
            end_byte + word,
            piece,
            word,
            ends - lengths + word_ids,
            ends + word_ids,
        )
