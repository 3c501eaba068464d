"""A small character-level CNN that classifies a value from its characters and surrounding context.

Character embeddings pass through a convolution and ReLU. The activations are max-pooled before, within and
after the value, mean-pooled within the value, and fed to a single logistic output.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np

from trackmill.llm.calibration import sigmoid

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 32, 48, 8
SNIPPET_SLICES = (
    slice(0, BEFORE_CHARS),
    slice(BEFORE_CHARS, -AFTER_CHARS),
    slice(-AFTER_CHARS, None),
)
VALUE_SLICE = SNIPPET_SLICES[1]

# ASCII vocabulary, with 0 for padding and "?" for non-ASCII. Value and context characters use separate IDs.
N_SYMBOLS = 2 * 128
EMBEDDING_SIZE = 16
FILTER_WIDTH = 5
N_FILTERS = 32

EPOCHS, BATCH_ROWS, LEARNING_RATE = 6, 64, 0.01


class Snippet(NamedTuple):
    """A value with its left and right context."""

    before: str
    value: str
    after: str

    @classmethod
    def around(cls, text: str, start: int, end: int) -> Self:
        return cls(
            text[max(start - BEFORE_CHARS, 0) : start],
            text[start:end],
            text[end : end + AFTER_CHARS],
        )

    def rows(self) -> list[bytes]:
        """Encode the snippet as fixed-width input rows. Long values are chunked into rows with the same context."""
        before = (
            self.before[-BEFORE_CHARS:]
            .lower()
            .rjust(BEFORE_CHARS, "\0")[-BEFORE_CHARS:]
        )
        after = self.after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(self.value) - VALUE_CHARS, 0)
        chunks = (
            self.value[start : start + VALUE_CHARS]
            for start in (*range(0, last_start, VALUE_CHARS), last_start)
        )
        return [
            (before + chunk.ljust(VALUE_CHARS, "\0") + after).encode("ascii", "replace")
            for chunk in chunks
        ]


class ForwardCache(NamedTuple):
    """Forward pass results cached for backpropagation."""

    windows: np.ndarray
    responses: np.ndarray
    value_share: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class CharCnn:
    """A character-level CNN classifier and its weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> Self:
        """Initialise random weights, with embeddings clustered by character class (digit, lowercase, uppercase)."""
        characters = [chr(symbol % 128) for symbol in range(N_SYMBOLS)]
        char_classes = np.array(
            [c.isdigit() + 2 * c.islower() + 3 * c.isupper() for c in characters]
        )
        char_classes += 4 * (np.arange(N_SYMBOLS) // 128)
        noise_std = np.where(np.arange(N_SYMBOLS) < 128, 0.7, 0.3)[:, None]
        weights = (
            rng.normal(0, 0.7, (8, EMBEDDING_SIZE))[char_classes]
            + rng.normal(0, noise_std, (N_SYMBOLS, EMBEDDING_SIZE)),
            rng.normal(0, 0.1, (FILTER_WIDTH * EMBEDDING_SIZE, N_FILTERS)),
            np.zeros(N_FILTERS),
            rng.normal(0, 0.05, (len(SNIPPET_SLICES) + 1) * N_FILTERS),
            np.zeros(1),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @classmethod
    def fit(cls, snippets: list[Snippet], labels: np.ndarray, seed: int = 0) -> Self:
        """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        model = cls.random(rng)
        rows = [snippet.rows() for snippet in snippets]
        symbols = to_symbol_matrix(row for snippet_rows in rows for row in snippet_rows)
        targets = np.repeat(labels, list(map(len, rows)))
        order = np.concatenate([rng.permutation(len(targets)) for _ in range(EPOCHS)])
        moments = [
            np.zeros((2, *weights.shape), np.float32)
            for weights in vars(model).values()
        ]
        for step, start in enumerate(range(0, len(order), BATCH_ROWS), 1):
            batch = order[start : start + BATCH_ROWS]
            gradients = model.gradients(symbols[batch], targets[batch])
            step_size = (
                LEARNING_RATE
                * (1 - start / len(order))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                vars(model).values(), gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def logits(self, snippets: list[Snippet]) -> np.ndarray:
        """Return each snippet's uncalibrated logit, taking the maximum over its rows."""
        max_logits = np.full(len(snippets), -np.inf)
        indexed_rows = (
            (index, row)
            for index, snippet in enumerate(snippets)
            for row in snippet.rows()
        )
        for batch in batched(indexed_rows, BATCH_ROWS):
            indices, rows = zip(*batch)
            np.maximum.at(
                max_logits, list(indices), self.forward(to_symbol_matrix(rows)).logits
            )
        return max_logits

    def forward(self, symbols: np.ndarray) -> ForwardCache:
        seq_len = symbols.shape[1]
        padding = FILTER_WIDTH // 2
        embedded = np.pad(self.embedding[symbols], ((0, 0), (padding, padding), (0, 0)))
        windows = np.concatenate(
            [embedded[:, shift : shift + seq_len] for shift in range(FILTER_WIDTH)],
            axis=2,
        )
        activations = np.maximum(windows @ self.filters + self.filter_bias, 0)
        value_mask = (symbols[:, VALUE_SLICE, None] != 128).astype(activations.dtype)
        mean_pool_weights = value_mask / np.maximum(
            value_mask.sum(axis=1, keepdims=True), 1
        )
        max_pools = [activations[:, region].max(axis=1) for region in SNIPPET_SLICES]
        pooled = np.hstack(
            [*max_pools, (activations[:, VALUE_SLICE] * mean_pool_weights).sum(axis=1)]
        )
        return ForwardCache(
            windows,
            activations,
            mean_pool_weights,
            pooled,
            pooled @ self.output + self.output_bias,
        )

    def gradients(self, symbols: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each weight array."""
        windows, activations, mean_pool_weights, pooled, logits = self.forward(symbols)
        n_rows, seq_len = symbols.shape
        d_logits = (sigmoid(logits) - targets.astype(logits.dtype)) / n_rows
        *d_max_pools, d_mean_pool = np.split(
            d_logits[:, None, None] * self.output, len(SNIPPET_SLICES) + 1, axis=2
        )
        d_activations = np.zeros_like(activations)
        for region, d_max_pool in zip(SNIPPET_SLICES, d_max_pools):
            np.put_along_axis(
                d_activations[:, region],
                activations[:, region].argmax(axis=1, keepdims=True),
                d_max_pool,
                axis=1,
            )
        d_activations[:, VALUE_SLICE] += d_mean_pool * mean_pool_weights
        d_activations *= activations > 0
        d_embedded = np.zeros(
            (n_rows, seq_len + FILTER_WIDTH - 1, EMBEDDING_SIZE), activations.dtype
        )
        for shift, d_window in enumerate(
            np.split(d_activations @ self.filters.T, FILTER_WIDTH, axis=2)
        ):
            d_embedded[:, shift : shift + seq_len] += d_window
        d_embedded_flat = d_embedded[:, FILTER_WIDTH // 2 :][:, :seq_len].reshape(
            -1, EMBEDDING_SIZE
        )
        return [
            np.column_stack(
                [
                    np.bincount(symbols.ravel(), column, N_SYMBOLS)
                    for column in d_embedded_flat.T
                ]
            ),
            windows.reshape(n_rows * seq_len, -1).T
            @ d_activations.reshape(n_rows * seq_len, -1),
            d_activations.sum(axis=(0, 1)),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        ]


def to_symbol_matrix(rows: Iterable[bytes]) -> np.ndarray:
    """Convert encoded snippet rows to a matrix of symbol IDs."""
    symbols = (
        np.frombuffer(b"".join(rows), np.uint8)
        .reshape(-1, BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS)
        .copy()
    )
    symbols[:, VALUE_SLICE] += 128
    return symbols
