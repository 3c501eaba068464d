"""Vectorised word operations on batches of texts, avoiding per-word Python overhead."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CACHE_BYTES = 48 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = tokens.offsets.to_numpy()
        n_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - n_empty_before
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.owners, values, len(self.counts))

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a boolean mask or index array."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one more value."""
    # An odd multiplier from the SplitMix64 generator.
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed += values
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by the window's start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:n_windows]
    for shift in range(1, window_size):
        windows = extend_hashes(windows, hashes[shift : shift + n_windows])
    return windows


def group_values_by_text(
    text_indices: np.ndarray, values: pa.Array, n_texts: int
) -> pa.ListArray:
    """Group values into one list per text. The input must be sorted by text index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), values
    )


def find_words(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each distinct word's vocabulary index, or -1. The hash table is built on ``words``, the smaller side."""
    word_indices = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    matches = np.flatnonzero(word_indices >= 0)
    positions = np.full(len(words), -1)
    positions[word_indices[matches]] = matches
    return positions


class WordCache:
    """Caches the results of an expensive per-word function, using at most ``max_bytes`` plus one batch's words.

    When full, the cache evicts everything but the current batch, which already contains the frequent words.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self.compute = compute
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.values = compute(self.words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        distinct_words = distinct_words.cast(pa.string())
        positions = find_words(distinct_words, self.words)
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = len(self.words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        self.values = pa.concat_arrays([self.values, self.compute(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        values = self.values.take(positions)
        if self.words.nbytes + self.values.nbytes > self.max_bytes:
            self.words, self.values = distinct_words, values
        return values
