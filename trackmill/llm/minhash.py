"""Shingle sets and MinHash LSH bands, using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing" (2017).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession

from trackmill.llm.tasks import make_text_udf
from trackmill.llm.words import TokenizedTexts, extend_hashes, window_hashes

N_BINS = 256
# Maximum probability that two texts exactly at the threshold share no bucket. It drops steeply as similarity rises.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def choose_band_width(threshold: float, n_bins: int = N_BINS) -> int:
    """Return the largest band width that satisfies ``MAX_FALSE_NEGATIVE_RATE``, to minimize false positives."""
    widths = range(1, n_bins + 1)
    return max(
        (
            w
            for w in widths
            if (1 - threshold**w) ** (n_bins // w) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def sketch(
    spark: SparkSession,
    text: str,
    shingle_words: int,
    bins_per_band: int,
    n_bins: int = N_BINS,
) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and LSH ``buckets``.

    There is one bucket per band. The fingerprint and buckets are null for a text with no words.
    """
    fields = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    return make_text_udf(
        spark, lambda: MinHasher(shingle_words, bins_per_band, n_bins), fields
    )(text)


def shingles(spark: SparkSession, text: str, shingle_words: int) -> Column:
    """Return a text's full shingle set as an array of 64-bit hashes."""

    def compute_shingles(texts: pa.Array) -> dict[str, list]:
        return {
            "shingles": [
                hashes.view(np.int64)
                for hashes in build_shingle_sets(texts, shingle_words)
            ]
        }

    return make_text_udf(spark, lambda: compute_shingles, "shingles array<bigint>")(
        text
    )["shingles"]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_words)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_words:
            yield window_hashes(word_hashes[start:end], end - start)
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


class MinHasher:
    """Splits the range of a single hash function into bins and keeps the minimum shingle hash in each.

    Densification fills an empty bin from the first non-empty bin in its random probe sequence. Each bin has its
    own sequence, which is the same for all texts.
    """

    def __init__(self, shingle_words: int, bins_per_band: int, n_bins: int = N_BINS):
        self.shingle_words = shingle_words
        self.bins_per_band = bins_per_band
        self.bins = np.arange(n_bins)
        self.bin_starts = np.array(
            [(index << 64) // n_bins for index in range(n_bins)], np.uint64
        )
        bin_pairs = (
            f"{source}:{target}".encode()
            for source in range(n_bins)
            for target in range(n_bins)
        )
        priorities = np.fromiter(
            map(xxhash.xxh3_64_intdigest, bin_pairs), np.uint64
        ).reshape(n_bins, n_bins)
        np.fill_diagonal(priorities, 0)
        self.lender_by_attempt = np.argsort(priorities, axis=0)
        self.attempt_by_lender = np.argsort(self.lender_by_attempt, axis=0).astype(
            np.min_scalar_type(n_bins - 1)
        )

    def signature(self, sorted_hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a sorted, non-empty set, with one hash per bin.

        Two sets match in a bin with probability equal to their Jaccard similarity.
        """
        bin_offsets = np.searchsorted(sorted_hashes, self.bin_starts)
        is_filled = bin_offsets < np.append(bin_offsets[1:], len(sorted_hashes))
        attempts = self.attempt_by_lender[is_filled].min(axis=0)
        return sorted_hashes[bin_offsets[self.lender_by_attempt[attempts, self.bins]]]

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        sets = list(build_shingle_sets(texts, self.shingle_words))
        empty_signature = np.zeros(len(self.bins), np.uint64)
        signatures = np.array(
            [
                self.signature(hashes) if len(hashes) else empty_signature
                for hashes in sets
            ]
        )
        n_bands = len(self.bins) // self.bins_per_band
        buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sets), 1))
        for row in range(self.bins_per_band):
            buckets = extend_hashes(
                buckets, signatures[:, row * n_bands : (row + 1) * n_bands]
            )
        return {
            "n_shingles": [len(hashes) for hashes in sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            "buckets": [
                bucket_ids if len(hashes) else None
                for hashes, bucket_ids in zip(sets, buckets.view(np.int64))
            ],
        }
