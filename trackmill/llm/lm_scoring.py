"""Score the likelihood of each document under a subword model and a unigram word model.

The subword score is the marginal over all segmentations. No piece spans two words, so it is a sum over words,
and each worker scores a distinct word once.

The word model needs every word's exact count. Counts of frequent words are broadcast, which keeps hot keys
out of every shuffle. Counts of rare words are joined, so the vocabulary can be of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.kernels import coalesce_batches
from trackmill.llm.lattice import END_OF_TEXT, Lattice, PieceModel
from trackmill.llm.tasks import (
    WorkerResource,
    ship_package,
    iter_text_chunks,
    make_text_udf,
    sanitise_text,
)
from trackmill.llm.words import (
    WordCache,
    TokenizedTexts,
    find_words,
    group_values_by_text,
)
from trackmill.sources.storage import materialize

MAX_BROADCAST_BYTES = 16 << 20
COUNTS_PER_MERGE = 1_000_000
# Prior strength when adapting a vocabulary: its existing probabilities count as this many observed pieces.
PRIOR_PIECES = 100_000

SCORED_FIELDS = """n_tokens bigint, n_known bigint, gain double, log_likelihood double,
    rare array<struct<word: string, uses: bigint>>"""


class WordCounts(NamedTuple):
    """A materialized ``table`` of ``word`` and ``count``, with totals. The empty string is the end-of-text token.

    ``common`` holds the words at or above a count threshold chosen to fit the broadcast size limit.
    """

    table: DataFrame
    common: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int


def count_words(
    docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> WordCounts:
    """Count words across all texts, splitting on ASCII whitespace and lowercasing ASCII letters."""
    ship_package(docs.sparkSession)
    partial_counts = docs.select(sanitise_text()).mapInArrow(
        _compute_partial_counts, "word string, count bigint"
    )
    table = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    magnitude = F.length(F.bin("count")).alias("magnitude")
    buckets = table.groupBy(magnitude).agg(
        F.sum(F.octet_length("word") + 12).alias("n_bytes"),
        F.expr("sum(IF(word = '', count, 0)) AS n_texts"),
        F.sum("count").alias("n_tokens"),
        F.count("*").alias("n_distinct"),
    )
    # Safe to collect: there is at most one row per bit length of a count.
    buckets = sorted(buckets.collect(), reverse=True)
    cumulative_bytes = accumulate(bucket.n_bytes for bucket in buckets)
    cutoff_bits = next(
        (
            bucket.magnitude
            for bucket, size in zip(buckets, cumulative_bytes)
            if size > max_broadcast_bytes
        ),
        0,
    )
    common = table.filter(F.col("count") >= 1 << cutoff_bits).toArrow().combine_chunks()
    return WordCounts(
        table,
        common,
        *(sum(bucket[name] for bucket in buckets) for name in WordCounts._fields[2:]),
    )


def adapt_pieces(
    model: PieceModel, counts: WordCounts, prior_pieces: float = PRIOR_PIECES
) -> PieceModel:
    """Adapt piece probabilities to a corpus with one EM step over all its words. The vocabulary is unchanged."""
    lattice = WorkerResource(lambda: Lattice(model))

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.pieces))
        for batch in batches:
            piece_counts += lattice.value.expected_pieces(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = counts.table.filter("word != ''").mapInArrow(
        compute_expected_counts, "piece bigint, uses double"
    )
    expected_counts = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_counts = prior_pieces * np.exp(model.log_probs)
    piece_counts[expected_counts["piece"].to_numpy()] += expected_counts[
        "uses"
    ].to_numpy()
    piece_counts[END_OF_TEXT] += counts.n_texts
    return replace(model, log_probs=np.log(piece_counts / piece_counts.sum()))


def score_documents(
    docs: DataFrame, model: PieceModel, counts: WordCounts
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    A text's tokens are its words plus an end-of-text token. ``score`` is their total log10 probability under the
    subword model, and ``perplexity`` is per token. ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))), where
    c is the token's count, N the total token count and V the vocabulary size. A token is known if c > 0.

    A null or empty text has only the end-of-text token. Every row is scored, even with a null or duplicate id.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast((model, counts.common))
    score_udf = make_text_udf(
        docs.sparkSession, lambda: Scorer(*broadcast_state.value), SCORED_FIELDS
    )
    scored = docs.select("doc_id", score_udf("text").alias("scored")).select(
        "doc_id", "scored.*"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare_word_scores = (
        scored.select("row", F.inline("rare"))
        .join(counts.table, "word")
        .groupBy("row")
        .agg(
            F.sum("uses").alias("rare_known"),
            F.expr("sum(uses * log10(2 * count + 1)) AS rare_gain"),
        )
    )
    n_tokens = F.col("n_tokens")
    # The formula above is log10(2c + 1) - log10(2N + V + 1), and the first term is 0 for an unknown token.
    gain = (
        F.col("gain") + F.zeroifnull("rare_gain") + math.log10(2 * counts.n_texts + 1)
    )
    log_likelihood = F.col("log_likelihood") + float(model.log_probs[END_OF_TEXT])
    return scored.join(rare_word_scores, "row", "left").select(
        "doc_id",
        n_tokens,
        (F.col("n_known") + F.zeroifnull("rare_known") + int(counts.n_texts > 0)).alias(
            "n_known"
        ),
        (
            gain - n_tokens * math.log10(2 * counts.n_tokens + counts.n_distinct + 1)
        ).alias("base_score"),
        (log_likelihood / math.log(10)).alias("score"),
        F.exp(-log_likelihood / n_tokens).alias("perplexity"),
    )


class Scorer:
    """Scores a batch of texts and lists the words that are missing from the broadcast counts."""

    def __init__(self, model: PieceModel, common: pa.Table):
        self.lattice = Lattice(model)
        self.common_words = common["word"].combine_chunks().cast(pa.string())
        self.common_counts = np.append(common["count"].to_numpy(), 0)
        self.describe = WordCache(self._describe)

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        counts, log_likelihoods = (
            values.to_numpy() for values in self.describe(words.distinct).flatten()
        )
        is_rare = (counts == 0)[words.codes]
        pairs, pair_counts = np.unique(
            words.owners[is_rare] << 32 | words.codes[is_rare], return_counts=True
        )
        rare_words = pa.StructArray.from_arrays(
            [words.distinct.take(pairs & 0xFFFFFFFF), pair_counts], ["word", "uses"]
        )
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - words.count(is_rare),
            "gain": words.total(np.log10(2 * counts + 1)[words.codes]),
            "log_likelihood": words.total(log_likelihoods[words.codes]),
            "rare": group_values_by_text(pairs >> 32, rare_words, len(texts)),
        }

    def _describe(self, words: pa.Array) -> pa.StructArray:
        counts = self.common_counts[find_words(words, self.common_words)]
        return pa.StructArray.from_arrays(
            [counts, self.lattice.log_likelihoods(words)], ["count", "log_likelihood"]
        )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_chunk_words(texts: pa.Array) -> pa.RecordBatch:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        vocabulary = pa.concat_arrays(
            [words.distinct, pa.array([""], words.distinct.type)]
        )
        return pa.record_batch(
            {
                "word": vocabulary,
                "count": np.append(np.bincount(words.codes), len(texts)),
            }
        )

    chunk_counts = (
        count_chunk_words(chunk)
        for batch in batches
        for chunk in iter_text_chunks(batch["text"])
    )
    for merged_batch in coalesce_batches(chunk_counts, COUNTS_PER_MERGE):
        encoded = merged_batch["word"].dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), merged_batch["count"].to_numpy()
        ).astype(np.int64)
        yield pa.record_batch({"word": encoded.dictionary, "count": totals})
