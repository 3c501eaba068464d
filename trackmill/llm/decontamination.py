"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: ASCII letters are lowercased, and words (runs of
ASCII letters, digits and non-ASCII characters) are delimited by single spaces. The automaton contains every
sliding window of benchmark words, so one scan of a text finds all matches without shuffling the text.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.corpus import (
    optimizer_barrier,
    nest_with_key,
    lower_ascii,
    merge_ranges,
)
from trackmill.llm.tasks import make_text_udf, sanitise_text
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

WINDOW_WORDS = 10
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# An automaton uses about 50 bytes of worker memory per byte of window text.
MAX_WINDOW_BYTES = 8 << 20

MATCH_FIELDS = """n_words bigint, item_ids array<string>,
    spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"""

_NORMALISATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``item_ids`` (sorted strings) and ``spans`` per row.

    ``benchmark`` must have an ``item_id`` and the text columns listed in ``fields``, such as a question and an
    answer. A field shorter than ``window_words`` forms a single window. A word is a hit if any matched window
    covers it. Each span is a run of hits, with ``start`` and ``end`` as code point offsets into the original text.

    If the windows total more than ``max_window_bytes``, they are sharded across several automata with one scan
    each, which does not affect the result. Null and empty texts have no words in either input. Item ids are
    deduplicated, and items with a null id produce hits but are not listed. Each row is evaluated independently.
    """
    matches_df = _with_matches(docs, benchmark, fields, window_words, max_window_bytes)
    spans = F.col("found.spans")
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches_df.select(
        "doc.doc_id", "found.n_words", n_hit.alias("n_hit"), "found.item_ids", spans
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, unchanged. Null and empty texts are kept."""
    matches_df = _with_matches(docs, benchmark, fields, window_words, max_window_bytes)
    return matches_df.filter(F.size("found.spans") == 0).select("doc.*")


class WindowMatcher:
    """Aho-Corasick matcher built from a table of ``window`` and ``item_id`` pairs."""

    def __init__(self, windows: pa.Table):
        ids_by_window = defaultdict(set)
        for window, item_id in zip(
            windows["window"].to_pylist(), windows["item_id"].to_pylist()
        ):
            ids_by_window[_normalise(window.encode())].add(item_id)
        self.items = [ids - {None} for ids in ids_by_window.values()]
        self.widths = np.array([window.count(" ") - 1 for window in ids_by_window])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(ids_by_window):
            self.automaton.add_word(window, window_id)
        self.automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> dict[str, tuple]:
        n_words, item_ids, spans = zip(
            *map(self._scan, texts.cast(pa.binary()).to_pylist())
        )
        return {"n_words": n_words, "item_ids": item_ids, "spans": spans}

    def _scan(self, text: bytes) -> tuple[int, list[str], list[tuple]]:
        normalised = _normalise(text)
        n_words = normalised.count(" ") - 1
        matches = np.fromiter(
            chain.from_iterable(self.automaton.iter(normalised) if self.items else ()),
            np.int64,
        )
        if not len(matches):
            return n_words, [], []
        end_offsets, window_ids = matches.reshape(-1, 2).T
        space_offsets = np.flatnonzero(
            np.frombuffer(normalised.encode("latin-1"), np.uint8) == ord(" ")
        )
        ends = np.searchsorted(space_offsets, end_offsets)
        n_starts, n_ends = (
            np.bincount(idx, minlength=n_words + 1)
            for idx in (ends - self.widths[window_ids], ends)
        )
        first_words, end_words = _find_true_runs(np.cumsum(n_starts - n_ends) > 0)
        word_starts, word_ends = _find_true_runs(_build_word_mask(text))
        spans = np.column_stack(
            [first_words, end_words, word_starts[first_words], word_ends[end_words - 1]]
        )
        item_ids = sorted(
            set().union(*(self.items[window_id] for window_id in np.unique(window_ids)))
        )
        return n_words, item_ids, list(map(tuple, spans.tolist()))


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _build_word_mask(text: bytes) -> np.ndarray:
    """Return a boolean mask marking the code points of a UTF-8 text that belong to a word."""
    normalised = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8)
    is_continuation_byte = normalised >> 6 == 0b10
    return normalised[~is_continuation_byte] != ord(" ")


def _normalise(text: bytes) -> str:
    """Normalise text to words surrounded by single spaces, decoded as one character per byte."""
    padded = b" " + text.translate(_NORMALISATION_TABLE) + b" "
    while b"  " in padded:
        padded = padded.replace(b"  ", b" ")
    return padded.decode("latin-1")


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    max_window_bytes: int,
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its benchmark matches in ``found``."""
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, fields, window_words),
        n_bytes=F.sum(F.octet_length("window")),
    )
    n_shards = max(1, math.ceil((metrics["n_bytes"] or 0) / max_window_bytes))

    def scan_shard(shard_id: int) -> DataFrame:
        shard_df = windows.filter(
            F.pmod(F.xxhash64("window", "item_id"), n_shards) == shard_id
        )
        broadcast_windows = docs.sparkSession.sparkContext.broadcast(shard_df.toArrow())
        match_udf = make_text_udf(
            docs.sparkSession,
            lambda: WindowMatcher(broadcast_windows.value),
            MATCH_FIELDS,
        )
        return nest_with_key(docs).withColumn("found", match_udf("doc.text"))

    matches_df = scan_shard(0)
    extra_dfs = [
        materialize(scan_shard(i).filter("size(found.spans) > 0").drop("doc"))
        for i in range(1, n_shards)
    ]
    release_scratch_tables(windows)
    return (
        _merge_matches(matches_df, reduce(DataFrame.union, extra_dfs))
        if extra_dfs
        else matches_df
    )


def _merge_matches(matches_df: DataFrame, extra_df: DataFrame) -> DataFrame:
    """Merge the first shard's matches with those from the remaining shards."""
    grouped_df = extra_df.groupBy("key").agg(F.collect_set("found").alias("others"))
    all_matches = F.array_append(F.coalesce("others", F.array()), F.col("found"))
    spans = F.flatten(all_matches["spans"])

    def with_offsets(run: Column) -> Column:
        run_spans = F.filter(
            spans,
            lambda span: span["first_word"].between(run["first_word"], run["end_word"]),
        )
        return run.withField("start", F.array_min(run_spans["start"])).withField(
            "end", F.array_max(run_spans["end"])
        )

    merged = F.struct(
        "found.n_words",
        F.sort_array(F.array_distinct(F.flatten(all_matches["item_ids"]))).alias(
            "item_ids"
        ),
        F.transform(merge_ranges(spans, "first_word", "end_word"), with_offsets).alias(
            "spans"
        ),
    )
    return matches_df.join(grouped_df, "key", "left").select(
        "doc", merged.alias("found")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Split the benchmark fields into sliding word windows and return distinct (``window``, ``item_id``) pairs."""
    words = F.col("words")
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    tokens = F.regexp_extract_all(lower_ascii(sanitise_text()), F.lit(WORD_PATTERN), 0)
    items = texts.select("item_id", optimizer_barrier(tokens.alias("words"))).filter(
        F.size(words) > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
    )
    return items.select(F.explode(windows).alias("window"), "item_id").distinct()
