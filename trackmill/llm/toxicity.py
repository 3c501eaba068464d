"""Score text for toxicity using fuzzy lexicon matching and the context of each hit.

Hits are down-weighted when quoted, in reported speech or negated, and up-weighted when addressed to the reader.
The score is a logistic function of total hit weight and hit density. Labelled documents are used to extend the
lexicon with terms and stems in any language and to refit the coefficients. Scoring is one scan with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm import minhash
from trackmill.llm.calibration import fit_logistic
from trackmill.llm.corpus import resolve_binary_labels, bounded_sample
from trackmill.llm.lexicon import WILDCARD_SUFFIX, MAX_TERM_LENGTH, Lexicon
from trackmill.llm.tasks import make_text_udf, sanitise_text
from trackmill.llm.words import WordCache, TokenizedTexts, group_values_by_text
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Seed lexicon of common English insults, for corpora without labels.
INSULTS = (
    "asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot imbecile jackass loser lowlife moron "
    "nitwit pathetic scum scumbag stupid worthless"
).split()

CONTEXT_WORDS = 8
# Regexes for context cues, matched against a lower-cased word including its punctuation.
CONTEXT_PATTERNS = {
    "opens": r"^\pP*[\"'“„‘«]",
    "closes": r"[\"'”“’»]\pP*$",
    "reports": r"^\PL*(said|says|wrote|quoted?|called|word|term|slur|insult|sagte|schrieb|dit|écrit|dijo)\PL*$",
    "denies": r"^\PL*(not|never|\pL+n['’]t)\PL*$",
    "addresses": r"^\PL*(you|your|you['’]re|yourself|bist|vous|toi|eres)\PL*$",
}
# Weight multiplier for each context type, and the maximum number of words by which the cue may precede the hit.
QUOTED_WEIGHT = 0.2
CONTEXT_MODIFIERS = {"reports": (0.4, 5), "denies": (0.5, 2), "addresses": (1.5, 4)}

MAX_TRAINING_ROWS = 50_000
MAX_TERMS = 20_000
N_FOLDS = 3
STEM_LENGTHS = range(4, 9)
# To be learnt, a term must reach both this log-likelihood ratio against the base rate and this share of toxic uses.
MIN_SIGNIFICANCE_SCORE = 9.0
MIN_TOXIC_SHARE = 0.7

WORD_PATTERN = r"([\pL\pN]+)"
HIT_FIELDS = "n_words bigint, evidence double, n_quoted bigint, hits array<string>"


@dataclass(frozen=True)
class ToxicityModel:
    """``Lexicon`` term weights and logistic coefficients (intercept, total hit weight, hit density)."""

    terms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, 1.0)
    )
    coefficients: tuple[float, float, float] = (-4.0, 3.0, 2.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, verbatim ``hits`` and quoted hit count ``n_quoted``.

    The score depends only on the text. Null or empty text scores the same as any other text with no hits.
    """
    intercept, *slopes = model.coefficients
    logit = sum(
        (slope * feature for slope, feature in zip(slopes, _build_feature_columns())),
        F.lit(intercept),
    )
    return _with_hits(docs, "doc_id", model.terms).select(
        "doc_id", (1 / (1 + F.exp(-logit))).alias("score"), "hits", "n_quoted"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Extend ``base_model`` by training on at most ``max_rows`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null means unlabelled). Rows are deduplicated by id, and exact
    and near-duplicate texts count once. The coefficients are fitted on out-of-fold hits to avoid label leakage.
    With no labels, the result equals ``base_model``.
    """
    examples = _sample_training_examples(docs, labels, max_rows)
    *fold_lexicons, terms = _learn_lexicons(examples, base_model.terms)
    fold_hits = (
        _with_hits(examples.filter(F.col("fold") == fold), "label", lexicon)
        for fold, lexicon in enumerate(fold_lexicons)
    )
    *features, targets = (
        reduce(DataFrame.union, fold_hits)
        .select(*_build_feature_columns(), "label")
        .toArrow()
        .columns
    )
    release_scratch_tables(examples)
    coefficients = fit_logistic(
        np.column_stack(features), targets.to_numpy(), np.array(base_model.coefficients)
    )
    return replace(base_model, terms=terms, coefficients=tuple(coefficients.tolist()))


class LexiconMatcher:
    """Finds lexicon terms in texts and weights each hit by its context."""

    def __init__(self, terms: Mapping[str, float]):
        self.lexicon = Lexicon(terms)
        self.describe = WordCache(self._describe)

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = TokenizedTexts.of(texts)
        word_features = self.describe(words.distinct)
        weights, cues = (
            word_features.field(name).to_numpy()[words.codes]
            for name in ("weight", "cues")
        )
        hits = np.flatnonzero(weights)
        text_indices = words.owners[hits]

        def distance_to(cue: str, direction: int) -> np.ndarray:
            """Return each hit's word distance to the nearest ``cue`` in its text, or ``CONTEXT_WORDS + 1`` if none."""
            window = hits[:, None] + direction * np.arange(CONTEXT_WORDS + 1)
            clipped_window = window.clip(
                words.offsets[text_indices, None],
                words.offsets[text_indices + 1, None] - 1,
            )
            has_cue = cues[clipped_window] >> list(CONTEXT_PATTERNS).index(cue) & 1
            return np.where(
                has_cue.any(axis=1), has_cue.argmax(axis=1), CONTEXT_WORDS + 1
            )

        prev_open_distance = distance_to("opens", -1)
        prev_close_distance = distance_to("closes", -1)
        quote_already_closed = (0 < prev_close_distance) & (
            prev_close_distance <= prev_open_distance
        )
        is_quoted = (
            np.maximum(prev_open_distance, distance_to("closes", 1)) <= CONTEXT_WORDS
        ) & ~quote_already_closed
        hit_weights = weights[hits] * np.where(is_quoted, QUOTED_WEIGHT, 1)
        for cue, (multiplier, max_distance) in CONTEXT_MODIFIERS.items():
            hit_weights *= np.where(distance_to(cue, -1) <= max_distance, multiplier, 1)
        return {
            "n_words": words.counts,
            "evidence": np.bincount(text_indices, hit_weights, len(texts)),
            "n_quoted": words.count(hits[is_quoted]),
            "hits": group_values_by_text(
                text_indices, words.distinct.take(words.codes[hits]), len(texts)
            ),
        }

    def _describe(self, words: pa.Array) -> pa.StructArray:
        """Return each word's maximum term weight across its parts (e.g. ``half-idiot,``) and its cue bitmask."""
        lowercased = pc.utf8_lower(words)
        parts = TokenizedTexts.of(
            pc.replace_substring_regex(lowercased, r"[^\pL\pN]+", " ")
        )
        weights = np.zeros(len(words), np.float32)
        np.maximum.at(
            weights,
            parts.owners,
            self.lexicon.weigh(parts.distinct).astype(np.float32)[parts.codes],
        )
        cue_matches = [
            pc.match_substring_regex(lowercased, pattern).to_numpy(zero_copy_only=False)
            for pattern in CONTEXT_PATTERNS.values()
        ]
        cues = np.packbits(cue_matches, axis=0, bitorder="little")[0]
        return pa.StructArray.from_arrays([weights, cues], ["weight", "cues"])


def _with_hits(
    docs: DataFrame, passthrough_column: str, terms: Mapping[str, float]
) -> DataFrame:
    match_udf = make_text_udf(
        docs.sparkSession, lambda: LexiconMatcher(terms), HIT_FIELDS
    )
    return docs.select(passthrough_column, match_udf("text").alias("found")).select(
        passthrough_column, "found.*"
    )


def _build_feature_columns() -> list[Column]:
    # Add 20 to the word count to smooth the density of very short texts.
    return [
        F.log1p("evidence").alias("total"),
        F.log1p(F.expr("100 * evidence / (n_words + 20)")).alias("density"),
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deduplicated training sample with ``text``, ``label`` and ``fold`` columns.

    Without deduplication, a heavily duplicated toxic text would make all of its words look toxic.
    Every table broadcast here has at most a few rows per sampled id.
    """
    sample = bounded_sample(
        resolve_binary_labels(labels, "toxic"), ["doc_id"], max_rows
    )
    texts = docs.select("doc_id", sanitise_text()).join(F.broadcast(sample), "doc_id")
    buckets = minhash.sketch(
        docs.sparkSession, "text", shingle_words=3, bins_per_band=4, n_bins=48
    )["buckets"]
    dedup_columns = {
        "draw": F.xxhash64("doc_id", "text"),
        "bands": buckets,
        "row": F.monotonically_increasing_id(),
    }
    materialized = materialize(texts.withColumns(dedup_columns))
    first_row_per_id = materialized.groupBy("doc_id").agg(
        F.min(F.struct("draw", "row"))["row"].alias("row")
    )
    unique_docs = materialized.join(
        F.broadcast(first_row_per_id.select("row")), "row", "left_semi"
    )
    bucket_members = unique_docs.select("draw", F.explode("bands").alias("bucket"))
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.min("draw").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = (
        bucket_members.join(F.broadcast(shared_buckets), "bucket")
        .filter("draw != first")
        .select("draw")
        .distinct()
    )
    deduplicated = unique_docs.join(F.broadcast(duplicates), "draw", "left_anti")
    examples = materialize(
        deduplicated.select(
            "text", "label", F.pmod(F.xxhash64("text"), N_FOLDS).alias("fold")
        )
    )
    release_scratch_tables(materialized)
    return examples


def _learn_lexicons(
    examples: DataFrame, seed_terms: Mapping[str, float]
) -> list[dict[str, float]]:
    """Return one lexicon per fold, trained with that fold held out, followed by one trained on all folds."""
    splits = range(N_FOLDS + 1)
    doc_terms = examples.withColumn(
        "term",
        F.explode(
            F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN)))
        ),
    )
    count_filters = {f"all_{split}": F.col("fold") != split for split in splits}
    count_filters |= {
        f"toxic_{split}": (F.col("fold") != split) & F.col("label") for split in splits
    }
    term_counts = doc_terms.groupBy("term").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_filters.items()
        )
    )
    word_counts, totals = materialize_with_metrics(
        term_counts.filter(F.length("term") <= MAX_TERM_LENGTH),
        **{name: F.sum(name) for name in count_filters},
    )
    candidates = word_counts.unionByName(
        _find_candidate_stems(word_counts, list(count_filters))
    )

    def compute_weight(split: int) -> Column:
        n_toxic = F.col(f"toxic_{split}")
        n_total = F.col(f"all_{split}")
        base_rate = ((totals[f"toxic_{split}"] or 0) + 1) / (
            (totals[f"all_{split}"] or 0) + 2
        )
        toxic_share = (n_toxic + base_rate) / (n_total + 1)
        log_likelihood_ratio = n_toxic * F.log(toxic_share / base_rate) + (
            n_total - n_toxic
        ) * F.log((1 - toxic_share) / (1 - base_rate))
        return F.when(
            (toxic_share >= max(MIN_TOXIC_SHARE, base_rate))
            & (log_likelihood_ratio >= MIN_SIGNIFICANCE_SCORE),
            toxic_share,
        )

    def collect_top_terms(df: DataFrame, weights: list[Column]) -> list:
        weighted_terms = df.withColumn("values", F.array(*weights)).filter(
            F.exists("values", F.isnotnull)
        )
        return (
            weighted_terms.orderBy(F.desc(f"all_{N_FOLDS}"), "term")
            .select("term", "values")
            .take(MAX_TERMS)
        )

    toxic_terms = collect_top_terms(
        candidates, [compute_weight(split) for split in splits]
    )
    all_terms = dict.fromkeys([*seed_terms, *(term for term, _ in toxic_terms)], 1.0)

    def make_matcher():
        lexicon = Lexicon(all_terms)
        return lambda terms: {"weight": lexicon.weigh(terms)}

    matches_lexicon = (
        make_text_udf(examples.sparkSession, make_matcher, "weight double")("term")[
            "weight"
        ]
        > 0
    )
    benign_weights = [
        F.when(2 * F.col(f"toxic_{split}") < F.col(f"all_{split}"), 0.0)
        for split in splits
    ]
    benign_terms = collect_top_terms(
        word_counts.filter(matches_lexicon), benign_weights
    )
    release_scratch_tables(word_counts)

    def get_split_weights(rows: list, split: int) -> dict[str, float]:
        return {
            term: weights[split] for term, weights in rows if weights[split] is not None
        }

    return [
        get_split_weights(benign_terms, split)
        | dict(seed_terms)
        | get_split_weights(toxic_terms, split)
        for split in splits
    ]


def _find_candidate_stems(
    word_counts: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Return the prefixes at which mostly toxic words branch, with counts summed over all words with that prefix.

    A non-branching prefix adds nothing over a longer one and overgeneralises, e.g. ``path*`` from "pathetic".
    """
    exploded = word_counts.withColumn("n", F.explode(F.lit(list(STEM_LENGTHS)))).filter(
        "length(term) >= n"
    )
    next_char = F.expr(
        f"IF(2 * toxic_{N_FOLDS} > all_{N_FOLDS}, ascii(substring(term, n + 1, 1)), NULL)"
    )
    stems = exploded.groupBy(
        F.concat(F.left("term", "n"), F.lit(WILDCARD_SUFFIX)).alias("term")
    ).agg(
        (F.min(next_char) < F.max(next_char)).alias("branches"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    return stems.filter("branches").drop("branches")
