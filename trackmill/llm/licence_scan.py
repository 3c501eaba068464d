"""Detect licence notices by sentence matching (German, Manabe and Inoue, ASE 2010).

Each sentence is normalised and mapped to the ids of the patterns it matches. Ordered rules then match
sequences of those ids. Uses only built-in SQL functions, in a single scan with no shuffle.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.llm.corpus import optimizer_barrier
from trackmill.llm.licence_rules import (
    CATEGORIES,
    NEGATED_GRANT_PATTERN,
    FALLBACK_RULE,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT_PATTERN,
    LicenceRule,
)

# Split on terminal punctuation (except "v.") and on lines that are blank or contain only comment markers.
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;%-]*\n"
# (pattern, replacement) pairs, applied in order to a lowercased sentence.
NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"(?<=gpl-?v?\d(?:\.\d)?)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^a-z0-9.]+", " "),
    (r"(?<=gpl)v?(?=\d)| (?:version|v) ?(?=\d)", " "),
)


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, distinct ``licences``, their most restrictive ``category`` and all ``sentence_ids`` per row.

    Both arrays are in order of appearance. Unrecognised sentences are skipped, so a notice need not be
    contiguous. A grant of an unrecognised licence is reported as ``Unknown``.

    Texts without a notice, including null and empty ones, get empty arrays and a null category. Every row is
    scanned, even if its id is null or duplicated.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))

    lowercase_df = docs.select(
        "doc_id", optimizer_barrier(F.lower("text").alias("text"))
    )
    candidates = F.when(
        has_keyword(F.col("text")),
        F.filter(F.split("text", SENTENCE_END_PATTERN), has_keyword),
    )
    normalised = F.transform(F.coalesce(candidates, F.array()), _normalise_sentence)
    sentence_ids = F.flatten(
        F.transform(
            normalised, lambda sentence: _match_sentence_ids(sentence, patterns)
        )
    )
    sentence_ids_df = lowercase_df.select(
        "doc_id", optimizer_barrier(sentence_ids.alias("sentence_ids"))
    )

    sequence = F.when(
        F.size("sentence_ids") > 0,
        F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" ")),
    )
    rule_matches = F.array_distinct(
        F.regexp_extract_all(reduce(_apply_rule, rules, sequence), F.lit(r"<(\S+)>"))
    )
    matches_df = sentence_ids_df.select(
        "*", optimizer_barrier(F.coalesce(rule_matches, F.array()).alias("named"))
    )
    use_fallback = (F.size("named") == 0) & sequence.rlike(
        _sequence_pattern(FALLBACK_RULE)
    )
    licences = F.when(use_fallback, F.array(F.lit(FALLBACK_RULE.licence))).otherwise(
        F.col("named")
    )

    ranks = {
        rule.licence: CATEGORIES.index(rule.category)
        for rule in (*rules, FALLBACK_RULE)
    }
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    category = F.get(
        F.lit(list(CATEGORIES)),
        F.array_max(F.transform(licences, lambda name: rank_map[name])),
    )
    return matches_df.select(
        "doc_id", licences.alias("licences"), category.alias("category"), "sentence_ids"
    )


def _normalise_sentence(sentence: Column) -> Column:
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule), NORMALISATION_RULES, sentence
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the pattern ids matched in a normalised sentence, in order. Headers often combine several in one."""

    def match_pattern(name: str, pattern: str) -> Column:
        end = F.length(F.regexp_extract(sentence, rf"^.*?\b(?:{pattern})\b", 0))
        return F.struct(end.alias("end"), F.lit(name).alias("name"))

    def or_unknown(names: Column) -> Column:
        is_unknown = (F.size(names) == 0) & sentence.rlike(UNKNOWN_GRANT_PATTERN)
        return F.when(is_unknown, F.array(F.lit("unknown_grant"))).otherwise(names)

    matches = F.array(
        *(match_pattern(name, pattern) for name, pattern in patterns.items())
    )
    ids = F.sort_array(F.filter(matches, lambda match: match["end"] > 0))["name"]
    return F.when(sentence.rlike(NEGATED_GRANT_PATTERN), F.array()).otherwise(
        F.transform(F.array(ids), or_unknown)[0]
    )


def _apply_rule(sequence: Column, rule: LicenceRule) -> Column:
    """Replace the sentence ids that match a rule with its licence name in angle brackets."""
    return F.regexp_replace(sequence, _sequence_pattern(rule), f"<{rule.licence}> ")


def _sequence_pattern(rule: LicenceRule) -> str:
    def step_pattern(step: str) -> str:
        alternatives = "|".join(map(re.escape, step.removesuffix("?").split("|")))
        return f"(?:(?:{alternatives}) )" + "?" * step.endswith("?")

    return "(?<= )" + "".join(map(step_pattern, rule.sentences.split()))
