"""Data quality checks. One ordered rule list drives filtering, the reject log and summary counts.

Rules accept either typed catalogue rows or string rows parsed from an export.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.text import has_quoted_comma, is_non_empty, trim_blanks
from trackmill.operators.cleaning import to_finite_double
from trackmill.operators.lines import (
    with_column_no_pushdown,
    delimited_scan,
    normalize_lines,
    quoted_scan,
)
from trackmill.schema import EXPORT_COLUMN_COUNT

OUTCOME_PASSED = "passed"

# Columns required by the default rules.
GATED_COLUMNS = ("track_id", "artists", "track_name", "duration_ms", "popularity")

# All possible outcomes for a raw line, in evaluation order.
LINE_OUTCOMES = (
    "quoted_comma",
    "field_count",
    "empty_key",
    "non_positive_duration",
    "zero_popularity",
    OUTCOME_PASSED,
)


@dataclass(frozen=True, eq=False)
class QualityRule:
    """A rejection reason, the predicate that triggers it, and an optional detail to log."""

    reason: str
    applies: Column
    detail: Column | None = None


def track_rules(
    df: DataFrame, expected_field_count: Column | int = EXPORT_COLUMN_COUNT
) -> list[QualityRule]:
    """Build the default rules. Missing or non-numeric values are treated as 0, and negative popularity passes.

    The field count is checked only if ``df`` has an ``n_fields`` column, as rows parsed from text do.
    """
    has_keys = (
        is_non_empty(F.col("track_id"))
        & is_non_empty(F.col("artists"))
        & is_non_empty(F.col("track_name"))
    )
    rules = [
        QualityRule("empty_key", ~has_keys),
        QualityRule(
            "non_positive_duration",
            to_finite_double(df, "duration_ms", 0) <= 0,
            F.col("duration_ms"),
        ),
        QualityRule("zero_popularity", to_finite_double(df, "popularity", 0) == 0),
    ]
    if "n_fields" in df.columns:
        rules.insert(
            0,
            QualityRule(
                "field_count",
                F.col("n_fields") != expected_field_count,
                F.col("n_fields"),
            ),
        )
    return rules


def apply_quality_rules(
    df: DataFrame, rules: Sequence[QualityRule] | None = None
) -> DataFrame:
    """Add ``outcome`` and ``detail`` from the first matching rule. The outcome is 'passed' if none match."""
    rules = track_rules(df) if rules is None else rules
    outcome = F.coalesce(
        *(F.when(rule.applies, rule.reason) for rule in rules), F.lit(OUTCOME_PASSED)
    )
    details = [
        F.when(F.col("outcome") == rule.reason, rule.detail.cast("string"))
        for rule in rules
        if rule.detail is not None
    ]
    null_detail = F.lit(None).cast("string")
    return with_column_no_pushdown(df, "outcome", outcome).withColumn(
        "detail", F.coalesce(*details, null_detail)
    )


def filter_passed_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows from ``apply_quality_rules`` that passed every rule."""
    return checked_df.filter(F.col("outcome") == OUTCOME_PASSED).drop(
        "outcome", "detail"
    )


def quality_filter(
    df: DataFrame, rules: Sequence[QualityRule] | None = None
) -> DataFrame:
    """Apply the quality rules and keep the rows that pass."""
    return filter_passed_rows(apply_quality_rules(df, rules))


def quality_rejects(
    checked_df: DataFrame, id_cols: Sequence[str] = ("line_id", "file_name", "line_no")
) -> DataFrame:
    """Return the ID columns, ``reason`` and ``detail`` of rows rejected by ``apply_quality_rules``."""
    return checked_df.filter(F.col("outcome") != OUTCOME_PASSED).select(
        *id_cols, F.col("outcome").alias("reason"), "detail"
    )


def quality_summary(checked_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``passed`` and ``removed`` rows from ``apply_quality_rules``, overall or per group."""
    passed = F.col("outcome") == OUTCOME_PASSED
    return checked_df.groupBy(*by).agg(
        F.count_if(passed).alias("passed"), F.count_if(~passed).alias("removed")
    )


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Classify each raw data line as one of ``LINE_OUTCOMES``.

    ``line`` becomes the normalised text and ``raw_line`` keeps the original.
    """
    parsed = delimited_scan(
        normalize_lines(lines.withColumn("raw_line", F.col("line")))
    )
    rules = [
        QualityRule("quoted_comma", has_quoted_comma(F.col("raw_line"))),
        *track_rules(parsed),
    ]
    return apply_quality_rules(parsed, rules).select(
        *lines.columns, "raw_line", "outcome", "detail"
    )


def cleaning_loss_by_genre(lines: DataFrame) -> DataFrame:
    """Count each genre's data lines by outcome, since uneven rejection rates bias the genre rankings.

    The genre is parsed with full CSV quoting, so it is available even for lines that cleaning drops.
    Malformed lines are counted under the empty-string genre.
    """
    genre = F.when(
        F.col("well_formed"), F.lower(trim_blanks(F.col("track_genre")))
    ).otherwise("")
    outcomes = line_outcomes(quoted_scan(lines).select(genre.alias("genre"), "line"))
    return outcomes.groupBy("genre").agg(
        F.count("*").alias("total"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in LINE_OUTCOMES
        ),
    )
