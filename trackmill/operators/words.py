"""Word frequency analysis of album names by genre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.text import WORD_PATTERN, without_quotes, words
from trackmill.operators.ranking import top_k_per_group
from trackmill.operators.skew import HotKeys
from trackmill.sources.storage import materialize_with_metrics

# Articles, conjunctions and prepositions that carry no information about an album.
STOP_WORDS = (
    "the",
    "a",
    "an",
    "and",
    "or",
    "in",
    "of",
    "on",
    "for",
    "with",
    "ao",
    "de",
)


def distinct_genre_albums(df: DataFrame) -> DataFrame:
    """Return distinct (genre, album) pairs, lowercased and without double quotes. Nulls become empty strings."""
    normalized_cols = {
        name: without_quotes(F.lower(F.coalesce(source_col, F.lit(""))))
        for name, source_col in (("genre", "track_genre"), ("album", "album_name"))
    }
    return df.withColumns(normalized_cols).select("genre", "album").distinct()


def tokenize_words(
    df: DataFrame,
    column: str,
    stop_words: Sequence[str] = STOP_WORDS,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Explode a string column into one row per ``word``, removing stop words."""
    tokens = df.withColumn("word", F.explode(words(F.col(column), pattern)))
    return tokens.filter(~F.col("word").isin(*stop_words))


def album_words_by_genre(albums: DataFrame) -> DataFrame:
    """Occurrences of each word in the distinct (genre, album) pairs, as (genre, word, word_count)."""
    return (
        tokenize_words(albums, "album")
        .groupBy("genre", "word")
        .agg(F.count("*").alias("word_count"))
    )


def distinctive_words(
    word_counts: DataFrame, k: int = 10, min_count: int = 3
) -> DataFrame:
    """Return each genre's top ``k`` words, ranked by the fraction of their occurrences that fall in that genre.

    ``lift`` is a word's relative frequency in the genre divided by its overall relative frequency. Words with
    fewer than ``min_count`` occurrences in a genre count towards the totals but are not ranked in that genre.
    """
    counts, metrics = materialize_with_metrics(word_counts, words=F.sum("word_count"))
    word_totals = counts.groupBy("word").agg(
        F.sum("word_count").alias("total_count"), F.count("*").alias("n_genres")
    )
    genre_totals = counts.groupBy("genre").agg(F.sum("word_count").alias("genre_count"))
    frequent = counts.filter(F.col("word_count") >= min_count)
    candidates = HotKeys.of(word_totals, "word", "n_genres").join(
        frequent, word_totals, spread_by="genre"
    )
    order = [
        (F.col("word_count") / F.col("total_count")).desc(),
        F.desc("word_count"),
        F.desc("word"),
    ]
    lift = (F.col("word_count") / F.col("genre_count")) / (
        F.col("total_count") / metrics["words"]
    )
    return (
        top_k_per_group(candidates, ["genre"], order, k)
        .join(genre_totals, "genre")
        .select(
            "genre", "rank", "word", "word_count", "total_count", lift.alias("lift")
        )
    )
