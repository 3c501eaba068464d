"""Column expressions for cleaning and tokenising raw lines, names and titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma anywhere between two double quotes. Possessive quantifiers keep matching linear-time.
QUOTED_COMMA_PATTERN = r'\A[^"]*+"[^,]*+,[^"]*+"'

# Matches the characters removed by ``normalize_line``. Lookarounds run against the original text, so
# whitespace inside brackets is not mistaken for whitespace next to a comma.
LINE_NOISE_PATTERN = (
    r"(?=[ \t\n\x0B\f\r\[\]{}()])"  # cheap pre-check that rejects most characters
    r"(?:[\[\]{}()]"  # a bracket
    r"|(?<![^,])\s++"  # leading whitespace in a field
    r"|(?<!\s)\s++(?![^,]))"  # trailing whitespace in a field
)

# A word is a sequence of two or more ASCII letters or digits.
WORD_PATTERN = "[a-z0-9]{2,}"


def is_non_empty(text: Column) -> Column:
    """Return true if the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs, preserving other whitespace."""
    return F.btrim(text, F.lit(" \t"))


def without_quotes(text: Column) -> Column:
    """Remove all double quotes."""
    return F.replace(text, F.lit('"'))


def has_quoted_comma(line: Column) -> Column:
    """Return true if a comma appears anywhere between two double quotes, which may break a naive split."""
    return line.contains('"') & line.rlike(QUOTED_COMMA_PATTERN)


def normalize_line(line: Column) -> Column:
    """Strip ASCII whitespace at both ends and around commas, then remove the brackets ``[]{}()``."""
    return F.regexp_replace(line, LINE_NOISE_PATTERN, "")


def genre_key(track_genre: Column) -> Column:
    """Lowercase the genre without trimming it. Returns null if the genre is null or empty."""
    return F.when(track_genre != "", F.lower(track_genre))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenise text into lowercase words, preserving order and duplicates. Double quotes do not split words."""
    return F.regexp_extract_all(without_quotes(F.lower(text)), F.lit(pattern), 0)
