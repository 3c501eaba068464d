"""Column expressions for parsing CSV text.

Spark's CSV reader repairs stray quotes, drops blank lines and checks a row's field count only against the
columns that a query uses. Quality reports need to detect these errors, so they parse the raw text instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully double-quoted, with inner quotes escaped by doubling, or has no commas or quotes.
# Possessive quantifiers keep Java's regex engine from recursing on very long titles.
FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
VALID_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def split_plain(line: Column, sep: str = ",") -> Column:
    """Split on every separator, treating quotes as literal characters. An empty line yields an empty array."""
    return F.when(line == "", F.array().cast("array<string>")).otherwise(
        F.split(line, re.escape(sep))
    )


def split_quoted(line: Column) -> Column:
    """Parse a CSV line into unquoted fields, or return null if its quoting is invalid."""
    # A line never contains a line feed, so it is a safe field delimiter once the quotes are removed.
    delimited = F.regexp_replace(
        F.concat(F.lit(","), line), f",{FIELD_PATTERN}", "\n$1$2"
    )
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), F.split(unquoted, "\n")
    )


def first_line(content: Column) -> Column:
    """Return the first line without its LF or CRLF terminator, or null if the content is null or empty."""
    line = F.substring_index(content, "\n", 1)
    return F.when(content.contains("\n"), F.regexp_replace(line, r"\r\z", "")).when(
        content != "", content
    )


def split_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF. The trailing newline is optional."""
    text = F.replace(content, F.lit("\r\n"), F.lit("\n"))
    return F.split(F.regexp_replace(text, r"\n\z", ""), "\n")


def last_position(header: Column, name: Column | str) -> Column:
    """Return the 1-based position of the last occurrence of ``name`` in the header, or null if absent."""
    reverse_position = F.nullif(F.array_position(F.reverse(header), name), F.lit(0))
    return (F.array_size(header) - reverse_position + 1).cast("int")
