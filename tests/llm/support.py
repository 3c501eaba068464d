"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.sources.tables import create_small_table

# Covers null, empty and blank values, non-Latin scripts, control characters and very long texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "İSTANBUL ΣΟΦΟΣ J\N{COMBINING CARON} cafe\N{COMBINING ACUTE ACCENT} 日本語 \N{GUITAR} \x00 \x1f "
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}line\x85next \N{REPLACEMENT CHARACTER}",
    "a\r\nb\r\n\r\na\r\nb\r\n",
    "x" * 5_000,
    " ".join(f"w{n % 7919}" for n in range(60_000)),
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "label",
    "kept",
    "score",
    "n_words",
    "count",
    "node",
    "found",
    "removed",
    "payload",
)


def prose(seed: int, n_words: int = 60) -> str:
    """Generate sentences of random pseudo-words, with a different text for each seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    df = create_small_table(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.selectExpr(
        "*", "'en' AS lang", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(rows: Iterable[tuple[int, str | None]], sql: str) -> pa.Table:
    """Run a DuckDB query with the ``(doc_id, text)`` rows registered as ``documents``."""
    with duckdb.connect() as conn:
        conn.register(
            "documents", pa.table(list(map(list, zip(*rows))), names=["doc_id", "text"])
        )
        return pa.table(conn.sql(sql))
