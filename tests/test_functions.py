"""Tests for column expressions, compared with plain Python on all short strings of their special characters."""

import csv
import math
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from trackmill.functions import buckets, numbers, text
from trackmill.functions.csv import (
    first_line,
    last_position,
    split_lines,
    split_plain,
    split_quoted,
)
from trackmill.sources.tables import create_small_table


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_table(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def parse_csv_strict(line):
    """Return the fields of a CSV line if they round-trip exactly, each quoted or unquoted; otherwise None."""
    fields = next(csv.reader([line])) or [""]
    serialized_forms = [
        {'"' + f.replace('"', '""') + '"'} | (set() if set(f) & set(',"') else {f})
        for f in fields
    ]
    return fields if line in map(",".join, product(*serialized_forms)) else None


def test_split_quoted_matches_csv_parser(spark):
    lines = generate_strings('a," \\', 6)
    assert evaluate(spark, split_quoted(F.col("value")), lines) == [
        parse_csv_strict(line) for line in lines
    ]


def test_has_quoted_comma_detects_comma_between_outermost_quotes(spark):
    lines = generate_strings('a,"\r', 6)
    expected = [
        line.count('"') > 1 and "," in line[line.index('"') : line.rindex('"')]
        for line in lines
    ]
    assert evaluate(spark, text.has_quoted_comma(F.col("value")), lines) == expected


def test_normalize_line_trims_fields_before_removing_brackets(spark):
    lines = generate_strings("a, \x0b( ", 5) + [
        "  1 , Song (Live) ,[x]{y} ",
        "1,( a ),b",
        "\f\r\ta",
    ]
    brackets = str.maketrans("", "", "[]{}()")
    expected = [
        ",".join(f.strip(" \t\n\v\f\r") for f in line.split(",")).translate(brackets)
        for line in lines
    ]
    assert evaluate(spark, text.normalize_line(F.col("value")), lines) == expected


def test_handles_very_long_lines_without_truncation(spark):
    title = 'a "b", ' * 100_000
    quoted = '1,"' + title.replace('"', '""') + '",2'
    assert evaluate(spark, split_quoted(F.col("value")), [quoted, quoted + '"']) == [
        ["1", title, "2"],
        None,
    ]
    padded = "a" + " " * 500_000 + "b"
    assert evaluate(
        spark, text.normalize_line(F.col("value")), [padded + " " * 500_000]
    ) == [padded]
    assert evaluate(
        spark, text.has_quoted_comma(F.col("value")), ['"' + "," * 500_000]
    ) == [False]


def test_split_plain_keeps_empty_fields(spark):
    assert evaluate(spark, split_plain(F.col("value")), ["", ",", '1,"a,b",']) == [
        [],
        ["", ""],
        ["1", '"a', 'b"', ""],
    ]
    assert evaluate(spark, split_plain(F.col("value"), "|"), ["a|b"]) == [["a", "b"]]


def test_lines_end_in_lf_or_crlf(spark):
    contents = ["h", "h\n", "h\r\n\r\nb", "h\rx\n\n", "h\r"]
    value = F.col("value")
    assert evaluate(spark, split_lines(value), contents) == [
        ["h"],
        ["h"],
        ["h", "", "b"],
        ["h\rx", ""],
        ["h\r"],
    ]
    assert evaluate(spark, first_line(value), [*contents, "", None]) == [
        "h",
        "h",
        "h",
        "h\rx",
        "h\r",
        None,
        None,
    ]


def test_duplicate_column_name_resolves_to_last_position(spark):
    headers = [["a", "b", "a"], ["A"], None]
    assert evaluate(
        spark, last_position(F.col("value"), "a"), headers, "array<string>"
    ) == [3, None, None]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            DoubleType(),
            {" -5.2\t": -5.2, "4.1e-05": 4.1e-05, ".5": 0.5, "+5.": 5.0},
            ["NaN", "1e999", "5d", "0x1p3"],
        ),
        (
            IntegerType(),
            {"+7": 7, " 007 ": 7, "-2147483648": -(2**31)},
            ["54.0", "1e2", "2147483648", "5\n"],
        ),
        (LongType(), {"2147483648": 2**31}, ["9223372036854775808", "٥"]),
        (BooleanType(), {"TRUE": True, "\tfalse ": False}, ["yes", "1", "t"]),
        (StringType(), {" ": " "}, []),
    ],
)
def test_parse_as_uses_strict_parsing(
    spark, configure, ansi, data_type, readable, unreadable
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, numbers.parse_as("value", data_type), expected) == list(
        expected.values()
    )


def test_rejects_unsupported_types_and_invalid_bucket_boundaries(spark):
    with pytest.raises(TypeError):
        numbers.parse_as("value", DateType())
    with pytest.raises(ValueError):
        buckets.bucketize(F.col("value"), [2, 1], ["a", "b", "c"], None)


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.finite_or_null("value"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_popularity_buckets(spark):
    cases = {
        -1: "00-19",
        19: "00-19",
        20: "20-39",
        79: "60-79",
        80: "80-100",
        101: "80-100",
        None: "80-100",
    }
    assert evaluate(
        spark, buckets.popularity_bucket(F.col("value")), cases, "int"
    ) == list(cases.values())
    assert evaluate(
        spark, buckets.popularity_bucket(F.col("value"), "unknown"), [None], "int"
    ) == ["unknown"]


def test_speech_buckets_use_unrounded_ratio(spark):
    cases = {
        (0.05, 49): "HI",
        (0.025, 49): "MID",
        (0.024, 49): "LO",
        (0.071, 70): "MID",
        (0.9, -1): "LO",
    }
    bucket = buckets.speech_bucket(
        buckets.speech_ratio(F.col("value")[0], F.col("value")[1])
    )
    assert evaluate(spark, bucket, cases, "array<double>") == list(cases.values())


def test_length_buckets_count_code_points(spark):
    names = [None, *("\U0001f3b8" * length for length in (0, 20, 21, 50, 51))]
    assert evaluate(spark, buckets.length_bucket(F.col("value")), names) == [
        "Short"
    ] * 3 + ["Medium"] * 2 + ["Long"]
