"""Strict number and boolean parsing. Invalid values never raise, regardless of ANSI mode.

These helpers take column names and build SQL strings. They are applied to dozens of columns at a time, and
a SQL expression needs one JVM call whereas the equivalent tree of Column operations needs many.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
)

# Spark's casts also accept 'NaN', '0x1p3', '5d' or 'yes', so validate against these patterns before casting.
NUMBER_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)
INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
BOOLEAN_PATTERN = r"(?i)\A[ \t]*+(?:true|false)[ \t]*+\z"


def to_sql_double(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"double('{float(value)!r}')"


def all_finite(*columns: str) -> Column:
    """Return true if none of the numeric columns is null, NaN or infinite."""
    return F.expr(" AND ".join(_is_finite(f"double(`{column}`)") for column in columns))


def finite_or_null(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    double_expr = f"double(`{column}`)"
    return F.expr(f"IF({_is_finite(double_expr)}, {double_expr}, NULL)")


def parse_number(column: str) -> Column:
    """Parse a string column in decimal or scientific notation. Invalid or non-finite values become null."""
    double_expr = f"try_cast(`{column}` AS double)"
    return F.expr(
        f"IF(`{column}` RLIKE r'{NUMBER_PATTERN}' AND {_is_finite(double_expr)}, {double_expr}, NULL)"
    )


def parse_as(column: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Empty, invalid or out-of-range values become null."""
    if isinstance(data_type, StringType):
        return F.expr(f"nullif(`{column}`, '')")
    if isinstance(data_type, DoubleType):
        return parse_number(column)
    if not isinstance(data_type, (IntegralType, BooleanType)):
        raise TypeError(f"cannot read a text field as {data_type.simpleString()}")
    pattern = BOOLEAN_PATTERN if isinstance(data_type, BooleanType) else INTEGER_PATTERN
    return F.expr(
        f"IF(`{column}` RLIKE r'{pattern}', try_cast(`{column}` AS {data_type.simpleString()}), NULL)"
    )


def uniform_hash(seed: int, *keys: str) -> Column:
    """Hash the seed and key columns to a pseudo-random double in [0, 1).

    Unlike ``rand``, the result is deterministic regardless of partitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def _is_finite(double_expr: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({double_expr}) < double('inf')"
