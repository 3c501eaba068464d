"""Deterministic sampling. Rows are selected by key and seed, independently of partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.functions.numbers import uniform_hash

SEED = 42
SAMPLE_FRACTION = 0.05
SAMPLE_SIZE = 1000


def sample_fraction(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample each row independently with probability ``fraction``. ``key`` must uniquely identify a row."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    return df.filter(uniform_hash(seed, *key) < fraction)


def sample_n(
    df: DataFrame, key: Sequence[str], n: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    hashed = df.withColumn("_draw", uniform_hash(seed, *key))
    return hashed.orderBy("_draw", *key).limit(n).drop("_draw")
