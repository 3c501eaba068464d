"""Hot key detection and salted joins for skewed data."""

from dataclasses import dataclass, replace
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.sources.storage import materialize_with_metrics
from trackmill.sources.tables import create_small_table

MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 4096
ROWS_PER_SLICE = 20_000


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key and the number of salt buckets for each.

    At most ``MAX_HOT_KEYS`` keys are tracked, which bounds the broadcast size. Any key excluded by this cap
    holds less than ``1 / MAX_HOT_KEYS`` of the rows. The choice of hot keys affects only partitioning,
    never the join result.
    """

    key: str
    slices: DataFrame | None = None

    @classmethod
    def of(
        cls,
        key_counts: DataFrame,
        key: str,
        size: str,
        rows_per_bucket: int | None = None,
    ) -> Self:
        """Find the hot keys in a table with one row per key, whose ``size`` column holds that key's row count."""
        rows_per_bucket = rows_per_bucket or ROWS_PER_SLICE
        hot_keys = (
            key_counts.filter(F.col(size) > rows_per_bucket)
            .orderBy(F.desc(size), key)
            .limit(MAX_HOT_KEYS)
        )
        n_buckets = F.least(
            F.ceil(F.col(size) / rows_per_bucket), F.lit(MAX_SALT_BUCKETS)
        )
        return cls(key, hot_keys.select(key, n_buckets.alias("n_slices")))

    @classmethod
    def settled(cls, key_counts: DataFrame, key: str, size: str, largest: int) -> Self:
        """Evaluate ``of`` eagerly for reuse across joins. ``largest`` is the precomputed maximum row count per key.

        If it does not exceed the hot key threshold, the table is not scanned and joins are not salted.
        """
        if largest <= ROWS_PER_SLICE:
            return cls(key)
        bucket_counts = cls.of(key_counts, key, size).slices
        return cls(
            key,
            create_small_table(
                key_counts.sparkSession, bucket_counts.collect(), bucket_counts.schema
            ),
        )

    def renamed(self, key: str) -> Self:
        """Return the same hot keys under a different column name, such as the other endpoint of an edge."""
        return replace(self, key=key)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: Column | str,
        how: str = "inner",
        hint: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` on the key, as an inner, left, semi or anti join.

        The rows of a hot key are salted by the hash of ``spread_by``, which should vary among them, and the
        key's lookup rows are replicated to every salt bucket. ``hint`` is a join strategy hint for the lookup side.
        """

        def apply_hint(df: DataFrame) -> DataFrame:
            return df.hint(hint) if hint else df

        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join would return the copies of unmatched lookup rows"
            )
        if self.slices is None:
            return rows.join(apply_hint(lookup), self.key, how)
        hot_keys = F.broadcast(self.slices.toDF(self.key, "_slice"))
        n_buckets = F.coalesce("_slice", F.lit(1))
        salt = F.pmod(F.xxhash64(spread_by), n_buckets)
        all_salts = F.explode(F.sequence(F.lit(0), n_buckets - 1))
        salted = rows.join(hot_keys, self.key, "left").withColumn("_slice", salt)
        replicated = lookup.join(hot_keys, self.key, "left").withColumn(
            "_slice", all_salts
        )
        return salted.join(apply_hint(replicated), [self.key, "_slice"], how).drop(
            "_slice"
        )


class KeySizeStats(NamedTuple):
    """A materialised table with one row per key, its hot keys, and metrics collected during the write."""

    table: DataFrame
    hot: HotKeys
    measured: dict[str, Any]


def materialize_sizes(
    key_counts: DataFrame, key: str, size: str, **extra_metrics: Column
) -> KeySizeStats:
    """Materialise per-key row counts and eagerly compute the hot keys. The metrics always include ``n_keys``."""
    table, metrics = materialize_with_metrics(
        key_counts, n_keys=F.count("*"), largest=F.max(size), **extra_metrics
    )
    return KeySizeStats(
        table, HotKeys.settled(table, key, size, metrics["largest"] or 0), metrics
    )
