"""Distributed ranks, running totals and exact medians that avoid moving a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.sources.storage import checkpoint_reliably
from trackmill.sources.tables import create_small_table

Order = Sequence[Column | str]


def count_desc_order(count_col: str, value_col: str) -> list[Column]:
    """Return the sort order for rankings by count: count descending, then value descending with nulls last."""
    return [F.desc(count_col), F.desc_nulls_last(value_col)]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``rank``.

    Spark also applies the limit before the shuffle, so a large group shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def with_position(df: DataFrame, order: Order, output_col: str = "rank") -> DataFrame:
    """Sort globally and add a 1-based row number. The output partitions preserve the sort order.

    Rows are numbered within each range partition and offset by the row count of the preceding partitions.
    If many rows tie, end ``order`` with a unique column so they can be split across partitions.
    """
    partitioned = checkpoint_reliably(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offset_rows = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    # Small enough to broadcast: one row per shuffle partition.
    offsets = F.broadcast(
        create_small_table(df.sparkSession, offset_rows, "_range int, _shift bigint")
    )
    return partitioned.join(offsets, "_range").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, weight_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<weight>`` and the total ``total_<weight>`` within each group.

    Rows are evenly range-partitioned, so a large group spans many partitions. Only one subtotal per
    group and partition is summed across partitions. The ``by`` columns must not be null.
    """
    partitioned = checkpoint_reliably(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    subtotal_keys = [*by, "_range"]
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*subtotal_keys)
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *subtotal_keys,
            *(
                F.coalesce(F.sum(w).over(preceding_window), F.lit(0)).alias(
                    f"running_{w}"
                )
                for w in weight_cols
            ),
            *(F.sum(w).over(full_window).alias(f"total_{w}") for w in weight_cols),
        )
    )
    running_window = (
        Window.partitionBy(*subtotal_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{w}": F.col(f"running_{w}") + F.sum(w).over(running_window)
        for w in weight_cols
    }
    return (
        partitioned.join(offsets, subtotal_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def exact_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n``, ``mean`` and the exact ``median`` of each group's non-null values.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` holds all of a group's
    values in one task's memory; this locates the median from cumulative value counts instead.
    """
    counts = df.groupBy(*by, F.col(value_col).cast("double").alias("_value")).agg(
        F.count(value_col).alias("n")
    )
    value = F.col("_value")
    n = F.col("n")
    running_n = F.col("running_n")
    total_n = F.col("total_n")
    spans_midpoint = (2 * (running_n - n) <= total_n) & (total_n <= 2 * running_n)
    return (
        with_running_totals(counts, by, ["_value"], ["n"])
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n"),
            F.try_divide(F.sum(value * n), F.sum(n)).alias("mean"),
            F.avg(F.when(spans_midpoint, value)).alias("median"),
        )
    )
