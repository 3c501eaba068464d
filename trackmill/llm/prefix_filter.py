"""Exact prefix filtering for Jaccard set-similarity joins. Generates candidate pairs with no false negatives."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.operators.skew import HotKeys, materialize_sizes
from trackmill.sources.storage import materialize, release_scratch_tables

# Number of 64-bit words in the parity bitmap used to prune pairs before their full sets are fetched.
PARITY_WORDS = 4


def find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of differently labelled nodes that may be similar (Xiao, Wang, Lin and Yu, WWW 2008).

    ``sets`` has columns ``node``, ``label`` and ``set``. The result has columns ``node`` and ``neighbour``.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the number remaining in each
    from their first shared shingle. Nodes with the same shingle, label, size and remaining count are joined as one
    cell, so members of a large group are never paired with each other. The resulting pairs are then pruned by the
    overlap bound from their parity bitmaps (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    size, n_remaining = F.col("size"), F.col("left")
    prefixes = _build_prefixes(sets, threshold)
    # The smaller set of a pair needs at least the overlap it would need with a set of its own size.
    index_prefixes = prefixes.filter(
        meets_similarity_threshold(n_remaining, size, size, threshold)
    ).select(
        F.struct("shingle", "label", "size", "left").alias("cell"),
        F.col("node").alias("neighbour"),
        F.col("parity").alias("their_parity"),
    )
    cells = materialize_sizes(index_prefixes.groupBy("cell").count(), "cell", "count")
    hot_shingles = HotKeys.of(prefixes.groupBy("shingle").count(), "shingle", "count")
    matches = hot_shingles.join(
        prefixes, cells.table.select("cell.shingle", "cell"), spread_by="node"
    ).filter(
        (F.col("cell.label") != F.col("label"))
        & (F.struct("cell.size", "cell.label") < F.struct("size", "label"))
        & meets_similarity_threshold(
            F.least(n_remaining, "cell.left"), size, F.col("cell.size"), threshold
        )
    )
    pairs = cells.hot.join(
        index_prefixes,
        matches.select("cell", "node", "size", "parity"),
        spread_by="neighbour",
    )
    # Each bit that differs between the bitmaps implies a shingle that is in only one of the two sets.
    hamming_distance = " + ".join(
        f"bit_count(parity.bits[{n}] ^ their_parity.bits[{n}])"
        for n in range(PARITY_WORDS)
    )
    max_overlap = F.expr(
        f"(parity.n_shared + their_parity.n_shared - ({hamming_distance})) DIV 2"
    )
    candidates = pairs.filter(
        meets_similarity_threshold(max_overlap, size, F.col("cell.size"), threshold)
    )
    return candidates.select("node", "neighbour").distinct()


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest one it shares with a similar node.

    ``left`` counts the shingles from that position onward. A node with many unique shingles, such as one that
    only shares boilerplate, has an empty prefix.
    """
    size, shared = F.col("size"), F.col("shared")
    postings = sets.select(
        "node", "label", F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    shared_counts = materialize_sizes(
        postings.groupBy("shingle").count().filter("count > 1"), "shingle", "count"
    )
    bitmap_words = (
        F.expr(
            f"bit_xor(IF(pmod(shiftright(shingle, 6), {PARITY_WORDS}) = {n}, shiftleft(1L, int(shingle & 63)), 0))"
        )
        for n in range(PARITY_WORDS)
    )
    sorted_sets = (
        shared_counts.hot.join(postings, shared_counts.table, spread_by="node")
        .groupBy("node", "label", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.struct(
                F.count("*").alias("n_shared"), F.array(*bitmap_words).alias("bits")
            ).alias("parity"),
        )
    )
    min_overlap = F.ceil(
        size.cast("bigint") * threshold.numerator / threshold.denominator
    )
    prefix = F.slice(
        shared, 1, F.greatest(F.size(shared) - min_overlap + 1, F.lit(0)).cast("int")
    )
    exploded = sorted_sets.select(
        "node",
        "label",
        "size",
        "parity",
        F.posexplode(prefix).alias("place", "shingle"),
    )
    prefixes = materialize(
        exploded.withColumn("left", F.expr("parity.n_shared - place")).drop("place")
    )
    release_scratch_tables(shared_counts.table)
    return prefixes


def meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check whether sets with these sizes and overlap meet the Jaccard threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("bigint") * (numerator + denominator)
        >= (size.cast("bigint") + other_size) * numerator
    )
