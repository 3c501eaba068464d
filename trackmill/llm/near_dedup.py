"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Nodes that match in a MinHash band share an LSH bucket. Each is compared only with the bucket's centre (its
   minimum node id), forming a star, so a bucket of n nodes yields n - 1 candidate pairs instead of O(n^2).
3. Candidate pairs are verified on their full shingle sets, and the edges are merged into connected components.
4. If the nodes of a star end up in different components, two of them may be similar to each other but not to
   the centre. An exact prefix filter over only those nodes recovers the edges that the stars would miss.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm import minhash
from trackmill.llm.corpus import join_by_key, nest_with_key, row_key, row_salt
from trackmill.llm.prefix_filter import find_candidate_pairs, meets_similarity_threshold
from trackmill.operators.network.components import with_component_labels
from trackmill.operators.skew import HotKeys, materialize_sizes
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true if the two ids match) for each row.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than ``shingle_words``
    is a single shingle. Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``, and ``component_id`` is the minimum id in the connected component.

    Null, empty and blank texts have no shingles and no edges. Grouping depends only on the text, so
    duplicate rows get the same result. ``component_id`` is null only if every id in the component is null.
    """
    return _assign_groups(docs, threshold, shingle_words).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    key_counts = (
        _assign_groups(docs, threshold, shingle_words).groupBy("key", "kept").count()
    )
    kept_flags, metrics = materialize_with_metrics(
        key_counts, n_repeated=F.count_if(F.col("count") > 1)
    )
    # dropDuplicates sorts all the texts, so skip it when there are no duplicate rows.
    keyed_docs = (
        nest_with_key(docs).dropDuplicates(["key"])
        if metrics["n_repeated"]
        else nest_with_key(docs)
    )
    return join_by_key(
        keyed_docs, kept_flags.filter("NOT kept").select("key"), "left_anti"
    ).select("doc.*")


def _assign_groups(docs: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketch = minhash.sketch(
        docs.sparkSession, "text", shingle_words, minhash.choose_band_width(threshold)
    )
    sketches = materialize(
        docs.select(row_key(), sketch.alias("sketch")).select("key", "sketch.*")
    )
    non_empty = sketches.filter("n_shingles > 0")
    distinct_sketches = non_empty.groupBy("fingerprint").agg(
        F.min("key").alias("key"),
        F.min("key.doc_id").alias("least_id"),
        F.first("buckets").alias("buckets"),
        F.count("*").alias("n_rows"),
    )
    # Heavily duplicated texts get the lowest node ids and so become centres, since most variants are similar to them.
    node_id = F.monotonically_increasing_id() - F.shiftleft(
        F.floor(F.log2("n_rows")), 57
    )
    nodes = materialize_sizes(
        distinct_sketches.withColumn("node", node_id), "fingerprint", "n_rows"
    )

    # Rows with the same key have the same fingerprint, so a key can only be hot if its fingerprint is.
    hot_keys = HotKeys.settled(
        non_empty.groupBy("key").count(), "key", "count", nodes.measured["largest"] or 0
    )
    edges = _find_similarity_edges(
        docs,
        hot_keys,
        nodes.table,
        Fraction(threshold).limit_denominator(10_000),
        shingle_words,
    )
    labelled = with_component_labels(
        nodes.table.select("node", "fingerprint", "least_id"), "node", edges
    )
    release_scratch_tables(nodes.table)
    components = labelled.groupBy("label").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("n_nodes")
    )
    components = materialize_sizes(components, "label", "n_nodes")
    component_ids = components.hot.join(
        labelled, components.table, spread_by="node"
    ).select("fingerprint", "component_id")

    grouped = nodes.hot.join(non_empty, component_ids, row_salt("key")).select(
        "key", "n_shingles", "component_id"
    )
    empty_docs = sketches.filter("n_shingles = 0").select(
        "key", "n_shingles", "key.doc_id"
    )
    return grouped.union(empty_docs).withColumn(
        "kept", F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    )


def _find_similarity_edges(
    docs: DataFrame,
    hot_keys: HotKeys,
    nodes: DataFrame,
    threshold: Fraction,
    shingle_words: int,
) -> DataFrame:
    """Return enough verified edges to connect every pair of similar nodes that share a bucket."""
    star_edges, n_star_edges = _materialise_and_count(_build_star_edges(nodes))
    candidate_nodes = nodes.select("node", "key").join(
        _get_distinct_nodes(star_edges), "node", "left_semi"
    )
    non_empty = docs.filter(F.col("text").rlike(r"\S")).select(row_key(), "text")
    texts = join_by_key(non_empty, candidate_nodes, hot=hot_keys).dropDuplicates(
        ["key"]
    )
    sets = materialize(
        texts.select(
            "node",
            minhash.shingles(docs.sparkSession, "text", shingle_words).alias("set"),
        )
    )

    verified_edges, n_verified = _materialise_and_count(
        _confirmed(star_edges, n_star_edges, sets, threshold)
    )
    if n_verified < n_star_edges:
        labels = with_component_labels(sets.select("node"), "node", verified_edges)
        unresolved_nodes = _find_unresolved_nodes(star_edges.join(labels, "node"))
        unresolved_sets = materialize(
            sets.join(unresolved_nodes.hint("shuffle_hash"), "node")
        )
        pairs, n_pairs = _materialise_and_count(
            find_candidate_pairs(unresolved_sets, threshold)
        )
        if n_pairs:
            verified_edges = verified_edges.union(
                materialize(_confirmed(pairs, n_pairs, sets, threshold))
            )
        release_scratch_tables(labels, unresolved_sets, pairs)
    release_scratch_tables(star_edges, sets)
    return verified_edges


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return the distinct edges from each ``node`` to the centre (``neighbour``) of each of its buckets."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("n_nodes")
    )
    centres = materialize_sizes(buckets.filter("n_nodes > 1"), "bucket", "n_nodes")
    edges = centres.hot.join(members, centres.table, spread_by="node")
    return edges.filter("node != neighbour").select("node", "neighbour").distinct()


def _confirmed(
    pairs: DataFrame, n_pairs: int, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the threshold. Hot nodes are spread across tasks to limit skew."""
    joined = pairs
    for join_key, other_key in (("neighbour", "node"), ("node", "neighbour")):
        hot_keys = HotKeys.settled(
            pairs.groupBy(join_key).count(), join_key, "count", largest=n_pairs
        )
        joined = hot_keys.join(
            joined, sets.toDF(join_key, f"{join_key}_set"), spread_by=other_key
        )
    overlap = F.size(F.array_intersect("node_set", "neighbour_set"))
    is_similar = meets_similarity_threshold(
        overlap, F.size("node_set"), F.size("neighbour_set"), threshold
    )
    return joined.filter(is_similar).select("node", "neighbour")


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for the leaves of every star whose leaves span multiple components."""
    stars = edges.groupBy("neighbour").agg(
        (F.min("label") < F.max("label")).alias("divided"), F.count("*").alias("n")
    )
    split_stars = materialize_sizes(stars.filter("divided"), "neighbour", "n")
    return (
        split_stars.hot.join(edges, split_stars.table, "node", "left_semi")
        .select("node", "label")
        .distinct()
    )


def _get_distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.explode(F.array("node", "neighbour")).alias("node")
    ).distinct()


def _materialise_and_count(pairs: DataFrame) -> tuple[DataFrame, int]:
    table, metrics = materialize_with_metrics(pairs, n=F.count("*"))
    return table, metrics["n"]
