"""The k-core of the artist network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.network.casts import (
    ArtistNetwork,
    count_links,
    small_cast_pairs,
)
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)
from trackmill.sources.tables import broadcast_if_small, total_bytes

MIN_CORE_DEGREE = 5


def compute_k_core(network: ArtistNetwork, k: int = MIN_CORE_DEGREE) -> DataFrame:
    """Return the largest set of artists in which each has at least ``k`` partners within the set.

    ``core_links`` counts an artist's partners in the core, and ``n_links`` those in the whole network.
    """
    members = find_k_core_members(network, k)
    non_core_links = network.hot_artists.join(
        _links_in_small_casts(network, k), members, "partner", "left_anti"
    )
    non_core_counts = non_core_links.groupBy(F.col("partner").alias("artist")).agg(
        F.count("*").alias("n_lost")
    )
    link_counts = (
        count_links(network)
        .join(members, "artist", "left_semi")
        .join(non_core_counts, "artist", "left")
    )
    return link_counts.selectExpr(
        "artist", "n_links - zeroifnull(n_lost) AS core_links", "n_links"
    )


def find_k_core_members(network: ArtistNetwork, k: int) -> DataFrame:
    """Iteratively prune artists with fewer than ``k`` partners and return those that remain.

    Members of a cast larger than ``k`` form a clique and are always in the core. Only the other
    artists' links are therefore enumerated, and each pruning round leaves fewer for the next.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    guaranteed_members = (
        network.credits.filter(F.col("cast_size") > k).select("artist").distinct()
    )
    links = materialize(
        network.hot_artists.join(
            _links_in_small_casts(network, k),
            guaranteed_members,
            "partner",
            "left_anti",
        )
    )
    while True:
        to_prune = (
            links.groupBy("artist").count().filter(F.col("count") < k).select("artist")
        )
        to_prune, metrics = materialize_with_metrics(
            to_prune, n_bytes=total_bytes("artist")
        )
        if not metrics["n_bytes"]:
            members = materialize(
                guaranteed_members.unionByName(links.select("artist").distinct())
            )
            release_scratch_tables(links, to_prune)
            return members
        remaining = links
        for endpoint, other_endpoint in (("artist", "partner"), ("partner", "artist")):
            pruned_keys = broadcast_if_small(
                to_prune.toDF(endpoint), metrics["n_bytes"]
            )
            remaining = network.hot_artists.renamed(endpoint).join(
                remaining, pruned_keys, other_endpoint, "left_anti"
            )
        previous_links = links
        links = materialize(remaining)
        release_scratch_tables(previous_links, to_prune)


def _links_in_small_casts(network: ArtistNetwork, k: int) -> DataFrame:
    return small_cast_pairs(network.credits, k).select("artist", "partner").distinct()
