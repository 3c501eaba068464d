"""Community detection on the artist network by greedy modularity optimisation (Newman, 2004).

Every shared track adds a weight of 1 to each of its artists, split evenly among their partners on it. To avoid
expanding casts into pairs, weights are computed only against each track's top-ranked groups, its leaders. The
leader count starts at one and doubles at each level, while the number of groups per track shrinks. These weights
are lower bounds, so every merge really increases modularity, and they are exact at convergence.

Each artist starts in its own group. At every level each group picks the neighbour with the highest modularity gain
and merges into it if that neighbour is larger and is not moving itself, until no merge has a positive gain. A
refinement pass then reassigns artists misplaced by early merges, and merging runs to convergence again. Modularity
discounts the links a high-degree artist would have by chance, so the network does not collapse into one large hub.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.genres import genre_tracks
from trackmill.operators.hubs import build_edges, max_measures_per_track
from trackmill.operators.network.casts import SHUFFLE_HASH_HINT, ArtistNetwork
from trackmill.operators.network.contraction import (
    ContractionLevel,
    resolve_final_labels,
)
from trackmill.operators.ranking import top_k_per_group, with_position
from trackmill.operators.skew import KeySizeStats, materialize_sizes
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)


class Grouping(NamedTuple):
    """An assignment of linked artists to groups.

    ``members`` has each artist's ``label`` and ``volume`` (shared track count). ``groups`` has each label, as
    ``node``, with its total volume. ``places`` has one row per track and group, for tracks that span several groups.
    """

    members: DataFrame
    groups: KeySizeStats
    places: DataFrame


def detect_communities(network: ArtistNetwork) -> DataFrame:
    """Materialise ``network.artists`` with a community ``label``. Isolated artists form singleton communities."""
    singletons = network.credits.groupBy("artist").agg(F.count("*").alias("volume"))
    # Numeric labels are cheaper to shuffle than names, and assigning them in name order preserves tie-breaking.
    singletons = with_position(singletons, ["artist"], "label")
    merged, n_leaders = _merge_until_converged(
        network, materialize(singletons), n_leaders=1
    )
    refined, _ = _merge_until_converged(
        network, materialize(_reassign_members(network, merged)), n_leaders
    )
    label_names = singletons.selectExpr("label AS node", "artist AS label")
    artist_labels = refined.groups.hot.join(
        refined.members.selectExpr("artist", "label AS node"),
        label_names,
        "artist",
        hint=SHUFFLE_HASH_HINT,
    )
    labelled = network.artists.join(
        artist_labels.drop("node").hint(SHUFFLE_HASH_HINT), "artist", "left"
    )
    communities = materialize(
        labelled.withColumn("label", F.coalesce("label", "artist"))
    )
    for members, groups, track_groups in (merged, refined):
        release_scratch_tables(members, groups.table, track_groups)
    return communities


def _merge_until_converged(
    network: ArtistNetwork, members: DataFrame, n_leaders: int
) -> tuple[Grouping, int]:
    """Merge groups until no merge increases modularity. Return the grouping and the final leader count."""
    moves = members.selectExpr("artist", "volume", "label AS target")
    group_credits = network.hot_artists.join(
        network.credits, moves, "cast_id", hint=SHUFFLE_HASH_HINT
    ).withColumn("n", F.lit(1))
    levels, stale_tables = [], ()
    while True:
        volumes = moves.groupBy(F.col("target").alias("node")).agg(
            F.sum("volume").alias("volume")
        )
        groups = materialize_sizes(volumes, "node", "volume", total=F.sum("volume"))
        track_groups, track_metrics = materialize_with_metrics(
            _rank_groups_per_track(group_credits, groups),
            most_others=F.expr("max(cast_size - n)"),
        )
        release_scratch_tables(*stale_tables)
        links = _links_to_leaders(network, track_groups, n_leaders)
        moves, move_metrics = materialize_with_metrics(
            _find_merge_targets(links, groups), n=F.expr("count_if(node != target)")
        )
        levels.append(ContractionLevel(moves, groups.hot))
        if (
            not move_metrics["n"]
            and track_groups.groupBy("cast_id")
            .count()
            .filter(F.col("count") > n_leaders + 1)
            .isEmpty()
        ):
            break
        group_credits = groups.hot.join(
            track_groups, moves.drop("volume"), "cast_id", hint=SHUFFLE_HASH_HINT
        )
        n_leaders = min(2 * n_leaders, track_metrics["most_others"])
        stale_tables = (track_groups, groups.table)
    labelled = resolve_final_labels(
        members.withColumnRenamed("label", "start"), "start", levels, SHUFFLE_HASH_HINT
    )
    labelled = materialize(labelled.drop("start"))
    release_scratch_tables(members, *(level.moves for level in levels))
    return Grouping(labelled, groups, track_groups), n_leaders


def _rank_groups_per_track(group_credits: DataFrame, groups: KeySizeStats) -> DataFrame:
    """Count each group's artists per track as ``n`` and add the sort key ``standing`` (``n`` desc, volume asc)."""
    artist_counts = group_credits.groupBy(
        "cast_id", "cast_size", F.col("target").alias("node")
    ).agg(F.sum("n").alias("n"))
    track_groups = groups.hot.join(
        artist_counts.filter("n < cast_size"),
        groups.table,
        "cast_id",
        hint=SHUFFLE_HASH_HINT,
    )
    return track_groups.withColumn(
        "standing", F.expr("struct(-n AS minus_n, volume, node)")
    )


def _select_leaders(track_groups: DataFrame, n_leaders: int) -> DataFrame:
    return top_k_per_group(
        track_groups, ["cast_id"], ["standing"], n_leaders
    ).selectExpr("cast_id", "standing AS leader")


def _links_to_leaders(
    network: ArtistNetwork, track_groups: DataFrame, n_leaders: int
) -> DataFrame:
    """Link each track's leaders to its lower-ranked groups in both directions, summing the weights over tracks."""
    pairs = network.hot_casts.join(
        track_groups,
        _select_leaders(track_groups, n_leaders),
        "node",
        hint=SHUFFLE_HASH_HINT,
    )
    pairs = pairs.filter("leader < standing")
    endpoints = "inline(array(struct(standing AS own, leader AS other), struct(leader AS own, standing AS other)))"
    # Use decimals so that the sums do not depend on row order.
    links = pairs.selectExpr(
        endpoints,
        "CAST(-leader.minus_n * (n / (cast_size - 1)) AS decimal(28, 14)) AS weight",
    )
    return links.groupBy(
        "own.node",
        "own.volume",
        F.col("other.node").alias("target"),
        F.col("other.volume").alias("their_volume"),
    ).agg(F.sum("weight").cast("double").alias("weight"))


def _find_merge_targets(links: DataFrame, groups: KeySizeStats) -> DataFrame:
    """Return each group's merge ``target`` at this level. A group that does not move is its own target."""
    loss = (
        F.col("volume").cast("double") * F.col("their_volume")
        - F.col("weight") * groups.measured["total"]
    )
    candidate = F.struct(loss.alias("loss"), "their_volume", "target")
    best_candidates = (
        links.filter(loss < 0)
        .groupBy("node", "volume")
        .agg(F.min(candidate).alias("best"))
    )
    proposed_moves = best_candidates.filter(
        "(best.their_volume, best.target) > (volume, node)"
    ).select("node", "best.target")
    moving_nodes = proposed_moves.select(F.col("node").alias("target"))
    accepted_moves = groups.hot.renamed("target").join(
        proposed_moves, moving_nodes, "node", "left_anti", SHUFFLE_HASH_HINT
    )
    return groups.table.join(
        accepted_moves.hint(SHUFFLE_HASH_HINT), "node", "left"
    ).withColumn("target", F.coalesce("target", "node"))


def _reassign_members(network: ArtistNetwork, grouping: Grouping) -> DataFrame:
    """Assign each member to the group where its link weight most exceeds the weight expected by chance.

    The candidates are its current group and the leaders of its tracks.
    """
    members, groups, track_groups = grouping
    members = groups.hot.join(
        members.toDF("artist", "own_volume", "node"),
        groups.table,
        "artist",
        hint=SHUFFLE_HASH_HINT,
    )
    credits = network.hot_artists.join(
        network.credits, members, "cast_id", hint=SHUFFLE_HASH_HINT
    )
    credits = network.hot_casts.join(
        credits, _select_leaders(track_groups, 1), "artist", "left", SHUFFLE_HASH_HINT
    )
    counts = track_groups.select("cast_id", "node", "n").hint(SHUFFLE_HASH_HINT)
    # The leader's artist count is already known, so the largest group of a huge cast cannot skew this join.
    non_leader_credits = credits.filter("leader.node != node").join(
        counts, ["cast_id", "node"]
    )
    leader_credits = credits.filter("(leader.node != node) IS NOT TRUE").withColumn(
        "n", F.expr("nvl(-leader.minus_n, cast_size)")
    )
    own_group_exprs = (
        "struct(true AS is_own, node AS label, volume - own_volume AS others) AS choice",
        "n - 1 AS partners",
    )
    leader_group_exprs = (
        "struct(false AS is_own, leader.node AS label, leader.volume AS others)",
        "-leader.minus_n",
    )
    credit_columns = ("artist", "own_volume", "cast_size")
    candidate_weights = (
        leader_credits.unionByName(non_leader_credits)
        .selectExpr(*credit_columns, *own_group_exprs)
        .union(non_leader_credits.selectExpr(*credit_columns, *leader_group_exprs))
        .groupBy("artist", F.col("own_volume").alias("volume"), "choice")
        .agg(
            F.expr("sum(CAST(partners / (cast_size - 1) AS decimal(28, 14))) AS weight")
        )
    )
    gain = F.col("weight") - F.col("volume") * (
        F.col("choice.others") / groups.measured["total"]
    )
    return candidate_weights.groupBy("artist", "volume").agg(
        F.max(F.struct(gain, "choice"))["choice"]["label"].alias("label")
    )


def artist_communities(tracks: DataFrame) -> DataFrame:
    """Return each artist's ``community``, named after its highest-degree member, and that community's profile.

    The profile covers the members' distinct tracks: ``n_artists``, ``n_tracks``, the most common genre
    with its share of those tracks, and their mean energy. ``internal_share`` is the fraction of the members'
    collaborations that are within the community; it is null for an artist with no collaborations.
    """
    network = ArtistNetwork.of(build_edges(tracks))
    members = detect_communities(network)
    top_artist = F.max(F.struct("degree", "artist"))["artist"]
    communities = members.groupBy("label").agg(
        top_artist.alias("community"), F.count("*").alias("n_artists")
    )
    profiles = communities.join(
        _build_community_profiles(tracks, network, members).hint(SHUFFLE_HASH_HINT),
        "label",
    )
    profiles = materialize_sizes(profiles, "label", "n_artists")
    return profiles.hot.join(
        members.select("artist", "label"),
        profiles.table,
        "artist",
        hint=SHUFFLE_HASH_HINT,
    ).drop("label")


def _build_community_profiles(
    tracks: DataFrame, network: ArtistNetwork, members: DataFrame
) -> DataFrame:
    labelled_edges = network.hot_artists.join(
        network.edges,
        members.select("artist", "label"),
        "track_id",
        hint=SHUFFLE_HASH_HINT,
    )
    community_tracks = materialize(
        labelled_edges.groupBy("label", "track_id", "cast_size").agg(
            F.count("*").alias("n_members")
        )
    )
    n, size = F.col("n_members"), F.col("cast_size")
    track_stats = (
        network.hot_tracks.join(
            community_tracks,
            max_measures_per_track(tracks, ["energy"]),
            "label",
            "left",
            "merge",
        )
        .groupBy("label")
        .agg(
            F.count("*").alias("n_tracks"),
            (
                F.sum(F.try_divide(n * (n - 1), size - 1)) / F.sum(F.when(size > 1, n))
            ).alias("internal_share"),
            F.avg("energy").alias("avg_energy"),
        )
    )
    per_genre = network.hot_tracks.join(
        community_tracks, genre_tracks(tracks), "label", hint="merge"
    )
    per_genre = per_genre.groupBy("label", "genre").count()
    top_genres = per_genre.groupBy("label").agg(
        F.max(F.struct("count", "genre")).alias("top")
    )
    return track_stats.join(top_genres.hint(SHUFFLE_HASH_HINT), "label", "left").select(
        *track_stats.columns,
        F.col("top.genre").alias("top_genre"),
        (F.col("top.count") / F.col("n_tracks")).alias("top_genre_share"),
    )
