"""The materialised artist network and per-artist link counts."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.operators.sampling import sample_fraction
from trackmill.operators.skew import HotKeys, materialize_sizes
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)
from trackmill.sources.tables import create_small_table

# Only casts up to this size are expanded into pairs, which keeps the pair count linear in the number of edges.
MAX_SMALL_CAST_SIZE = 32
# Fraction of edges sampled to detect casts that must be split across several tasks.
CAST_SAMPLE_FRACTION = 0.01

# Join hint for lookup tables that grow with the network. Without it, Spark collects and broadcasts them while their
# compressed files look small, then falls back to a sort-merge join, which sorts the much larger side.
SHUFFLE_HASH_HINT = "shuffle_hash"


@dataclass(frozen=True)
class ArtistNetwork:
    """Edges prepared for repeated joins.

    ``edges`` has every (artist, track_id) with the track's ``cast_size`` and, if that is over 1, a numeric
    ``cast_id``, which is much cheaper to shuffle than the track id. ``artists`` has every artist with
    a unique numeric ``id``, its ``degree``, and its ``strength``: the shared track count summed over its links.
    """

    edges: DataFrame
    artists: DataFrame
    hot_artists: HotKeys
    hot_tracks: HotKeys
    hot_casts: HotKeys
    largest_cast: int

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        """Build the network from distinct (artist, track_id) edges."""
        edges, metrics = materialize_with_metrics(
            _with_casts(edges), largest=F.max("cast_size")
        )
        largest_cast = metrics["largest"] or 0
        casts = (
            edges.filter("cast_size > 1")
            .select("track_id", "cast_id", "cast_size")
            .distinct()
        )
        hot_tracks = HotKeys.settled(casts, "track_id", "cast_size", largest_cast)
        hot_casts = HotKeys.settled(casts, "cast_id", "cast_size", largest_cast)
        per_artist = edges.groupBy("artist").agg(
            F.expr("count(*) AS degree"), F.expr("sum(cast_size - 1) AS strength")
        )
        artist_stats = materialize_sizes(
            per_artist.withColumn("id", F.monotonically_increasing_id()),
            "artist",
            "degree",
        )
        return cls(
            edges,
            artist_stats.table,
            artist_stats.hot,
            hot_tracks,
            hot_casts,
            largest_cast,
        )

    @property
    def credits(self) -> DataFrame:
        """The edges of tracks with more than one artist."""
        return self.edges.filter("cast_size > 1")


def _with_casts(edges: DataFrame) -> DataFrame:
    """Add ``cast_size`` and ``cast_id`` in one shuffle by track.

    Hot tracks, estimated from a sample to be too large for one task, bypass the shuffle. There are at most
    ``MAX_HOT_KEYS`` of them, and they are assigned odd cast ids.
    """
    sampled = sample_fraction(
        edges, ["artist", "track_id"], CAST_SAMPLE_FRACTION
    ).groupBy("track_id")
    hot_tracks = HotKeys.of(
        sampled.agg((F.count("*") / CAST_SAMPLE_FRACTION).alias("estimate")),
        "track_id",
        "estimate",
    )
    hot_track_ids = [row.track_id for row in hot_tracks.slices.collect()]
    is_hot = F.col("track_id").isin(hot_track_ids)
    track_window = Window.partitionBy("track_id")
    regular_edges = (
        edges.filter(~is_hot)
        .repartition("track_id")
        .withColumn("cast_id", 2 * F.monotonically_increasing_id())
        .withColumns(
            {
                "cast_size": F.count("*").over(track_window),
                "cast_id": F.min("cast_id").over(track_window),
            }
        )
        .withColumn("cast_id", F.expr("IF(cast_size > 1, cast_id, NULL)"))
    )
    if not hot_track_ids:
        return regular_edges
    cast_sizes = edges.filter(is_hot).groupBy("track_id").count().collect()
    cast_rows = [(*row, 2 * index + 1) for index, row in enumerate(cast_sizes)]
    hot_casts = create_small_table(
        edges.sparkSession,
        cast_rows,
        "track_id string, cast_size bigint, cast_id bigint",
    )
    return regular_edges.unionByName(
        edges.filter(is_hot).join(F.broadcast(hot_casts), "track_id")
    )


def small_cast_pairs(
    credits: DataFrame, max_size: int = MAX_SMALL_CAST_SIZE, member: str = "artist"
) -> DataFrame:
    """Self-join casts of at most ``max_size`` to pair each credit with every other member, as ``partner``."""
    small_credits = credits.filter(F.col("cast_size") <= max_size)
    partners = small_credits.select("cast_id", F.col(member).alias("partner"))
    return small_credits.join(partners, "cast_id").filter(
        F.col(member) != F.col("partner")
    )


def count_links(network: ArtistNetwork) -> DataFrame:
    """Return ``n_links``, the exact distinct partner count, for each artist with at least one partner.

    Sets of artists are stored as bitmaps, one row per ``word`` of 64 ids. An artist's largest large cast, its
    ``anchor``, is counted from its size alone. Only the additional partners from its other casts are enumerated.
    """
    artist_ids = network.artists.select("artist", "id")
    credits = network.hot_artists.join(
        network.credits, artist_ids, "cast_id", hint=SHUFFLE_HASH_HINT
    )
    credits = materialize(credits.drop("artist", "track_id"))
    partner_bitmaps = (
        small_cast_pairs(credits, member="id")
        .groupBy("id", _bitmap_word_index("partner"))
        .agg(_aggregate_bitmap("partner"))
    )
    if network.largest_cast <= MAX_SMALL_CAST_SIZE:
        counts = partner_bitmaps.selectExpr("id", "bit_count(bits) AS n")
    else:
        counts = _add_large_cast_counts(
            partner_bitmaps, credits.filter(F.col("cast_size") > MAX_SMALL_CAST_SIZE)
        )
    return artist_ids.join(
        counts.groupBy("id").agg(F.sum("n").alias("n_links")), "id"
    ).drop("id")


def _add_large_cast_counts(
    partner_bitmaps: DataFrame, large_credits: DataFrame
) -> DataFrame:
    """Return partial counts (``id``, ``n``) that sum to each artist's distinct partner count.

    ``partner_bitmaps`` holds the partners from small casts. Artists with exactly the same large casts share a
    ``circle`` key, a 128-bit hash, and are processed together.
    """
    cast_bitmaps = materialize(
        large_credits.groupBy("cast_id", _bitmap_word_index("id")).agg(
            _aggregate_bitmap("id")
        )
    )
    members = large_credits.groupBy("id").agg(
        F.expr(
            "concat(bit_xor(xxhash64(1, cast_id)), ':', bit_xor(xxhash64(2, cast_id))) AS circle"
        ),
        F.expr("max(struct(cast_size, cast_id)).cast_id AS anchor"),
        F.expr("max(cast_size) - 1 AS in_anchor"),
        F.expr("count(*) AS n_casts"),
    )
    members = materialize_sizes(members, "id", "n_casts")
    other_casts = members.hot.join(large_credits, members.table, "cast_id").filter(
        "cast_id != anchor"
    )
    other_casts = materialize(
        other_casts.select(
            "circle", F.struct("anchor", "cast_id").alias("overlap")
        ).distinct()
    )

    overlaps = materialize_sizes(
        other_casts.groupBy("overlap").count(), "overlap", "count"
    )
    cast_diffs = _clear_known_bits(
        overlaps.table.select("overlap", "overlap.*").join(cast_bitmaps, "cast_id"),
        cast_bitmaps,
        "anchor",
    )
    extra_bitmaps = overlaps.hot.join(
        other_casts, cast_diffs.select("overlap", "word", "bits"), "circle"
    )
    extra_bitmaps = materialize(
        extra_bitmaps.groupBy("circle", "word").agg(F.bit_or("bits").alias("bits"))
    )
    release_scratch_tables(other_casts, overlaps.table)

    extra_counts = extra_bitmaps.groupBy("circle").agg(
        F.sum(F.bit_count("bits")).alias("n_beyond")
    )
    hot_circles = HotKeys.of(members.table.groupBy("circle").count(), "circle", "count")
    large_cast_counts = hot_circles.join(members.table, extra_counts, "id", "left")
    uncounted = _clear_known_bits(
        _clear_known_bits(
            partner_bitmaps.join(members.table, "id"), cast_bitmaps, "anchor"
        ),
        extra_bitmaps,
        "circle",
    )
    small_cast_partners = partner_bitmaps.join(
        members.table, "id", "left_anti"
    ).unionByName(uncounted.select(*partner_bitmaps.columns))
    return large_cast_counts.selectExpr(
        "id", "in_anchor + zeroifnull(n_beyond) AS n"
    ).unionByName(small_cast_partners.selectExpr("id", "bit_count(bits) AS n"))


def _clear_known_bits(
    df: DataFrame, known_bitmaps: DataFrame, join_key: str
) -> DataFrame:
    """Clear the ``bits`` set in the matching (key, word, bits) row of ``known_bitmaps``, dropping empty words."""
    joined = df.join(
        known_bitmaps.toDF(join_key, "word", "known"), [join_key, "word"], "left"
    )
    return (
        joined.withColumn("bits", F.expr("bits & ~zeroifnull(known)"))
        .filter("bits != 0")
        .drop("known")
    )


def _bitmap_word_index(member: str) -> Column:
    return F.shiftright(member, 6).alias("word")


def _aggregate_bitmap(member: str) -> Column:
    return F.expr(f"bit_or(shiftleft(1L, int({member} & 63))) AS bits")
