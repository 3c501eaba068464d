"""Deduplication of artist names that differ only in case, whitespace or Unicode form."""

import unicodedata
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.operators.hubs import HUB_DEGREE, entity_degrees
from trackmill.operators.skew import materialize_sizes
from trackmill.sources.storage import materialize, release_scratch_tables


class MergedSpellings(NamedTuple):
    """One row per original spelling in ``artists``, and the deduplicated ``edges`` using canonical names."""

    artists: DataFrame
    edges: DataFrame


def merge_spellings(edges: DataFrame, min_degree: int = HUB_DEGREE) -> MergedSpellings:
    """Map each name to its ``canonical`` spelling: the variant with the most tracks, breaking ties by name descending.

    Each row has the spelling's own ``degree`` and the merged artist's ``n_spellings``, ``merged_degree`` and
    ``is_hub``.
    """
    edges = materialize(edges)
    normalized = entity_degrees(edges).withColumn(
        "plain", normalize_name(F.col("artist"))
    )
    spellings = materialize_sizes(normalized, "artist", "degree")
    top_spelling = F.max(F.struct("degree", "artist"))["artist"]
    groups = spellings.table.groupBy("plain").agg(
        top_spelling.alias("canonical"), F.count("*").alias("n_spellings")
    )
    groups = materialize_sizes(groups, "plain", "n_spellings")
    name_mapping = materialize(
        groups.hot.join(spellings.table, groups.table, spread_by="artist")
    )

    joined = spellings.hot.join(
        edges,
        name_mapping.filter("artist != canonical"),
        spread_by="track_id",
        how="left",
    )
    merged_edges = materialize(
        joined.select(
            F.coalesce("canonical", "artist").alias("artist"), "track_id"
        ).distinct()
    )
    release_scratch_tables(edges, spellings.table)
    degrees = groups.table.join(
        entity_degrees(merged_edges).toDF("canonical", "merged_degree"), "canonical"
    )
    artists = groups.hot.join(
        name_mapping, degrees.select("plain", "merged_degree"), spread_by="artist"
    ).drop("plain")
    return MergedSpellings(
        artists.withColumn("is_hub", F.col("merged_degree") >= min_degree), merged_edges
    )


def normalize_name(name: Column) -> Column:
    """Apply NFKC normalisation, lowercase, and collapse and trim whitespace. Accents are preserved."""

    # Spark has no built-in Unicode normalisation.
    @F.arrow_udf("string")
    def normalize_nfkc(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and unicodedata.normalize("NFKC", text)
                for text in names.to_pylist()
            ],
            pa.string(),
        )

    return F.trim(F.regexp_replace(F.lower(normalize_nfkc(name)), r"\s+", " "))
