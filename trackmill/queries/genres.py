"""Genre queries: rankings, overlap, top artists and album name word frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators import genres, overlap, words
from trackmill.operators.hubs import build_edges, hub_edges
from trackmill.operators.profiling import top_k_values
from trackmill.plans.artist_graph import write_genre_rankings
from trackmill.plans.frequency_report import append_top_genres
from trackmill.sources.storage import resolve_output_folder
from trackmill.sources.tables import read_tracks


def _compute_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = read_tracks(spark, data_dir)
    return genres.genre_cluster_counts(tracks, hub_edges(build_edges(tracks)))


def top_genres_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 genres by row count."""
    return genres.top_genres_overall(genres.genre_counts(read_tracks(spark, data_dir)))


def top_genres_in_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 genres by row count among hub artists' tracks."""
    return genres.top_genres_in_clusters(_compute_cluster_counts(spark, data_dir))


def genre_ranking_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the top 30 genres in the whole catalogue with the top 30 among hub artists' tracks."""
    tracks = read_tracks(spark, data_dir)
    return write_genre_rankings(
        tracks, hub_edges(build_edges(tracks)), resolve_output_folder(spark, output)
    )


def hub_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's lift and rank gain among hub artists' tracks relative to the whole catalogue."""
    return genres.hub_genre_lift(_compute_cluster_counts(spark, data_dir))


def top_genres_append_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the 50 most frequent raw genre values to the log under ``output``, and count each entry's occurrences."""
    ranking = top_k_values(
        read_tracks(spark, data_dir).fillna("", "track_genre"), "track_genre"
    )
    log = append_top_genres(ranking, resolve_output_folder(spark, output))
    return log.groupBy("rank", "track_genre", "freq").agg(F.count("*").alias("copies"))


def top_artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten artists by track count, with their share of its tracks."""
    return genres.top_artists_per_genre(read_tracks(spark, data_dir))


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared track counts and Jaccard similarity for genre pairs to find near-duplicate genres."""
    return overlap.genre_overlap(genres.genre_tracks(read_tracks(spark, data_dir)))


def genre_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct lowercase (genre, album) pairs where neither value is empty."""
    albums = words.distinct_genre_albums(read_tracks(spark, data_dir))
    return albums.filter((F.col("genre") != "") & (F.col("album") != ""))


def album_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each genre's distinct album names into one row per word, excluding stop words."""
    return words.tokenize_words(genre_albums(spark, data_dir), "album")


def distinctive_album_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top ten album name words by lift."""
    return words.distinctive_words(
        words.album_words_by_genre(genre_albums(spark, data_dir))
    )
