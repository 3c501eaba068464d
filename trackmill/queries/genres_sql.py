"""DuckDB reference SQL for the genre queries."""

from trackmill.queries import common_sql as sql
from trackmill.queries.common_sql import CATALOGUE_CTES

_GENRE_RANKING_CTES = f"""{CATALOGUE_CTES},
counts AS (
    SELECT genre, count(*) AS overall_freq,
        count(*) FILTER (track_id IN (SELECT track_id FROM hub_edges)) AS cluster_freq
    FROM genre_rows GROUP BY genre),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY overall_freq DESC, genre DESC) AS overall_rank,
        row_number() OVER (ORDER BY cluster_freq DESC, genre DESC) AS cluster_rank
    FROM counts),
overall AS (SELECT overall_rank AS rank, genre, overall_freq AS freq FROM ranked WHERE rank <= 30),
clusters AS (SELECT cluster_rank AS rank, genre, cluster_freq AS freq FROM ranked WHERE rank <= 30 AND freq > 0)"""

TOP_GENRES_OVERALL = f"WITH {_GENRE_RANKING_CTES} FROM overall"

TOP_GENRES_IN_CLUSTERS = f"WITH {_GENRE_RANKING_CTES} FROM clusters"

GENRE_RANKING_COMPARISON = f"""
WITH {_GENRE_RANKING_CTES}
SELECT rank, overall.genre AS overall_genre, overall.freq AS overall_freq,
    clusters.genre AS cluster_genre, clusters.freq AS cluster_freq
FROM overall FULL JOIN clusters USING (rank)
"""

HUB_GENRE_LIFT = f"""
WITH {_GENRE_RANKING_CTES}
SELECT genre, overall_freq, cluster_freq,
    (cluster_freq / overall_freq) / nullif(sum(cluster_freq) OVER () / sum(overall_freq) OVER (), 0) AS lift,
    overall_rank - cluster_rank AS rank_gain
FROM ranked
"""

TOP_GENRES_LOGGED_ONCE = """
SELECT row_number() OVER (ORDER BY freq DESC, track_genre DESC) AS rank, track_genre, freq, 1::BIGINT AS copies
FROM (SELECT coalesce(track_genre, '') AS track_genre, count(*) AS freq FROM tracks GROUP BY 1)
QUALIFY rank <= 50
"""

_GENRE_LISTING_CTES = f"""{CATALOGUE_CTES},
listed AS (SELECT DISTINCT genre, track_id FROM genre_rows WHERE track_id <> ''),
sizes AS (SELECT genre, count(*) AS n FROM listed GROUP BY genre)"""

TOP_ARTISTS_PER_GENRE = f"""
WITH {_GENRE_LISTING_CTES},
credited AS (
    SELECT genre, artist, count(DISTINCT track_id) AS num_tracks
    FROM {sql.explode_artists("genre_rows")} WHERE artist <> '' AND track_id <> '' GROUP BY genre, artist)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY num_tracks DESC, artist DESC) AS rank,
    artist, num_tracks, num_tracks / n AS track_share
FROM credited JOIN sizes USING (genre) QUALIFY rank <= 10
"""

GENRE_OVERLAP = f"""
WITH {_GENRE_LISTING_CTES}, sized AS (FROM listed JOIN sizes USING (genre))
SELECT a.genre AS genre_a, b.genre AS genre_b, a.n AS tracks_a, b.n AS tracks_b, count(*) AS shared_tracks,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.track_id = b.track_id AND a.genre < b.genre GROUP BY a.genre, b.genre, a.n, b.n
"""

GENRE_ALBUMS = (
    f"FROM {sql.distinct_genre_albums('tracks')} WHERE genre <> '' AND album <> ''"
)

ALBUM_WORDS = f"FROM {sql.album_words(f'({GENRE_ALBUMS})')}"

DISTINCTIVE_ALBUM_WORDS = f"""
WITH counts AS (SELECT genre, word, count(*) AS word_count FROM ({ALBUM_WORDS}) GROUP BY genre, word),
scored AS (
    SELECT *, (sum(word_count) OVER (PARTITION BY word))::BIGINT AS total_count,
        (word_count / sum(word_count) OVER (PARTITION BY genre)) / (total_count / sum(word_count) OVER ()) AS lift
    FROM counts)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY word_count / total_count DESC, word_count DESC, word DESC) AS rank,
    word, word_count, total_count, lift
FROM scored WHERE word_count >= 3 QUALIFY rank <= 10
"""
