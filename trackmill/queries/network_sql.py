"""DuckDB reference SQL for the artist collaborations query."""

from trackmill.queries.common_sql import CATALOGUE_CTES

ARTIST_COLLABORATIONS = f"""
WITH {CATALOGUE_CTES},
sized AS (FROM edges JOIN degrees USING (artist)),
rated AS (SELECT track_id, max(popularity) AS popularity FROM tracks GROUP BY track_id)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS shared_tracks,
    count(*) / (a.degree + b.degree - count(*)) AS jaccard, avg(popularity) AS avg_popularity
FROM sized a JOIN sized b USING (track_id) JOIN rated USING (track_id)
WHERE a.artist < b.artist GROUP BY a.artist, b.artist, a.degree, b.degree
"""
