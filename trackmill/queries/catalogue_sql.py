"""DuckDB reference SQL for the catalogue queries."""

from trackmill.queries import common_sql as sql
from trackmill.queries.common_sql import CATALOGUE_CTES
from trackmill.schema import LISTING_KEY, NUMERIC_COLUMNS, TRACK_COLUMNS

_TEXT_COLUMNS = ("track_id", "artists", "album_name", "track_name", "track_genre")

TRACK_COLUMNS_ONLY = f"SELECT {sql.TRACK_LIST} FROM tracks"

CLEAN_TRACKS = f"""
SELECT * REPLACE (trim(artists, ' ') AS artists, trim(track_name, ' ') AS track_name),
    duration_ms / 60000.0 AS duration_min
FROM tracks WHERE {sql.IS_CLEAN}
"""

ONE_ROW_PER_TRACK = (
    "FROM tracks QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_idx) = 1"
)

_CONFLICT_EXPRESSIONS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(set(TRACK_COLUMNS) - set(LISTING_KEY))
)
DUPLICATE_TRACK_CONFLICTS = f"""
SELECT track_id, count(*) AS n_rows, count(DISTINCT track_genre) AS n_genres,
    min(popularity) AS min_popularity, max(popularity) AS max_popularity, concat_ws(',', {_CONFLICT_EXPRESSIONS}) AS conflicts
FROM tracks WHERE track_id <> '' GROUP BY track_id HAVING n_rows > 1
"""

ARTIST_CREDITS = f"""
WITH {CATALOGUE_CTES}
SELECT row_idx, generate_subscripts(items, 1)::INT AS position, track_id, trim(unnest(items), ' ') AS artist
FROM (SELECT *, string_split(artists, ';') AS items FROM cleaned)
"""

SPEECH_RATIO_BUCKETS = f"""
SELECT row_idx, track_id, speechiness / nullif(popularity + 1.0, 0) AS speech_ratio,
    CASE WHEN speech_ratio >= 0.001 THEN 'HI' WHEN speech_ratio >= 0.0005 THEN 'MID' ELSE 'LO' END AS speech_bucket
FROM {sql.apply_quality_gate("tracks")}
"""

GATED_ARTIST_SUMMARY = sql.artist_summary(sql.apply_quality_gate("tracks"))

TRACK_NAME_LENGTHS = """
SELECT row_idx, track_name,
    CASE WHEN length(track_name) > 50 THEN 'Long' WHEN length(track_name) > 20 THEN 'Medium' ELSE 'Short' END AS bucket
FROM tracks
"""

COLUMN_SUMMARIES = " UNION ALL BY NAME ".join(
    [
        f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
            min(x) AS min_value, max(x) AS max_value FROM (SELECT {sql.finite_or_null(name)} AS x FROM tracks)"""
        for name in NUMERIC_COLUMNS
    ]
    + [
        f"""SELECT '{name}' AS column_name, count({name}) AS n,
            min({name}) AS min_text, max({name}) AS max_text FROM tracks"""
        for name in _TEXT_COLUMNS
    ]
)

ENERGY_FREQUENCIES = """
SELECT energy AS value, count(*) AS freq, row_number() OVER (ORDER BY count(*) DESC, energy DESC NULLS LAST) AS rank
FROM tracks GROUP BY energy
"""

TOP_ALBUMS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, album_name DESC NULLS LAST) AS rank, album_name AS value,
    count(*) AS freq
FROM tracks GROUP BY album_name QUALIFY rank <= 50
"""

POPULARITY_ENERGY_TEMPO = "SELECT DISTINCT popularity, energy, tempo FROM tracks"

ROWS_WITH_POPULARITY_BUCKET = f"""
SELECT row_idx, track_id, popularity, {sql.POPULARITY_BUCKET} AS popularity_bucket FROM tracks
"""

ROWS_PER_EXPORT_FORMAT = (
    "SELECT 'csv' AS format, * FROM tracks UNION ALL SELECT 'tsv', * FROM tracks"
)

_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)
ROWS_WITH_INFERRED_TYPES = (
    f"SELECT * REPLACE (row_idx::INT AS row_idx, {_EMPTY_AS_NULL}) FROM tracks"
)
