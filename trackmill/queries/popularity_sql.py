"""DuckDB reference SQL for the popularity queries."""

from trackmill.queries import common_sql as sql
from trackmill.queries.common_sql import CATALOGUE_CTES
from trackmill.schema import FEATURES

_FEATURE_PAIRS = sql.feature_pairs(sql.with_null_row("cleaned"))
_FEATURE_FITS = sql.fit_linear_regressions(_FEATURE_PAIRS, "feature")

POPULARITY_BUCKET_KPIS = f"""
WITH {CATALOGUE_CTES}
SELECT {sql.POPULARITY_BUCKET} AS popularity_bucket, count(*) AS num_tracks, {sql.means()}
FROM first_rows GROUP BY popularity_bucket
"""

GENRE_BUCKET_KPIS = f"""
WITH {CATALOGUE_CTES},
banded AS (SELECT *, {sql.POPULARITY_BUCKET} AS bucket FROM first_rows),
listed AS (
    FROM (SELECT DISTINCT track_id, lower(track_genre) AS genre FROM cleaned WHERE track_genre <> '')
    JOIN banded USING (track_id))
SELECT level, genre, bucket AS popularity_bucket, count(*) AS num_tracks, {sql.means()}
FROM (
    SELECT 'genre_bucket' AS level, genre, bucket, {sql.FEATURE_LIST} FROM listed
    UNION ALL SELECT 'genre', genre, '', {sql.FEATURE_LIST} FROM listed
    UNION ALL SELECT 'bucket', '', bucket, {sql.FEATURE_LIST} FROM banded
    UNION ALL SELECT 'all', '', '', {sql.FEATURE_LIST} FROM banded)
GROUP BY level, genre, bucket
"""

PER_ARTIST_STATS = f"WITH {CATALOGUE_CTES} {sql.artist_stats('cleaned')}"

FEATURE_CORRELATIONS = f"""
WITH {CATALOGUE_CTES}
SELECT feature, n, pearson_corr, row_number() OVER (ORDER BY abs(pearson_corr) DESC NULLS LAST, feature) AS rank
FROM {_FEATURE_FITS}
"""

FEATURE_REGRESSIONS = f"""
WITH {CATALOGUE_CTES}
SELECT feature, n, slope, intercept, r2, row_number() OVER (ORDER BY r2 DESC NULLS LAST, feature) AS rank FROM {_FEATURE_FITS}
"""

GENRE_FEATURE_REGRESSIONS = f"""
WITH {CATALOGUE_CTES}, listed AS (FROM genre_rows WHERE {sql.IS_CLEAN})
SELECT * EXCLUDE (covariance) FROM {sql.fit_linear_regressions(sql.feature_pairs("listed", "genre"), "genre, feature")}
"""

FEATURE_CORRELATION_MATRIX = f"""
WITH {CATALOGUE_CTES},
cells AS {sql.unpivot_measures(sql.with_null_row("cleaned"), (*FEATURES, "popularity"), "row_idx")},
pairs AS (
    SELECT a.measure AS variable_a, b.measure AS variable_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b ON a.row_idx IS NOT DISTINCT FROM b.row_idx AND a.measure < b.measure)
SELECT variable_a, variable_b, n, covariance, pearson_corr FROM {sql.fit_linear_regressions("pairs", "variable_a, variable_b")}
"""

FEATURE_RANK_CORRELATIONS = f"""
WITH {CATALOGUE_CTES},
ranks AS (
    SELECT feature,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS x,
        rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2 AS y
    FROM {_FEATURE_PAIRS} WHERE x + y IS NOT NULL
    UNION ALL SELECT unnest({list(FEATURES)}), NULL, NULL)
SELECT feature, n, pearson_corr AS spearman_corr FROM {sql.fit_linear_regressions("ranks", "feature")}
"""

FEATURE_POPULARITY_GRID = f"""
WITH {CATALOGUE_CTES},
ranged AS (
    SELECT feature, x, y AS popularity,
        min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM {_FEATURE_PAIRS} WHERE x + y IS NOT NULL)
SELECT feature, if(hi = lo, 0, least(floor((20 * (x - lo)) / (hi - lo)), 19))::INT AS bin,
    {sql.POPULARITY_BUCKET} AS popularity_bucket, count(*) AS n, avg(x) AS avg_value, avg(popularity) AS avg_popularity
FROM ranged GROUP BY feature, bin, popularity_bucket
"""

VARIANCE_BY_CATEGORY = f"""
WITH {sql.CATALOGUE_CTES},
described AS (
    SELECT popularity::DOUBLE AS y, explicit::VARCHAR AS explicit, key::VARCHAR AS key, mode::VARCHAR AS mode,
        time_signature::VARCHAR AS time_signature, lower(track_genre) AS genre,
        trim(split_part(artists, ';', 1), {sql.BLANKS}) AS artist,
        nullif(artist, '') || ';' || nullif(album_name, '') AS album
    FROM first_rows WHERE popularity IS NOT NULL),
centred AS (
    SELECT *, avg(y) OVER (PARTITION BY factor) AS mean, avg(y) OVER (PARTITION BY factor, level) AS level_mean
    FROM (UNPIVOT described ON COLUMNS(* EXCLUDE y) INTO NAME factor VALUE level) WHERE level <> ''),
factors AS (SELECT unnest(['explicit', 'key', 'mode', 'time_signature', 'genre', 'artist', 'album']) AS factor)
SELECT factor, count(y) AS n, count(DISTINCT level) AS n_levels,
    CASE WHEN min(y) < max(y) THEN sum((level_mean - mean) ** 2) / sum((y - mean) ** 2) END AS eta_squared,
    1 - (1 - eta_squared) * (n - 1) / nullif(n - n_levels, 0) AS adjusted
FROM factors LEFT JOIN centred USING (factor) GROUP BY factor
"""
