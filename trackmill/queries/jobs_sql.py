"""DuckDB reference SQL for the end-to-end batch jobs."""

from trackmill.queries import common_sql as sql
from trackmill.queries.common_sql import EXPORT_CTES

POPULARITY_STUDY_FIGURES = f"""
WITH {EXPORT_CTES},
cleaned AS (FROM typed_rows WHERE {sql.IS_CLEAN}),
kpis AS (
    SELECT {sql.POPULARITY_BUCKET} AS item, count(*) AS num_tracks, {sql.means()}
    FROM (FROM cleaned QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_idx NULLS LAST) = 1)
    GROUP BY item),
per_artist AS (SELECT * RENAME (artist AS item) FROM ({sql.artist_stats("cleaned")})),
fits AS (
    SELECT feature AS item, pearson_corr, slope, intercept, r2
    FROM {sql.fit_linear_regressions(sql.feature_pairs(sql.with_null_row("cleaned")), "feature")})
SELECT 'kpis' AS output, * FROM kpis UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE item)))
UNION ALL
SELECT 'per_artist', * FROM per_artist UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE item)))
UNION ALL
SELECT if(metric = 'pearson_corr', 'correlations', 'regressions'), *
FROM fits UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE item)))
"""

MOST_FREQUENT_VALUES = f"""
WITH {EXPORT_CTES},
loaded AS (FROM typed_rows WHERE NOT {sql.HAS_QUOTED_COMMA}),
counts AS (
    SELECT if(grouping(danceability) = 0, 'danceability', 'track_genre') AS list_name,
        danceability, track_genre, count(*) AS freq
    FROM loaded GROUP BY GROUPING SETS ((danceability), (track_genre)))
SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name ORDER BY freq DESC, danceability DESC NULLS LAST, track_genre DESC NULLS LAST
    ) AS rank,
    danceability, track_genre, freq
FROM counts QUALIFY rank <= 50
"""

FREQUENCY_REPORTS = f"""
WITH {EXPORT_CTES}
SELECT 'danceability' AS report, danceability AS value, count(*) AS freq FROM filtered_rows GROUP BY 2
UNION ALL SELECT 'energy', energy, count(*) FROM filtered_rows GROUP BY 2
UNION ALL (SELECT 'top_genres', track_genre, count(*) FROM filtered_rows GROUP BY 2 ORDER BY 3 DESC, 2 DESC LIMIT 50)
UNION ALL SELECT DISTINCT 'popularity_energy_tempo', concat_ws(',', popularity, energy, tempo), NULL FROM filtered_rows
"""

_SUMMARY_NUMERIC_COLUMNS = ", ".join(
    f"coalesce({sql.parse_number(name)}, 0) AS {name}"
    for name in ("popularity", "speechiness", "instrumentalness")
)
EXPORT_ARTIST_SUMMARY = f"""
WITH {EXPORT_CTES}, passed AS (SELECT artists, {_SUMMARY_NUMERIC_COLUMNS} FROM gated_lines WHERE outcome = 'passed')
{sql.artist_summary("passed")}
"""

EXPORT_HUB_OUTCOMES = f"""
WITH {EXPORT_CTES},
edges AS (SELECT DISTINCT artist, track_id FROM {sql.explode_artists("filtered_rows")} WHERE artist <> '' AND track_id <> ''),
lookup AS (
    SELECT trim(replace(f[2], '"', ''), ' ') AS track_id, trim(replace(f[10], '"', ''), ' ') AS energy
    FROM well_formed),
energies AS (SELECT track_id, max({sql.parse_number("energy")}) AS energy FROM lookup GROUP BY track_id)
SELECT artist, count(*) AS size, count(energy) AS energy_count, avg(energy) AS mean_energy,
    median(energy) AS median_energy
FROM edges LEFT JOIN energies USING (track_id) GROUP BY artist HAVING size >= 50
"""

TYPED_EXPORT_ROWS = f"WITH {EXPORT_CTES} SELECT * EXCLUDE (line) FROM typed_rows"
