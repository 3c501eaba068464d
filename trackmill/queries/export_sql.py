"""DuckDB reference SQL for the queries on export lines."""

from trackmill.queries import common_sql as sql
from trackmill.queries.common_sql import EXPORT_CTES
from trackmill.schema import CATALOGUE_SCHEMA, FEATURES, NUMERIC_COLUMNS

LINES_WITHOUT_QUOTED_COMMAS = (
    f"SELECT line_id, file_name, line FROM track_lines WHERE NOT {sql.HAS_QUOTED_COMMA}"
)

SPLIT_FIELDS = f"WITH {EXPORT_CTES} SELECT * EXCLUDE (line) FROM plain_rows"

NORMALIZED_LINES = f"SELECT line_id, {sql.NORMALIZED_LINE} AS line FROM track_lines"

NUMERIC_FIELDS = f"""
WITH {EXPORT_CTES}
SELECT line_id, {", ".join(f"{sql.parse_number(name)} AS {name}" for name in ("popularity", *FEATURES))} FROM consistent
"""

CONSISTENT_LINES = f"WITH {EXPORT_CTES} SELECT line_id, line FROM consistent"

BEFORE_AFTER_PREVIEW = f"""
WITH {EXPORT_CTES}
SELECT stage, (row_number() OVER (PARTITION BY stage ORDER BY line_id))::INT AS position, line_id, line
FROM (
    SELECT 'before' AS stage, line_id, line FROM track_lines
    UNION ALL SELECT 'after', line_id, line FROM normalized_rows WHERE n_fields = 21)
QUALIFY position <= 10
"""

ALBUM_DURATION_KEY_FREQUENCIES = f"""
WITH {EXPORT_CTES}
SELECT report, value, count(*) AS freq,
    row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, value DESC) AS rank
FROM (SELECT album_name, duration_ms, key FROM consistent) UNPIVOT (value FOR report IN (album_name, duration_ms, key))
GROUP BY report, value QUALIFY report <> 'key' OR rank <= 5
"""

POPULARITY_SORTED_EXPORT = f"""
WITH {EXPORT_CTES}
SELECT row_number() OVER (
        ORDER BY coalesce({sql.parse_number("popularity")}, 0) DESC,
            concat_ws(',', popularity, speechiness, instrumentalness) DESC
    ) AS position,
    popularity, speechiness, instrumentalness
FROM consistent
"""

QUALITY_PASSED_LINES = (
    f"WITH {EXPORT_CTES} SELECT line_id, line FROM gated_lines WHERE outcome = 'passed'"
)

QUALITY_REJECT_LOG = f"""
WITH {EXPORT_CTES}
SELECT line_id, file_name, line_no, outcome AS reason,
    CASE outcome WHEN 'field_count' THEN n_fields::VARCHAR WHEN 'non_positive_duration' THEN duration_ms END AS detail
FROM gated_lines WHERE outcome <> 'passed'
"""

QUALITY_TOTALS = f"""
WITH {EXPORT_CTES}
SELECT count(*) FILTER (outcome = 'passed') AS passed, count(*) FILTER (outcome <> 'passed') AS removed FROM gated_lines
"""

TRACK_NAME_LENGTH_BUCKETS = f"""
WITH {EXPORT_CTES}
SELECT CASE WHEN length(track_name) <= 20 THEN 'Short' WHEN length(track_name) <= 50 THEN 'Medium' ELSE 'Long' END
    AS bucket, count(*) AS frequency
FROM consistent GROUP BY bucket
"""

ALBUM_WORDS_BY_GENRE = f"""
WITH {EXPORT_CTES}
SELECT genre, word, count(*) AS word_count FROM {sql.album_words(sql.distinct_genre_albums("consistent"))} GROUP BY genre, word
"""

NUMERIC_FIELD_AUDIT = f"WITH {EXPORT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) FILTER (text = '') AS n_empty, count(number) AS n_numeric,
        count(*) FILTER (text <> '' AND number IS NULL) AS n_bad,
        avg(number) AS mean_skipping, avg(coalesce(number, 0)) AS mean_as_zero
    FROM (SELECT trim(f[{position}], {sql.BLANKS}) AS text, {sql.parse_number(f"f[{position}]")} AS number
        FROM well_formed)"""
    for position, name in enumerate(CATALOGUE_SCHEMA.names, 1)
    if name in NUMERIC_COLUMNS
)

CLEANING_LOSS_BY_GENRE = f"""
WITH {EXPORT_CTES}
SELECT coalesce(lower(trim(f[21], {sql.BLANKS})), '') AS genre, count(*) AS total,
    count(*) FILTER (outcome = 'quoted_comma') AS quoted_comma,
    count(*) FILTER (outcome = 'field_count') AS field_count,
    count(*) FILTER (outcome = 'empty_key') AS empty_key,
    count(*) FILTER (outcome = 'non_positive_duration') AS non_positive_duration,
    count(*) FILTER (outcome = 'zero_popularity') AS zero_popularity,
    count(*) FILTER (outcome = 'passed') AS passed
FROM outcomes LEFT JOIN well_formed USING (line_id) GROUP BY genre
"""
