"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table is available as a view of the same name."""

from trackmill.schema import CATALOGUE_SCHEMA, FEATURES, TRACK_COLUMNS

FEATURE_LIST = ", ".join(FEATURES)
TRACK_LIST = ", ".join(TRACK_COLUMNS)

POPULARITY_BUCKET = """CASE WHEN popularity < 20 THEN '00-19' WHEN popularity < 40 THEN '20-39'
    WHEN popularity < 60 THEN '40-59' WHEN popularity < 80 THEN '60-79' ELSE '80-100' END"""

IS_CLEAN = (
    "track_id IS NOT NULL AND track_name IS NOT NULL AND trim(artists, ' ') <> ''"
)
HAS_QUOTED_COMMA = """line LIKE '%"%,%"%'"""
BLANKS = "' ' || chr(9)"

_SPACE = r"[ \t\n\v\f\r]"
NORMALIZED_LINE = f"""translate(regexp_replace(regexp_replace(line, '^{_SPACE}+|{_SPACE}+$', '', 'g'),
    '{_SPACE}*,{_SPACE}*', ',', 'g'), '[]{{}}()', '')"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def finite_or_null(value: str) -> str:
    """Cast a number to double, returning null for NaN or infinity."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def parse_number(text: str) -> str:
    """Parse a string as a finite double, returning null if it is invalid."""
    value = f"try_cast(trim({text}, {BLANKS}) AS DOUBLE)"
    is_numeric = rf"regexp_full_match({text}, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def try_cast_expr(text: str, type_name: str) -> str:
    """Cast a string field to the given Spark type, returning null if it is empty or invalid."""
    if type_name == "string":
        return f"nullif({text}, '')"
    if type_name == "double":
        return parse_number(text)
    pattern = "(?i:true|false)" if type_name == "boolean" else r"[+-]?\d+"
    value = f"try_cast(trim({text}, {BLANKS}) AS {type_name})"
    return rf"CASE WHEN regexp_full_match({text}, '[ \t]*{pattern}[ \t]*') THEN {value} END"


def parse_csv_fields(line: str) -> str:
    """Parse a CSV line into a list of unquoted fields, returning null if its quoting is invalid."""
    return f"""CASE WHEN regexp_full_match({line} || ',', '({_CSV_FIELD},)+') THEN list_transform(
        regexp_extract_all({line} || ',', '{_CSV_FIELD},', 1),
        lambda v: CASE WHEN v LIKE '"%' THEN replace(substr(v, 2, length(v) - 2), '""', '"') ELSE v END) END"""


def means(measures: tuple[str, ...] = FEATURES) -> str:
    """Build an ``avg_<measure>`` aggregate over the finite values of each measure."""
    return ", ".join(f"avg({finite_or_null(name)}) AS avg_{name}" for name in measures)


def with_null_row(source: str) -> str:
    """Append an all-null row so that every measure has a group even if the source is empty."""
    return f"(FROM {source} UNION ALL BY NAME SELECT NULL AS popularity)"


def unpivot_measures(
    source: str, measures: tuple[str, ...], keep: str = "NULL AS nothing"
) -> str:
    """Unpivot measure columns into (``measure``, ``value``) rows, replacing non-finite values with null."""
    selects = (
        f"SELECT {keep}, '{name}' AS measure, {finite_or_null(name)} AS value FROM {source}"
        for name in measures
    )
    return f"({' UNION ALL '.join(selects)})"


def feature_pairs(source: str, keep: str = "NULL AS nothing") -> str:
    """Unpivot to one row per source row and ``feature``, with the feature value as ``x`` and popularity as ``y``."""
    unpivoted = unpivot_measures(source, FEATURES, f"{keep}, popularity::DOUBLE AS y")
    return f"(SELECT * RENAME (measure AS feature, value AS x) FROM {unpivoted})"


def fit_linear_regressions(pairs: str, group_by: str) -> str:
    """Fit a least-squares regression of y on x and compute their correlation for each group."""
    return f"""(
        SELECT {group_by}, n, covariance,
            CASE WHEN xs > 1 AND ys > 1 THEN r END AS pearson_corr,
            CASE WHEN xs > 1 THEN b END AS slope,
            CASE WHEN xs > 1 THEN a END AS intercept,
            CASE WHEN xs > 1 AND ys > 1 THEN r * r END AS r2
        FROM (
            SELECT {group_by}, count(x + y) AS n, covar_samp(y, x) AS covariance, corr(y, x) AS r,
                regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
                count(DISTINCT x) FILTER (y IS NOT NULL) AS xs, count(DISTINCT y) FILTER (x IS NOT NULL) AS ys
            FROM {pairs} GROUP BY {group_by}))"""


def explode_artists(source: str, trim_chars: str = BLANKS) -> str:
    """Explode the semicolon-separated artists column into one row per artist."""
    return f"(SELECT *, trim(unnest(string_split(artists, ';')), {trim_chars}) AS artist FROM {source})"


def artist_stats(source: str) -> str:
    """Aggregate cleaned rows into per-artist statistics."""
    return f"""SELECT artist, count(*) AS num_tracks, {means(("popularity", "danceability", "energy"))},
        avg(duration_ms / 60000.0) AS avg_duration_min
    FROM {explode_artists(source, "' '")} GROUP BY artist"""


def artist_summary(source: str) -> str:
    """Build the per-artist summary. Expects rows that passed the quality gate and have non-null numeric values."""
    return f"""SELECT artist, count(*) AS track_count, {means(("popularity", "speechiness", "instrumentalness"))},
        avg(ratio) AS avg_speech_ratio,
        count(*) FILTER (ratio >= 0.001) AS bucket_hi,
        count(*) FILTER (ratio >= 0.0005 AND ratio < 0.001) AS bucket_mid,
        count(*) FILTER (ratio < 0.0005 OR ratio IS NULL) AS bucket_lo
    FROM (SELECT *, speechiness / nullif(popularity + 1.0, 0) AS ratio FROM {explode_artists(source)})
    WHERE artist <> '' GROUP BY artist"""


def apply_quality_gate(source: str) -> str:
    """Select the typed rows that pass the quality gate, filling missing speechiness and instrumentalness with 0."""
    return f"""(
        SELECT * REPLACE (coalesce({finite_or_null("speechiness")}, 0) AS speechiness,
            coalesce({finite_or_null("instrumentalness")}, 0) AS instrumentalness)
        FROM {source}
        WHERE track_id <> '' AND artists <> '' AND track_name <> '' AND duration_ms > 0 AND popularity <> 0)"""


def album_words(albums: str) -> str:
    """Tokenize album names into one row per word occurrence, dropping stop words and single characters."""
    return f"""(
        FROM (SELECT genre, album, unnest(regexp_split_to_array(album, '[^a-z0-9]+')) AS word FROM {albums})
        WHERE length(word) > 1
            AND word NOT IN ('the', 'an', 'and', 'or', 'in', 'of', 'on', 'for', 'with', 'ao', 'de'))"""


def distinct_genre_albums(source: str) -> str:
    """Select distinct (genre, album) pairs, lowercased and with double quotes removed."""
    return f"""(SELECT DISTINCT replace(lower(track_genre), '"', '') AS genre,
        replace(lower(album_name), '"', '') AS album FROM {source})"""


# CTEs over the stored catalogue.
CATALOGUE_CTES = f"""
cleaned AS (FROM tracks WHERE {IS_CLEAN}),
first_rows AS (FROM cleaned QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_idx) = 1),
genre_rows AS (SELECT *, lower(track_genre) AS genre FROM tracks WHERE track_genre <> ''),
edges AS (SELECT DISTINCT artist, track_id FROM {explode_artists("tracks")} WHERE artist <> '' AND track_id <> ''),
degrees AS (SELECT artist, count(*) AS degree FROM edges GROUP BY artist),
hub_edges AS (SELECT artist, track_id, degree AS size FROM edges JOIN degrees USING (artist) WHERE degree >= 50)"""

_STRING_COLUMNS = ", ".join(
    f"coalesce(f[{i}], '') AS {name}"
    for i, name in enumerate(CATALOGUE_SCHEMA.names, 1)
)
_TYPED_COLUMNS = ", ".join(
    f"{try_cast_expr(f'f[{i}]', field.dataType.simpleString())} AS {field.name}"
    for i, field in enumerate(CATALOGUE_SCHEMA, 1)
)

# CTEs over the raw export lines.
EXPORT_CTES = f"""
data_lines AS (FROM track_lines WHERE line_no <> 1),
filtered AS (FROM data_lines WHERE NOT {HAS_QUOTED_COMMA}),
plain_rows AS (
    SELECT line_id, line, if(line = '', 0, len(f))::INT AS n_fields, {_STRING_COLUMNS}
    FROM (SELECT *, string_split(line, ',') AS f FROM data_lines)),
filtered_rows AS (FROM plain_rows WHERE NOT {HAS_QUOTED_COMMA}),
normalized AS (SELECT * REPLACE ({NORMALIZED_LINE} AS line) FROM track_lines WHERE NOT {HAS_QUOTED_COMMA}),
normalized_rows AS (
    SELECT * EXCLUDE (f), if(line = '', 0, len(f)) AS n_fields, {_STRING_COLUMNS}
    FROM (SELECT *, string_split(line, ',') AS f FROM normalized)),
consistent AS (FROM normalized_rows WHERE line_no <> 1 AND n_fields = 21),
gated_lines AS (
    SELECT *, CASE WHEN n_fields <> 21 THEN 'field_count'
        WHEN '' IN (track_id, artists, track_name) THEN 'empty_key'
        WHEN coalesce({parse_number("duration_ms")}, 0) <= 0 THEN 'non_positive_duration'
        WHEN coalesce({parse_number("popularity")}, 0) = 0 THEN 'zero_popularity'
        ELSE 'passed' END AS outcome
    FROM normalized_rows WHERE line_no <> 1),
outcomes AS (
    SELECT line_id, data_lines.file_name, coalesce(outcome, 'quoted_comma') AS outcome
    FROM data_lines LEFT JOIN gated_lines USING (line_id)),
well_formed AS (FROM (SELECT line_id, line, {parse_csv_fields("line")} AS f FROM data_lines) WHERE len(f) = 21),
typed_rows AS (SELECT line, {_TYPED_COLUMNS} FROM well_formed)"""
