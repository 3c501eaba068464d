"""DuckDB reference SQL for the queries on delivered files."""

from trackmill.operators.deliveries import DELIVERED_TRACK_SCHEMA
from trackmill.queries import common_sql as sql
from trackmill.schema import TRACK_COLUMNS

_FILE_CTES = rf"""
split_files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(nullif(content, ''), '\r?\n$', ''), '\r?\n') AS lines
    FROM track_files),
files AS (SELECT *, {sql.parse_csv_fields("lines[1]")} AS names FROM split_files),
file_lines AS (
    FROM (
        SELECT file_id, names, lines[1] AS header, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM files)
    WHERE line_no > 1),
well_formed AS (FROM (SELECT *, {sql.parse_csv_fields("line")} AS f FROM file_lines) WHERE len(f) = len(names))"""


def _column_index_expr(name: str) -> str:
    return f"list_max(list_transform(names, lambda v, i: CASE WHEN v = '{name}' THEN i END))"


def _field_expr(name: str) -> str:
    return f"f[{_column_index_expr(name)}]"


FILE_HEADER_CHECK = f"""
WITH {_FILE_CTES}
SELECT file_id,
    CASE WHEN lines IS NULL THEN 'empty' WHEN names IS NULL THEN 'malformed'
        WHEN list_has_all(names, ['track_id', 'energy']) THEN 'ok' ELSE 'missing_required' END AS status,
    len(names)::INT AS n_fields,
    {_column_index_expr("track_id")}::INT AS track_id_position,
    {_column_index_expr("energy")}::INT AS energy_position,
    CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(
        list_filter({sorted(TRACK_COLUMNS)}, lambda v: NOT list_contains(names, v)), ','), '') END AS missing_columns,
    CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(
        list_sort(list_distinct(list_filter(names, lambda v: v NOT IN {("", *TRACK_COLUMNS)}))), ','), '') END
        AS unknown_columns
FROM files
"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({sql.try_cast_expr('text', name)}) = count(*) THEN '{name}'"
    for name in ("int", "bigint", "double", "boolean")
)
INFERRED_SCHEMAS = f"""
WITH {_FILE_CTES},
inferred AS (
    SELECT file_id, position, count(*) AS filled, CASE {_TYPE_INFERENCE_CASES} END AS type_name
    FROM (SELECT file_id, generate_subscripts(f, 1) AS position, unnest(f) AS text FROM well_formed)
    WHERE text <> '' GROUP BY file_id, position)
SELECT file_id, position::INT AS position, column_name, coalesce(filled, 0) AS filled,
    coalesce(type_name, 'string') AS inferred_type
FROM (SELECT file_id, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM files)
LEFT JOIN inferred USING (file_id, position)
"""

FILE_QUALITY_TOTALS = f"""
WITH {_FILE_CTES},
plain AS (
    SELECT file_id, string_split(replace(header, '"', ''), ',') AS names, string_split(line, ',') AS f
    FROM file_lines),
verdicts AS (
    SELECT file_id, coalesce(
        len(f) = len(names) AND {_field_expr("track_id")} <> '' AND {_field_expr("artists")} <> ''
        AND {_field_expr("track_name")} <> '' AND {sql.parse_number(_field_expr("duration_ms"))} > 0
        AND {sql.parse_number(_field_expr("popularity"))} <> 0, false) AS passes
    FROM plain)
SELECT file_id, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS removed
FROM track_files LEFT JOIN verdicts USING (file_id) GROUP BY file_id
"""

_TYPED_COLUMNS = ", ".join(
    f"{sql.try_cast_expr(_field_expr(field.name), field.dataType.simpleString())} AS {field.name}"
    for field in DELIVERED_TRACK_SCHEMA
)
DELIVERED_TRACKS = f"""
WITH {_FILE_CTES} SELECT file_id, line_no, {_TYPED_COLUMNS} FROM well_formed WHERE list_contains(names, 'track_id')
"""

TRACK_ENERGY_LOOKUP = f"""
WITH {_FILE_CTES}
SELECT DISTINCT * FROM (
    SELECT trim(replace({_field_expr("track_id")}, '"', ''), ' ') AS track_id,
        trim(replace({_field_expr("energy")}, '"', ''), ' ') AS energy
    FROM well_formed)
WHERE track_id <> '' AND energy <> ''
"""

DELIVERED_LINE_OUTCOMES = f"""
WITH {_FILE_CTES},
edited AS (
    SELECT file_id, line_no, line AS raw_line, line_no > 1 AND {sql.HAS_QUOTED_COMMA} AS is_quoted,
        {sql.NORMALIZED_LINE} AS new_line, if(new_line = '', [], string_split(new_line, ',')) AS f
    FROM (SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split_files)),
headers AS (SELECT file_id, list_transform(f, lambda v: replace(v, '"', '')) AS names FROM edited WHERE line_no = 1)
SELECT file_id, line_no,
    CASE WHEN line_no = 1 THEN 'header' WHEN is_quoted THEN 'quoted_comma' WHEN len(f) <> len(names) THEN 'field_count'
        WHEN ({_field_expr("track_id")} <> '' AND {_field_expr("artists")} <> '' AND {_field_expr("track_name")} <> '') IS NOT TRUE
            THEN 'empty_key'
        WHEN coalesce({sql.parse_number(_field_expr("duration_ms"))}, 0) <= 0 THEN 'non_positive_duration'
        WHEN coalesce({sql.parse_number(_field_expr("popularity"))}, 0) = 0 THEN 'zero_popularity'
        ELSE 'passed' END AS outcome,
    if(is_quoted, raw_line, new_line) AS line
FROM edited JOIN headers USING (file_id)
"""

_CLEAN_TRACKS = f"(FROM ({DELIVERED_TRACKS}) WHERE {sql.IS_CLEAN})"
DELIVERED_FEATURE_PAIRS = f"""
SELECT feature, file_id, line_no, x, y FROM {sql.feature_pairs(_CLEAN_TRACKS, "file_id, line_no")}
WHERE x + y IS NOT NULL
"""
