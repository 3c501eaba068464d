"""DuckDB reference SQL for the final results of the change feed and streaming queries."""

from trackmill.queries import common_sql as sql
from trackmill.queries.common_sql import CATALOGUE_CTES, EXPORT_CTES

_FEED_CTES = f"""
events AS (SELECT DISTINCT * FROM track_feed),
fetches AS (FROM events WHERE removed IS NOT TRUE),
usable AS (FROM events WHERE track_id <> '' AND track_genre <> '' AND fetched_at IS NOT NULL),
deciding AS (
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY fetched_at DESC, event_id DESC) = 1),
live AS (FROM deciding WHERE removed IS NOT TRUE),
starting AS (
    FROM tracks WHERE track_id <> '' AND track_genre <> ''
    QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY row_idx) = 1),
merged AS (
    SELECT {sql.TRACK_LIST}, 'kept' AS origin, NULL::BIGINT AS event_id
    FROM starting ANTI JOIN deciding USING (track_id, track_genre)
    UNION ALL SELECT {sql.TRACK_LIST}, 'updated', event_id
    FROM live SEMI JOIN starting USING (track_id, track_genre)
    UNION ALL SELECT {sql.TRACK_LIST}, 'inserted', event_id
    FROM live ANTI JOIN starting USING (track_id, track_genre))"""

MERGED_CATALOGUE = f"WITH {_FEED_CTES} FROM merged"

REFRESHED_ARTIST_STATS = f"WITH {_FEED_CTES}, cleaned AS (FROM merged WHERE {sql.IS_CLEAN}) {sql.artist_stats('cleaned')}"

POPULARITY_HISTORY = f"""
WITH {_FEED_CTES},
kept AS (
    SELECT track_id, track_genre, fetched_at, removed IS TRUE AS gone, popularity FROM usable
    QUALIFY row_number() OVER (PARTITION BY track_id, track_genre, fetched_at ORDER BY event_id DESC) = 1),
numbered AS (
    SELECT *, lead(fetched_at) OVER listing AS next_at,
        row_number() OVER listing
            - row_number() OVER (PARTITION BY track_id, track_genre, gone, popularity ORDER BY fetched_at) AS run
    FROM kept WINDOW listing AS (PARTITION BY track_id, track_genre ORDER BY fetched_at))
SELECT track_id, track_genre, min(fetched_at)::TIMESTAMP AS valid_from,
    arg_max_null(next_at, fetched_at)::TIMESTAMP AS valid_to, popularity, count(*) AS n_fetches
FROM numbered WHERE NOT gone GROUP BY track_id, track_genre, popularity, run
"""

LINES_PER_OUTCOME = f"""
WITH {EXPORT_CTES} SELECT file_name, outcome, count(*) AS n_lines FROM outcomes GROUP BY file_name, outcome
"""

LATEST_LISTINGS = f"WITH {_FEED_CTES} SELECT {sql.TRACK_LIST}, event_id, fetched_at::TIMESTAMP AS fetched_at FROM live"

TOP_LIVE_GENRES = f"""
WITH {_FEED_CTES}
SELECT row_number() OVER (ORDER BY freq DESC, genre DESC) AS rank, genre, freq
FROM (SELECT lower(track_genre) AS genre, count(*) AS freq FROM live GROUP BY genre) QUALIFY rank <= 50
"""

DAILY_BUCKET_KPIS = f"""
WITH {_FEED_CTES},
daily AS (
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day, * FROM fetches
    WHERE track_id IS NOT NULL AND epoch_us(received_at) - epoch_us(fetched_at) <= 48 * 3600e6
    QUALIFY row_number() OVER (PARTITION BY fetch_day, track_id ORDER BY fetched_at DESC, event_id DESC) = 1)
SELECT fetch_day, {sql.POPULARITY_BUCKET} AS popularity_bucket, count(*) AS num_tracks, {sql.means()}
FROM daily GROUP BY fetch_day, popularity_bucket
"""

FEED_ARTIST_SUMMARY = (
    f"WITH {_FEED_CTES} {sql.artist_summary(sql.apply_quality_gate('fetches'))}"
)

FEED_FEATURE_REGRESSIONS = f"""
WITH {_FEED_CTES}, cleaned AS (FROM fetches WHERE {sql.IS_CLEAN})
SELECT * EXCLUDE (covariance) FROM {sql.fit_linear_regressions(sql.feature_pairs(sql.with_null_row("cleaned")), "feature")}
"""

HUB_ARRIVALS = f"""
WITH {CATALOGUE_CTES}, {_FEED_CTES},
added AS (
    SELECT artist, track_id, min(received_at) AS added_at
    FROM {sql.explode_artists("fetches")} ANTI JOIN edges USING (artist, track_id)
    WHERE artist <> '' AND track_id <> '' GROUP BY artist, track_id)
SELECT artist, count(*) FILTER (added_at IS NULL) AS start_degree, count(*) AS degree,
    list(added_at ORDER BY added_at NULLS FIRST)[50]::TIMESTAMP AS became_hub_at
FROM (FROM edges UNION ALL BY NAME FROM added) GROUP BY artist HAVING degree >= 50
"""
