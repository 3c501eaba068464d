"""DuckDB reference SQL for the artist-track graph queries."""

from trackmill.queries import common_sql as sql
from trackmill.queries.common_sql import CATALOGUE_CTES
from trackmill.schema import FEATURES

ARTIST_TRACK_EDGES = f"WITH {CATALOGUE_CTES} FROM edges"

ARTIST_DEGREES = f"""
WITH {CATALOGUE_CTES}
SELECT *, degree >= 50 AS is_hub, row_number() OVER (ORDER BY degree DESC, artist DESC) AS rank FROM degrees
"""

ARTIST_DEGREE_HISTOGRAM = f"""
WITH {CATALOGUE_CTES},
thresholds AS (SELECT degree, count(*) AS n_artists FROM degrees GROUP BY degree)
SELECT t.degree, n_artists, count(DISTINCT artist) AS artists_kept, count(*) AS edges_kept,
    count(DISTINCT track_id) AS tracks_kept
FROM edges JOIN degrees USING (artist) JOIN thresholds t ON degrees.degree >= t.degree GROUP BY t.degree, n_artists
"""

HUB_ARTISTS = f"WITH {CATALOGUE_CTES} FROM degrees WHERE degree >= 50"

HUB_EDGES = f"WITH {CATALOGUE_CTES} FROM hub_edges"

TOP_HUB_EGO_EDGES = f"""
WITH {CATALOGUE_CTES} SELECT artist, track_id FROM hub_edges QUALIFY rank() OVER (ORDER BY size DESC, artist DESC) = 1
"""

HUB_TRACK_ROWS = f"WITH {CATALOGUE_CTES} FROM tracks WHERE track_id IN (SELECT track_id FROM hub_edges)"

_ENERGY_CTES = f"{CATALOGUE_CTES}, energies AS (SELECT track_id, max({sql.finite_or_null('energy')}) AS energy FROM tracks GROUP BY 1)"

HUB_EDGE_ENERGY = f"""
WITH {_ENERGY_CTES} SELECT artist, track_id, energy FROM hub_edges JOIN energies USING (track_id) WHERE energy IS NOT NULL
"""

HUB_ENERGY_OUTCOMES = f"""
WITH {_ENERGY_CTES}
SELECT artist, size, count(energy) AS energy_count, avg(energy) AS mean_energy, median(energy) AS median_energy
FROM hub_edges JOIN energies USING (track_id) GROUP BY artist, size
"""

HUB_FEATURE_OUTCOMES = f"""
WITH {CATALOGUE_CTES},
greatest_values AS (
    SELECT track_id, measure, max(value) AS value
    FROM {sql.unpivot_measures("tracks", ("popularity", *FEATURES), "track_id")} GROUP BY track_id, measure)
SELECT artist, measure, count(value) AS n, avg(value) AS mean, median(value) AS median
FROM hub_edges JOIN greatest_values USING (track_id) GROUP BY artist, measure
"""
