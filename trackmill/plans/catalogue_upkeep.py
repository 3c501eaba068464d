"""Incrementally update the stored catalogue and its artist statistics from the change feed."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmill.functions.numbers import finite_or_null
from trackmill.operators import changes
from trackmill.operators.artists import STATS_MEASURES, explode_artists
from trackmill.operators.cleaning import clean_tracks
from trackmill.schema import FEED_SCHEMA, LISTING_KEY, TRACK_COLUMNS
from trackmill.sources.storage import materialize, release_scratch_tables
from trackmill.sources.tables import parquet_sink
from trackmill.sources.versioned import BUCKETS, VersionedTable

FEED_BATCHES = 3

# Track columns required to compute the artist statistics.
STATS_COLUMNS = (
    *LISTING_KEY,
    "artists",
    "track_name",
    "popularity",
    "danceability",
    "energy",
    "duration_ms",
)

# Aggregate state per measure: a count and a sum. The sum is a decimal, so retracting a value leaves no rounding
# error. Values that would overflow the decimal are summed separately in ``excess``.
TOTAL_TYPES = {"n": "bigint", "sum": "decimal(38, 18)", "excess": "double"}
TOTALS = {"num_tracks": "bigint"} | {
    f"{t}_{name}": dtype for name in STATS_MEASURES for t, dtype in TOTAL_TYPES.items()
}
STATS_SCHEMA = ", ".join(
    ["artist string", *(f"{name} {dtype}" for name, dtype in TOTALS.items())]
)


class Catalogue:
    """A versioned table of listings. Version 0 is the initial load, and each merge creates a new version.

    Deleted listings are kept as tombstones, so that a late-arriving older event cannot restore them.
    Each row also records whether its listing was in the initial load and, if ``keep_former`` is set, the
    previous version of the row.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        columns: Sequence[str] = TRACK_COLUMNS,
        buckets: int = BUCKETS,
        keep_former: bool = False,
    ):
        self.folder = base_path
        self.columns = list(columns)
        self.event_columns = [*columns, "event_id", "fetched_at", "removed"]
        schema = StructType([FEED_SCHEMA[name] for name in self.event_columns])
        self.former_type = StructType(
            [FEED_SCHEMA[name] for name in (*columns, "removed")]
        )
        schema = schema.add("from_start", "boolean")
        if keep_former:
            schema = schema.add("former", self.former_type)
        self.table = VersionedTable(
            spark, f"{base_path}/listings", schema, LISTING_KEY, buckets
        )

    def create(self, tracks: DataFrame) -> None:
        """Write the initial listings and quarantine rows without a listing key. No-op if the table exists."""
        if self.table.latest_version() is not None:
            return
        parquet_sink(
            tracks.filter(~changes.has_listing_key()), f"{self.folder}/quarantine/rows"
        )
        listings = changes.build_initial_listings(
            tracks.select("row_idx", *self.columns)
        )
        audit_columns = {
            "from_start": F.lit(True),
            "former": F.lit(None).cast(self.former_type),
        }
        self.table.replace(0, listings.withColumns(audit_columns))

    def merge(self, feed: DataFrame) -> None:
        """Merge change events into a new table version and quarantine invalid events.

        An interrupted merge leaves the table unchanged and is safe to retry.
        """
        version = (self.table.latest_version() or 0) + 1
        parquet_sink(
            changes.filter_invalid_events(feed),
            f"{self.folder}/quarantine/events/version={version}",
        )
        candidates = materialize(
            changes.get_latest_events(
                changes.filter_valid_events(feed).select(*self.event_columns)
            )
        )
        updates = changes.filter_newer_records(
            candidates, self.table.read(matching=candidates)
        )
        previous_row = F.struct(
            *(F.col("previous")[name].alias(name) for name in self.former_type.names)
        )
        audit_columns = {
            "from_start": F.expr("previous.from_start IS TRUE"),
            "former": previous_row,
        }
        self.table.merge(version, updates.withColumns(audit_columns))
        release_scratch_tables(candidates)

    def listings(self) -> DataFrame:
        """Return active listings with their ``origin`` ('kept', 'updated' or 'inserted') and latest ``event_id``."""
        origin = (
            F.when(F.col("event_id").isNull(), "kept")
            .when(F.col("from_start"), "updated")
            .otherwise("inserted")
        )
        return (
            self.table.read()
            .filter(~changes.is_removal())
            .select(*self.columns, origin.alias("origin"), "event_id")
        )


class ArtistStats:
    """Incrementally maintained per-artist statistics, backed by a ``Catalogue`` of the required columns."""

    def __init__(self, spark: SparkSession, base_path: str, buckets: int = BUCKETS):
        self.catalogue = Catalogue(
            spark, f"{base_path}/counted", STATS_COLUMNS, buckets, keep_former=True
        )
        self.table = VersionedTable(
            spark, f"{base_path}/artist_stats", STATS_SCHEMA, ["artist"], buckets
        )

    def create(self, tracks: DataFrame) -> None:
        """Write the initial catalogue and its statistics if they do not exist."""
        self.catalogue.create(tracks)
        if self.table.latest_version() is None:
            self.table.replace(
                0,
                _sum_by_artist(
                    _compute_artist_deltas(self.catalogue.table.read(before=1), 1)
                ),
            )

    def apply(self, events: DataFrame) -> None:
        """Merge a batch of events and refresh the statistics. This operation is idempotent."""
        self.catalogue.merge(events)
        self.refresh()

    def refresh(self) -> None:
        """Apply pending catalogue changes: add each changed listing to the totals and retract its previous row.

        Only changed listings are read. Artists with no remaining listings are deleted.
        """
        listings = self.catalogue.table
        processed_version = self.table.latest_version()
        target_version = listings.latest_version()
        if processed_version == target_version:
            return
        changed = listings.changes_after(processed_version)
        deltas = materialize(
            _sum_by_artist(
                _compute_artist_deltas(changed, 1),
                _compute_artist_deltas(changed.select("former.*"), -1),
            )
        )
        totals = _sum_by_artist(deltas, self.table.read(matching=deltas))
        self.table.merge(target_version, totals, delete=F.col("num_tracks") == 0)
        release_scratch_tables(deltas)

    def read(self) -> DataFrame:
        """Return each artist's credit count and average measures as of the last committed batch."""
        means = (
            f"try_divide(double(sum_{name}) + excess_{name}, n_{name}) AS avg_{name}"
            for name in STATS_MEASURES
        )
        return self.table.read().selectExpr("artist", "num_tracks", *means)


def _compute_artist_deltas(listings: DataFrame, sign: int) -> DataFrame:
    """Return a ``TOTALS`` delta per artist credit of the active listings. ``sign`` is 1 to add or -1 to retract."""

    def build_measure_deltas(name: str) -> list[Column]:
        value = finite_or_null(name) * sign
        decimal_value = value.try_cast("decimal(28, 18)")
        return [
            F.when(value.isNotNull(), sign),
            decimal_value,
            F.when(decimal_value.isNull(), value),
        ]

    credits = explode_artists(clean_tracks(listings.filter(~changes.is_removal())))
    deltas = [delta for name in STATS_MEASURES for delta in build_measure_deltas(name)]
    return credits.select("artist", F.lit(sign), *deltas).toDF("artist", *TOTALS)


def _sum_by_artist(*dfs: DataFrame) -> DataFrame:
    sums = (
        F.expr(f"coalesce(CAST(sum({name}) AS {dtype}), 0) AS {name}")
        for name, dtype in TOTALS.items()
    )
    return reduce(DataFrame.unionByName, dfs).groupBy("artist").agg(*sums)


def split_by_arrival_time(
    feed: DataFrame, n_batches: int = FEED_BATCHES
) -> list[DataFrame]:
    """Split a feed into batches covering consecutive, equal-length ``received_at`` intervals."""
    micros = F.unix_micros("received_at")
    min_ts, max_ts = feed.agg(F.min(micros), F.max(micros)).first()
    if min_ts is None:
        return []
    bounds = [
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // n_batches))
        for i in range(n_batches + 1)
    ]
    return [
        feed.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
        for start, end in pairwise(bounds)
    ]
