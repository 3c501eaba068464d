"""Detect when artists in the change feed reach the hub degree threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators.changes import is_removal
from trackmill.operators.hubs import (
    EDGE,
    HUB_DEGREE,
    build_edges,
    extract_credit_edges,
    entity_degrees,
)
from trackmill.operators.ranking import top_k_per_group
from trackmill.sources.storage import cached
from trackmill.sources.versioned import BUCKETS, VersionedTable
from trackmill.streaming.base import StreamJob

EDGE_SCHEMA = "artist string, track_id string, added_at timestamp"
EARLIEST_EDGES_TYPE = "array<struct<added_at: timestamp, track_id: string>>"
PROGRESS_SCHEMA = (
    f"artist string, start_degree bigint, degree bigint, earliest {EARLIEST_EDGES_TYPE}"
)
HUB_SCHEMA = (
    "artist string, start_degree bigint, degree bigint, became_hub_at timestamp"
)


class HubArrivals(StreamJob):
    """Maintains a table of hubs with their initial and current degree and the time they reached the threshold.

    Events only add edges, each timestamped with its earliest ``received_at``. Only an artist's first
    ``min_degree`` new edges can determine when it became a hub, so its state retains just those, whatever its degree.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_degree: int = HUB_DEGREE,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, output)
        self.min_degree = min_degree
        self.edges = VersionedTable(
            spark, f"{output}/edges", EDGE_SCHEMA, EDGE, buckets
        )
        self.progress = VersionedTable(
            spark, f"{output}/progress", PROGRESS_SCHEMA, ["artist"], buckets
        )
        self.hubs = VersionedTable(
            spark, f"{output}/hubs", HUB_SCHEMA, ["artist"], buckets
        )

    def seed(self, tracks: DataFrame) -> None:
        """Initialize state from a catalogue's edges, with null timestamps. No-op if the hub table already exists."""
        if self.hubs.latest_version() is not None:
            return
        self.edges.replace(
            0, build_edges(tracks).withColumn("added_at", F.lit(None).cast("timestamp"))
        )
        initial_cols = {
            "start_degree": F.col("degree"),
            "earliest": F.array().cast(EARLIEST_EDGES_TYPE),
        }
        self.progress.replace(
            0, entity_degrees(self.edges.read()).withColumns(initial_cols)
        )
        self.hubs.replace(0, self._hubs_among(self.progress.read()))

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_credit_edges(stream.filter(~is_removal()), keep=["received_at"])

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        with cached(
            batch.groupBy(*EDGE).agg(F.min("received_at").alias("added_at"))
        ) as incoming:
            existing = self.edges.read(before=batch_no, matching=incoming)
            joined = incoming.join(
                existing.select(*EDGE, F.struct("added_at").alias("known")),
                list(EDGE),
                "left",
            )
            is_new = F.col("known").isNull()
            upserts = joined.filter(
                is_new | (F.col("added_at") < F.col("known.added_at"))
            ).withColumn("is_new", is_new)
            with cached(upserts):
                self.edges.merge(batch_no, upserts)
                self.progress.merge(batch_no, self._advance(upserts, batch_no))
        self.hubs.merge(
            batch_no, self._hubs_among(self.progress.changes_after(batch_no - 1))
        )

    def result(self) -> DataFrame:
        return self.hubs.read()

    def _advance(self, upserts: DataFrame, batch_no: int) -> DataFrame:
        """Compute updated progress rows for artists with edges that are new or have an earlier timestamp."""
        previous_state = self.progress.read(
            before=batch_no, matching=upserts.select("artist").distinct()
        )
        edges = upserts.select(*EDGE, "added_at").unionByName(
            previous_state.select("artist", F.inline("earliest"))
        )
        edges = edges.groupBy(*EDGE).agg(F.min("added_at").alias("added_at"))
        earliest_edges = (
            top_k_per_group(
                edges, ["artist"], ["added_at", "track_id"], self.min_degree
            )
            .groupBy("artist")
            .agg(
                F.sort_array(F.collect_list(F.struct("added_at", "track_id"))).alias(
                    "earliest"
                )
            )
        )
        deltas = upserts.select(
            "artist",
            F.lit(0).alias("start_degree"),
            F.col("is_new").cast("int").alias("degree"),
        )
        degrees = (
            deltas.unionByName(previous_state.drop("earliest"))
            .groupBy("artist")
            .agg(
                F.sum("start_degree").alias("start_degree"),
                F.sum("degree").alias("degree"),
            )
        )
        return degrees.join(earliest_edges, "artist")

    def _hubs_among(self, progress: DataFrame) -> DataFrame:
        n_edges_needed = self.min_degree - F.col("start_degree")
        threshold_edge = F.when(
            n_edges_needed > 0, F.get("earliest", (n_edges_needed - 1).cast("int"))
        )
        return progress.filter(F.col("degree") >= self.min_degree).withColumn(
            "became_hub_at", threshold_edge["added_at"]
        )
