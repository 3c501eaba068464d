"""KPIs by popularity bucket and fetch date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators.changes import (
    get_latest_events,
    is_removal,
    filter_newer_records,
)
from trackmill.operators.segments import segmented_kpis
from trackmill.schema import FEATURES
from trackmill.sources.storage import cached
from trackmill.sources.tables import partitioned_parquet_sink
from trackmill.sources.versioned import VersionedTable
from trackmill.streaming.base import StreamJob
from trackmill.streaming.listings import build_event_schema

MAX_DELAY_HOURS = 48
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

DAILY_KEY = ("fetch_day", "track_id")
KPI_SCHEMA = ", ".join(
    [
        "fetch_day date",
        "popularity_bucket string",
        "num_tracks bigint",
        *(f"avg_{name} double" for name in FEATURES),
    ]
)


class DailyBucketKpis(StreamJob):
    """Maintains ``kpis`` partitioned by UTC date, using each track's latest fetch per day.

    Events received more than ``max_delay_hours`` after their fetch are routed to ``late``. Lateness is based on
    the event's own timestamps rather than a watermark, so it is independent of batch boundaries, and daily KPIs
    are published immediately and updated later. Each batch reads and recomputes only the days it contains.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_delay_hours: int = MAX_DELAY_HOURS
    ):
        super().__init__(spark, output)
        self.max_delay_hours = max_delay_hours
        schema = build_event_schema("track_id", "popularity", *FEATURES).add(
            "fetch_day", "date"
        )
        self.fetches = VersionedTable(
            spark,
            f"{output}/daily_fetches",
            schema,
            DAILY_KEY,
            part="unix_date(fetch_day)",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_removal()).dropna(subset=["track_id", "fetched_at"])

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("fetched_at")
            > self.max_delay_hours * MICROS_PER_HOUR
        )
        self.append_batch(batch.filter(is_late), "late", batch_no)
        # Derive the date from epoch seconds, because casting to date would use the session time zone.
        utc_day = F.date_from_unix_date(
            F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY).cast("int")
        )
        on_time_events = (
            batch.filter(~is_late)
            .withColumn("fetch_day", utc_day)
            .select(*self.fetches.schema.names)
        )
        with cached(get_latest_events(on_time_events, DAILY_KEY)) as latest_events:
            (affected_days,) = latest_events.agg(
                F.collect_set(F.unix_date("fetch_day"))
            ).first()
            if not affected_days:
                return
            current = self.fetches.read(before=batch_no, matching=latest_events)
            self.fetches.merge(
                batch_no, filter_newer_records(latest_events, current, DAILY_KEY)
            )
        kpis = segmented_kpis(self.fetches.read(parts=affected_days), by=["fetch_day"])
        partitioned_parquet_sink(
            kpis.repartition("fetch_day"),
            f"{self.output}/kpis",
            "fetch_day",
            keep_others=True,
        )

    def result(self) -> DataFrame:
        return self.read_output("kpis", KPI_SCHEMA)
