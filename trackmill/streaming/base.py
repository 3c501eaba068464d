"""Base class for streaming jobs, handling the file source, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackmill.schema import FEED_SCHEMA
from trackmill.session import create_stateful_session
from trackmill.sources.storage import cached, is_file, list_folder
from trackmill.sources.tables import parquet_sink, create_small_table


class StreamJob(ABC):
    """A job that streams from a folder of Parquet files and writes its results under ``output``.

    On restart, Spark replays the uncommitted batch with the same batch number. Every job derives its output
    paths from that number, so a replay neither loses nor duplicates data. The checkpoint and the results are
    therefore coupled: to start from scratch, use a new ``output``.
    """

    schema: StructType = FEED_SCHEMA

    # Jobs that aggregate in Spark's state store use 'update' or 'complete'.
    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of ``transform`` output. Batches are numbered from 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        source: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        With a trigger ``interval`` such as '1 minute' it keeps running; otherwise it processes the available
        data and stops.
        """
        session = (
            self.spark
            if self.output_mode == "append"
            else create_stateful_session(self.spark)
        )
        reader = session.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.transform(reader.parquet(_as_stream_path(self.spark, source)))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .foreachBatch(self._on_batch)
        )
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all new files and return the result."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def append_batch(self, df: DataFrame, name: str, batch_no: int) -> None:
        """Append rows to the named output as a per-batch partition, which is overwritten on replay."""
        parquet_sink(df, f"{self.output}/{name}/batch={batch_no}")

    def read_output(self, name: str, schema: str) -> DataFrame:
        """Read the ``schema`` columns of the named output, or return an empty DataFrame if it does not exist yet."""
        empty_df = create_small_table(self.spark, [], schema)
        if name not in list_folder(self.spark, self.output):
            return empty_df
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.output}/{name}")
            .select(*empty_df.columns)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.output_mode == "append":
            self.write_batch(batch, batch_id + 1)
            return
        # The state store only updates when the batch is computed, so materialize it even if a replay writes nothing.
        with cached(batch):
            self.write_batch(batch, batch_id + 1)


def _as_stream_path(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob matching only that file, as file streams accept only folders and globs."""
    folder, separator, name = source.rpartition("/")
    return f"{folder}{separator}{{{name}}}" if is_file(spark, source) else source
