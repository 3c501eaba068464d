"""Streaming data quality checks for export lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.lines import data_lines
from trackmill.operators.quality import OUTCOME_PASSED, line_outcomes
from trackmill.schema import LINE_SCHEMA
from trackmill.sources.storage import cached
from trackmill.streaming.base import StreamJob


class QualityGate(StreamJob):
    """Appends cleaned valid lines to ``passed`` and raw rejected lines to ``quarantine``."""

    schema = LINE_SCHEMA

    def transform(self, stream: DataFrame) -> DataFrame:
        checked_lines = line_outcomes(data_lines(stream))
        output_line = F.when(
            F.col("outcome") == OUTCOME_PASSED, F.col("line")
        ).otherwise(F.col("raw_line"))
        return checked_lines.withColumn("line", output_line).drop("raw_line")

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        is_valid = F.col("outcome") == OUTCOME_PASSED
        with cached(batch):
            self.append_batch(
                batch.filter(is_valid).select(*LINE_SCHEMA.names), "passed", batch_no
            )
            self.append_batch(batch.filter(~is_valid), "quarantine", batch_no)

    def result(self) -> DataFrame:
        """Return line counts across both outputs as (file_name, outcome, n_lines)."""
        valid_lines = self.read_output("passed", "file_name string").withColumn(
            "outcome", F.lit(OUTCOME_PASSED)
        )
        lines = valid_lines.unionByName(
            self.read_output("quarantine", "file_name string, outcome string")
        )
        return lines.groupBy("file_name", "outcome").agg(F.count("*").alias("n_lines"))
