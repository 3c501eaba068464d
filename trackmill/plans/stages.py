"""Checkpoint each stage of a job, so that a restart reruns only incomplete or stale stages."""

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmill.sources.storage import list_folder, read_text_file, write_note
from trackmill.sources.tables import parquet_sink


@dataclass(frozen=True)
class Stage:
    """A named pipeline stage, built from the checkpointed outputs of upstream stages.

    ``depends_on`` identifies any other dependencies of its result, such as input files or a threshold.
    """

    name: str
    build: Callable[[dict[str, DataFrame]], DataFrame]
    depends_on: str = ""


def input_fingerprint(spark: SparkSession, source: str) -> str:
    """Return a fingerprint that changes when a file under ``source`` is added, removed or modified.

    Only file metadata is read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def run_stages(spark: SparkSession, stages: Sequence[Stage], output: str) -> DataFrame:
    """Run the stages in order, writing each to a Parquet table under ``output`` and stopping at the first error.

    A stage is marked complete only after its table is fully written. Later runs skip it unless its own or an
    upstream stage's ``depends_on`` changes. Returns (stage_no, stage, row_count, made_in_run).
    """
    run_no = len(list_folder(spark, f"{output}/_runs")) + 1
    write_note(spark, f"{output}/_runs/run-{run_no}")
    stage_outputs = {}
    summaries = []
    fingerprint = hashlib.sha256()
    for stage_no, stage in enumerate(stages, start=1):
        fingerprint.update(json.dumps([stage.name, stage.depends_on]).encode())
        path = f"{output}/{stage.name}"
        record_path = f"{output}/_finished/{stage.name}.json"
        record = _read_stage_record(spark, record_path)
        if record.get("fingerprint") != fingerprint.hexdigest():
            # Invalidate the old record first, so an interrupted write cannot leave a partial table marked complete.
            write_note(spark, record_path, "{}")
            schema = parquet_sink(stage.build(stage_outputs), path).schema
            record = {
                "fingerprint": fingerprint.hexdigest(),
                "run": run_no,
                "schema": schema.jsonValue(),
            }
            write_note(spark, record_path, json.dumps(record))
        stage_outputs[stage.name] = spark.read.schema(
            StructType.fromJson(record["schema"])
        ).parquet(path)
        summaries.append(
            stage_outputs[stage.name].agg(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage.name).alias("stage"),
                F.count("*").alias("row_count"),
                F.lit(record["run"]).alias("made_in_run"),
            )
        )
    return reduce(DataFrame.unionByName, summaries)


def _read_stage_record(spark: SparkSession, path: str) -> dict:
    """Return a stage's completion record, or an empty dict if it is missing or truncated."""
    try:
        return json.loads(read_text_file(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}
