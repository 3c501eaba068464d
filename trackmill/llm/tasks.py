"""Utilities for applying Arrow and NumPy batch functions to a text column in chunks of bounded size."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import trackmill
from trackmill.sources.storage import create_scratch_folder, write_note

# Approximate input size per batch function call. A document larger than this is still passed whole.
CHUNK_BYTES = 4 << 20

# Takes a chunk of texts and returns a dict that maps each field name to one value per text.
TextBatchFunction = Callable[[pa.Array], dict[str, Any]]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_worker_state: dict[str, Any] = {}


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application. Skipped when running from a ``--py-files`` zip."""
    package_dir = Path(trackmill.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{create_scratch_folder(spark)}/trackmill-{uuid.uuid4().hex}.zip"
    write_note(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


class WorkerResource[T]:
    """An expensive resource (e.g. an automaton or cache) built once per Python worker and shared by a step's tasks.

    A worker caches only its most recent resource between tasks, which frees one step's memory for the next.
    """

    def __init__(self, factory: Callable[[], T]):
        self.make = factory
        self.step = uuid.uuid4().hex

    @cached_property
    def value(self) -> T:
        if self.step not in _worker_state:
            _worker_state.clear()
            gc.collect()
            _worker_state[self.step] = self.make()
        return _worker_state[self.step]


def sanitise_text(column: Column | str = "text") -> Column:
    """Prepare text for batch functions by replacing nulls with empty strings and repairing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split an array into slices of whole texts whose start offsets are within ``max_bytes`` of each other."""
    lengths = pc.binary_length(texts).to_numpy()
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(offsets // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the chunks given by ``iter_chunk_slices``, releasing unused Arrow memory to the OS after each one."""
    for chunk_slice in iter_chunk_slices(texts):
        yield texts[chunk_slice]
        pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession, factory: Callable[[], TextBatchFunction], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Wrap a batch function in an Arrow UDF returning a ``schema_ddl`` struct. Each worker calls ``factory`` once."""
    ship_package(spark)
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)
    batch_fn = WorkerResource(factory)

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(batch_fn.value(chunk), arrow_schema)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    return lambda column: process_batch(sanitise_text(column))
