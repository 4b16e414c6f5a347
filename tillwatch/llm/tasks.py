"""Helpers for running this package's NumPy code on bounded-size batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text. At this size they still fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# The JVM and the Python worker each hold off-heap copies of a batch. Spark's default allows up to 64 MB per batch.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_distribution_lock = Lock()
_prepared_contexts: set[SparkContext] = set()


def sanitize_text(column: str | Column) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` using `mapInArrow`, making this package available on the executors first."""
    _prepare_session(df.sparkSession)

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused, and their allocators would otherwise retain the memory freed by this task.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def with_text_fields(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns that `func` computes from each chunk of texts, replacing any with the same names.

    Only the text column is serialized to Python, and only the new columns are sent back to the JVM.
    """
    _prepare_session(df.sparkSession)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(dict(func(texts[chunk]))) for chunk in chunk_slices(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Marked as non-deterministic only to stop the optimizer from duplicating the UDF call in a filter on one field.
    fields_udf = arrow_udf(apply_in_chunks, schema).asNondeterministic()
    result_column = unique_column_name(df, "computed")
    fields = {
        name: col(result_column)[name] for name in StructType.fromDDL(schema).names
    }
    return (
        df.withColumn(result_column, fields_udf(sanitize_text(column)))
        .withColumns(fields)
        .drop(result_column)
    )


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return contiguous row slices of about `chunk_bytes` bytes each. Individual values are never split."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return [slice(*bounds) for bounds in pairwise(offsets)]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with about `chunk_bytes` bytes of data in `column`."""
    return (
        batch[chunk]
        for batch in batches
        if len(batch)
        for chunk in chunk_slices(batch[column], chunk_bytes)
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to all current and future executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _distribution_lock:
        if spark.sparkContext not in _prepared_contexts:
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.write_bytes("tillwatch-tasks.zip", _zip_library())
            spark.sparkContext.addPyFile(folder / "tillwatch-tasks.zip")
            _prepared_contexts.add(spark.sparkContext)


@cache
def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
