"""Run NumPy code over text columns on the executors, in Arrow blocks of about 1 MiB."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.workspace import scratch_folder

BLOCK_BYTES = 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = weakref.WeakSet()


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `func`, which maps a block of non-null strings to one value each."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[row_slice]) for row_slice in block_slices(texts))
        release_memory()

    return F.arrow_udf(process_batches, return_type)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each block of rows. `df` must have a `text` column."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, split_into_blocks(batches)), schema)


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[row_slice] for row_slice in block_slices(batch["text"]))
    release_memory()


def block_slices(texts: pa.Array) -> list[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy())


def slices_by_size(sizes: Sequence[int]) -> list[slice]:
    """Split rows by byte size into contiguous slices of at most BLOCK_BYTES plus one row."""
    start_indices = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // BLOCK_BYTES, prepend=-1)
    )
    return [
        slice(*bounds) for bounds in pairwise([*start_indices.tolist(), len(sizes)])
    ]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 zero-based offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of `flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive `group_offsets`."""
    data, offsets = flatten_binary_array(values)
    return build_binary_array(data, offsets[group_offsets])


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def prepare_workers(spark: SparkSession) -> None:
    """Default the Arrow batch size to one block and distribute the library to the executors.

    By default, Spark sends 10,000 rows per batch, and both the JVM and Python keep buffers that size.
    """
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, str(BLOCK_BYTES))
    )
    _distribute_library(spark)


def release_memory() -> None:
    """Return freed memory to the OS, since the allocators would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    scratch_dir = scratch_folder(spark)
    zip_location = scratch_dir / f"{package_dir.name}-{scratch_dir.name}.zip"
    zip_location.publish_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_location.qualified())
    _contexts_with_library.add(sc)
