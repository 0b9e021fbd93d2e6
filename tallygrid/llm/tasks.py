"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import islice, pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import tallygrid
from tallygrid.sources.files import HadoopFolder
from tallygrid.sources.workspace import fresh_folder

Batches = Iterator[pa.RecordBatch]
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]

SLICE_BYTES = 1 << 20
GROUPS_PER_BATCH = 128

# With Spark's 64 MB default, each Python operator in a task holds several times that amount, all off-heap.
# Tasks process one slice at a time, so larger batches have no benefit.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = str(SLICE_BYTES)

# Spark rejects a second file with the same name, so concurrent jobs must not ship the library at the same time.
_SHIP_LIBRARY_LOCK = Lock()


@cache
def prepare_tasks(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the Arrow batch size unless the session already sets it."""
    with _SHIP_LIBRARY_LOCK:
        _ship_library(spark)
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip via the shared folder, so executors can import it without installing it."""
    package_dir = Path(tallygrid.__file__).parent
    zip_name = f"{package_dir.name}.zip"
    if not package_dir.is_dir() or any(
        file.endswith(f"/{zip_name}") for file in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    staging_dir = fresh_folder(spark, "library")
    HadoopFolder(spark, staging_dir).write_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir}/{zip_name}")


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's Arrow batches, with this library importable on the executors."""

    def process_partition(batches: Batches) -> Batches:
        yield from work(batches)
        _release_memory()

    prepare_tasks(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise stay at their peak size."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_text_slices(rows: DataFrame, work: BatchTransform, schema: str) -> DataFrame:
    """Apply ``work`` to the rows in slices of about a megabyte of ``text``."""
    return map_batches(rows, lambda batches: map(work, slice_batches(batches)), schema)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    work: BatchTransform,
    schema: str,
) -> DataFrame:
    """Group by the integer ``key`` columns and apply ``work`` to each group, sorted by ``order``.

    The caller must bound the group size. Unlike ``applyInArrow``, this batches many small groups into each transfer
    between the JVM and Python.
    """

    def process_partition(batches: Batches) -> Batches:
        results = map(work, _iter_sorted_groups(batches, key))
        while chunk := list(islice(results, GROUPS_PER_BATCH)):
            yield pa.concat_batches(chunk)

    return map_batches(
        rows.repartition(*key).sortWithinPartitions(*key, *order),
        process_partition,
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split batches into slices that hold less than ``target_bytes`` of ``column``, excluding their last row."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        for start, stop in pairwise(find_run_boundaries(offsets[:-1] // target_bytes)):
            yield batch.slice(start, stop - start)


def _iter_sorted_groups(batches: Batches, key: Sequence[str]) -> Batches:
    group_slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in key]
        for start, stop in pairwise(find_run_boundaries(*key_columns)):
            key_values = [column[start] for column in key_columns]
            if group_slices and key_values != current_key:
                yield (
                    group_slices[0]
                    if len(group_slices) == 1
                    else pa.concat_batches(group_slices)
                )
                group_slices = []
            group_slices.append(batch.slice(start, stop - start))
            current_key = key_values
    if group_slices:
        yield pa.concat_batches(group_slices)


def find_run_boundaries(*columns: np.ndarray) -> list[int]:
    """Return the start index of each run of equal rows, followed by the row count. Empty input returns ``[]``."""
    if not len(columns[0]):
        return []
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(columns[0])]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks.take(encoded.indices.to_numpy())


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in the sorted ``keys`` and a mask of the values that were found."""
    indices = np.searchsorted(keys, values)
    return indices, (
        keys.take(indices, mode="clip") == values
        if len(keys)
        else np.zeros(len(values), bool)
    )
