"""Arrow/NumPy conversion and compact record batch serialization for use inside tasks."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow lists of `width` numbers to a matrix with one row per list."""
    values = lists.flatten()
    if values.null_count or lists.null_count or np.any(np.diff(lists.offsets) != width):
        raise ValueError(f"Expected lists of exactly {width} non-null values")
    return values.to_numpy().reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def stack_columns(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack numeric columns into a float64 matrix with one example per column, the layout networks expect."""
    require_no_nulls(batch)
    return np.stack([column.to_numpy() for column in batch.columns], dtype=np.float64)


def require_no_nulls(batch: pa.RecordBatch | pa.Table) -> None:
    """Raise ValueError if any value is null, since NumPy would silently convert it to NaN."""
    for name, column in zip(batch.column_names, batch.columns):
        if column.null_count:
            raise ValueError(f"Column {name} has nulls; train on complete rows only")


def mean_per_list(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the means of consecutive segments of `values` with the given lengths, which must be positive."""
    return np.add.reduceat(values, np.cumsum(lengths) - lengths) / lengths


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield `(key, slice)` for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
    for start, end in zip(boundaries, boundaries[1:]):
        if end > start:
            yield int(keys[start]), slice(start, end)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a null-free batch to Arrow IPC bytes, downcasting integers to the smallest type that fits."""
    require_no_nulls(batch)
    downcast_batch = pa.record_batch(
        [_downcast_integers(column) for column in batch.columns], batch.column_names
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, downcast_batch.schema) as writer:
        writer.write_batch(downcast_batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(block: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a record batch from a binary block without copying the data."""
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def with_spooled_output(task: Task) -> Task:
    """Wrap a task to spool its output to a temporary file until all its input has been read.

    A worker's TCP connection can deadlock when large batches fill it in both directions at once.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = iter(task(batches))
        if (first_batch := next(output, None)) is None:
            return
        with tempfile.TemporaryFile() as file:
            with pa.ipc.new_stream(file, first_batch.schema) as writer:
                for batch in chain([first_batch], output):
                    writer.write_batch(batch)
            file.seek(0)
            yield from pa.ipc.open_stream(file)

    return wrapper


def _downcast_integers(column: pa.Array) -> pa.Array:
    if pa.types.is_list(column.type):
        offsets = column.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], _downcast_integers(column.flatten())
        )
    if pa.types.is_integer(column.type) and len(column):
        min_value, max_value = pc.min_max(column).as_py().values()
        for dtype in (np.int8, np.int16, np.int32):
            if np.iinfo(dtype).min <= min_value and max_value <= np.iinfo(dtype).max:
                return column.cast(pa.from_numpy_dtype(dtype))
    return column
