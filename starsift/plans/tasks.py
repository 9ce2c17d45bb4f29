"""Serialization and NumPy/Arrow helpers for Python functions that run on executors."""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that they ship with the tasks that use them.

    Executors then need only numpy and pyarrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per non-null list."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group indices by label, returning ``(label, indices)`` pairs with both in ascending order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
    return zip(labels[order[starts]].tolist(), np.split(order, starts)[1:], strict=True)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one binary value, which Spark can move without per-element overhead."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array, allow_pickle=False)
    return stream.getvalue()


def deserialize_arrays(*chunks: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the output of :func:`serialize_arrays`, which may be split into chunks."""
    payload = b"".join(chunk.as_buffer() for chunk in chunks)
    stream, arrays = io.BytesIO(payload), []
    while stream.tell() < len(payload):
        arrays.append(np.load(stream))
    return arrays


register_pickle_by_value(__name__)
