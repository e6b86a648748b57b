"""Conversions between Arrow vector columns and numpy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array, dim: int = -1) -> np.ndarray:
    """Like :func:`to_double_matrix`, but return a view that preserves the column's dtype."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), dim)


def to_double_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int = -1) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix. Empty input requires ``dim``."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), dim
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
